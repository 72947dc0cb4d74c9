"""Spark expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"

# URL parts that do not affect which page is identified: userinfo, trailing dot, default port and tracking parameters.
HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::80|:443)?\z"
TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"

# Captures the contents of a link or meta tag. Comments and scripts match without capturing, to skip tags inside them.
LINK_OR_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
CANONICAL_URL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
META_REFRESH_URL_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^\s"']+)"""


def extract_host(url: Column) -> Column:
    """Return the text from the first `://` up to `/`, `?` or `#`, ASCII-lowercased; empty if there is no `://`."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`; empty if there is no `://`."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Return host, path and query, which identify a resource regardless of scheme and fragment. Null without a host."""
    return when(
        _extract_url_part(url, 1) != "",
        concat(extract_host(url), extract_path(url), _extract_url_part(url, 3)),
    )


def normalize_address(url: Column) -> Column:
    """Return the address without `HOST_STRIP_PATTERN` matches or tracking parameters. An empty path becomes `/`."""
    host = regexp_replace(extract_host(url), HOST_STRIP_PATTERN, "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return when(
        host != "",
        concat(host, coalesce(nullif(extract_path(url), lit("")), lit("/")), query),
    )


def extract_alias_urls(html: Column) -> Column:
    """Return the unresolved target URLs of a page's canonical links and meta refresh redirects."""
    tags = array_remove(regexp_extract_all(html, lit(LINK_OR_META_TAG_PATTERN), 1), "")
    patterns = CANONICAL_URL_PATTERN, META_REFRESH_URL_PATTERN
    targets = transform(
        tags,
        lambda tag: concat(*(regexp_extract(tag, pattern, 1) for pattern in patterns)),
    )
    return transform(
        array_remove(targets, ""),
        lambda target: replace(target, lit("&amp;"), lit("&")),
    )


def resolve_address(base_url: Column, link: Column) -> Column:
    """Resolve an absolute or relative `link` against `base_url` and return its address, or null if there is none."""
    link_path, link_query = (
        regexp_extract(link, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_replace(extract_path(base_url), r"/[^/]*\z", ""), lit("/"))
    path = _remove_dot_segments(
        when(link_path.startswith("/"), link_path).otherwise(
            concat(base_dir, link_path)
        )
    )
    return (
        when(
            link.rlike(f"^(?:{SCHEME_PATTERN})?//"),
            extract_address(concat(lit(":"), link)),
        )
        .when(
            link.rlike(f"^{SCHEME_PATTERN}") | (_extract_url_part(base_url, 1) == ""),
            None,
        )
        .when(link_path != "", concat(extract_host(base_url), path, link_query))
        .when(
            link_query != "",
            concat(extract_host(base_url), extract_path(base_url), link_query),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the `.` and `..` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)
