"""URL allow and block rules that propagate blocks to aliases, using only built-in Spark functions.

Redirects and canonical links mark two addresses as the same page. Connected components over these edges give the alias
groups, and blocking one member blocks the whole group. An explicitly allowed address stays allowed and does not
propagate blocks, so a spam page cannot get a trusted page's aliases blocked by declaring that page canonical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    expr,
    inline,
    lit,
    split,
    struct,
    substring_index,
)

from offerloom.functions.graph import connected_components
from offerloom.functions.joins import broadcast_if_small, skew_join
from offerloom.functions.lineage import materialize
from offerloom.llm.urls import (
    extract_address,
    extract_alias_urls,
    extract_host,
    extract_path,
    normalize_address,
    resolve_address,
)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (`verdict`, `host`, `path`) rules."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    named_structs = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(named_structs))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `alias_of` for each of `pages` (`page_id`, `url`, `html`).

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest matching rule takes precedence, and allow rules win ties. `rule` is its host and path. A page with no
    matching rule is allowed, unless it is an alias of a blocked address; `alias_of` is then the first such address in
    sorted order.

    Edges come from canonical links and meta refresh tags in `html`, from `redirects` (`url`, `location`) as logged by a
    crawler, and from each address to its `normalize_address` form. They may form cycles and pass through addresses that
    are not in `pages`. A URL that is null or has no host matches no rule, has no alias and is allowed. Rules without a
    host or verdict are ignored, a null rule path matches all paths, and a verdict other than `allow` or `block` raises
    an error. Duplicate rows get the same verdict. Other columns are ignored, and empty input gives empty output.
    """
    url = col("url")
    pages = materialize(
        pages.select("page_id", url, extract_alias_urls(col("html")).alias("aliases"))
    )
    links = pages.select(url, explode("aliases").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select(url, "location"))
    declared_edges = materialize(
        links.select(
            extract_address(url).alias("one"),
            resolve_address(url, col("location")).alias("other"),
        )
    )
    parsed_pages = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        extract_address(url).alias("address"),
    )
    raw_addresses = (
        parsed_pages.select("address")
        .union(declared_edges.selectExpr("explode(array(one, other))"))
        .distinct()
    )
    implicit_edges = materialize(
        raw_addresses.select(
            "address", normalize_address(expr("'://' || address")).alias("plain")
        )
    )
    edges = (
        declared_edges.union(implicit_edges)
        .where("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    addresses = implicit_edges.selectExpr(
        "explode(array(address, plain)) AS address"
    ).distinct()
    matches = materialize(_match_rules(addresses, rules))
    joined = skew_join(
        skew_join(parsed_pages, matches, "address", "left"),
        _find_blocked_aliases(edges, matches),
        "address",
        "left",
    )
    return joined.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(coalesce(allows, alias_of IS NULL), 'allow', 'block') AS verdict",
        "if(rule IS NULL, alias_of, NULL) AS alias_of",
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `allows` flag for each `address` that matches any rule.

    Each address is joined on its host suffixes, then on its path prefixes, limited to the lengths used by that host's
    rules. Both are equi-joins with at most one match per row, regardless of how many rules a host has.
    """
    error_expr = "raise_error('unknown verdict: ' || verdict)"
    allows_expr = f"CASE verdict WHEN 'allow' THEN true WHEN 'block' THEN false ELSE {error_expr} END"
    rules = materialize(
        rules.where("verdict IS NOT NULL AND host != ''")
        .select(
            extract_host(expr("'://' || host")).alias("host"),
            expr("coalesce(path, '') AS path"),
            expr(f"{allows_expr} AS allows"),
        )
        .groupBy("host", "path")
        .agg(bool_or("allows").alias("allows"))
    )
    # Store the lengths as a string so that `broadcast_if_small` can measure their size.
    hosts = materialize(
        rules.groupBy("host").agg(
            expr("array_join(collect_set(length(path)), ' ') AS lengths")
        )
    )
    max_labels = hosts.selectExpr("coalesce(max(size(split(host, '[.]'))), 1)").first()[
        0
    ]
    url = expr("'://' || address")
    host_suffixes = array_distinct(
        array(*(substring_index("own_host", ".", -n) for n in range(1, max_labels + 1)))
    )
    path_prefixes = (
        addresses.select(
            "address",
            extract_host(url).alias("own_host"),
            extract_path(url).alias("own_path"),
        )
        .withColumn("host", explode(host_suffixes))
        .transform(skew_join, broadcast_if_small(hosts), "host")
        .withColumn("length", explode(split("lengths", " ")))
        .selectExpr("address", "host", "left(own_path, int(length)) AS path")
    )
    return (
        skew_join(path_prefixes, broadcast_if_small(rules), ["host", "path"])
        .groupBy("address")
        .agg(
            expr(
                "max(struct(length(host || path), allows, length(host), host || path AS rule)) AS best"
            )
        )
        .select("address", "best.rule", "best.allows")
    )


def _find_blocked_aliases(edges: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each `address` connected to a blocked address (`alias_of`) without passing through an allowed one."""
    allowed = matches.where("allows").select("address")
    filtered_edges = edges.join(allowed.toDF("high"), "high", "left_anti").join(
        allowed.toDF("low"), "low", "left_anti"
    )
    components = connected_components(
        filtered_edges.select("high", "low"), contract_in_tasks=False
    )
    members = components.union(components.select("low", "low").distinct()).toDF(
        "address", "component"
    )
    blocked_components = (
        members.join(matches.where("NOT allows"), "address")
        .groupBy("component")
        .agg(F.min("address").alias("alias_of"))
    )
    return skew_join(members, blocked_components, "component").select(
        "address", "alias_of"
    )
