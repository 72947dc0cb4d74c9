"""All URLs in these tests are synthetic."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from offerloom.llm.url_filter import apply_url_rules, create_rules_df
from offerloom.llm.urls import extract_alias_urls, resolve_address
from tests.llm.corpus import brute_force_degrees_and_components, table
from tests.support import recorded_plans, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
REDIRECT_SCHEMA = "url string, location string"
RULE_SCHEMA = "verdict string, host string, path string"
ALLOW_AND_BLOCK_RULES = [("allow", "good.test", "/"), ("block", "bad.test", "/")]


def test_longest_matching_rule_takes_precedence(spark, either_join):
    rules = [
        *[
            ("allow", "org", "/"),
            ("block", "Example.org", "/es/"),
            ("block", "any.test", None),
            (None, "net", "/"),
        ],
        *[
            ("block", "a.tie", "/"),
            ("allow", "tie", "/xy"),
            ("block", "same", "/"),
            ("allow", "same", "/"),
        ],
    ]
    cases = [
        (
            "HTTPS://Www.EXAMPLE.org/es/A?x=/#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:81/es/", "example.org:81", "/es/", None, "allow"),
        (
            "http://É.net/to/http://example.org/es/\n",
            "É.net",
            "/to/http://example.org/es/\n",
            None,
            "allow",
        ),
        ("x://any.test", "any.test", "", "any.test", "block"),
        ("http://a.tie/xy", "a.tie", "/xy", "tie/xy", "allow"),
        ("http://same/", "same", "/", "same/", "allow"),
        (
            f"http://{'a.' * 50_000}any.test/",
            f"{'a.' * 50_000}any.test",
            "/",
            "any.test",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/")],
    ]
    rows = [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [rows[0], *rows, (None, None, "")],
        ["host", "rule", "verdict", "address"],
    )
    expected = [(page_id, *case[1:], None) for page_id, case in enumerate(cases)]
    actual = collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, RULE_SCHEMA, rules, ["allows"]))
    )
    assert actual == [expected[0], *expected, (None, "", "", None, "allow", None)]


def test_block_propagates_to_aliases_but_stops_at_allowed_pages(spark, long_text):
    rows = [
        (1, "http://bad.test/a", '<link rel="canonical" href="https://good.test/">'),
        (
            2,
            "http://mirror.test/x/a#top",
            f"{long_text}<LINK href='//BAD.test/a' REL=canonical>",
        ),
        (
            3,
            "https://mirror.test/x/y/b",
            '<meta http-equiv="refresh" content="0; URL=../a">',
        ),
        (4, "http://short.test/1", None),
        (5, "http://good.test/", '<link rel="canonical" href="http://bad.test/a">'),
        (6, "http://short.test/2", '<link rel="canonical" href="http://good.test/">'),
        (7, "http://mirror.test/x/a?other", '<a href="http://bad.test/a">'),
    ]
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test/", "//mirror.test/x/y/b"),
        (None, "/"),
        ("x", None),
    ]
    with recorded_plans() as plans:
        verdicts_df = apply_url_rules(
            table(spark, PAGE_SCHEMA, rows),
            create_rules_df(spark, ALLOW_AND_BLOCK_RULES),
            table(spark, REDIRECT_SCHEMA, redirects),
        )
        actual = collect_sorted_rows(verdicts_df, "page_id", "verdict", "alias_of")
    assert actual == [
        (1, "block", None),
        *((n, "block", "bad.test/a") for n in (2, 3, 4)),
        *((n, "allow", None) for n in (5, 6, 7)),
    ]
    assert not plans.matching("Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop")


def test_urls_that_normalize_to_a_blocked_url_are_aliases(spark):
    equivalent_urls = [
        "http://bad.test",
        "http://me@bad.test.:80/",
        "https://hop.test/?a=1&utm_source=x&gclid=y",
        "http://hop.test/?utm_id=z&a=1",
    ]
    unrelated_urls = ["http://bad.test:8080/", "http://hop.test/?a=1&not_utm_id=z"]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, url, None)
            for page_id, url in enumerate(equivalent_urls + unrelated_urls)
        ],
    )
    redirects_df = table(
        spark, REDIRECT_SCHEMA, [("http://hop.test/?a=1", "https://bad.test:443/")]
    )
    actual = collect_sorted_rows(
        apply_url_rules(
            pages_df, create_rules_df(spark, ALLOW_AND_BLOCK_RULES), redirects_df
        ),
        "page_id",
        "rule",
        "alias_of",
    )
    assert [row[1:] for row in actual] == [(None, "bad.test/")] * len(
        equivalent_urls
    ) + [(None, None)] * len(unrelated_urls)


def test_verdicts_match_brute_force_on_redirect_chains_cycles_and_hub(
    spark, either_join
):
    rng = random.Random(0)
    hosts = rng.choices(["plain", "good", "bad"], [30, 2, 1], k=300)
    urls = [f"http://{host}.test/{page_id}" for page_id, host in enumerate(hosts)]
    edges = {*zip(range(100), range(1, 101)), *((n, 150) for n in range(120, 200))}
    edges |= {(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)}
    components = brute_force_degrees_and_components(
        range(300),
        lambda a, b: {(a, b), (b, a)} & edges and "good" not in (hosts[a], hosts[b]),
    )
    blocked_components = {
        component for (_, component), host in zip(components, hosts) if host == "bad"
    }

    pages_df = table(
        spark, PAGE_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    redirects_df = table(spark, REDIRECT_SCHEMA, [(urls[a], urls[b]) for a, b in edges])
    actual = collect_sorted_rows(
        apply_url_rules(
            pages_df, create_rules_df(spark, ALLOW_AND_BLOCK_RULES), redirects_df
        ),
        "page_id",
        "verdict",
    )

    assert actual == [
        (page_id, "block" if component in blocked_components else "allow")
        for page_id, (_, component) in enumerate(components)
    ]
    assert (
        3 * hosts.count("bad") < sum(verdict == "block" for _, verdict in actual) < 280
    )


def test_link_resolution_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/x",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../",
        "../../../g",
        "/./g",
        "g/../h",
        "ftp://o/p",
    ]
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "http://a") for link in links
    ]
    unresolvable_pairs = [
        ("http://a/b", "#top"),
        ("http://a/b", "mailto:x@y"),
        ("no host", "/g"),
        (None, "g"),
    ]
    resolved_df = table(spark, REDIRECT_SCHEMA, pairs + unresolvable_pairs).select(
        "*", resolve_address(col("url"), col("location"))
    )
    expected = {
        (*pair, urljoin(*pair).partition("://")[2].partition("#")[0]) for pair in pairs
    }
    assert set(collect_sorted_rows(resolved_df)) == expected | {
        (*pair, None) for pair in unresolvable_pairs
    }


def test_alias_extraction_ignores_comments_scripts_and_unrelated_tags(spark):
    html = """<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>
        <link rel="stylesheet" href="/no"><meta http-equiv="refresh" content="30">
        <link\nrel="canonical" href="/yes?a=1&amp;b=2"/><!-- <link rel=canonical href=/no>"""
    assert spark.range(1).select(extract_alias_urls(lit(html))).first()[0] == [
        "/yes?a=1&b=2"
    ]


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages_df = table(spark, PAGE_SCHEMA, [(1, "http://bad.test/", "")])
    assert (
        apply_url_rules(
            pages_df.limit(0), create_rules_df(spark, ALLOW_AND_BLOCK_RULES)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict"
    ) == [("allow",)]
    with pytest.raises(PySparkException, match="unknown verdict: deny"):
        apply_url_rules(pages_df, create_rules_df(spark, [("deny", "bad.test", "/")]))
