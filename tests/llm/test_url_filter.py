"""Test URL parsing, filter rules and the Bloom-filtered blocklist. All URLs are synthetic."""

import re
from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, count_if

from gleanery.llm.bloom import BloomFilter
from gleanery.llm.url_filter import UrlRule, classify_urls, flag_blocklisted
from gleanery.llm.urls import canonical_url, url_host, url_path
from gleanery.runtime.frames import create_small_df
from tests.llm.corpus import assert_extra_columns_unchanged, with_extra_columns
from tests.support import assert_same_rows, get_physical_plan

RULES = [
    UrlRule("block", "test"),
    UrlRule("allow", "good.test", "/en/"),
    UrlRule("block", "site.example", "/de/"),
    UrlRule("allow", "site.example", "/de/"),
]


def make_url_df(spark, urls):
    return create_small_df(spark, zip(urls), "url string")


def test_extracts_host_path_and_canonical_url(spark):
    long_path = "/" + "a" * 500_000
    expected = {
        None: ("", "", None),
        "a.test/path": ("", "", None),
        "file:///etc": ("", "/etc", None),
        "HTTP://É.A.test": ("É.a.test", "", "É.a.test/"),
        "http://u:p@WWW.a.test.:80/A/#x?y": ("u:p@www.a.test.:80", "/A/", "a.test/A/"),
        "https://a.test:8080?z=1&&UTM_source=x&b=2#c": (
            "a.test:8080",
            "",
            "a.test:8080/?b=2&z=1",
        ),
        "http://a.test/?gclid=1": ("a.test", "/", "a.test/"),
        "http://a.test/?why?": ("a.test", "/", "a.test/?why?"),
        "http://%41.test/%7e%2f?%62=%c3%a9": (
            "%41.test",
            "/%7e%2f",
            "a.test/~%2F?b=%C3%A9",
        ),
        "http://a.test/%%zz%2541%4": ("a.test", "/%%zz%2541%4", "a.test/%%zz%2541%4"),
        "http://a.test/a//%2E%2e/b?c/../d": (
            "a.test",
            "/a//%2E%2e/b",
            "a.test/a/b?c/../d",
        ),
        "x/y://a.test/http://b/\n": ("a.test", "/http://b/\n", "a.test/http://b/\n"),
        f"http://a.test{long_path}": ("a.test", long_path, f"a.test{long_path}"),
    }
    url_cols = (extract(col("url")) for extract in (url_host, url_path, canonical_url))
    rows = make_url_df(spark, expected).select("url", *url_cols).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_dot_segment_resolution_matches_urljoin(spark):
    segment_combinations = (
        segments
        for n in range(5)
        for segments in product(["é", ".a", "...", ".", ".."], repeat=n)
    )
    paths = ["/" + "/".join(segments) for segments in segment_combinations]
    urls_df = make_url_df(spark, [f"http://a.test{path}" for path in paths])
    expected = [
        (path, urljoin("http://a.test", path).removeprefix("http://")) for path in paths
    ]
    assert_same_rows(
        urls_df.select(url_path(urls_df.url), canonical_url(urls_df.url)), expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    expected = [
        ("http://x.test/", "test/", "block"),
        ("http://x.test", None, "allow"),
        ("http://contest/", None, "allow"),
        ("http://a.GOOD.test/en/listed", "good.test/en/", "allow"),
        ("http://nogood.test/en/", "test/", "block"),
        ("http://good.test/EN/", "test/", "block"),
        ("http://site.example/de/1", "site.example/de/", "block"),
        *[("https://www.site.example/listed?utm_medium=x#top", None, "block")] * 2,
        ("http://site.example/listed?page=2", None, "allow"),
        *((url, None, "allow") for url in (None, "", "junk")),
    ]
    blocklist = [
        *["http://SITE.example/listed"] * 2,
        "http://a.good.test/en/listed",
        None,
        "",
        "junk",
    ]
    pages_df = with_extra_columns(
        make_url_df(spark, [row[0] for row in expected]), ["host", "verdict", "_digest"]
    )
    classified_rows = classify_urls(
        pages_df, make_url_df(spark, blocklist), RULES
    ).collect()
    assert_same_rows(
        [(row.url, row.rule, row.verdict) for row in classified_rows], expected
    )
    assert_extra_columns_unchanged(classified_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000)
    flagged_df = BloomFilter.build(ids_df.where("id < 10000"), "id").mark(
        ids_df, "id", "maybe"
    )
    hit_counts = dict(
        flagged_df.groupBy(col("id") < 10_000).agg(count_if("maybe")).collect()
    )
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


@pytest.mark.parametrize("max_blocks", [1, 2**20])
def test_hash_join_removes_false_positives_without_python_udfs(large_spark, max_blocks):
    url_expr = "concat('http://a.test/', if(id % 3 = 0, 0, id)) AS url"
    pages_df = large_spark.range(3000).selectExpr("id", url_expr)
    flagged_df = flag_blocklisted(pages_df, pages_df.where("id < 1000"), max_blocks)
    expected = [(i, i < 1000 or i % 3 == 0) for i in range(3000)]
    assert_same_rows(flagged_df.select("id", "is_listed"), expected)
    plan = get_physical_plan(flagged_df)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_handles_empty_input_and_empty_blocklist(spark):
    urls_df = make_url_df(spark, ["http://a.example/"])
    empty_df = make_url_df(spark, [])
    assert classify_urls(empty_df, urls_df).isEmpty()
    assert classify_urls(urls_df, empty_df).first().verdict == "allow"
