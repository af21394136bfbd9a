"""Tests for URL rules, URL canonicalization and the Bloom filter applied before the exact join."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm import bloom
from logloom.llm.bloom import BlockedBloom
from logloom.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.llm.support import collect_multiset, make_df, with_clashing_columns

RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "a.example.com"),
)


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], pa.schema({"url": pa.string()}))


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443//a/./b/#top": "example.org/a/b",
        "http://example.org/a/b?z=1&utm_source=x&&a=2": "example.org/a/b?a=2&z=1",
        "http://example.org:8080/A/.hidden?ref=x": "example.org:8080/A/.hidden",
        "http://example.org#/x?y": "example.org",
        "http:///path": None,
        "example.org/a": None,
        None: None,
    }
    result = make_urls_df(spark, expected).select("url", canonical_url(F.col("url")))
    assert dict(result.collect()) == expected


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://EXAMPLE.com/en/x?q#f": (
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://a.example.com/en": ("a.example.com", "/en", "a.example.com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://listed.com/": ("listed.com", "/", "com/", "allow"),
        "http://listed.com": ("listed.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.org?to=http://example.com/en/": ("É.org", "", None, "allow"),
        "https://www.listed.org/a\nb/#top": ("www.listed.org", "/a\nb/", None, "block"),
        "listed.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocked_urls = [
        "http://listed.com",
        "https://listed.com",
        "//x",
        None,
        "ftp://listed.org/a\nb",
    ]
    blocklist_df = make_urls_df(spark, blocked_urls)
    pages = with_clashing_columns(
        make_urls_df(spark, [*expected, *expected]), "Host", "listed", "spread"
    )
    classified_df = classify_urls(pages, blocklist_df, RULES)
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "spread"
    ) == {(url, *outcome, "extra"): 2 for url, outcome in expected.items()}


@pytest.mark.parametrize("max_blocks", [1, 1 << 19])
def test_join_removes_false_positives_even_with_saturated_bloom_filter(
    spark, as_if_large, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    urls = [f"http://example.org/{n}" for n in (*range(2000), *[0] * 50)] + [
        "a://" + "b" * 10**6
    ]
    blocked_urls = set(urls[:2000:2])
    classified_df = classify_urls(
        make_urls_df(spark, urls), make_urls_df(spark, blocked_urls)
    )
    assert collect_multiset(classified_df, "url", "listed") == Counter(
        (url, url in blocked_urls) for url in urls
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloom.of(spark.range(5000), "id")
    candidates_df, unmatched_df = bloom_filter.split(spark.range(105_000), F.col("id"))
    assert unmatched_df.filter("id < 5000").count() == 0
    assert 5000 <= candidates_df.count() == 105_000 - unmatched_df.count() < 5300


def test_handles_empty_pages_or_blocklist(spark):
    urls_df = make_urls_df(spark, ["http://example.org/"])
    empty_df = make_urls_df(spark, [])
    assert collect_multiset(classify_urls(urls_df, empty_df, RULES), "verdict") == {
        ("allow",): 1
    }
    assert classify_urls(empty_df, urls_df, RULES).collect() == []
