from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adloom.llm.bloom import BlockedBloomFilter
from adloom.llm.queries import url_verdicts
from adloom.llm.url_filter import UrlRule, filter_urls
from tests.llm.support import table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string"


def test_longest_matching_rule_applies_with_blocklist_fallback(spark):
    cases = {
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
            False,
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
            False,
        ),
        "https://notexample.org/es/": (
            "notexample.org",
            "/es/",
            "org/",
            "allow",
            False,
        ),
        "https://example.org/listed": ("example.org", "/listed", "org/", "allow", True),
        "https://example.org?a=/es/": ("example.org", "", None, "allow", False),
        "ftp://com/de/": ("com", "/de/", "com/de/", "block", False),
        "https://example.com/DE/": ("example.com", "/DE/", None, "allow", False),
        "https://É.example.com/fr/": (
            "É.example.com",
            "/fr/",
            "com/fr/",
            "allow",
            False,
        ),
        "HTTP://www.example.net:80//bad/?utm_id=1&b=2&a=1#x": (
            "www.example.net:80",
            "//bad/",
            None,
            "block",
            True,
        ),
        "https://example.net/bad": ("example.net", "/bad", None, "allow", False),
        "https://example.net/"
        + "p" * 100_000: ("example.net", "/" + "p" * 100_000, None, "allow", False),
        "example.org/es/": ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    pages = [
        *enumerate(cases),
        (0, "ftp://com/de/"),
        (0, "ftp://com/de/"),
        (None, None),
    ]
    blocklist = [
        ("https://example.net/bad?a=1&b=2",),
        ("http://example.org/listed/",),
        (None,),
        ("",),
    ] * 2
    verdicts_df = url_verdicts(
        table(spark, pages, PAGES_SCHEMA), table(spark, blocklist, "url string")
    )
    assert_same_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url in pages])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") < 10_000).alias("listed")
    )
    probed_df = BlockedBloomFilter.of(keys_df.filter("listed"), "key").probe(
        keys_df, "key", "possible"
    )
    hit_counts = dict(probed_df.groupBy("listed").agg(F.count_if("possible")).collect())
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


@pytest.mark.usefixtures("as_if_large")
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"https://example.net/{i}" for i in range(2000)]
    conflicting_columns = dict.fromkeys(
        ["hash", "block", "words", "possible_hit", "listed", "rule", "host"],
        F.lit("extra"),
    )
    pages_df = table(
        spark, enumerate(urls + urls[:1] * 1000), PAGES_SCHEMA
    ).withColumns(conflicting_columns)
    verdicts_df = filter_urls(
        pages_df, table(spark, zip(urls[:1000]), "url string"), most_blocks=1
    )
    counts_df = verdicts_df.groupBy("verdict", "hash", "possible_hit").count()
    assert_same_rows(
        counts_df,
        [("block", "extra", "extra", 2000), ("allow", "extra", "extra", 1000)],
    )


def test_handles_empty_input_and_prefers_block_when_rules_tie(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    page_df = table(spark, [(1, "x://a/b")], PAGES_SCHEMA)
    assert filter_urls(empty_df, page_df).collect() == []
    assert (
        filter_urls(page_df, empty_df, [UrlRule("allow", "a"), UrlRule("block", "a")])
        .first()
        .verdict
        == "block"
    )
