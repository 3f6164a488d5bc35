"""URL filtering with a few host and path rules and an arbitrarily large blocklist, using only built-in functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import with_column_evaluated_once
from adloom.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from adloom.llm.corpus import unique_column_name
from adloom.operators.skew import salted_lookup_join
from adloom.sources.workspace import save_result_table

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    most_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Mark each page as allowed or blocked based on its ``url``.

    The longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, a page is blocked when
    its canonical URL matches that of a ``url`` in ``blocklist``. A Bloom filter rules out nearly all pages map-side;
    only possible matches are shuffled for an exact hash join, in which hot URLs are salted.

    Each input row is returned once, with ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``
    added or replaced. A URL that is null or lacks ``://`` has an empty host and path and no canonical form: such
    pages are allowed and such blocklist entries are ignored. Either table may be empty or contain duplicates.
    """
    blocked_urls = (
        blocklist.select(canonical_url(F.col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    blocked_urls = save_result_table(blocked_urls, "blocklist")
    bloom_hit_col = unique_column_name(pages, "possible_hit")
    canonicalized = with_column_evaluated_once(
        pages.drop("listed"), "canonical_url", canonical_url(F.col("url"))
    )
    probed = BlockedBloomFilter.of(blocked_urls, "canonical_url", most_blocks).probe(
        canonicalized, "canonical_url", bloom_hit_col
    )

    lookup = blocked_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    bloom_hits = salted_lookup_join(
        probed.filter(F.col(bloom_hit_col)), lookup, ["canonical_url"]
    ).fillna({"listed": False})
    bloom_misses = probed.filter(~F.col(bloom_hit_col)).withColumn(
        "listed", F.lit(False)
    )
    parsed = bloom_misses.unionByName(bloom_hits).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )

    with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")
    )
    return with_rule.withColumns({"rule": F.col("rule.name"), "verdict": verdict}).drop(
        bloom_hit_col
    )


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks ``://``.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters, and
    sorts the remaining parameters.
    """
    host = F.regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", F.concat(host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
