"""Model features derived from log columns rather than packed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.buckets import COUNT_EDGES, bucket
from adloom.functions.text import filled, parse_price
from adloom.functions.tokens import token
from adloom.operators.profile_features import activity_buckets
from adloom.sources.profile_text import EVENTS, LOG_CONTEXTS, TOTAL

PUSH_FEATURES = (
    "advertiser_id",
    "cid",
    "crid",
    "bundle",
    "osv",
    "os",
    "adtype",
    "city",
)


def push_tokens() -> Column:
    """Build the ``tokens`` column for a raw push-log row."""
    price = _price_bucket(parse_price(F.col("bid_floor")))
    return _build_tokens(
        {name: filled(F.col(name)) for name in PUSH_FEATURES} | {"bid_floor": price}
    )


def show_click_tokens() -> Column:
    """Build the ``tokens`` column for a cleaned show-click row enriched with its profile weights.

    The profile contributes the device's activity buckets and its bucketed impression and click weights for the
    row's advertiser, campaign, creative, app and OS version.
    """
    engagement_buckets = {
        f"u_{ctx}_{evt}": bucket(F.col(f"{ctx}_weights")[evt], COUNT_EDGES)
        for evt in EVENTS
        for ctx in LOG_CONTEXTS
    }
    price_buckets = {
        name: _price_bucket(F.col(name)) for name in ("bid_floor", "modelprice")
    }
    row_features = {ctx: F.col(ctx) for ctx in LOG_CONTEXTS} | price_buckets
    totals = F.col(f"{TOTAL}_weights")
    return _build_tokens(
        row_features | activity_buckets(totals.imp, totals.clk) | engagement_buckets
    )


def _price_bucket(price: Column) -> Column:
    """Return the log2 bucket of the price, or the placeholder if the price is missing or not positive."""
    return filled(F.floor(F.log2(price)).cast("string"))


def _build_tokens(features: Mapping[str, Column]) -> Column:
    return F.array(
        *(token(F.lit(name), value.cast("string")) for name, value in features.items())
    ).alias("tokens")
