"""Attribution of conversions to clicks.

Either log may be heavily skewed by id. One side is therefore always pre-aggregated to one row per id and day,
which avoids many-to-many joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.days import DayRange, add_days
from adloom.functions.dates import key_to_date
from adloom.operators.cleaning import clean_columns
from adloom.operators.samples import (
    click_label,
    is_click,
    is_impression,
    with_sample_day,
)
from adloom.operators.skew import (
    find_hot_keys,
    salted_lookup_join,
    sample_keys,
    repeat_rows,
)


@dataclass(frozen=True)
class AttributionRule:
    """A conversion is attributed if ``network`` reports it 0 to ``max_lag`` days after the click."""

    network: str = "157"
    max_lag: int = 6

    def conversion_days(self, click_days: DayRange) -> DayRange:
        """Return the date range in which conversions for clicks in ``click_days`` can be reported."""
        return click_days.moved(last=self.max_lag)

    def last_mature_day(self, latest_day: date) -> date:
        """Return the latest click day whose attribution window has closed."""
        return add_days(latest_day, -self.max_lag)

    def lags(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.max_lag))


DEFAULT_ATTRIBUTION_RULE = AttributionRule()


def extract_clicks(push_log: DataFrame) -> DataFrame:
    """Return clicked pushes, with or without an impression, adding ``sample_day``."""
    return with_sample_day(push_log.filter(is_click()))


def explode_candidate_click_days(
    conversion_log: DataFrame, rule: AttributionRule
) -> DataFrame:
    """Explode eligible conversions to one row per candidate click day, turning a range join into an equi-join."""
    eligible = conversion_log.filter(
        (F.col("aff_id") == rule.network) & F.col("affpub").isNotNull()
    )
    conversions = eligible.select(
        F.col("affpub").alias("uid"), key_to_date(F.col("day")).alias("conv_day")
    )
    lagged = conversions.withColumn("lag", F.explode(rule.lags()))
    return lagged.select(
        "uid", F.date_sub("conv_day", "lag").alias("sample_day"), "conv_day"
    )


def attribute_conversions(
    clicks: DataFrame, conversion_log: DataFrame, rule: AttributionRule
) -> DataFrame:
    """Add ``n_conversions``, ``first_conv_day`` and the 0/1 ``label`` to each click."""
    conversion_stats = (
        explode_candidate_click_days(conversion_log, rule)
        .groupBy("uid", "sample_day")
        .agg(
            F.count("*").alias("n_conversions"),
            F.min("conv_day").alias("first_conv_day"),
        )
    )
    return salted_lookup_join(clicks, conversion_stats, ["uid", "sample_day"]).select(
        *clicks.columns,
        F.col("n_conversions").isNotNull().cast("int").alias("label"),
        F.coalesce("n_conversions", F.lit(0)).alias("n_conversions"),
        "first_conv_day",
    )


def build_cvr_samples(
    push_log: DataFrame, conversion_log: DataFrame, rule: AttributionRule
) -> DataFrame:
    """Build cleaned CVR samples: each click yields one positive per conversion, or one negative if it has none."""
    clicks = extract_clicks(push_log)
    attributed = attribute_conversions(clicks, conversion_log, rule)
    hot_ids = find_hot_keys(sample_keys(conversion_log), ["affpub"])
    repeated = repeat_rows(
        attributed, F.greatest("n_conversions", F.lit(1)), may_be_hot=bool(hot_ids)
    )
    samples = repeated.select(*clicks.columns, F.col("label").cast("float"))
    return clean_columns(samples, prices=["bid_floor"])


def label_impressions(
    push_log: DataFrame, conversion_log: DataFrame, rule: AttributionRule
) -> DataFrame:
    """Label impressions with ``label_1`` (clicked) and ``label_2`` (clicked and converted). Only clicks are joined."""
    impressions = with_sample_day(push_log.filter(is_impression())).withColumn(
        "label_1", click_label()
    )
    clicked = attribute_conversions(
        impressions.filter(is_click()), conversion_log, rule
    )
    unclicked = impressions.filter(F.col("label_1") == 0).withColumn(
        "label_2", F.lit(0)
    )
    return clicked.select(
        *impressions.columns, F.col("label").alias("label_2")
    ).unionByName(unclicked)


def count_conversions_by_status(
    push_log: DataFrame, conversion_log: DataFrame, rule: AttributionRule
) -> DataFrame:
    """Count conversions (``n``) by ``day``, ``affpub`` and ``status``, which says why they were attributed or not."""
    matches_network = F.col("aff_id").eqNullSafe(rule.network).alias("counted")
    conversion_counts = conversion_log.groupBy(
        key_to_date(F.col("day")).alias("day"), "affpub", matches_network
    ).agg(F.count("*").alias("n"))
    # After aggregation, both join sides have at most a few entries per id and calendar day.
    click_days = (
        extract_clicks(push_log)
        .groupBy(F.col("uid").alias("affpub"))
        .agg(F.collect_set("sample_day").alias("click_days"))
    )
    in_window = F.exists(
        "click_days",
        lambda click_day: F.datediff("day", click_day).between(0, rule.max_lag),
    )
    status = (
        F.when(~F.col("counted"), "other_network")
        .when(F.col("click_days").isNull(), "no_click")
        .when(in_window, "attributed")
        .when(F.col("day") > F.array_min("click_days"), "too_late")
        .otherwise("before_click")
    )
    return conversion_counts.join(click_days, "affpub", "left").select(
        "day", "affpub", status.alias("status"), "n"
    )
