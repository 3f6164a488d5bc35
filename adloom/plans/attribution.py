"""Reports on conversion attribution and the resulting labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange
from adloom.functions.dates import date_literal
from adloom.functions.text import filled
from adloom.operators import attribution
from adloom.operators.attribution import DEFAULT_ATTRIBUTION_RULE, AttributionRule
from adloom.operators.cleaning import clean_columns
from adloom.operators.samples import is_click, is_impression, with_sample_day
from adloom.plans.inputs import read_attributed_clicks, get_mature_days
from adloom.sources.tables import read_table


def cvr_samples_one_per_click(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    rule: AttributionRule = DEFAULT_ATTRIBUTION_RULE,
) -> DataFrame:
    """Return one labelled sample per click, regardless of its conversion count. ``mature`` marks final labels."""
    is_mature = F.col("sample_day") <= date_literal(
        get_mature_days(spark, data_dir, rule).last
    )
    return clean_columns(read_attributed_clicks(spark, data_dir, days, rule)).select(
        "uid",
        "deviceid",
        "cid",
        "sample_day",
        "label",
        "n_conversions",
        "first_conv_day",
        is_mature.alias("mature"),
    )


def attribution_audit(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    rule: AttributionRule = DEFAULT_ATTRIBUTION_RULE,
) -> DataFrame:
    """Count conversions by report date and status: either attributed or the reason for exclusion."""
    conversions = read_table(spark, data_dir, "conversion_log", days)
    status_counts = attribution.count_conversions_by_status(
        read_table(spark, data_dir, "push_log"), conversions, rule
    )
    return status_counts.groupBy("day", "status").agg(
        F.sum("n").alias("n"), F.count("affpub").alias("n_affpubs")
    )


def conversion_lag_curve(
    spark: SparkSession, data_dir: str, rule: AttributionRule = DEFAULT_ATTRIBUTION_RULE
) -> DataFrame:
    """Compute the cumulative conversion rate of mature clicks by advertiser and days since the click."""
    clicks = read_attributed_clicks(
        spark, data_dir, get_mature_days(spark, data_dir, rule), rule
    )
    lag = F.datediff("first_conv_day", "sample_day")
    points = (
        F.struct(
            F.lit(lag_days).alias("lag_days"),
            F.count("*").alias("n_clicks"),
            F.count_if(lag == lag_days).alias("n_converted"),
            (F.count_if(lag <= lag_days) / F.count("*")).alias("cum_cvr"),
        )
        for lag_days in range(rule.max_lag + 1)
    )
    curves = clicks.groupBy(filled(F.col("advertiser_id")).alias("advertiser_id")).agg(
        F.array(*points).alias("curve")
    )
    return curves.select("advertiser_id", F.inline("curve"))


def campaign_funnel_daily(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    rule: AttributionRule = DEFAULT_ATTRIBUTION_RULE,
) -> DataFrame:
    """Report pushes, impressions, clicks and converted clicks per campaign and day.

    Only clicks are joined to conversions; all other pushes are just counted.
    """
    keys = {
        "day": F.col("sample_day"),
        "advertiser_id": filled(F.col("advertiser_id")),
        "cid": filled(F.col("cid")),
    }
    pushes = with_sample_day(read_table(spark, data_dir, "push_log", days)).withColumns(
        keys
    )
    traffic = pushes.groupBy(*keys).agg(
        F.count("*").alias("n_pushes"),
        F.count_if(is_impression()).alias("n_imp"),
        F.count_if(is_click()).alias("n_clk"),
        F.count_if(is_impression() & is_click()).alias("n_clicked_imp"),
    )
    clicks = read_attributed_clicks(spark, data_dir, days, rule).withColumns(keys)
    conversions = clicks.groupBy(*keys).agg(F.sum("label").alias("n_converted"))
    funnel = traffic.join(conversions, list(keys), "left").fillna({"n_converted": 0})
    rates = F.try_divide("n_clicked_imp", "n_imp").alias("ctr"), F.try_divide(
        "n_converted", "n_clk"
    ).alias("cvr")
    return funnel.select(*keys, "n_pushes", "n_imp", "n_clk", "n_converted", *rates)
