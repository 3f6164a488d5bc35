"""Jobs that build model features from device profiles and measure profile coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange, add_days
from adloom.functions.arrays import pad_array, padding_mask
from adloom.functions.dates import partition_date, date_in_range
from adloom.functions.text import PLACEHOLDER
from adloom.operators import profiles, samples
from adloom.operators import profile_features as features
from adloom.operators.cleaning import clean_columns
from adloom.operators.profile_features import SEQUENCE_CONTEXTS, TOP_KEYS
from adloom.operators.profiles import (
    DEFAULT_PROFILE_RULE,
    PROFILE_LAG_DAYS,
    ProfileRule,
)
from adloom.operators.skew import spread
from adloom.plans.inputs import read_events
from adloom.sources import profile_text
from adloom.sources.tables import get_day_range, read_table, count_rows_per_day
from adloom.sources.workspace import save_result_table


def profile_feature_table(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the 59 model features for each stored profile, keyed by device for ranking service lookups."""
    documents = profile_text.parse_valid_documents(
        spread(read_table(spark, data_dir, "profile_lines", days))
    )
    summary = features.interest_summary().alias("profile")
    return features.expand_interests(
        documents.select("snap_day", F.col("deviceid").alias("uid"), summary)
    )


def profile_sequences_masked(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build padded sequences, masks and text for each stored profile's top advertisers, campaigns, creatives and ads."""
    profile_lines = spread(read_table(spark, data_dir, "profile_lines", days))
    sections = profile_text.explode_sections(
        profile_text.parse_valid_documents(profile_lines, SEQUENCE_CONTEXTS)
    )
    counter_structs = (
        F.struct(F.lit(ctx).alias("ctx"), F.col("section")[ctx].alias("counter"))
        for ctx in SEQUENCE_CONTEXTS
    )
    counters = sections.select(
        "snap_day",
        F.col("deviceid").alias("uid"),
        "evt",
        F.inline(F.array(*counter_structs)),
    )
    sequences = counters.withColumn(
        "seq", pad_array(features.heaviest(F.col("counter"))["key"], TOP_KEYS)
    )
    derived_cols = {
        "mask": padding_mask(F.col("seq")),
        "seq_text": F.array_join("seq", ","),
        "n_keys": F.greatest(F.size("counter"), F.lit(0)),
    }
    return sequences.withColumns(derived_cols).drop("counter")


def profile_top_keys(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Rank each active device's top 50 keys per context by decayed weight, computed directly from the push log."""
    as_of = get_day_range(spark, data_dir, "push_log", days).last
    counters = profiles.decayed_counters(
        read_events(spark, data_dir, days, rule.contexts), as_of, rule
    )
    return features.top_keys(counters).select(
        "deviceid", "evt", "ctx", "rank", "ctx_key", "weight", "bucket"
    )


def point_in_time_profile_samples(
    spark: SparkSession, data_dir: str, rule: ProfileRule = DEFAULT_PROFILE_RULE
) -> DataFrame:
    """Enrich each logged impression with its device's profile weights as of two days earlier.

    No stored snapshots are required, so a new feature can be backtested on the full history without data leakage.
    """
    push_log = read_table(spark, data_dir, "push_log")
    impressions = push_log.filter(samples.is_impression()).select(
        "uid",
        "deviceid",
        "cid",
        partition_date().alias("day"),
        samples.click_label().alias("label"),
    )
    daily_counts = save_result_table(
        profiles.value_days(profiles.extract_events(push_log, ["cid"]), "cid"),
        "value-days",
    )
    enriched_impressions = profiles.with_lagged_weights(
        clean_columns(impressions), daily_counts, "cid", rule
    )
    weight_cols = ("imp_weight", "clk_weight", "cid_imp_weight", "cid_clk_weight")
    return enriched_impressions.select(
        "uid",
        "deviceid",
        "cid",
        F.col("day").alias("sample_day"),
        "label",
        *weight_cols,
    )


def profile_join_coverage(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report daily sample counts and CTR by match status when joining to profiles from two days earlier."""
    snapshot_days = features.snapshot_days(days)
    covered_days = [
        add_days(day, PROFILE_LAG_DAYS)
        for day in count_rows_per_day(spark, data_dir, "profile_lines", snapshot_days)
    ]
    show_click_samples = samples.show_click_samples(
        read_table(spark, data_dir, "show_click_log", days)
    )
    device_counts = show_click_samples.groupBy(*features.SAMPLE_KEY).agg(
        F.count("*").alias("n"), F.sum("label").alias("n_clicks")
    )
    profile_totals = features.profile_totals(
        spread(read_table(spark, data_dir, "profile_lines", snapshot_days))
    )
    status = (
        F.when(~date_in_range(F.col("sample_day"), covered_days), "no_snapshot")
        .when(F.col("deviceid") == PLACEHOLDER, "anonymous")
        .when(F.col("has_profile"), "matched")
        .otherwise("unmatched")
    )
    by_status = device_counts.join(profile_totals, features.SAMPLE_KEY, "left").groupBy(
        "sample_day", status.alias("status")
    )
    coverage = by_status.agg(
        F.sum("n").alias("n_samples"),
        F.count("*").alias("n_devices"),
        (F.sum("n_clicks") / F.sum("n")).alias("ctr"),
    )
    return coverage.withColumn(
        "share",
        F.col("n_samples") / F.sum("n_samples").over(Window.partitionBy("sample_day")),
    )
