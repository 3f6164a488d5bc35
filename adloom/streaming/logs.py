"""Streaming jobs over the ad logs: counts, profiles, samples and conversion labels.

State tables are hash-partitioned by key, and each micro-batch rewrites only the affected partitions. Choose the
partition count for the expected table size when a stream first starts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import DayRange, add_days, format_day, parse_day
from adloom.functions.dates import partition_date, date_literal, date_to_key
from adloom.functions.text import filled
from adloom.operators import attribution, profile_features, profiles, samples
from adloom.operators.attribution import DEFAULT_ATTRIBUTION_RULE, AttributionRule
from adloom.operators.profiles import DEFAULT_PROFILE_RULE, ProfileRule
from adloom.sources.state_table import StateTable
from adloom.sources.tables import read_table, stream_table
from adloom.sources.workspace import ScratchSpace, resolve_output_dir
from adloom.streaming import sinks

_DAILY_COUNTS = (
    "event_day date, deviceid string, n_imp bigint, n_clk bigint, n_late bigint"
)
_PROFILES = "deviceid string, evt string, ctx string, ctx_key string, weight double, last_day date"
_LABELS = "uid string, click_day date, n_clicks bigint, n_conversions bigint, label int"
_SAMPLES = """
    uid string, deviceid string, cid string, crid string, bundle string, bid_floor float, label float,
    sample_day date, has_profile boolean, u_imp_cnt_d90 string, u_clk_cnt_d90 string, u_ctr_d90 string"""


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    parts_per_day: int = 2,
) -> DataFrame:
    """Maintain impression, click and late-event counts per device and event day. Late data is never dropped."""
    job_dir = resolve_output_dir(spark, out_dir, "stream-counts")
    table = StateTable(spark, f"{job_dir}/counts", _DAILY_COUNTS)
    event_day = F.coalesce(F.col("push_time").cast("date"), partition_date())
    flags = {
        "n_imp": samples.is_impression(),
        "n_clk": samples.is_click(),
        "n_late": event_day < partition_date(),
    }
    push_log = stream_table(spark, data_dir, "push_log", files_per_batch)
    events = push_log.filter(samples.is_impression() | samples.is_click()).select(
        event_day.alias("event_day"),
        filled(F.col("deviceid")).alias("deviceid"),
        *(F.when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("event_day", "deviceid").agg(
            *(F.sum(name).alias(name) for name in flags)
        )

    partition_expr = F.concat_ws(
        "-",
        date_to_key(F.col("event_day")),
        sinks.hash_partition(spark, job_dir, "deviceid", parts_per_day),
    )
    sinks.run_stream(
        events,
        job_dir,
        lambda df, batch_id: sinks.upsert(
            table, df, batch_id, partition_expr, sum_counts
        ),
    )
    return table.read()


def stream_profile_fold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
    n_parts: int = 32,
) -> DataFrame:
    """Maintain time-decayed profiles from logs that arrive in day order. A batch may cover a partial day or many days.

    Weights are stored as of the end of the device's ``last_day`` and decayed on read, so rows for inactive devices
    never change. A device that expires on the latest day is filtered from the result immediately, but is evicted only
    when a later day arrives, because the rest of the day's events could still reactivate it with its existing weights.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream-profiles")
    table = StateTable(spark, f"{job_dir}/profiles", _PROFILES)
    partition_expr = sinks.hash_partition(spark, job_dir, "deviceid", n_parts)

    def get_committed_day() -> date:
        return parse_day(table.progress.get("as_of", date.min))

    def update_profiles(batch_df: DataFrame, batch_id: int) -> None:
        if sinks.is_batch_applied(table, batch_id):
            return
        as_of = max(
            get_committed_day(),
            batch_df.agg(F.max(partition_date())).first()[0] or date.min,
        )
        events = profiles.extract_events(batch_df, rule.contexts)
        expired_df = table.read().filter(
            F.col("last_day") < date_literal(add_days(as_of, -rule.max_gap))
        )
        affected_partitions = sinks.collect_partition_values(
            events.select("deviceid").union(expired_df.select("deviceid")),
            partition_expr,
        )
        with ScratchSpace(spark) as scratch:
            counters = scratch.save(
                profiles.upsert_counters(
                    table.read(affected_partitions), events, as_of, rule
                ),
                "counters",
            )
            partitions = sinks.collect_partition_values(counters, partition_expr)
            table.replace_parts(
                counters,
                partition_expr,
                partitions,
                affected_partitions - partitions,
                batch=batch_id,
                as_of=format_day(as_of),
            )

    sinks.run_stream(
        stream_table(spark, data_dir, "push_log", files_per_batch),
        job_dir,
        update_profiles,
    )
    return profiles.counters_as_of(table.read(), get_committed_day(), rule)


def stream_ctr_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean new show-click rows, enrich them with activity buckets lagged by two days, and append them as samples.

    Each micro-batch reads only the profile snapshots needed for its date range.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream-samples")

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_day, last_day = batch_df.agg(
            F.min("sample_day"), F.max("sample_day")
        ).first()
        if first_day is None:
            return
        profile_lines = read_table(
            spark,
            data_dir,
            "profile_lines",
            profile_features.snapshot_days(DayRange(first_day, last_day)),
        )
        joined_df = profile_features.join_profiles(
            batch_df, profile_features.profile_totals(profile_lines)
        )
        enriched_df = joined_df.withColumns(
            profile_features.activity_buckets(F.col("imp"), F.col("clk"))
        )
        sinks.append(
            enriched_df.drop("imp", "clk"), f"{job_dir}/samples", batch_id, "sample_day"
        )

    samples_df = samples.show_click_samples(
        stream_table(spark, data_dir, "show_click_log", files_per_batch)
    )
    sample_columns = (
        "uid",
        "deviceid",
        "cid",
        "crid",
        "bundle",
        "bid_floor",
        "label",
        "sample_day",
    )
    sinks.run_stream(samples_df.select(*sample_columns), job_dir, enrich_batch)
    return sinks.read_appended(spark, f"{job_dir}/samples", _SAMPLES)


def stream_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    rule: AttributionRule = DEFAULT_ATTRIBUTION_RULE,
    parts_per_day: int = 2,
) -> DataFrame:
    """Maintain conversion labels for clicks. Clicks and conversions may arrive in any order.

    Both streams upsert into one row per id and click day. A conversion is counted for every candidate click day,
    so it is still attributed if its click arrives later. Only rows with a click are returned.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream-attribution")
    table = StateTable(spark, f"{job_dir}/labels", _LABELS)
    clicks = attribution.extract_clicks(
        stream_table(spark, data_dir, "push_log", files_per_batch)
    )
    conversions = attribution.explode_candidate_click_days(
        stream_table(spark, data_dir, "conversion_log", files_per_batch), rule
    )

    def with_counts(df: DataFrame, **counts: int) -> DataFrame:
        keys_df = df.filter(F.col("uid").isNotNull()).select(
            "uid", F.col("sample_day").alias("click_day")
        )
        return keys_df.withColumns(
            {name: F.lit(count) for name, count in counts.items()}
        )

    def aggregate_labels(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_clicks", "n_conversions"))
        return df.groupBy("uid", "click_day").agg(
            *sums, (F.sum("n_conversions") > 0).cast("int").alias("label")
        )

    events = with_counts(clicks, n_clicks=1, n_conversions=0).unionByName(
        with_counts(conversions, n_clicks=0, n_conversions=1)
    )
    partition_expr = F.concat_ws(
        "-",
        date_to_key(F.col("click_day")),
        sinks.hash_partition(spark, job_dir, "uid", parts_per_day),
    )
    sinks.run_stream(
        events,
        job_dir,
        lambda df, batch_id: sinks.upsert(
            table, df, batch_id, partition_expr, aggregate_labels
        ),
    )
    return table.read().filter(F.col("n_clicks") > 0)
