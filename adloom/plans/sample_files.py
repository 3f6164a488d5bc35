"""Jobs that transfer packed samples between the warehouse and the training files, and validate them."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange, add_days, parse_day
from adloom.functions.dates import date_key_in_range
from adloom.functions.evaluation import with_column_evaluated_once
from adloom.operators import packed
from adloom.operators.skew import spread
from adloom.sources import sample_text
from adloom.sources.day_folders import DayFolders
from adloom.sources.feature_schema import PACKED_WIDTH, FeatureSchema
from adloom.sources.files import write_report
from adloom.sources.tables import read_table, count_rows_per_day
from adloom.sources.workspace import resolve_output_dir, save_table


def sample_export_daily(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each pending day's samples as gzip shards for the trainer, and return the exported lines.

    Samples that would break the line format are quarantined. A day is marked complete only after its row counts
    reconcile: lines written plus rows quarantined must equal rows read.
    """
    folder = resolve_output_dir(spark, out_dir, "sample-export")
    exports = sample_text.sample_folders(spark, f"{folder}/samples")
    n_read = count_rows_per_day(spark, data_dir, "rank_samples", days)
    finished_days = exports.finished_days()
    pending_days = set(n_read) - finished_days
    if not pending_days:
        return exports.read(sample_text.LINES_SCHEMA, n_read)
    is_pending = date_key_in_range(F.col("idx_date"), pending_days)
    samples = read_table(
        spark, data_dir, "rank_samples", DayRange(min(pending_days), max(pending_days))
    ).filter(is_pending)
    exportable = spread(samples, "idx_date").filter(sample_text.is_exportable())
    exports.write(sample_text.to_lines(exportable), pending_days, clustered=True)
    quarantine = DayFolders(spark, f"{folder}/set_aside", "idx_date")
    quarantine.write(samples.filter(~sample_text.is_exportable()), pending_days)

    lines = exports.read(sample_text.LINES_SCHEMA, n_read)
    n_written = _count_by_day(lines.filter(is_pending))
    n_quarantined = _count_by_day(quarantine.read(samples.schema, pending_days))
    reconciliation = [
        {
            "day": day,
            "read": n_read[day],
            "written": n_written.get(day, 0),
            "set_aside": n_quarantined.get(day, 0),
        }
        for day in sorted(pending_days)
    ]
    write_report(spark, folder, "days", reconciliation)
    if mismatches := [
        day
        for day in reconciliation
        if day["read"] != day["written"] + day["set_aside"]
    ]:
        raise RuntimeError(f"The export lost or doubled rows: {mismatches}")
    exports.mark(pending_days)
    return lines


def read_training_samples(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    days: DayRange | None = None,
    list_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read exported samples in the trainer's input format: IDs, label, and the model's slots in schema order.

    Malformed lines never fail the job; they are written to ``rejected`` in ``out_dir`` and counted by reason.
    """
    folder = resolve_output_dir(spark, out_dir, "sample-reader")
    schema = FeatureSchema.load(spark, data_dir)
    parsed = sample_text.parse_lines(
        sample_text.read_sample_lines(spark, export_dir, days, list_file), schema.width
    )
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        "idx_date", "line", "reason"
    )
    counts_by_reason = (
        save_table(rejected, f"{folder}/rejected").groupBy("reason").count()
    )
    write_report(spark, folder, "rejected", dict(counts_by_reason.collect()))
    samples = packed.with_slots(sample_text.select_valid_samples(parsed), schema)
    return samples.select(
        *packed.SAMPLE_ID_COLUMNS, F.col("label").cast("float"), "slots"
    )


def count_sample_lines(
    spark: SparkSession,
    export_dir: str,
    days: DayRange | None = None,
    list_file: str | None = None,
) -> DataFrame:
    """Count the lines, clicks and feature characters per day in the trainer's input files."""
    parsed = sample_text.parse_lines(
        sample_text.read_sample_lines(spark, export_dir, days, list_file), PACKED_WIDTH
    )
    return parsed.groupBy(
        F.lit("list" if list_file else "marker").alias("mode"), "idx_date"
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("is_click") == "1").alias("n_clicks"),
        F.sum(F.length("features")).alias("n_chars"),
    )


def sample_reject_report(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the packed samples into clean and quarantine tables, and count them by day and reason."""
    folder = resolve_output_dir(spark, out_dir, "sample-check")
    samples = spread(read_table(spark, data_dir, "rank_samples", days), "idx_date")
    validated = with_column_evaluated_once(samples, "reason", packed.reject_reason())
    output_dfs = []
    for name, condition in (
        ("clean", F.col("reason") == "ok"),
        ("quarantine", F.col("reason") != "ok"),
    ):
        table = DayFolders(spark, f"{folder}/{name}", "idx_date")
        table.write(validated.filter(condition), days, clustered=True)
        output_dfs.append(table.read(validated.schema, days))
    counts = (
        reduce(DataFrame.union, output_dfs)
        .groupBy("idx_date", "reason")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("idx_date"))
    )


def first_thousand_samples(
    spark: SparkSession, data_dir: str, n_samples: int = 1000
) -> DataFrame:
    """Return the earliest valid samples in a deterministic order, as a fixed test set for the ranking service.

    Partitions are scanned in date order until enough valid samples are found, so later days' features are not read.
    """
    last_day, n_valid, n_unchecked = date.min, 0, 0
    for day, n_rows in count_rows_per_day(spark, data_dir, "rank_samples").items():
        n_unchecked += n_rows
        if n_valid + n_unchecked >= n_samples:
            unchecked = read_table(
                spark, data_dir, "rank_samples", DayRange(add_days(last_day, 1), day)
            )
            last_day = day
            n_valid = n_valid + unchecked.filter(packed.is_valid_sample()).count()
            n_unchecked = 0
            if n_valid >= n_samples:
                break
    scan_range = DayRange(last=last_day) if n_valid >= n_samples else ALL_DAYS
    candidates = read_table(spark, data_dir, "rank_samples", scan_range)
    sort_keys = (
        "idx_date",
        "requestid",
        "combination_un_id",
        "user_id",
        "is_click",
        "features",
    )
    sort_order = [F.asc_nulls_last(name) for name in sort_keys]
    earliest_samples = (
        candidates.filter(packed.is_valid_sample())
        .orderBy(*sort_order)
        .limit(n_samples)
    )
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return earliest_samples.select(
        position, *packed.SAMPLE_ID_COLUMNS, "is_click", "features"
    )


def _count_by_day(df: DataFrame) -> dict[date, int]:
    return {
        parse_day(day): n for day, n in sorted(df.groupBy("idx_date").count().collect())
    }
