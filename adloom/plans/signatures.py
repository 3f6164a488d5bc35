"""Jobs that hash feature values into signatures and audit the resulting collisions."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange, format_day
from adloom.functions import signature
from adloom.functions.dates import date_literal, key_to_date
from adloom.functions.tokens import split_fields
from adloom.operators.packed import explode_fields
from adloom.operators.skew import spread
from adloom.sources.day_folders import DayFolders
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.tables import read_table, count_rows_per_day
from adloom.sources.workspace import resolve_output_dir

# Date range covered by the monthly archive of hashed samples.
ARCHIVE_DAYS = DayRange.of("20230928", "20240415")


def signed_samples_monthly(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ARCHIVE_DAYS,
    partition: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Hash the features of the samples in ``days`` and overwrite ``partition`` with the result.

    If ``partition`` is omitted, each month is written to a partition named after its last day within ``days``.
    Days that may overlap another partition are rejected: to extend a partial month, pass its partition
    explicitly. Also registers ``feature_sign`` as a SQL function in the session.
    """
    signature.register_sql_functions(spark)
    month_end = F.least(
        F.last_day(key_to_date(F.col("idx_date"))), date_literal(days.last)
    )
    table = DayFolders(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'signed-samples')}/signed",
        "idx_date",
    )
    samples = spread(read_table(spark, data_dir, "rank_samples", days), "idx_date")
    features = signature.feature_sign("features").alias("features")
    by_month = table.in_write_order(samples.withColumn("idx_date", month_end))
    hashed = by_month.select(
        "user_id", "requestid", "combination_un_id", "is_click", features, "idx_date"
    )
    if partition:
        _validate_no_overlap(table.days() - {partition}, days)
        table.write_day(hashed, partition)
        return table.read(hashed.schema, [partition])
    partitions = {
        min(_month_end(day), days.last)
        for day in count_rows_per_day(spark, data_dir, "rank_samples", days)
    }
    _validate_no_overlap(
        table.days() - partitions, DayRange(days.first, _month_end(days.last))
    )
    table.write(hashed, partitions, clustered=True)
    return table.read(hashed.schema, partitions)


def value_signatures(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each distinct feature value with its 64-bit and XOR-folded 48-bit signatures."""
    samples = spread(read_table(spark, data_dir, "rank_samples", days))
    values = samples.select(
        F.explode(split_fields(F.col("features"))).alias("value")
    ).distinct()
    return values.withColumns(
        {"sign64": signature.sign64("value"), "sign48": signature.sign48("value")}
    )


def signature_collisions(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count distinct values, distinct 48-bit signatures and colliding values per feature column."""
    samples = spread(read_table(spark, data_dir, "rank_samples", days))
    values = explode_fields(
        samples, "features", FeatureSchema.load(spark, data_dir).width
    ).distinct()
    signatures = values.groupBy("pos", signature.sign48("field").alias("sign48")).agg(
        F.count("*").alias("n")
    )
    column_stats = signatures.groupBy("pos").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_signatures"),
        F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("n_colliding"),
    )
    columns = read_table(spark, data_dir, "feature_schema").select("pos", "name")
    return columns.join(column_stats, "pos", "left").drop("pos").fillna(0)


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def _validate_no_overlap(other_partitions: set[date], days: DayRange) -> None:
    if overlapping := sorted(
        format_day(last_day) for last_day in other_partitions if last_day in days
    ):
        raise ValueError(
            f"The partitions {overlapping} may hold some of these days already."
        )
