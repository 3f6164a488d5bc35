"""Input table schemas, and readers with partition pruning by day."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adloom.days import ALL_DAYS, EMPTY_DAY_RANGE, DayRange, format_day, parse_day
from adloom.functions.arrays import constant
from adloom.sources import files

# Pass ``catalog:<database>`` instead of a directory to read tables from a database in the session catalog.
CATALOG_PREFIX = "catalog:"

_REQUEST_ATTRIBUTES = """
    adslot_id channel_id dsp_id app_pkg_src network ip_country ip_region ip_city device_brand device_os
    device_model device_screen_height device_screen_width device_carrier device_os_version keywords is_new_user
"""
_AD_ATTRIBUTES = """
    ad_idea_id template_id title content image action_text logo name video app_version app_level app_logo
    store_a_channel store_b_channel custom_lp ad_plan_id ad_unit_id is_new_item landingurl industry
    dynamic_template_type idea_style package_name channel_code template template_type template_element
    template_width template_height idea_label_ids idea_label product_name first_industry_id industry_id
"""


def _string_columns_ddl(column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names.split())


SCHEMAS = {
    "push_log": f"""
        uid string, push_time timestamp_ntz, {_string_columns_ddl("deviceid show_type click_type bid_floor")},
        {_string_columns_ddl("advertiser_id cid crid bundle osv os adtype city year month day")}""",
    "show_click_log": f"""
        uid string, show_time timestamp_ntz, deviceid string, isclick int,
        {_string_columns_ddl("btype bid_floor modelprice advertiser_id cid crid bundle osv year month day")}""",
    "conversion_log": "affpub string, aff_id string, event_name string, conv_time timestamp_ntz, day string",
    "profile_lines": "line string, snap_day string",
    "rank_log": f"""
        requestid bigint, user_id string, combination_un_id bigint, is_click int, log_time timestamp_ntz,
        u_pv int, {_string_columns_ddl(_REQUEST_ATTRIBUTES)}, {_string_columns_ddl(_AD_ATTRIBUTES)}, idx_date string""",
    "feature_schema": "name string, pos int, type_text string, tag string, is_slot boolean, edges array<float>",
    "rank_samples": """
        requestid bigint, user_id string, combination_un_id bigint, is_click int, features string,
        idx_date string""",
    "serving_requests": "requestid bigint, request_time timestamp_ntz, raw_features string",
    "token_vectors": "sign bigint, token string, emb array<float>, last_seen timestamp_ntz",
    "dense_layers": "layer int, unit int, bias float, weights array<float>",
    "score_log": """
        user_id string, pred_day string, label_1 double, label_2 double, prob_1 double, prob_2 double,
        weight double""",
    "job_ledger": "task string, day string, finished_at timestamp_ntz",
}

_DAY_COLUMNS = {
    "push_log": ("year", "month", "day"),
    "show_click_log": ("year", "month", "day"),
    "conversion_log": ("day",),
    "profile_lines": ("snap_day",),
    "rank_log": ("idx_date",),
    "rank_samples": ("idx_date",),
    "score_log": ("pred_day",),
    "job_ledger": ("day",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file, or a Parquet directory that may be partitioned by its day columns."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read a table filtered to ``days``. If it is partitioned by day, files in other partitions are not listed."""
    path = table_path(data_dir, name)
    if data_dir.startswith(CATALOG_PREFIX):
        df = _apply_schema(spark.read.table(_catalog_name(data_dir, name)), name)
    elif days != ALL_DAYS and (
        partition_dirs := _list_partition_folders(spark, data_dir, name, days)
    ):
        df = (
            spark.read.schema(SCHEMAS[name])
            .option("basePath", path)
            .parquet(*partition_dirs.values())
        )
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if days.first > date.min:
        df = df.filter(
            _day_bound_predicate(_DAY_COLUMNS[name], days.first, operator.gt)
        )
    if days.last < date.max:
        df = df.filter(_day_bound_predicate(_DAY_COLUMNS[name], days.last, operator.lt))
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, processing the oldest files first."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    if data_dir.startswith(CATALOG_PREFIX):
        return _apply_schema(reader.table(_catalog_name(data_dir, name)), name)
    # The file stream source requires a directory or a glob, so use a glob for a single-file table.
    pattern = (
        name if files.is_folder(spark, table_path(data_dir, name)) else f"{{{name}}}"
    )
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, pattern))


def count_rows_per_day(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> dict[date, int]:
    """Return the row count for each day in a table, reading only the day columns."""
    counts = (
        read_table(spark, data_dir, name, days).groupBy(*_DAY_COLUMNS[name]).count()
    )
    return dict(
        sorted((parse_day("".join(row[:-1])), row[-1]) for row in counts.collect())
    )


def get_day_range(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DayRange:
    """Return the range from the first to the last of ``days`` with data, or ``EMPTY_DAY_RANGE`` if there is none.

    For a partitioned table, avoid a full scan by probing partitions from each end until one is non-empty.
    """

    def has_rows(day: date) -> bool:
        return not read_table(spark, data_dir, name, DayRange.of(day)).isEmpty()

    if partition_dirs := _list_partition_folders(spark, data_dir, name, days):
        first_day = next(filter(has_rows, partition_dirs), None)
        return (
            DayRange(first_day, next(filter(has_rows, reversed(partition_dirs))))
            if first_day
            else EMPTY_DAY_RANGE
        )
    counts_by_day = count_rows_per_day(spark, data_dir, name, days)
    return (
        DayRange(min(counts_by_day), max(counts_by_day))
        if counts_by_day
        else EMPTY_DAY_RANGE
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a single-partition DataFrame from a few rows of job metadata, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(records, ArrayType(struct_type)))
    )


def _list_partition_folders(
    spark: SparkSession, data_dir: str, name: str, days: DayRange
) -> dict[date, str]:
    """Return the partition directories for ``days``, in order. Empty unless the table is a day-partitioned directory."""
    if data_dir.startswith(CATALOG_PREFIX):
        return {}
    columns = _DAY_COLUMNS[name]
    pattern = "/".join(
        [table_path(data_dir, name), *(f"{column}=*" for column in columns)]
    )
    partition_dirs = {
        parse_day(
            "".join(
                segment.split("=")[1] for segment in path.split("/")[-len(columns) :]
            )
        ): path
        for path in files.glob(spark, pattern)
    }
    return {day: path for day, path in partition_dirs.items() if day in days}


def _catalog_name(data_dir: str, name: str) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"


def _apply_schema(df: DataFrame, name: str) -> DataFrame:
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def _day_bound_predicate(
    columns: Sequence[str], day: date, compare: Callable[[Column, str], Column]
) -> Column:
    day_key = format_day(day)
    values = (
        (day_key,) if len(columns) == 1 else (day_key[:4], day_key[4:6], day_key[6:])
    )
    condition = F.lit(True)
    for column, value in reversed(list(zip(columns, values, strict=True))):
        condition = compare(F.col(column), value) | (
            (F.col(column) == value) & condition
        )
    return condition
