"""Training sample files: gzipped text with five unquoted, tab-separated fields, partitioned by day."""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import DayRange, format_day
from adloom.functions.evaluation import with_column_evaluated_once
from adloom.functions.text import breaks_line
from adloom.functions.tokens import count_fields
from adloom.sources import files
from adloom.sources.day_folders import GZIP_TEXT, DayFolders
from adloom.sources.tables import create_literal_df
from adloom.sources.text_lines import read_exact_lines

FIELDS = ("user_id", "requestid", "combination_un_id", "is_click", "features")

LINES_SCHEMA = "idx_date string, line string"
_SAMPLE_FILE = r"([0-9]{8})/part-[^/]*\.gz$"


class DayNotReadyError(RuntimeError):
    """Raised when a requested daily partition has no success marker."""


def sample_folders(spark: SparkSession, root: str) -> DayFolders:
    return DayFolders(spark, root, "idx_date", GZIP_TEXT)


def is_exportable() -> Column:
    """Return whether a sample's ``user_id`` and ``features`` are free of tabs and line breaks."""
    return ~(breaks_line(F.col("user_id")) | breaks_line(F.col("features")))


def to_lines(samples: DataFrame) -> DataFrame:
    """Serialize samples to ``idx_date`` and ``line``, writing null fields as empty strings."""
    fields = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in FIELDS)
    return samples.select("idx_date", F.concat_ws("\t", *fields).alias("line"))


def read_days(
    spark: SparkSession, root: str, days: DayRange | None = None
) -> DataFrame:
    """Read the lines for ``days``, which must all have success markers. Defaults to all completed partitions."""
    table = sample_folders(spark, root)
    completed_days = table.finished_days()
    if pending_days := sorted(
        set(table.days() if days is None else days) - completed_days
    ):
        message = f"Not ready in {root}: {', '.join(map(format_day, pending_days))}."
        if days is not None:
            raise DayNotReadyError(message)
        logging.getLogger("adloom").warning(message)
    return table.read(LINES_SCHEMA, completed_days if days is None else days)


def read_listed_files(spark: SparkSession, list_file: str) -> DataFrame:
    """Read only the files in the ``list_file`` manifest (one path per line), regardless of success markers."""
    paths = sorted(
        {line.strip() for line in files.read_text(spark, list_file).splitlines()} - {""}
    )
    if invalid_paths := [path for path in paths if not re.search(_SAMPLE_FILE, path)]:
        raise ValueError(
            f"{list_file} names files that are no <day>/part-*.gz sample files: {invalid_paths}"
        )
    if not paths:
        return create_literal_df(spark, [], LINES_SCHEMA)
    day = F.regexp_extract("_metadata.file_path", _SAMPLE_FILE, 1).alias("idx_date")
    try:
        return read_exact_lines(
            lambda batch: spark.read.text(batch).select(
                day, F.col("value").alias("line")
            ),
            paths,
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing_path = error.getMessageParameters()["path"]
        raise FileNotFoundError(
            f"{list_file} names a missing file: {missing_path}"
        ) from error


def read_sample_lines(
    spark: SparkSession, root: str | None, days: DayRange | None, list_file: str | None
) -> DataFrame:
    """Read the files in ``list_file`` if given, otherwise the partitions for ``days`` (default: all completed)."""
    return (
        read_listed_files(spark, list_file)
        if list_file
        else read_days(spark, root, days)
    )


def parse_lines(lines: DataFrame, width: int) -> DataFrame:
    """Add each line's fields as string columns, plus the trainer's rejection ``reason`` (null for valid lines)."""
    split_lines = with_column_evaluated_once(lines, "_fields", F.split("line", "\t"))
    fields = {name: F.get("_fields", index) for index, name in enumerate(FIELDS)}
    reason = (
        F.when(F.size("_fields") != len(FIELDS), "wrong_column_count")
        .when(~fields["is_click"].isin("0", "1"), "bad_label")
        .when(count_fields(fields["features"]) != width, "wrong_field_count")
    )
    return split_lines.withColumns(fields | {"reason": reason}).drop("_fields")


def select_valid_samples(parsed: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_lines` to valid samples and select ids, date, ``label`` and ``features``."""
    return parsed.filter(F.col("reason").isNull()).select(
        F.col("requestid").try_cast("bigint"),
        "user_id",
        F.col("combination_un_id").try_cast("bigint"),
        "idx_date",
        F.col("is_click").try_cast("int").alias("label"),
        "features",
    )
