"""Date-partitioned outputs, with a success marker in each completed partition."""

from __future__ import annotations

from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from adloom.days import format_day, parse_day
from adloom.functions.dates import date_to_key, key_to_date
from adloom.sources import files
from adloom.sources.tables import create_literal_df
from adloom.sources.text_lines import read_exact_lines


@dataclass(frozen=True)
class FileFormat:
    source: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this format in overwrite mode."""
        return (
            df.write.format(self.source).mode("overwrite").options(**self.write_options)
        )


PARQUET = FileFormat("parquet")
JSON = FileFormat("json")
TEXT = FileFormat("text", read_options={"pathGlobFilter": "part-*"})
# Gzip files are not splittable, so cap their size on write.
GZIP_TEXT = FileFormat(
    "text",
    {"compression": "gzip", "maxRecordsPerFile": "500000"},
    {"pathGlobFilter": "part-*.gz"},
)


@dataclass(frozen=True)
class DayFolders:
    """A dataset partitioned as ``<root>/<day_column>=yyyyMMdd``, by a date or ``yyyyMMdd`` string column."""

    spark: SparkSession
    root: str
    day_column: str
    file_format: FileFormat = PARQUET

    def folder(self, day: date) -> str:
        return f"{self.root}/{self.day_column}={format_day(day)}"

    def days(self) -> set[date]:
        """Return the dates of all existing partitions, including incomplete ones."""
        return {
            parse_day(path[-8:]) for path in files.glob(self.spark, self._any_folder)
        }

    def finished_days(self) -> set[date]:
        """Return the dates of partitions that have a success marker."""
        markers = files.glob(self.spark, f"{self._any_folder}/{files.SUCCESS_MARKER}")
        return {parse_day(marker.rsplit("/", 1)[0][-8:]) for marker in markers}

    def mark(self, days: Iterable[date]) -> None:
        files.write_success_markers(self.spark, map(self.folder, days))

    def write(
        self, df: DataFrame, days: Container[date], clustered: bool = False
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, clearing their markers; leave other partitions intact.

        Rows are rebalanced by day, which splits a large partition across tasks and writes a small one as a
        single file. Set ``clustered`` to skip this shuffle when rows are already clustered by day, for example
        when read from a date-partitioned table.
        """
        df = self._with_day_as_text(df)
        old_files = {
            day: files.glob(self.spark, f"{self.folder(day)}/part-*")
            for day in self.days()
            if day in days
        }
        clustered_df = df if clustered else df.hint("rebalance", self.day_column)
        writer = self.file_format.writer(clustered_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.day_column).save(self.root)
        # Dynamic overwrite only replaces partitions that receive rows, so empty any stale partitions explicitly.
        for day, paths in old_files.items():
            if paths and files.exists(self.spark, paths[0]):
                writer = self.file_format.writer(df.drop(self.day_column).limit(0))
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
                ).save(self.folder(day))

    def in_write_order(self, df: DataFrame) -> DataFrame:
        """Pre-sort clustered rows as :meth:`write` would. Sorting is cheaper before a step that enlarges the rows."""
        return self._with_day_as_text(df).sortWithinPartitions(self.day_column)

    def write_day(self, df: DataFrame, day: date) -> None:
        """Overwrite one partition with ``df``, even if it is empty, and write a success marker."""
        self.file_format.writer(df.drop(self.day_column)).save(self.folder(day))
        self.mark([day])

    def read(self, schema: StructType | str, days: Container[date]) -> DataFrame:
        """Read the existing partitions for ``days`` into one DataFrame. ``schema`` includes the partition column."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        file_schema = StructType(
            [column for column in schema if column.name != self.day_column]
        )
        reader = self.spark.read.format(self.file_format.source).schema(file_schema)
        reader = reader.options(basePath=self.root, **self.file_format.read_options)
        partition_paths = [
            self.folder(day) for day in sorted(self.days()) if day in days
        ]
        load = (
            partial(read_exact_lines, reader.load)
            if self.file_format.source == "text"
            else reader.load
        )
        df = load(partition_paths) if partition_paths else None
        if df is None or self.day_column not in df.columns:
            return create_literal_df(self.spark, [], schema)
        day = F.col(self.day_column).cast("string")
        if isinstance(schema[self.day_column].dataType, DateType):
            day = key_to_date(day)
        return df.withColumn(self.day_column, day).select(*schema.names)

    @property
    def _any_folder(self) -> str:
        return f"{self.root}/{self.day_column}={'[0-9]' * 8}"

    def _with_day_as_text(self, df: DataFrame) -> DataFrame:
        if isinstance(df.schema[self.day_column].dataType, DateType):
            return df.withColumn(self.day_column, date_to_key(F.col(self.day_column)))
        return df
