"""Helpers for running streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.sources import files
from adloom.sources.state_table import StateTable
from adloom.sources.tables import create_literal_df
from adloom.sources.workspace import ScratchSpace


def run_stream(
    stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data with ``on_batch``, resuming from the checkpoint in ``folder``."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    writer.foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()


def is_batch_applied(table: StateTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, e.g. after a failure just before checkpointing."""
    return batch_id <= table.progress.get("batch", -1)


def hash_partition(spark: SparkSession, folder: str, key: str, n_parts: int) -> Column:
    """Return the hash partition expression for ``key``. ``n_parts`` is fixed when a stream first uses ``folder``."""
    path = f"{folder}/n_parts"
    if not files.exists(spark, path):
        files.write_text_atomic(spark, path, str(n_parts))
    if (stored_n_parts := int(files.read_text(spark, path))) != n_parts:
        raise ValueError(
            f"The table in {folder} is split by {stored_n_parts} hash values, not by {n_parts}."
        )
    return F.pmod(F.xxhash64(key), F.lit(n_parts)).cast("string")


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def upsert(
    table: StateTable,
    updates_df: DataFrame,
    batch_id: int,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
    **progress: object,
) -> None:
    """Merge a micro-batch into a table, reading and rewriting only the affected partitions.

    ``merge_fn`` aggregates rows with the table's schema to one per key, and ``partition_expr`` must be a string
    expression that depends only on the key. Keeping the aggregates in the table rather than the state store allows
    arbitrarily late data without unbounded streaming state.
    """
    if is_batch_applied(table, batch_id):
        return
    with ScratchSpace(updates_df.sparkSession) as scratch:
        staged_df = scratch.save(merge_fn(updates_df), "changes")
        partitions = collect_partition_values(staged_df, partition_expr)
        table.replace_parts(
            merge_fn(staged_df.unionByName(table.read(partitions))),
            partition_expr,
            partitions,
            batch=batch_id,
            **progress,
        )


def append(
    df: DataFrame, path: str, batch_id: int, day_column: str | None = None
) -> None:
    """Append a micro-batch idempotently: each batch has its own partitions, which a replay overwrites."""
    day_columns = [day_column] if day_column else []
    batch_df = df.hint("rebalance", *day_columns).withColumn("batch", F.lit(batch_id))
    batch_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*day_columns, "batch").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`append`."""
    empty_df = create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(*empty_df.columns)
        if files.exists(spark, path)
        else empty_df
    )
