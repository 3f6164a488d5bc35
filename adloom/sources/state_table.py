"""A Parquet state table with atomic overwrites, so it stays readable if a job fails mid-write."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.sources import files
from adloom.sources.tables import create_literal_df

_DEFAULT_PARTITION = "all"


class StateTable:
    """A double-buffered table: each partition has an active copy and a standby copy that receives the next write.

    A write is committed by a new manifest that lists the active copies. The manifest also stores the writer's
    ``progress``, so data and progress are updated atomically and a replayed step can be detected. Only one writer
    is supported at a time, and a DataFrame from :meth:`read` stays valid until the second write after it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark = spark
        self._root = root
        self._schema = schema
        manifest_paths = files.glob(spark, f"{root}/manifests/*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self._copies: dict[str, int] = manifest.get("copies", {})
        self.progress: dict = manifest.get("progress", {})

    @property
    def exists(self) -> bool:
        return self._version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to ``partitions``."""
        paths = [
            self._folder(name, copy)
            for name, copy in self._copies.items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, df: DataFrame, **progress: object) -> None:
        """Overwrite the whole table with ``df``."""
        standby_copy = self._spare(_DEFAULT_PARTITION)
        df.write.mode("overwrite").parquet(
            self._folder(_DEFAULT_PARTITION, standby_copy)
        )
        self._commit({_DEFAULT_PARTITION: standby_copy}, progress)

    def replace_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[str],
        to_drop: Collection[str] = (),
        **progress: object,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and drop the partitions in ``to_drop``.

        ``partitions`` must be exactly the distinct values of ``partition_expr`` in ``df``.
        """
        standby_copies = {name: self._spare(name) for name in partitions}
        copy_expr = (
            F.col("part")
            .isin([name for name, copy in standby_copies.items() if copy])
            .cast("int")
        )
        output_df = (
            df.withColumn("part", partition_expr)
            .hint("rebalance", "part")
            .withColumn("copy", copy_expr)
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "copy").parquet(f"{self._root}/data")
        retained_copies = {
            name: copy for name, copy in self._copies.items() if name not in to_drop
        }
        self._commit(retained_copies | standby_copies, progress)

    def _folder(self, partition: str, copy: int) -> str:
        return f"{self._root}/data/part={partition}/copy={copy}"

    def _spare(self, partition: str) -> int:
        return 1 - self._copies.get(partition, 1)

    def _commit(self, copies: dict[str, int], progress: dict) -> None:
        version = self._version + 1
        manifest = json.dumps(
            {"version": version, "copies": copies, "progress": progress}
        )
        files.write_text_atomic(
            self._spark, f"{self._root}/manifests/{version:012d}.json", manifest
        )
        self._version, self._copies, self.progress = version, copies, progress
