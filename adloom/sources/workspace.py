"""Directories for outputs and intermediate tables, on shared storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adloom.session import configured
from adloom.sources import files

# Shuffle files are not needed once a table is written, so executors can reclaim the disk space immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for this job run under the checkpoint directory."""
    job_dir = out_dir.rstrip("/") if out_dir else _unique_folder_path(spark, job_name)
    logging.getLogger("adloom").info("writing to %s", job_dir)
    return job_dir


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_result_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` under the checkpoint directory. The table is kept because the job's result reads from it."""
    return save_table(df, _unique_folder_path(df.sparkSession, name))


class ScratchSpace:
    """Context manager that stores intermediate tables in a temporary directory and deletes it on exit.

    Materializing a table truncates its lineage, freezes non-deterministic values, and protects against executor loss.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _unique_folder_path(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def save(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        return save_table(df, self.path(name), partition_by)


def _unique_folder_path(spark: SparkSession, label: str) -> str:
    return f"{get_checkpoint_dir(spark)}/adloom-{label}-{uuid.uuid4().hex}"
