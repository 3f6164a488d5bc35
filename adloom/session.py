"""Spark session setup and library configuration settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Join keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.adloom.hotKeyRows", 100_000)
# Target number of output rows per task for steps that explode their input.
ROWS_PER_TASK = Setting("spark.adloom.rowsPerTask", 1_000_000)
# Approximate maximum number of tokens per task when fitting a linear model, at 12 bytes each.
TOKENS_PER_TASK = Setting("spark.adloom.tokensPerTask", 30_000_000)
# Maximum bytes of the embedding dictionary to broadcast; the remainder is joined.
BROADCAST_VECTOR_BYTES = Setting("spark.adloom.broadcastVectorBytes", 64 * 1024 * 1024)

# The JVM does not JIT-compile methods over 8,000 bytes, so skip whole-stage codegen for stages that exceed this.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    app_name: str = "adloom",
    local_cores: int | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or in local mode if ``local_cores`` is set.

    Job results do not depend on these settings, so any other session also works.
    """
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    if local_cores:
        settings |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=settings | (config or {}))
        .getOrCreate()
    )
