"""Data skew handling for inputs where a single key or file holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.arrays import constant
from adloom.session import HOT_KEY_ROWS, ROWS_PER_TASK, get_shuffle_partitions

# Size of the hot key bitmap in 64-bit words, fixed regardless of the number of hot keys. A hash collision
# with a hot key only causes unnecessary salting.
_BITMAP_WORDS = 4096
_SAMPLE_ROWS_PER_HOT_KEY = 200
_REPEATS_PER_BLOCK = 10_000
_MIN_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` with too many rows for one task, and the number of salts to use for each."""

    columns: Sequence[str]
    bitmap: Mapping[int, int]
    n_salts: int

    def __bool__(self) -> bool:
        return bool(self.bitmap)

    def includes_row(self) -> Column:
        word_index, bit_mask = _bitmap_position(F.xxhash64(*self.columns))
        words = constant(
            [self.bitmap.get(i, 0) for i in range(_BITMAP_WORDS)], "array<bigint>"
        )
        return words[word_index].bitwiseAND(bit_mask) != 0


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample ``df`` for :func:`find_hot_keys`. The sample affects only partitioning, never results."""
    return df.sample(_sample_fraction(df), seed=0)


def find_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from the output of :func:`sample_keys`."""
    return find_hot_keys_from_counts(
        sample_df, keys, F.count("*") / _sample_fraction(sample_df)
    )


def find_hot_keys_from_counts(
    df: DataFrame, keys: Sequence[str], count_expr: Column
) -> HotKeys:
    """Find the hot keys, using the aggregate ``count_expr`` as the row count for each key."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    word_index, bit_mask = _bitmap_position(F.col("hash"))
    hot_counts = (
        df.groupBy(F.xxhash64(*keys).alias("hash"))
        .agg(count_expr.alias("n"))
        .filter(F.col("n") > threshold)
    )
    words = (
        hot_counts.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"), F.max("n").alias("n"))
        .collect()
    )
    n_salts = math.ceil(max((row.n for row in words), default=1) / threshold)
    return HotKeys(
        keys,
        {row.word: row.bits for row in words},
        min(n_salts, 4 * get_shuffle_partitions(df.sparkSession)),
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one row per key (``left`` or ``inner``).

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt. Adaptive query
    execution is not enough here: it does not split a join whose lookup side comes directly from an aggregation.
    The salt derives from the input partition ID, so it distributes identical rows and is stable across task retries.
    ``hot`` may be precomputed on a subset of the join keys.
    """
    if hot is None:
        hot = find_hot_keys(sample_keys(df.select(*join_keys)), join_keys)
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    n_salts = F.when(hot.includes_row(), hot.n_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that uses every core and bounds the number of rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.get(spark)),
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    fanout: int = 1,
) -> DataFrame:
    """Apply ``transform``, which expands each row into ``fanout`` rows and groups by ``keys`` or a superset of them.

    Rows are range-partitioned by ``keys`` before expansion, so ``transform`` needs no additional shuffle. Hot keys skip
    repartitioning and are handled in a second call. The boolean argument says whether each key's rows are co-located.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_tasks = estimate_num_tasks(spark, n_rows * fanout)
    hot_keys = n_rows > HOT_KEY_ROWS.get(spark) and find_hot_keys(
        sample_keys(df.select(*keys)), keys
    )
    if not hot_keys:
        return transform(df.repartitionByRange(n_tasks, *keys), True)
    is_hot = hot_keys.includes_row()
    return transform(df.filter(~is_hot).repartitionByRange(n_tasks, *keys), True).union(
        transform(df.filter(is_hot), False)
    )


def spread(df: DataFrame, *range_columns: str) -> DataFrame:
    """Repartition to one partition per core if the scan has fewer splits than cores; otherwise return it unchanged.

    Useful when per-row processing is expensive. With ``range_columns``, range partitioning keeps nearby values
    together; a row ID breaks ties so that a large day is still split across partitions.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n_cores:
        return df
    if not range_columns:
        return df.repartition(n_cores)
    with_row_id = df.withColumn("_place", F.monotonically_increasing_id())
    return with_row_id.repartitionByRange(n_cores, *range_columns, "_place").drop(
        "_place"
    )


def repartition_by_day(
    df: DataFrame, day: Column, rows_per_day: Mapping[date, int], most_rows: int
) -> DataFrame:
    """Repartition evenly into partitions of up to about ``most_rows`` rows, each spanning as few days as possible.

    This is range partitioning from known counts, so it needs no sampling pass. A large day spans many partitions.
    """
    days = sorted(rows_per_day)
    boundaries = [0, *accumulate(rows_per_day[d] for d in days)]
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(boundaries[-1] / most_rows),
        min(math.ceil(boundaries[-1] / _MIN_ROWS_PER_TASK), n_cores),
    )
    day_index = F.array_position(constant(days, "array<date>"), day).cast("int")
    start, end = (
        constant(boundaries, "array<bigint>")[day_index + offset] for offset in (-1, 0)
    )
    position = start + F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), end - start
    )
    with_partition_id = df.withColumn(
        "_partition", F.floor(position / boundaries[-1] * n_partitions).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "_partition").drop(
        "_partition"
    )


def repeat_rows(df: DataFrame, n_repeats: Column, may_be_hot: bool) -> DataFrame:
    """Repeat each row ``n_repeats`` times (at least 1).

    Rows are exploded in blocks, so a count in the billions does not need an array of that size. If ``may_be_hot``
    is set, the blocks are first repartitioned across all tasks.
    """
    blocks = df.withColumn(
        "_left", F.explode(F.sequence(n_repeats, F.lit(1), F.lit(-_REPEATS_PER_BLOCK)))
    )
    if may_be_hot:
        blocks = blocks.repartition(get_shuffle_partitions(df.sparkSession))
    copy_ids = F.sequence(F.lit(1), F.least("_left", F.lit(_REPEATS_PER_BLOCK)))
    return blocks.withColumn("_copy", F.explode(copy_ids)).drop("_left", "_copy")


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).cast("int"), bit_mask


def _sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.get(df.sparkSession))
