from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adloom.operators.ranking import top_n_with_ties
from adloom.operators.skew import (
    find_hot_keys,
    salted_lookup_join,
    sample_keys,
    repeat_rows,
    spread,
    repartition_by_day,
)
from adloom.session import HOT_KEY_ROWS
from tests.support import assert_same_rows, day


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, set_conf, hot_key
):
    set_conf(HOT_KEY_ROWS.key, 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(hot_key)
    df = spark.range(0, 8000, 1, 16).select(join_key.alias("k"))
    lookup_df = spark.range(4000).select(
        F.col("id").alias("k"), (-F.col("id")).alias("v")
    )

    joined_df = salted_lookup_join(df, lookup_df, ["k"])

    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(sample_keys(spark.range(100_000)), ["id"])


def test_detects_thousands_of_hot_keys(spark, set_conf):
    set_conf(HOT_KEY_ROWS.key, 10)
    df = spark.range(60_000).select((F.col("id") % 3000).alias("k"))
    assert df.filter(~find_hot_keys(sample_keys(df), ["k"]).includes_row()).isEmpty()


@pytest.mark.parametrize("may_be_hot", [False, True])
def test_rows_are_repeated_across_blocks(spark, may_be_hot):
    repeat_counts = [1, 10_000, 10_001, 250_000]
    repeated_df = repeat_rows(
        spark.createDataFrame(pa.table({"n": repeat_counts})), F.col("n"), may_be_hot
    )
    assert_same_rows(repeated_df.groupBy("n").count(), [(n, n) for n in repeat_counts])
    max_partition_size = max(
        row["count"]
        for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (max_partition_size < 100_000) == may_be_hot


def test_repartition_by_day_balances_rows_with_few_days_per_partition(spark):
    rows_per_day = {day(0): 500, day(1): 500, day(2): 9000}
    df = spark.range(10_000).withColumn(
        "day", F.expr("DATE '2024-01-01' + int(least(id div 500, 2))")
    )
    repartitioned_df = repartition_by_day(
        df, F.col("day"), rows_per_day, most_rows=1000
    )
    partitions = (
        repartitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_distinct("day"))
        .collect()
    )
    assert [size for _, size, _ in partitions] == pytest.approx([1000] * 10, rel=0.15)
    assert [n_days for _, _, n_days in sorted(partitions)] == [2] + [1] * 9


def test_only_scans_with_few_splits_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism + 1)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == parallelism
    single_day_df = spread(
        spark.range(0, 4000, 1, 1).withColumn("day", F.col("id") * 0), "day"
    )
    assert (
        single_day_df.select(F.spark_partition_id()).distinct().count() == parallelism
    )


@pytest.mark.parametrize("n", [0, 1, 250, 499, 800])
def test_top_n_matches_full_sort(spark, n):
    rng = random.Random(3)
    first_key_values = [-(2**63), -1, 0, 0, 0, 5, 2**40, 2**63 - 1]
    rows = [
        (rng.choice(first_key_values), rng.getrandbits(rng.choice([10, 53])) * 500 + i)
        for i in range(500)
    ]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["a", "b"]))
    assert_same_rows(top_n_with_ties(df, [F.col("a"), F.col("b")], n), sorted(rows)[:n])
