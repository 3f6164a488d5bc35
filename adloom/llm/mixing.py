"""Mixing sources to target weights by Poisson replication, with built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import let, with_column_evaluated_once
from adloom.llm.corpus import unique_column_name
from adloom.operators.skew import salted_lookup_join
from adloom.session import get_shuffle_partitions
from adloom.sources.workspace import save_result_table

# A rate is 16 bytes per source. With more sources than this, the rates are joined with salting.
_MAX_BROADCAST_SOURCES = 500_000
_COPIES_PER_BLOCK = 1000


@dataclass(frozen=True)
class Mixture:
    """What share of the output's text bytes each source gets, and how large the output is.

    ``weights`` are relative. A source that is not listed, the null source included, has ``other_weight``; a weight
    of 0 leaves a source out. ``epochs`` is the expected size of the output over that of the input.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= number < math.inf
            for number in (*self.weights.values(), self.other_weight, self.epochs)
        ):
            raise ValueError("Weights and epochs must be finite and not negative.")

    def weight(self, source: Column) -> Column:
        listed = [
            F.when(source == name, float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*listed, F.lit(float(self.other_weight)))


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Repeat each document a Poisson number of times, so that sources reach their weights, and shuffle the result.

    Returns the columns of ``docs`` and, replacing any of the same name, ``rate`` (the source's mean number of
    copies), ``n_copies``, ``copy`` (from 0) and ``shuffle_key``, by which the rows are globally sorted. The draw is
    a hash of the seed, ``doc_id`` and ``text``: it depends on neither partitioning nor retries, and rows that agree
    in both draw alike. A null text has size 0. A source without any text cannot be weighed; it takes no share, and
    its rate is ``epochs`` unless its weight is 0. An empty table gives an empty result.
    """
    key, draw, block = (
        unique_column_name(docs, name) for name in ("source_key", "draw", "block")
    )
    keyed = docs.withColumn(key, F.xxhash64("source")).drop("rate")
    rates = _source_sampling_rates(keyed, key, mixture)
    n_sources, top_rate = rates.agg(F.count("*"), F.max("rate")).first()
    if n_sources <= _MAX_BROADCAST_SOURCES:
        rated = keyed.join(F.broadcast(rates), key)
    else:
        rated = salted_lookup_join(keyed, rates, [key], "inner")

    drawn = rated.withColumn(draw, F.xxhash64(F.lit(mixture.seed), "doc_id", "text"))
    uniform = (F.shiftrightunsigned(draw, 12) + 0.5) / 2.0**52
    counted = with_column_evaluated_once(
        drawn, "n_copies", poisson_quantile(F.col("rate"), uniform)
    ).filter("n_copies > 0")

    last = F.col("n_copies") - 1
    blocks = counted.withColumn(
        block, F.explode(F.sequence(F.lit(0), last, F.lit(_COPIES_PER_BLOCK)))
    )
    if n_sources and top_rate > _COPIES_PER_BLOCK:
        blocks = blocks.repartition(
            get_shuffle_partitions(docs.sparkSession), draw, block
        )
    numbers = F.sequence(
        F.col(block), F.least(last, F.col(block) + _COPIES_PER_BLOCK - 1)
    )
    copies = blocks.withColumn("copy", F.explode(numbers)).withColumn(
        "shuffle_key", F.xxhash64(draw, "copy")
    )
    return sort_by_hash(copies.drop(key, draw, block), "shuffle_key")


def sort_by_hash(rows: DataFrame, key: str) -> DataFrame:
    """Sort ``rows`` globally by a 64-bit hash.

    Hashes are uniform, so equal ranges make even partitions. ``orderBy`` would compute all rows a second time only
    to sample its bounds.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partition = F.shiftright((F.shiftright(key, 32) + 2**31) * n_partitions, 32).cast(
        "int"
    )
    return rows.repartitionById(n_partitions, partition).sortWithinPartitions(key)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches ``probability``; 0 if ``mean`` is 0.

    Masses are carried as logarithms, so large means do not underflow. The sum ends where under 1e-17 is left.
    """

    def invert(target: Column) -> Column:
        def add_mass(state: Column, next_count: Column) -> Column:
            below = state.below + F.exp(state.log_mass)
            return F.struct(
                (state.log_mass + F.log(mean / next_count)).alias("log_mass"),
                below.alias("below"),
                F.when(below < target, next_count)
                .otherwise(state.drawn)
                .alias("drawn"),
            )

        counts = F.sequence(F.lit(1).cast("long"), F.ceil(mean + 9 * F.sqrt(mean) + 12))
        start = F.struct(
            (-mean).alias("log_mass"),
            F.lit(0.0).alias("below"),
            F.lit(0).cast("long").alias("drawn"),
        )
        return F.aggregate(counts, start, add_mass, lambda state: state.drawn)

    return F.when(mean > 0, let(probability, invert)).otherwise(0)


def _source_sampling_rates(docs: DataFrame, key: str, mixture: Mixture) -> DataFrame:
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    weight = F.max(mixture.weight(F.col("source")))
    sources = save_result_table(
        docs.groupBy(key).agg(size.alias("size"), weight.alias("weight")),
        "source-sizes",
    )
    total_size, total_weight = (
        sources.filter("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    )
    bytes_per_weight = total_size / total_weight if total_weight else 0.0
    rate = F.coalesce(
        F.try_divide(F.col("weight") * bytes_per_weight, F.col("size")),
        F.signum("weight"),
    )
    return sources.select(key, (rate * mixture.epochs).alias("rate"))
