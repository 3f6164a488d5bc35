"""Approximate nearest neighbour search by Euclidean distance, with one LSH forest per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, both of bounded size, so duplicate vectors
cause no skew. Every block is searched against every shard, and only each query's top matches per shard are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.prefix_forest import PrefixForest, distances

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestConfig:
    """Index size and search settings for the LSH forests.

    Each shard runs a brute-force search with ``n_probes`` of its own rows as queries to calibrate the candidate count
    needed to reach ``recall``. Clustered vectors need few candidates, while uniformly distributed ones get more.
    """

    n_trees: int = 96
    recall: float = 0.98
    n_probes: int = 48
    shard_rows: int = 8192
    block_queries: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    plan: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double precision. Ties
    go to the smaller id, and a query never matches its own id. Rows are dropped if the id is null or the vector is
    null, all zero, or contains a null or non-finite value. Only vectors of the same dimension are compared. Matches
    are deduplicated by id, keeping the minimum distance. Other columns are ignored, and either input may be empty.
    """
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    n_shards = vectors.count() // plan.shard_rows + 1
    n_blocks = queries.count() // plan.block_queries + 1
    vector_shards = vectors.withColumns(
        {
            "shard": _hash_partition_id(n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
    )
    query_blocks = queries.withColumns(
        {
            "shard": _explode_partition_ids(n_shards),
            "block": _hash_partition_id(n_blocks),
        }
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard.sort_by("vec_id"), block, k, plan), _NEIGHBOUR_SCHEMA
        ).combine_chunks()

    cogrouped = vector_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    typed_df = df.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )
    return typed_df.dropna().distinct()


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, plan: ForestConfig
) -> Iterator[pa.RecordBatch]:
    vectors_by_dim = dict(_group_by_dimension(shard))
    for dim, (query_ids, queries) in _group_by_dimension(block):
        if dim not in vectors_by_dim:
            continue
        ids, vectors = vectors_by_dim[dim]
        forest = PrefixForest(vectors, plan.n_trees, plan.seed)
        probes = np.random.default_rng(plan.seed).permutation(len(ids))[: plan.n_probes]
        n_entries = forest.entries_for_recall(probes, k, plan.recall)
        n_results = k + len(ids) - len(np.unique(ids))
        for query_id, query, rows in zip(
            query_ids, queries, forest.candidates(queries, n_entries, n_results + 1)
        ):
            rows = rows[ids[rows] != query_id]
            scores = distances(vectors[rows], query)
            nearest = np.argsort(scores, kind="stable")[:n_results]
            yield pa.record_batch(
                [np.full(len(nearest), query_id), ids[rows[nearest]], scores[nearest]],
                schema=_NEIGHBOUR_SCHEMA,
            )


def _group_by_dimension(
    table: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each embedding dimension with the ids and matrix of its vectors."""
    dims = pc.list_value_length(table["embedding"])
    for dim in pc.unique(dims).to_pylist():
        group = table.filter(pc.equal(dims, dim))
        yield dim, (
            group["vec_id"].to_numpy(),
            pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, dim),
        )
