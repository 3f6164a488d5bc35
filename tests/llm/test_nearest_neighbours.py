from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.llm.nearest_neighbours import ForestConfig, find_nearest_neighbours
from adloom.llm.prefix_forest import PrefixForest
from adloom.llm.queries import nearest_embeddings
from tests.llm.support import table
from tests.support import assert_same_rows, load_table, get_shared_data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10 against an exact search, also asserting that all results have correct ranks and scores."""
    n_hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for rank, *_ in neighbours] == list(
            range(1, 11)
        ) and neighbours == sorted(neighbours, key=lambda row: row[1:])
        assert [score for _, score, _ in neighbours] == pytest.approx(
            [distances[vec_id] for *_, vec_id in neighbours], rel=1e-12
        )
        distances[query_id] = math.inf
        n_hits += len(
            {vec_id for *_, vec_id in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return n_hits / (10 * len(query_ids))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_embeddings_reaches_90_percent_recall(spark, scale):
    vectors = np.array(
        load_table(get_shared_data_dir(scale), "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            nearest_embeddings(spark, get_shared_data_dir(scale)).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_recall_across_shards_and_query_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(1500, 16)) * rng.uniform(0.2, 5, (1500, 1)) + 30
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 40"),
        plan=ForestConfig(shard_rows=400, block_queries=25),
    )
    assert recall(neighbours_df.collect(), vectors, range(40)) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 30, axis=0) + 0.1 * rng.normal(
        size=(3000, 32)
    )
    forest = PrefixForest(vectors, n_trees=16, seed=0)
    n_entries = forest.entries_for_recall(np.arange(0, 3000, 100), k=10, recall=0.95)
    assert max(map(len, forest.candidates(vectors[:200], n_entries, 11))) < 100


def test_handles_invalid_vectors_duplicate_ids_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [4.0, 4.0]),
        (3, [1.0, 9.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["shard", "score", "rank"], F.lit("extra"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 5.0)])
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
