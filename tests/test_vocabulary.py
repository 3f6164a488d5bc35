from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from adloom.plans import embeddings, vocabulary
from adloom.plans.vocabulary_sql import TOKEN_VOCABULARY_SQL
from adloom.sources import model_text
from adloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    copy_tables,
    key,
    load_table,
    report,
    collect_rows,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def tokens(rough_data) -> list[dict]:
    return run_sql(TOKEN_VOCABULARY_SQL, rough_data).to_pylist()


def write_single_slot_samples(data_dir, fields: list[str]) -> str:
    write_table(
        data_dir,
        "feature_schema",
        [{"name": "s", "pos": 0, "type_text": "STRING", "is_slot": True}],
    )
    return write_table(
        data_dir,
        "rank_samples",
        [{"idx_date": key(0), "is_click": 0, "features": f} for f in fields],
    )


def test_size_estimates_cover_every_slot(spark, rough_data, tokens):
    distinct_counts = Counter(row["slot"] for row in tokens) + Counter(
        {"(all)": len(tokens)}
    )
    n_samples = sum(row["n_samples"] for row in tokens) // 378
    result = vocabulary.vocabulary_size_approx(spark, rough_data).collect()
    assert {row.slot: row.n_distinct for row in result} == pytest.approx(
        dict(distinct_counts), rel=0.03
    )
    assert Counter(row.n_occurrences for row in result) == {
        n_samples: 378,
        378 * n_samples: 1,
    }


def test_size_estimates_are_zero_without_samples(spark, rough_data, tmp_path):
    copy_tables(rough_data, tmp_path, "feature_schema")
    result = vocabulary.vocabulary_size_approx(
        spark, write_table(tmp_path, "rank_samples", [])
    )
    assert_same_rows(result.drop("slot"), [(0, 0)] * 379)


def test_token_ids_are_unique_uniform_and_depend_only_on_token_text(spark, tmp_path):
    fields = [
        "",
        "a",
        "A",
        "x" * 5000 + "1",
        "x" * 5000 + "2",
        *map(str, range(20_000)),
    ]
    full_mapping = dict(
        vocabulary.token_hash_ids(
            spark, write_single_slot_samples(tmp_path / "many", fields)
        )
        .drop("n_samples")
        .collect()
    )
    subset_mapping = dict(
        vocabulary.token_hash_ids(
            spark, write_single_slot_samples(tmp_path / "few", fields[:3])
        )
        .drop("n_samples")
        .collect()
    )

    ids = np.array(list(full_mapping.values()))
    assert len(set(ids)) == len(fields) and ids.min() >= 0
    assert [(ids >> bit & 1).mean() for bit in range(63)] == pytest.approx(
        [0.5] * 63, abs=0.02
    )
    assert subset_mapping.items() <= full_mapping.items()


def test_new_token_embeddings_are_reproducible_normally_distributed_and_inserted_once(
    spark, rough_data, tokens, tmp_path
):
    saved_vectors = load_table(rough_data, "token_vectors")
    existing_tokens = set(saved_vectors["token"].to_pylist())
    first_run_rows = collect_rows(
        embeddings.embedding_init_new_tokens(spark, rough_data, out_dir=str(tmp_path))
    )

    rerun_df = embeddings.embedding_init_new_tokens(
        spark, rough_data, out_dir=str(tmp_path)
    )

    assert_same_rows(rerun_df, first_run_rows)
    new_tokens = [
        (row["token"], row["n_samples"])
        for row in tokens
        if row["token"] not in existing_tokens
    ]
    assert_same_rows(rerun_df.drop("emb"), new_tokens)
    vectors = np.array([emb for _, emb, _ in first_run_rows])
    assert len(np.unique(vectors, axis=0)) == len(vectors)
    stats = [vectors.mean(), vectors.std(), (abs(vectors + 1) < 1).mean()]
    assert stats == pytest.approx([-1, 1, 0.6827], abs=2.5 / np.sqrt(vectors.size))
    assert np.corrcoef(vectors.T) == pytest.approx(np.eye(9), abs=0.1)
    dictionary_df = embeddings.open_working_dictionary(spark, str(tmp_path)).read()
    assert dictionary_df.count() == len(existing_tokens) + len(new_tokens)
    assert (
        read_table(spark, rough_data, "token_vectors")
        .exceptAll(dictionary_df)
        .isEmpty()
    )


def test_last_seen_merge_is_idempotent(spark, rough_data, tmp_path):
    embeddings.vocabulary_last_seen_merge(spark, rough_data, out_dir=str(tmp_path))
    first_run_rows = collect_rows(
        embeddings.open_working_dictionary(spark, str(tmp_path)).read()
    )

    rerun_df = embeddings.vocabulary_last_seen_merge(
        spark, rough_data, out_dir=str(tmp_path)
    )

    assert_same_rows(rerun_df.select("change").distinct(), [("kept",)])
    dictionary_df = embeddings.open_working_dictionary(spark, str(tmp_path)).read()
    assert_same_rows(dictionary_df, first_run_rows)
    saved_df = read_table(spark, rough_data, "token_vectors")
    assert (
        saved_df.drop("last_seen").exceptAll(dictionary_df.drop("last_seen")).isEmpty()
    )


def test_vocabulary_size_limit_breaks_last_seen_ties_by_id(spark, tmp_path):
    last_seen_days = {9: 3, 2**63 - 1: 2, 2**63 - 2: 2, 5: 2, 1: 1}
    rows = [
        {"sign": sign, "token": str(sign), "last_seen": datetime(2024, 1, n)}
        for sign, n in last_seen_days.items()
    ]
    retained_df = embeddings.vocabulary_restrict(
        spark, write_table(tmp_path, "token_vectors", rows), 3, str(tmp_path)
    )
    assert_same_rows(retained_df.select("sign"), [(9,), (5,), (2**63 - 2,)])
    assert report(tmp_path, "restriction") == {
        "kept": 3,
        "dropped": 2,
        "oldest_kept": "2024-01-02 00:00:00",
    }
    assert len(load_table(str(tmp_path), "token_vectors")) == 5


def test_embedding_dump_writes_ids_and_values_without_scientific_notation(
    spark, tmp_path
):
    vector = [
        float(np.float32(value)) for value in (0.1, -2, 0, 3e38, -1e-7, 5, 6, 7, 8)
    ]
    data_dir = write_table(
        tmp_path,
        "token_vectors",
        [{"sign": sign, "emb": vector} for sign in (0, 2**63 - 1)],
    )
    for _ in range(2):
        dump_df = embeddings.embedding_dump(spark, data_dir, str(tmp_path / "out"))
    preview_df = embeddings.embedding_dump(
        spark, data_dir, str(tmp_path / "out"), preview=True
    )

    assert_same_rows(dump_df.drop("line"), [(0, vector), (2**63 - 1, vector)])
    assert all(
        re.fullmatch(r"\d+( -?\d+\.\d{16}){9}", row.line) for row in dump_df.collect()
    )
    assert_same_rows(preview_df.drop("line"), [(None, vector)] * 2)


def test_token_export_round_trips(spark, tmp_path):
    fields = ["a\tb", "c\nd\r", "\\t", ""]
    write_table(
        tmp_path,
        "token_vectors",
        [{"sign": 4, "token": "s\x01\x01a\tb", "emb": [0.2500001] * 9}],
    )
    embeddings.embedding_export_seen(
        spark,
        write_single_slot_samples(tmp_path, fields),
        out_dir=str(tmp_path / "out"),
    )
    expected = [
        ("s\x01\x01a\tb", 4, [0.25] * 9),
        *((f"s\x01\x01{field}", None, [0.0] * 9) for field in fields[1:]),
    ]
    assert_same_rows(
        model_text.read_token_export(spark, str(tmp_path / "out/text")), expected
    )
