from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from adloom.llm.queries import SEQUENCE_TOKENS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_packing import expected_pieces


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    # This is a fake password used only for testing.
    text_with_secret = f"{generate_text(rng, 150)} password=Xk29sLq0vB"
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        clean_texts[2].upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["src1", "b", None]))
        for doc_id, text in enumerate(texts)
    ]
    documents(spark, rows + rows[:3], "kept secrets rate").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    filtered, deduplicated, redacted, mixed = (
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_output in (filtered, deduplicated, redacted, mixed):
        assert tuple(stage_output.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
    assert sorted(filtered["doc_id"].to_pylist()) == sorted([*range(63), 0, 1, 2])
    assert sorted(deduplicated["doc_id"].to_pylist()) == list(range(61))
    expected = [
        *clean_texts,
        text_with_secret.replace("password=Xk29sLq0vB", "[REDACTED]"),
    ]
    assert [
        (row["text"], row["n_chars"]) for row in redacted.sort_by("doc_id").to_pylist()
    ] == [(x, len(x)) for x in expected]
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert max(copy_counts.values()) > 1 and set(mixed["text"].to_pylist()) < set(
        expected
    )
    assert Counter(row.doc_id for row in packed if row.start == 0) == copy_counts


def test_packing_preserves_all_token_ids(spark):
    rows = (
        list(enumerate([generate_text(random.Random(2), 3000), *EDGE_CASE_TEXTS])) * 2
    )
    packed = corpus_pipeline.pack(spark, documents(spark, rows), "").collect()
    piece_counts = Counter(
        (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.ids))
        for row in packed
    )
    assert piece_counts == Counter(expected_pieces(rows, SEQUENCE_TOKENS))
    positions = [
        (row.sequence_id, row.offset + i) for row in packed for i in range(row.length)
    ]
    assert (
        len(set(positions)) == len(positions)
        and max(offset for _, offset in positions) < SEQUENCE_TOKENS
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
