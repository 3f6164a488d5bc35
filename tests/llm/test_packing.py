from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adloom.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    plan_patterns,
)
from adloom.llm.queries import TOKENIZER_NAME, packed_pieces, packing_manifest
from adloom.llm.tokenizing import TokenizerFile, token_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import (
    assert_same_rows,
    load_table,
    collect_rows,
    get_shared_data_dir,
)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def expected_pieces(rows: list[tuple], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            pieces.append(
                (
                    doc_id,
                    start,
                    len(ids[start : start + max_tokens]),
                    len(ids),
                    ids[start : start + max_tokens].tobytes(),
                )
            )
    return pieces


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, 32):
        assert (
            pattern.size == sum(length * count for length, count in pattern.runs) <= 32
        )
        packed_counts += {
            length: count * pattern.n_sequences for length, count in pattern.runs
        }
    assert packed_counts == histogram


def test_piece_is_assigned_to_shortest_pack_with_capacity():
    assert plan_patterns({7: 1, 6: 2, 3: 1}, 10) == [
        (9, ((6, 1), (3, 1)), 1),
        (7, ((7, 1),), 1),
        (6, ((6, 1),), 1),
    ]


@pytest.mark.parametrize("by_word", [False, True])
def test_token_pieces_match_full_text_tokenization(spark, by_word):
    edge_case_text = "it 's e \u0301 ΟΔΟΣ x<|endoftext|>y <|ENDOFTEXT|> It'S. ÉTÉ!? a.\u0338 1. ... \u00a0 \x85"
    texts = [*EDGE_CASE_TEXTS, edge_case_text, generate_text(random.Random(1), 8000)]
    rows = [*enumerate(texts), (None, "a b"), (3, "one")]
    pieces_df = token_pieces(
        documents(spark, rows, "start ids"),
        TokenizerFile(tokenizer_path(), 1, by_word),
        64,
    )
    assert_same_rows(pieces_df, expected_pieces(rows, 64))


@pytest.mark.usefixtures("as_if_large")
def test_pieces_round_trip_through_packed_sequences(spark):
    rng = random.Random(2)
    rows = [
        *enumerate(generate_text(rng, rng.randint(0, 60)) for _ in range(200)),
        *[(None, "a b")] * 100,
    ]
    pieces_df = token_pieces(
        documents(spark, rows), TokenizerFile(tokenizer_path(), 1, by_word=True), 48
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumns(
            dict.fromkeys(["rank", "slot", "salt", "offset"], F.lit("extra"))
        ),
        48,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df, 48).collect()
    }
    unpacked_pieces = [
        (row.doc_id, row.start, row.length, row.doc_tokens)
        + (
            bytes(
                sequences[row.sequence_id].ids[
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in assigned_df.where("rank = 'extra' AND salt = 'extra'").collect()
    ]
    assert_same_rows(unpacked_pieces, expected_pieces(rows, 48))
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(row.ids) == 4 * (row.n_tokens if row.n_tokens.bit_count() == 1 else 48)
        for row in sequences.values()
    )


def test_packed_pieces_match_reference_with_low_padding(spark):
    data_dir = get_shared_data_dir("sf0.001")
    actual = packed_pieces(spark, data_dir).toArrow()
    pieces = expected_pieces(
        collect_rows(load_table(data_dir, "documents").select(["doc_id", "text"])), 2048
    )
    digests = actual.select(["doc_id", "start", "length", "doc_tokens", "ids_crc32"])
    assert_same_rows(
        digests, [(*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces]
    )
    sequence_lengths = actual.to_pandas().groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.97 * 2048


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        assign_pieces_to_sequences(
            table(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )
