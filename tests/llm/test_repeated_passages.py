from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm.anchors import cut_segments
from adloom.llm.batches import flatten_to_bytes
from adloom.llm.collection_bwt import build_bwt, recover_suffix_array
from adloom.llm.queries import repeated_passages
from adloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    load_table,
    collect_rows,
    get_shared_data_dir,
)

CORPUS_STRATEGY = st.lists(
    st.text("ab", max_size=40) | st.text(max_size=12), min_size=1, max_size=8
)


def reference_repeated_passages(
    rows: list[tuple], window_size: int
) -> dict[int | None, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            kept_bytes,
        )
    return results


@settings(deadline=None)
@given(CORPUS_STRATEGY)
def test_bwt_suffix_array_and_lcp_match_naive_suffix_sort(texts):
    data, offsets = flatten_to_bytes(pa.array(texts))
    encoded = [text.encode() for text in texts]
    suffixes = sorted(
        (doc[pos:], doc_index, pos)
        for doc_index, doc in enumerate(encoded)
        for pos in range(len(doc) + 1)
    )
    bwt, lcp = build_bwt(data, offsets)
    alphabet = [None, *sorted(set(data))]
    assert [alphabet[symbol] for symbol in bwt] == [
        encoded[doc_index][pos - 1] if pos else None for _, doc_index, pos in suffixes
    ]
    assert recover_suffix_array(bwt, offsets).tolist() == [
        offsets[doc_index] + pos for _, doc_index, pos in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


@settings(deadline=None)
@given(CORPUS_STRATEGY, st.integers(1, 12))
def test_segments_cover_each_window_once_with_content_defined_anchors(
    texts, anchor_bytes
):
    anchor_by_window = {}
    for text, segments in zip(
        texts, cut_segments(pa.array(texts), 12, anchor_bytes).to_pylist()
    ):
        data, covered_starts = text.encode(), []
        for segment in segments:
            starts = range(segment["offset"], segment["offset"] + segment["n_windows"])
            windows = [data[start : start + 12] for start in starts]
            assert {
                anchor_by_window.setdefault(window, segment["anchor"])
                for window in windows
            } == {segment["anchor"]}
            assert segment["periodic"] or len(set(windows)) == len(windows)
            covered_starts += starts
        assert covered_starts == list(range(len(data) - 11))


@pytest.mark.usefixtures("as_if_large")
def test_passage_removal_matches_brute_force_with_skewed_anchors(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 12_000)
    texts = [
        *(
            f"{generate_text(rng, 20)} {rng.choice([passage, line])} {generate_text(rng, 20)}"
            for _ in range(60)
        ),
        *(long_text, replace_random_words(rng, long_text, 200), long_text),
        *(f"<{passage[:size]}>" for size in (99, 100, 101)),
        *(
            passage[:60],
            passage[60:120],
            "ab" * 60,
            "é" * 51,
            "😀广" * 40 + "告",
            "😀广" * 40 + "呋",
            line * 4,
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[0], rows[60], (None, passage)]
    actual = remove_repeated_passages(
        documents(spark, rows, "rank bytes kept start"), crowded_segments=3
    ).collect()
    expected = reference_repeated_passages(rows, 100)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_bytes, row.removed, bytes(row.kept)) == expected[row.doc_id]


def test_repeated_passages_digests_match_brute_force(spark):
    data_dir = get_shared_data_dir("sf0.001")
    expected = reference_repeated_passages(
        collect_rows(load_table(data_dir, "documents").select(["doc_id", "text"])), 100
    )
    digests = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in expected.items()
    ]
    assert_same_rows(repeated_passages(spark, data_dir), digests)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
