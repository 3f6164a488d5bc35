"""Exact substring deduplication across a corpus, using suffix arrays built column-wise.

A single suffix array over the whole corpus would need one round per byte of the longest text, each rewriting all
the data. Instead, texts are split into short overlapping segments (see ``anchors``) such that identical windows
share an anchor. Segments are partitioned by anchor into collections of bounded size, and each collection gets its
own Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array (see ``collection_bwt``). These identify the
first occurrence of each window; all other occurrences are duplicates. Hashes are only used for partitioning, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.evaluation import let, with_column_evaluated_once
from adloom.llm.anchors import SEGMENTS_TYPE, cut_segments
from adloom.llm.batches import (
    flatten_to_bytes,
    list_array,
    concat_ranges,
    make_text_udf,
)
from adloom.llm.collection_bwt import build_bwt, recover_suffix_array
from adloom.sources.workspace import ScratchSpace, save_result_table

# An anchor with more distinct segments than this is skewed, and its segments are split again using longer anchors.
MAX_SEGMENTS_PER_ANCHOR = 4000
_SEGMENTS_PER_COLLECTION = 1000
_DOCUMENT_KEY = ["rank", "variant"]


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = 100,
    crowded_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a window of ``window_bytes`` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Windows are
    compared on the original input, may overlap, and never cross document boundaries. Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, each with a ``start`` and an exclusive ``end``) and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a UTF-8 character.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts sharing an id are ordered by hash. Other columns are ignored, and empty input
    produces an empty result.
    """
    if window_bytes < 2:
        raise ValueError("A window must have at least two bytes.")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(
        "doc_id", rank.alias("rank"), F.hash(data).alias("variant"), data.alias("bytes")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = _find_candidate_segments(texts, window_bytes, scratch)
        candidate_docs = (
            candidates.hint("shuffle_hash")
            .join(texts, _DOCUMENT_KEY)
            .withColumn("start", F.lit(0))
        )
        segments = reduce(
            DataFrame.unionByName,
            _split_skewed_anchors(
                candidate_docs, window_bytes, crowded_segments, scratch
            ),
        )
        spans = save_result_table(
            _find_duplicate_spans(
                candidates,
                _find_first_occurrences(segments, window_bytes),
                window_bytes,
            ),
            "repeats",
        )

    removed = F.coalesce("removed", F.array())
    joined = texts.join(spans.hint("shuffle_hash"), _DOCUMENT_KEY, "left").withColumn(
        "removed", removed
    )
    remaining_bytes = let(
        F.col("bytes"), lambda data: _remove_spans(data, F.col("removed"))
    )
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "removed",
        remaining_bytes.alias("kept"),
    )


def _anchor_lengths(window_bytes: int) -> tuple[int, ...]:
    """Return the anchor length for each level, shortest first.

    Shorter anchors produce fewer segments. The last spans the whole window, so each anchor has one distinct segment.
    """
    return (
        max(window_bytes // 3 - 1, 1),
        window_bytes - window_bytes // 12 - 1,
        window_bytes,
    )


def _segment_text(window_bytes: int, anchor_bytes: int) -> Column:
    return make_text_udf(
        partial(cut_segments, window_bytes=window_bytes, anchor_bytes=anchor_bytes),
        SEGMENTS_TYPE,
    )(F.col("bytes"))


def _find_candidate_segments(
    texts: DataFrame, window_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once. Only these can contain duplicates."""
    segments = texts.select(
        *_DOCUMENT_KEY,
        _segment_text(window_bytes, _anchor_lengths(window_bytes)[0]).alias("segments"),
    )
    with ScratchSpace(texts.sparkSession) as count_scratch:
        occurrences = count_scratch.save(
            segments.select(*_DOCUMENT_KEY, F.inline("segments")), "places"
        )
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum(1 + F.col("periodic").cast("int")).alias("n")
        )
        repeated_anchors = count_scratch.save(
            anchor_counts.filter("n > 1").select("anchor"), "recurring"
        )
        candidates_by_doc = occurrences.join(
            repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        ).groupBy(*_DOCUMENT_KEY)
        segment_set = F.collect_set(F.struct("anchor", "offset", "n_windows")).alias(
            "segments"
        )
        return scratch.save(candidates_by_doc.agg(segment_set), "suspects")


def _split_skewed_anchors(
    candidate_docs: DataFrame,
    window_bytes: int,
    max_segments: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments covering all candidate windows, at most ``max_segments`` per anchor."""
    segments = scratch.save(
        _deduplicate_segments(candidate_docs, window_bytes), "segments-0"
    )
    for level, anchor_bytes in enumerate(_anchor_lengths(window_bytes)[1:], start=1):
        anchor_counts = segments.groupBy("anchor").count()
        skewed_anchors = scratch.save(
            anchor_counts.filter(F.col("count") > max_segments).select("anchor"),
            f"crowded-{level}",
        )
        if not skewed_anchors.count():
            break
        yield segments.join(skewed_anchors, "anchor", "left_anti")
        resegmented = segments.join(skewed_anchors, "anchor").withColumn(
            "segments", _segment_text(window_bytes, anchor_bytes)
        )
        segments = scratch.save(
            _deduplicate_segments(resegmented, window_bytes), f"segments-{level}"
        )
    yield segments


def _deduplicate_segments(segmented_texts: DataFrame, window_bytes: int) -> DataFrame:
    """Extract ``segments`` from ``bytes`` and keep the earliest copy of each.

    Later copies cannot contain the first occurrence of a window.
    """

    def extract_segment(data: Column, segment: Column) -> Column:
        segment_bytes = F.substring(
            data, segment.offset + 1, segment.n_windows + window_bytes - 1
        )
        start = F.col("start") + segment.offset
        return F.struct(
            segment.anchor.alias("anchor"),
            start.alias("start"),
            segment_bytes.alias("bytes"),
        )

    segments = let(
        F.col("bytes"),
        lambda data: F.transform(
            "segments", lambda segment: extract_segment(data, segment)
        ),
    )
    grouped = segmented_texts.select(*_DOCUMENT_KEY, F.inline(segments)).groupBy(
        "anchor", "bytes"
    )
    return grouped.agg(F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place")).select(
        "anchor", "bytes", "place.*"
    )


def _find_first_occurrences(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ``bounds`` of each run of windows with no earlier occurrence in the corpus."""

    def search_collection(collection: pa.Table) -> pa.Table:
        collection = collection.sort_by(
            [(column, "ascending") for column in (*_DOCUMENT_KEY, "start")]
        )
        data, offsets = flatten_to_bytes(collection["bytes"].combine_chunks())
        bwt, lcp = build_bwt(data, offsets)
        n_empty_suffixes = len(collection)
        suffix_array = recover_suffix_array(bwt, offsets)[n_empty_suffixes:]
        group_starts = np.flatnonzero(lcp[n_empty_suffixes:] < window_bytes)
        is_first = np.zeros(len(data), bool)
        is_first[np.minimum.reduceat(suffix_array, group_starts)] = True
        is_first[
            concat_ranges(
                offsets[1:] - window_bytes + 1,
                np.full(n_empty_suffixes, window_bytes - 1),
            )
        ] = False

        run_edges = np.flatnonzero(np.diff(is_first, prepend=False))
        segment_indices = np.searchsorted(offsets, run_edges, side="right") - 1
        bounds = (
            run_edges
            - offsets[segment_indices]
            + collection["start"].to_numpy()[segment_indices]
        ).astype(np.int32)
        counts = np.bincount(segment_indices, minlength=len(collection))
        return collection.select(_DOCUMENT_KEY).append_column(
            "bounds", list_array(bounds, counts)
        )

    n_collections = segments.count() // _SEGMENTS_PER_COLLECTION + 1
    bucketed = segments.withColumn(
        "collection", F.pmod(F.xxhash64("anchor"), F.lit(n_collections))
    )
    return bucketed.groupBy("collection").applyInArrow(
        search_collection, "rank long, variant int, bounds array<int>"
    )


def _find_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    First occurrences are a subset of the candidates, so their combined sorted bounds pair up into runs of duplicates.
    """

    def bounds_to_spans(bounds: Column) -> Column:
        start_indices = F.filter(
            F.sequence(F.lit(0), F.size(bounds) - 1, F.lit(2)),
            lambda i: bounds[i] < bounds[i + 1],
        )
        return F.transform(
            start_indices, lambda i: _span(bounds[i], bounds[i + 1] + window_bytes - 1)
        )

    def merge_spans(spans: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
        )
        last_spans = F.filter(
            spans,
            lambda span, i: (i == F.size(spans) - 1)
            | (span.end < F.get(spans, i + 1).start),
        )
        return F.zip_with(
            first_spans, last_spans, lambda first, last: _span(first.start, last.end)
        )

    candidate_bounds = F.flatten(
        F.transform(
            "segments",
            lambda segment: F.array(segment.offset, segment.offset + segment.n_windows),
        )
    )
    all_bounds = candidates.select(
        *_DOCUMENT_KEY, candidate_bounds.alias("bounds")
    ).union(first_occurrences)
    sorted_bounds = all_bounds.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("bounds"))).alias("bounds")
    )
    spans = with_column_evaluated_once(
        sorted_bounds, "removed", let(bounds_to_spans(F.col("bounds")), merge_spans)
    )
    return spans.filter(F.size("removed") > 0).drop("bounds")


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. The string casts are safe: they neither validate nor alter bytes."""
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
