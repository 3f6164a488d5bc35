"""Shingle sets and bottom-k sketches for the texts in one batch or tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adloom.llm.batches import (
    EncodedWords,
    hash_texts,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)

SKETCH_TYPE = "n_shingles long, fingerprint binary, sketch array<long>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 4_000_000
_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    ``miss_rate`` is the probability that sketches of ``sketch_size`` values reject a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-5

    @property
    def least_estimate(self) -> float:
        """Minimum Jaccard estimate for a pair to be verified, from the binomial distribution of shared values."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1) / size


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, sorted per text, and the size of each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    # Separate texts with ``width`` zeros, which also pad the single shingle of a short text.
    starts = lengths_to_offsets(words.lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.lengths)] = hash_texts(
        words.vocabulary
    )[words.ids]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    hashes = mix64(window_hashes[concat_ranges(starts[:-1], counts)]).view(np.int64)
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    text_indices = lengths_to_parent_indices(counts)
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Return the size, 128-bit fingerprint and bottom-k sketch of each text's shingle set."""
    hashes, sizes = shingle_sets(texts, similarity.shingle_words)
    offsets = lengths_to_offsets(sizes)
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    fingerprints = pa.array(
        map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])), pa.binary()
    )
    sketches = list_array(
        hashes[concat_ranges(offsets[:-1], sketch_sizes)], sketch_sizes
    )
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, sketches], ["n_shingles", "fingerprint", "sketch"]
    )


def pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes (zero diagonal), using posting lists with at least two entries."""
    value_ids = pa.array(values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(value_ids) > 1
    rows = lengths_to_parent_indices(sizes)[is_shared[value_ids]]
    columns = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    n_posting_lists = int(is_shared.sum())
    block_size = _MATRIX_CELLS // len(sizes)
    for block_start in range(0, n_posting_lists, block_size):
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        incidence = np.zeros(
            (len(sizes), min(block_size, n_posting_lists - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes


def has_candidate_match(
    sketches: pa.ListArray, groups: np.ndarray, sketch_size: int, min_estimate: float
) -> np.ndarray:
    """Flag sketches whose Jaccard estimate with any sketch from another group is at least ``min_estimate``."""
    values = sketches.flatten().to_numpy()
    sizes = sketches.value_lengths().to_numpy()
    has_min_overlap = pairwise_intersection_sizes(
        values, sizes
    ) >= min_estimate * np.maximum.outer(sizes, sizes)
    candidates = np.triu(has_min_overlap & (groups[:, None] != groups))
    sketch_matrix = np.full((len(sizes), sketch_size), _MISSING_HASH)
    sketch_matrix[np.arange(sketch_size) < sizes[:, None]] = values
    has_match = np.zeros(len(sizes), bool)
    for row in np.flatnonzero(candidates.any(axis=1)):
        candidate_rows = np.flatnonzero(candidates[row] & ~(has_match & has_match[row]))
        if len(candidate_rows):
            matched_rows = candidate_rows[
                estimate_jaccard(sketch_matrix[row], sketch_matrix[candidate_rows])
                >= min_estimate
            ]
            has_match[matched_rows] = True
            has_match[row] |= len(matched_rows) > 0
    return has_match


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate each pair's Jaccard similarity as the fraction of its union's k smallest values in both sketches."""
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    is_valid = merged != _MISSING_HASH
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_union_sketch = is_valid & (np.cumsum(~is_duplicate, axis=1) <= len(sketch))
    return (in_union_sketch & is_duplicate).sum(axis=1) / (
        in_union_sketch & ~is_duplicate
    ).sum(axis=1)


def find_component_roots(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return the smallest index in each text's connected component.

    Edges are based on the exact Jaccard similarity of the full shingle sets. Each text must have at least one word.
    """
    hashes, sizes = shingle_sets(texts, similarity.shingle_words)
    intersection_sizes = pairwise_intersection_sizes(hashes, sizes)
    adjacency = 100 * intersection_sizes >= similarity.percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    roots = np.arange(len(sizes))
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]
