"""Text segmentation that always places identical byte windows in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer: Roberts et al., 2004), so it
depends only on the window's bytes. A segment is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from adloom.llm.batches import (
    flatten_to_bytes,
    list_array,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

SEGMENTS_TYPE = (
    "array<struct<anchor: long, offset: int, n_windows: int, periodic: boolean>>"
)

# Hash in blocks that fit in the CPU cache, regardless of text length.
_BLOCK_WINDOWS = 16_384
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_segments(texts: pa.Array, window_bytes: int, anchor_bytes: int) -> pa.ListArray:
    """Split each text into segments shorter than twice the window size, with every window in exactly one segment.

    A segment can contain duplicate windows only if it is flagged as ``periodic``.
    """
    data, offsets = flatten_to_bytes(texts)
    changes, anchors, recurrences = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )
    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets, window_ends]))
    text_indices = np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1
    run_lengths = np.where(
        boundaries[:-1] < window_ends[text_indices], np.diff(boundaries), 0
    )

    max_windows = window_bytes - anchor_bytes + 1
    n_segments = -(-run_lengths // max_windows)
    run_indices = lengths_to_parent_indices(n_segments)
    starts = (
        boundaries[run_indices]
        + concat_ranges(np.zeros_like(n_segments), n_segments) * max_windows
    )
    ends = np.minimum(starts + max_windows, boundaries[run_indices + 1])
    fields = {
        "anchor": anchors[np.searchsorted(changes, starts, side="right") - 1].view(
            np.int64
        ),
        "offset": (starts - offsets[text_indices[run_indices]]).astype(np.int32),
        "n_windows": (ends - starts).astype(np.int32),
        "periodic": np.searchsorted(recurrences, starts)
        < np.searchsorted(recurrences, ends),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(
        segments, np.bincount(text_indices[run_indices], minlength=len(texts))
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets of anchor recurrences.

    An anchor recurs when its substring slides out of the window but the next window contains the same hash.
    """
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    recurrences = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS):
        hashes = _substring_hashes(
            data[start : start + _BLOCK_WINDOWS + window_bytes], anchor_bytes
        )
        min_hashes = _sliding_window_reduce(
            hashes, 1, window_bytes - anchor_bytes + 1, np.minimum
        )
        is_run_start = run_start_mask(min_hashes)
        changes.append(start + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[changes[-1] - start])
        recurrences.append(
            start
            + np.flatnonzero(
                (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_run_start[1:]
            )
        )
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    is_run_start = run_start_mask(anchors)
    return changes[is_run_start], anchors[is_run_start], np.concatenate(recurrences)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        return mixed + right

    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    return _sliding_window_reduce(words, width, length, combine) * _HASH_MULTIPLIER


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Combine values for sliding windows of size ``width`` into values for ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
