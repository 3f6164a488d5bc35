"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Follows Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) computation of Cox, Garofalo, Rosone and
Sciortino (2016). Each iteration prepends one symbol to the current suffix of every string and rewrites the partial
BWT and LCP array sequentially. Suffixes are never compared directly.
"""

from __future__ import annotations

import numpy as np


def build_bwt(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT of the strings ``data[offsets[i]:offsets[i + 1]]`` and each row's LCP with the previous row.

    Rows are the sorted suffixes. Empty suffixes come first, ties are broken by string index, and no prefix extends
    past the end of a string. Symbols are 1-based byte ranks, and the sentinel 0 precedes each full string.
    """
    alphabet = np.cumsum(np.bincount(data, minlength=1) > 0)
    lengths = np.diff(offsets)
    symbols = alphabet.astype(np.min_scalar_type(alphabet[-1]))[data]
    max_length = int(lengths.max(initial=0))
    bwt = np.zeros(len(lengths), symbols.dtype)
    lcp = np.zeros(len(lengths) + 1, np.min_scalar_type(max_length))
    rows = positions = np.zeros(0, np.int64)
    for column in reversed(range(max_length)):
        new_ids = np.flatnonzero(lengths == column + 1)
        rows = np.concatenate([new_ids, rows])
        positions = np.concatenate([offsets[new_ids] + column, positions - 1])
        bwt[rows] = new_symbols = symbols[positions]
        symbol_order = np.argsort(new_symbols, kind="stable")
        new_rows, prev_lcp, next_lcp = _extend_suffixes(bwt, lcp, rows, symbol_order)
        rows = new_rows + len(rows)
        positions = positions[symbol_order]

        is_existing = np.ones(len(lcp) + len(rows), bool)
        is_existing[rows] = False
        bwt = _scatter_by_mask(bwt, is_existing[:-1])
        lcp = _scatter_by_mask(lcp, is_existing)
        lcp[rows + 1] = next_lcp[symbol_order]
        lcp[rows] = prev_lcp[symbol_order]
    return bwt, lcp[:-1]


def recover_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the start offset of each row's suffix by traversing all strings backwards with the LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    suffix_array = np.empty(len(bwt), np.int64)
    rows = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    while len(rows):
        suffix_array[rows] = positions
        has_prev_symbol = bwt[rows] > 0
        rows = lf_mapping[rows[has_prev_symbol]]
        positions = positions[has_prev_symbol] - 1
    return suffix_array


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, rows: np.ndarray, symbol_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at ``rows`` (sorted ascending) by prepending their BWT symbols.

    Returns their sorted ranks among all symbols and, in the order of ``rows``, their LCPs with their new previous
    and next neighbours. The neighbours come from the nearest preceding and following rows with the same symbol.
    """
    order = np.argsort(bwt, kind="stable")
    is_active = np.zeros(len(bwt), bool)
    is_active[rows] = True
    sorted_ranks = np.flatnonzero(is_active.take(order))
    ranks = np.empty_like(rows)
    ranks[symbol_order] = sorted_ranks
    prev_rows = order.take(ranks - 1, mode="clip")
    next_rows = order.take(ranks + 1, mode="clip")
    return (
        sorted_ranks,
        _extended_lcp(bwt, lcp, prev_rows, rows),
        _extended_lcp(bwt, lcp, rows, next_rows),
    )


def _extended_lcp(
    bwt: np.ndarray, lcp: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes at rows ``starts`` and ``ends`` after prepending their BWT symbols."""
    # Process the ranges in reverse so that ``reduceat`` does not also scan the gaps between them.
    matches = np.flatnonzero((starts < ends) & (bwt[starts] == bwt[ends]))[::-1]
    new_lcp = np.zeros(len(starts), lcp.dtype)
    new_lcp[matches] = (
        np.minimum.reduceat(
            lcp, np.column_stack([starts[matches], ends[matches]]).ravel() + 1
        )[::2]
        + 1
    )
    return new_lcp


def _scatter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    scattered = np.zeros(len(mask), values.dtype)
    scattered[mask] = values
    return scattered
