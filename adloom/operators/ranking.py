"""Top-n selection for an n too large for ``orderBy().limit()``, whose final stage runs in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HISTOGRAM_BITS = 14


def top_n_with_ties(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending, non-null bigint ``sort_keys``, including ties with the n-th row.

    Avoids sorting or shuffling the rows by locating the n-th key with histograms and filtering on that cutoff.
    """
    if n <= 0:
        return df.limit(0)
    below_cutoff = F.lit(False)
    at_cutoff = F.lit(True)
    for key in sort_keys:
        cutoff, n_below, n_equal = _nth_smallest(
            df.filter(at_cutoff).select(key.alias("key")), n
        )
        below_cutoff |= at_cutoff & (key < cutoff)
        at_cutoff &= key == cutoff
        n -= n_below
        if n >= n_equal:
            break
    return df.filter(below_cutoff | at_cutoff)


def _nth_smallest(keys_df: DataFrame, n: int) -> tuple[int, int, int]:
    """Return the n-th smallest key (the maximum if there are fewer than n) and the counts of smaller and equal keys.

    Each pass splits the remaining range into about 2^14 bins and narrows to one, so five passes cover 64 bits.
    """
    low = -(2**63)
    high = 2**63 - 1
    n_below = 0
    n_equal = 0
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        histogram = keys_df.filter(F.col("key").between(low, high)).groupBy(
            F.shiftright("key", shift)
        )
        bins = sorted(histogram.agg(F.min("key"), F.max("key"), F.count("*")).collect())
        if not bins:
            break
        for bin_number, (_, low, high, n_equal) in enumerate(bins, start=1):
            if n_below + n_equal >= n or bin_number == len(bins):
                break
            n_below += n_equal
    return high, n_below, n_equal
