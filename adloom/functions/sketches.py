"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%; up to about 1,500 values a sketch is small and nearly exact.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null, non-empty values into a sketch."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count of a sketch. The result depends only on the set of input values.

    An unmerged sketch uses an estimator that also depends on insertion order, and therefore on partitioning.
    Merging the sketch with itself disables that estimator.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
