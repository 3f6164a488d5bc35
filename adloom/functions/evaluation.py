"""Helpers that prevent repeated evaluation of an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its nested lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column used in downstream filters or joins, evaluating it once per row.

    With a plain ``withColumn``, the optimiser would inline the expression into each filter. It cannot push the
    predicate down through a generator, hence the single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))
