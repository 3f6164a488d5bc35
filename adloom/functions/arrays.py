"""Array expressions: literals, selection by index, padding and masks."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from adloom.functions.evaluation import let
from adloom.functions.text import PLACEHOLDER


def constant(value: Sequence, data_type: DataType | str) -> Column:
    """Build a possibly nested array from a single literal. ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(value), default=str)), data_type)


def take_elements(values: Column, indices: Sequence[int]) -> Column:
    """Select the elements at the zero-based ``indices``."""
    indices_col = constant(indices, "array<int>")
    return let(
        values, lambda array: F.transform(indices_col, lambda index: array[index])
    )


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def pad_array(values: Column, length: int) -> Column:
    """Right-pad a string array of at most ``length`` elements with the placeholder. A null array is all padding."""
    padded = F.concat(
        values, F.array_repeat(F.lit(PLACEHOLDER), length - F.size(values))
    )
    return F.coalesce(padded, F.array_repeat(F.lit(PLACEHOLDER), length))


def padding_mask(values: Column) -> Column:
    """Return a mask that is 0 where a string array holds the placeholder and 1 elsewhere."""
    return F.transform(values, lambda value: (value != PLACEHOLDER).cast("float"))
