"""Type-driven column cleaning applied to every sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.text import filled, parse_price


def clean_columns(df: DataFrame, prices: Sequence[str] = ()) -> DataFrame:
    """Parse the ``prices`` columns and fill missing values in all other string columns with the placeholder."""
    cleaned = {
        name: filled(F.col(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return df.withColumns(cleaned | {name: parse_price(F.col(name)) for name in prices})
