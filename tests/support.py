"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.sources.tables import SCHEMAS

BASE_DATE = date(2024, 1, 1)

Rows = DataFrame | pa.Table | Sequence[tuple]


def get_shared_data_dir(name: str) -> str:
    """Return the path of a prebuilt test dataset, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def day(day_offset: int) -> date:
    return BASE_DATE + timedelta(days=day_offset)


def key(day_offset: int) -> str:
    return day(day_offset).strftime("%Y%m%d")


def make_log_row(day_offset: int, **columns: object) -> dict:
    """Build a log row whose arrival date is ``day_offset`` days after ``BASE_DATE``."""
    date_key = key(day_offset)
    return {
        "year": date_key[:4],
        "month": date_key[4:6],
        "day": date_key[6:],
        **columns,
    }


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> str:
    """Append ``rows`` as a new Parquet file to a table in ``data_dir``; columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def load_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def copy_tables(source_dir: str, target_dir: Path, *names: str) -> str:
    for name in names:
        write_table(target_dir, name, load_table(source_dir, name))
    return str(target_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, Sequence):
        return list(result)
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{str(actual_row)[:2000]}\n  expected\n{str(expected_row)[:2000]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def report(out_dir: Path, name: str) -> dict | list:
    return json.loads((out_dir / "reports" / f"{name}.json").read_text())


def get_file_mtimes(root_dir: Path) -> dict[str, int]:
    """Map each file under ``root_dir`` to its modification time, for checking that a run did not modify it."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def list_completed_days(table_dir: Path) -> list[str]:
    return sorted(marker.parent.name[-8:] for marker in table_dir.glob("*=*/_SUCCESS"))


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((margins > 0) + 0.5 * (margins == 0)).mean())


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        math.inf if math.isnan(value) else float(f"{value:.9g}")
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
