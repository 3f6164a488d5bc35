from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from adloom.session import BROADCAST_VECTOR_BYTES, HOT_KEY_ROWS, build_session
from adloom.sources.tables import SCHEMAS
from tests.support import load_table, get_shared_data_dir, write_table

_STATIC_TABLES = ("feature_schema", "token_vectors", "dense_layers")
_NON_NULLABLE_COLUMNS = {
    "year",
    "month",
    "day",
    "snap_day",
    "idx_date",
    "pred_day",
    "line",
    "task",
    "finished_at",
}
# Synthetic edge-case strings.
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "_",
    "a\tb",
    "a\nb\r",
    'say "hi" \\ \x01\x1f\x7f',
    "x\x02y",
    "😀广告é",
    "￮",
    "1e2 ",
    "-NaN",
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a non-UTC time zone, since results must not depend on the time zone."""
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("adloom tests", local_cores=4, config=config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test."""
    overridden_keys = []

    def override_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield override_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(set_conf: Callable[[str, object], None]) -> None:
    """Force the large-table code paths on small data: salted joins, no broadcast joins, and vector lookup by join."""
    set_conf(HOT_KEY_ROWS.key, 5)
    set_conf(BROADCAST_VECTOR_BYTES.key, 150_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write multi-file copies of the test tables with injected nulls, edge-case strings and duplicate rows."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for name in SCHEMAS:
        table = load_table(get_shared_data_dir("sf0.01"), name)
        if name in _STATIC_TABLES:
            write_table(data_dir, name, table)
            continue
        rows = table.to_pylist()
        for field in table.schema:
            if field.name not in _NON_NULLABLE_COLUMNS:
                edge_case_values = (
                    (None, *_EDGE_CASE_TEXTS) if field.type == pa.string() else (None,)
                )
                for row in rng.sample(rows, len(rows) // 50):
                    row[field.name] = rng.choice(edge_case_values)
        rows += rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * 30
        for file_index in range(3):
            write_table(
                data_dir, name, pa.Table.from_pylist(rows[file_index::3], table.schema)
            )
    return str(data_dir)
