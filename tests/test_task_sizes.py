"""Test that jobs that explode rows into counters minimize shuffles and size partitions by the exploded row count."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from adloom.plans import profile_store
from adloom.sources.day_folders import FileFormat
from adloom.sources.workspace import ScratchSpace
from tests.support import key, make_log_row, write_table


@pytest.fixture
def hundred_devices(tmp_path) -> str:
    write_table(
        tmp_path,
        "profile_lines",
        [{"snap_day": key(0), "line": 'old\t\t{"imp":{"cnt":1}}'}],
    )
    return write_table(
        tmp_path,
        "push_log",
        [make_log_row(1, deviceid=f"d{n}", show_type="1") for n in range(100)],
    )


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    original_writer, plans = FileFormat.writer, []

    def capture_plan(file_format, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_writer(file_format, df)

    monkeypatch.setattr(FileFormat, "writer", capture_plan)
    return plans


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_snapshot_partition_count_scales_with_number_of_counters(
    spark, hundred_devices, set_conf, monkeypatch
):
    set_conf("spark.adloom.rowsPerTask", 50)
    original_save, sizes = ScratchSpace.save, []
    monkeypatch.setattr(
        ScratchSpace,
        "save",
        lambda *args: sizes.append(get_max_partition_size(args[1]))
        or original_save(*args),
    )
    assert (
        profile_store.profile_snapshots_from_documents(spark, hundred_devices).count()
        == 601
    )
    assert max(sizes) <= 100


def test_daily_documents_shuffle_before_exploding_counters(
    spark, hundred_devices, written_plans
):
    assert profile_store.profile_daily_documents(spark, hundred_devices).count() == 100
    [plan] = written_plans
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_daily_counts_shuffle_before_exploding_counters(
    spark, hundred_devices, written_plans
):
    assert profile_store.profile_daily_counts(spark, hundred_devices).count() == 600
    [plan] = written_plans
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_catch_up_evicts_without_joining_counters(
    spark, hundred_devices, written_plans
):
    assert profile_store.profile_catch_up(spark, hundred_devices).count() == 601
    assert written_plans
    assert not any("Join" in plan for plan in written_plans)
