from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange
from adloom.sources.day_folders import GZIP_TEXT, DayFolders
from adloom.sources.feature_schema import Feature, FeatureSchema, FeatureType
from adloom.sources.state_table import StateTable
from adloom.sources.tables import (
    get_day_range,
    create_literal_df,
    read_table,
    count_rows_per_day,
    table_path,
)
from adloom.sources.workspace import (
    ScratchSpace,
    resolve_output_dir,
    get_checkpoint_dir,
)
from adloom.streaming.logs import stream_daily_counts
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    make_log_row,
    write_table,
)

LINES_SCHEMA = "day date, line string"


def test_day_range_prunes_log_partitions(spark, tmp_path):
    unpartitioned_dir = write_table(
        tmp_path / "flat",
        "push_log",
        [make_log_row(n, uid=str(n)) for n in (-40, -2, -1, 0, 30, 31, 32)],
    )
    path = table_path(str(tmp_path), "push_log")
    read_table(spark, unpartitioned_dir, "push_log").write.partitionBy(
        "year", "month", "day"
    ).parquet(path)
    days = DayRange(day(-1), day(31))
    # Add an invalid Parquet file so the read fails unless its partition is pruned.
    Path(path, "year=2024/month=02/day=02/part-bad.parquet").write_text("broken")

    pruned_df = read_table(spark, str(tmp_path), "push_log", days)

    assert_same_rows(pruned_df.select("uid"), [("-1",), ("0",), ("30",), ("31",)])
    Path(path, "year=2024/month=01/day=20").mkdir()
    assert get_day_range(
        spark, str(tmp_path), "push_log", DayRange(day(-9), day(25))
    ) == DayRange(day(-2), day(0))
    assert not get_day_range(
        spark, str(tmp_path), "push_log", DayRange(day(5), day(25))
    )
    assert count_rows_per_day(spark, str(tmp_path), "push_log", days) == {
        day(n): 1 for n in (-1, 0, 30, 31)
    }


def test_reads_tables_from_catalog(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "push_log",
        [make_log_row(n, deviceid="d", show_type="1") for n in (0, 1)],
    )
    spark.sql(f"CREATE DATABASE ads LOCATION '{tmp_path}/ads'")
    log_df = read_table(spark, data_dir, "push_log")
    log_df.withColumn("extra", F.lit(1)).write.partitionBy(
        "year", "month", "day"
    ).saveAsTable("ads.push_log")

    assert_same_rows(
        read_table(spark, "catalog:ads", "push_log", DayRange.of(day(1))),
        log_df.filter("day = '02'"),
    )
    assert_same_rows(
        stream_daily_counts(spark, "catalog:ads"),
        [(day(n), "d", 1, 0, 0) for n in (0, 1)],
    )


def test_write_overwrites_only_requested_partitions_including_empty_days(
    spark, tmp_path
):
    partitions = DayFolders(spark, str(tmp_path), "day", GZIP_TEXT)
    partitions.write(
        create_literal_df(
            spark,
            [(day(0), "a"), (day(1), "b"), (day(1), ""), (day(2), "x")],
            LINES_SCHEMA,
        ),
        ALL_DAYS,
    )
    assert partitions.finished_days() == set()
    partitions.mark(partitions.days())

    partitions.write(
        create_literal_df(spark, [(day(1), "c")], LINES_SCHEMA),
        DayRange(day(1), day(2)),
    )

    assert partitions.finished_days() == {day(0)}
    assert_same_rows(
        partitions.read(LINES_SCHEMA, partitions.days()), [(day(0), "a"), (day(1), "c")]
    )


def test_completed_partition_without_data_files_reads_as_empty(spark, tmp_path):
    partitions = DayFolders(spark, str(tmp_path), "day", GZIP_TEXT)
    partitions.mark([day(0)])
    assert (
        partitions.read(LINES_SCHEMA, [day(0)]).collect()
        == partitions.read(LINES_SCHEMA, []).collect()
        == []
    )


def test_failed_write_leaves_state_table_unchanged(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id bigint")
    assert not table.exists and table.read().isEmpty()
    table.replace(spark.range(2), step=1)

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), step=2
        )

    reopened = StateTable(spark, str(tmp_path), "id bigint")
    assert reopened.progress == {"step": 1}
    for step in (2, 3, 4):
        reopened.replace(reopened.read().selectExpr("id + 1 AS id"), step=step)
    assert_same_rows(reopened.read(), [(3,), (4,)])
    assert len(list(tmp_path.glob("data/*/*"))) == 2


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id bigint")
    partition_col = (F.col("id") % 2).cast("string")
    table.replace_parts(spark.range(4), partition_col, {"0", "1"})
    even_partition_mtimes = get_file_mtimes(tmp_path / "data/part=0")

    table.replace_parts(
        table.read({"1"}).selectExpr("id + 10 AS id"), partition_col, {"1"}
    )

    assert_same_rows(table.read(), [(0,), (2,), (11,), (13,)])
    assert get_file_mtimes(tmp_path / "data/part=0") == even_partition_mtimes


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(resolve_output_dir(spark, None, "job")).parent == checkpoint_dir
    with ScratchSpace(spark) as scratch:
        assert scratch.save(spark.range(3), "numbers").count() == 3
        assert list(checkpoint_dir.glob("adloom-scratch-*/numbers"))
    assert not list(checkpoint_dir.glob("adloom-scratch-*"))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_feature_type_parsing_is_case_insensitive():
    assert FeatureType.parse("long") == FeatureType("LONG")
    assert FeatureType.parse("Array<String>") == FeatureType("STRING", 50)
    assert FeatureType.parse("ARRAY<FLOAT>(3)") == FeatureType("FLOAT", 3)


@pytest.mark.parametrize(
    "text", ["", "DOUBLE", "ARRAY<INT>", "ARRAY<LONG>(x)", "STRING(3)"]
)
def test_rejects_unknown_feature_types(text):
    with pytest.raises(ValueError, match="Unknown feature type"):
        FeatureType.parse(text)


def test_rejects_schema_with_non_contiguous_positions():
    with pytest.raises(ValueError, match="without gaps"):
        FeatureSchema((Feature("a", 0), Feature("b", 2)))
