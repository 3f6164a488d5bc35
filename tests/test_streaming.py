"""However files are split into batches, and wherever a stream stops, it ends with the result of all rows at once."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adloom.operators.profiles import ProfileRule
from adloom.sources.state_table import StateTable
from adloom.streaming import logs, logs_sql, model, model_sql, sinks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    day,
    get_file_mtimes,
    key,
    load_table,
    make_log_row,
    report,
    get_shared_data_dir,
    write_table,
)

MODEL_TABLES = ["feature_schema", "token_vectors", "dense_layers"]
STREAMING_CASES = [
    (logs.stream_daily_counts, logs_sql.STREAM_DAILY_COUNTS_SQL, ["push_log"], []),
    (logs.stream_profile_fold, logs_sql.STREAM_PROFILE_FOLD_SQL, ["push_log"], []),
    (
        logs.stream_ctr_samples,
        logs_sql.STREAM_CTR_SAMPLES_SQL,
        ["show_click_log"],
        ["profile_lines"],
    ),
    (
        logs.stream_attribution,
        logs_sql.STREAM_ATTRIBUTION_SQL,
        ["push_log", "conversion_log"],
        [],
    ),
    (model.stream_eval_metrics, model_sql.STREAM_EVAL_METRICS_SQL, ["score_log"], []),
    (
        model.stream_vocabulary_last_seen,
        model_sql.STREAM_VOCABULARY_LAST_SEEN_SQL,
        ["rank_samples"],
        MODEL_TABLES,
    ),
    (
        model.stream_request_scoring,
        model_sql.STREAM_REQUEST_SCORING_SQL,
        ["serving_requests"],
        MODEL_TABLES,
    ),
]


def split_table_into_files(folder: Path, name: str, n_parts: int) -> None:
    """Cut a prepared table into files that arrive one after the other; log days come in order."""
    table = load_table(get_shared_data_dir("sf0.001"), name)
    if "year" in table.column_names:
        table = table.sort_by(
            [(column, "ascending") for column in ("year", "month", "day")]
        )
    size = len(table) // n_parts + 1
    for part in range(n_parts):
        write_table(folder, name, table.slice(part * size, size))
    for second, path in enumerate(sorted((folder / f"{name}.parquet").iterdir())):
        os.utime(path, (second + 1, second + 1))


@pytest.mark.parametrize(
    ("job", "sql", "streamed", "at_rest"),
    STREAMING_CASES,
    ids=[job.__name__ for job, *_ in STREAMING_CASES],
)
def test_a_stream_that_stops_after_writing_a_batch_counts_it_once(
    spark, tmp_path, monkeypatch, job, sql, streamed, at_rest
):
    data = tmp_path / "in"
    options = {"out_dir": str(tmp_path / "out"), "files_per_batch": 1}
    copy_tables(get_shared_data_dir("sf0.001"), data, *at_rest)
    for name in streamed:
        split_table_into_files(data, name, 3)
    run_stream = sinks.run_stream

    def run_and_stop(stream, folder, on_batch):
        def write_and_stop(batch, batch_id):
            on_batch(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

        run_stream(stream, folder, write_and_stop)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(sinks, "run_stream", run_and_stop)
        job(spark, str(data), **options)

    assert_matches_sql(job(spark, str(data), **options), sql, data)


def test_a_label_turns_positive_whichever_side_comes_first(spark, tmp_path):
    def arrive(click: str, conversion: str):
        write_table(tmp_path, "push_log", [make_log_row(0, uid=click, click_type="1")])
        write_table(
            tmp_path,
            "conversion_log",
            [{"affpub": conversion, "aff_id": "157", "day": key(6)}],
        )
        return logs.stream_attribution(spark, str(tmp_path), str(tmp_path / "out"))

    assert_same_rows(arrive(click="a", conversion="b"), [("a", day(0), 1, 0, 0)])
    assert_same_rows(
        arrive(click="b", conversion="a"),
        [("a", day(0), 1, 1, 1), ("b", day(0), 1, 1, 1)],
    )


def test_a_device_can_return_in_a_later_batch_of_its_last_day(spark, tmp_path):
    rule = ProfileRule(contexts=(), decay=0.5, max_idle_days=1)

    def arrive(number: int, *devices: str):
        impressions = [
            make_log_row(number, deviceid=device, show_type="1") for device in devices
        ]
        data = write_table(tmp_path, "push_log", [make_log_row(number), *impressions])
        return logs.stream_profile_fold(
            spark, data, str(tmp_path / "out"), rule=rule
        ).select("deviceid", "weight")

    arrive(0, "returns", "leaves")
    assert arrive(2).isEmpty()
    assert_same_rows(arrive(2, "returns"), [("returns", 1.25)])
    assert_same_rows(arrive(3), [("returns", 0.625)])
    assert_same_rows(
        StateTable(spark, str(tmp_path / "out/profiles"), "deviceid string").read(),
        [("returns",)],
    )


def get_rewritten_partitions(table: Path, before: dict[str, int]) -> set[str]:
    return {
        name.split("/")[0]
        for name, _ in get_file_mtimes(table / "data").items() ^ before.items()
    }


def test_the_stored_vocabulary_has_one_row_per_token_and_a_batch_rewrites_only_its_parts(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "feature_schema",
        [{"name": "a", "pos": 0, "type_text": "STRING", "is_slot": True}],
    )
    table = tmp_path / "out/vocabulary"

    def arrive(number: int, fields: str) -> None:
        rows = [
            {"idx_date": key(number), "is_click": 0, "features": field}
            for field in fields
        ]
        model.stream_vocabulary_last_seen(
            spark, write_table(tmp_path, "rank_samples", rows), str(table.parent)
        )

    arrive(1, "uvwxyz")
    before = get_file_mtimes(table / "data")
    arrive(2, "x")

    stored = StateTable(
        spark, str(table), "token string, n_samples bigint, last_date string"
    ).read()
    assert_same_rows(
        stored,
        [
            ("a\x01\x01x", 2, key(2)),
            *((f"a\x01\x01{field}", 1, key(1)) for field in "uvwyz"),
        ],
    )
    assert len(get_rewritten_partitions(table, before)) == 1
    with pytest.raises(ValueError, match="split by 32"):
        model.stream_vocabulary_last_seen(
            spark, str(tmp_path), str(table.parent), n_parts=4
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [(logs.stream_profile_fold, "profiles"), (logs.stream_daily_counts, "counts")],
)
def test_one_row_of_a_later_day_rewrites_one_part(spark, tmp_path, job, name):
    table = tmp_path / "out" / name
    log = [
        make_log_row(0, deviceid=device, show_type="1", push_time=datetime(2024, 1, 1))
        for device in "abcdefgh"
    ]
    job(spark, write_table(tmp_path, "push_log", log), str(table.parent))
    before = get_file_mtimes(table / "data")
    job(
        spark,
        write_table(tmp_path, "push_log", [log[0] | make_log_row(1)]),
        str(table.parent),
    )
    assert (
        len(get_rewritten_partitions(table, before))
        == 1
        < len(get_rewritten_partitions(table, {}))
    )


def test_bad_rows_are_counted_or_kept(spark, rough_data, tmp_path):
    n_tokens = (
        model.stream_vocabulary_last_seen(spark, rough_data, str(tmp_path / "a"))
        .groupBy()
        .sum()
        .first()[0]
    )
    n_malformed = len(load_table(rough_data, "rank_samples")) - n_tokens // 378
    assert report(tmp_path / "a", "samples") == {"malformed": n_malformed}

    scores = model.stream_request_scoring(
        spark, rough_data, out_dir=str(tmp_path / "b")
    )
    rejected = spark.read.parquet(str(tmp_path / "b/rejected"))
    assert scores.count() + rejected.count() == len(
        load_table(rough_data, "serving_requests")
    )
