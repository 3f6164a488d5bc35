from __future__ import annotations

import gzip
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from adloom.days import DayRange, to_epoch_day
from adloom.operators.profiles import ProfileRule
from adloom.plans import profile_features, profile_store
from adloom.sources import profile_text
from adloom.sources.tables import create_literal_df
from adloom.streaming.logs import stream_ctr_samples
from tests.support import (
    assert_same_rows,
    day,
    get_file_mtimes,
    key,
    make_log_row,
    list_completed_days,
    report,
    collect_rows,
    write_table,
)

SHORT_RETENTION_RULE = ProfileRule(contexts=("cid",), decay=0.9, max_idle_days=2)


def make_snapshot_row(
    day_offset: int, device: str, last_day: int | None = None, **document: dict
) -> dict:
    time_field = (
        {} if last_day is None else {"time": to_epoch_day(day(last_day)) * 86_400 + 60}
    )
    return {
        "snap_day": key(day_offset),
        "line": f"{device}\t\t{json.dumps(time_field | document)}",
    }


def read_output_lines(output_dir: Path) -> list[str]:
    texts = (
        gzip.decompress(part.read_bytes()).decode()
        for part in output_dir.glob("part-*.gz")
    )
    return sorted(line for text in texts for line in text.splitlines())


def generate_random_log(n_days: int) -> list[dict]:
    rng = random.Random(5)
    choices = {
        "deviceid": [None, "a\tb\n", *"abcdefghij"],
        "cid": [None, "x", "y"],
        "show_type": "110",
        "click_type": "100",
    }
    rows = [
        make_log_row(
            rng.randrange(n_days),
            **{name: rng.choice(values) for name, values in choices.items()},
        )
        for _ in range(6 * n_days)
    ]
    return [*rows, make_log_row(n_days - 1)]


def compute_expected_daily_states(
    log: list[dict], n_days: int, rule: ProfileRule
) -> list[dict]:
    """Compute each device's decayed counters and last active day for every day, as a pure-Python reference."""
    states, state = [], {}
    for day_offset in range(n_days):
        state = {
            device: (
                Counter(
                    {
                        counter_key: weight * rule.decay
                        for counter_key, weight in counters.items()
                    }
                ),
                last_day,
            )
            for device, (counters, last_day) in state.items()
        }
        for row in log:
            for evt, flag in (("imp", "show_type"), ("clk", "click_type")):
                if (
                    row["year"] + row["month"] + row["day"] == key(day_offset)
                    and row.get(flag) == "1"
                ):
                    counters = state.get(row["deviceid"] or "_", [Counter()])[0]
                    counters.update([(evt, "cnt", ""), (evt, "cid", row["cid"] or "_")])
                    state[row["deviceid"] or "_"] = (counters, day_offset)
        state = {
            device: entry
            for device, entry in state.items()
            if day_offset - entry[1] <= rule.max_idle_days
        }
        states.append(state)
    return states


def flat(state: dict) -> list[tuple]:
    return [
        (device, *counter_key, float(weight), day(last_day))
        for device, (counters, last_day) in state.items()
        for counter_key, weight in counters.items()
    ]


def test_backfill_and_incremental_updates_match_reference(spark, tmp_path):
    log = generate_random_log(30)
    out_dir = str(tmp_path / "out")
    data_dir = write_table(tmp_path, "push_log", log)
    states = compute_expected_daily_states(log, 30, SHORT_RETENTION_RULE)

    backfilled_df = profile_store.profile_backfill(
        spark, data_dir, DayRange(last=day(27)), out_dir, SHORT_RETENTION_RULE
    )

    assert_same_rows(backfilled_df, flat(states[27]))
    for day_offset in (28, 29):
        updated_df = profile_store.profile_daily_fold(
            spark, data_dir, day(day_offset), out_dir, SHORT_RETENTION_RULE
        )
        assert_same_rows(updated_df, flat(states[day_offset]))


def test_store_preserves_long_keys_and_leading_byte_order_mark(spark, tmp_path):
    log = [
        make_log_row(0, deviceid="\ufeffd", show_type="1", cid=cid)
        for cid in ("x", '"\\😀' * 40_000, "y" * 50_001)
    ]
    data_dir = write_table(tmp_path, "push_log", log)
    out_dir = str(tmp_path / "out")
    profile_store.profile_backfill(
        spark, data_dir, out_dir=out_dir, rule=SHORT_RETENTION_RULE
    )
    for day_offset in (1, 2):
        updated_df = profile_store.profile_daily_fold(
            spark, data_dir, day(day_offset), out_dir, SHORT_RETENTION_RULE
        )
    assert_same_rows(
        updated_df, flat(compute_expected_daily_states(log, 3, SHORT_RETENTION_RULE)[2])
    )


def test_snapshots_use_stored_documents_instead_of_raw_log(spark, tmp_path):
    write_table(
        tmp_path, "profile_lines", [make_snapshot_row(0, "d", 0, imp={"cnt": 10})]
    )
    data_dir = write_table(
        tmp_path, "push_log", [make_log_row(1, deviceid="d", show_type="1")]
    )
    out_dir = tmp_path / "out"
    profile_store.profile_daily_documents(spark, data_dir, out_dir=str(out_dir))
    document_mtimes = get_file_mtimes(out_dir / f"daily/day={key(1)}")
    write_table(
        tmp_path,
        "push_log",
        [make_log_row(1, deviceid="too late", show_type="1"), make_log_row(2)],
    )

    for _ in range(2):
        result = profile_store.profile_snapshots_from_documents(
            spark, data_dir, documents_dir=f"{out_dir}/daily", out_dir=str(out_dir)
        )
        totals_df = result.filter("ctx = 'cnt'").select(
            "day", "uid", "weight", "last_day"
        )
        assert_same_rows(
            totals_df, [(day(1), "d", 10.8, day(1)), (day(2), "d", 10.584, day(1))]
        )

    assert get_file_mtimes(out_dir / f"daily/day={key(1)}") == document_mtimes
    assert list_completed_days(out_dir / "daily") == [key(1), key(2)]


def test_point_in_time_weights_match_reference_with_two_day_lag(spark, tmp_path):
    log = generate_random_log(60)
    data_dir = write_table(tmp_path, "push_log", log)
    states = [{}, {}, *compute_expected_daily_states(log, 60, SHORT_RETENTION_RULE)]

    result = profile_features.point_in_time_profile_samples(
        spark, data_dir, SHORT_RETENTION_RULE
    ).collect()

    assert len(result) == sum(row.get("show_type") == "1" for row in log)
    for row in result:
        counters = states[(row.sample_day - day(0)).days].get(
            row.deviceid, [Counter()]
        )[0]
        expected = [
            counters[evt, ctx, name]
            for ctx, name in (("cnt", ""), ("cid", row.cid))
            for evt in ("imp", "clk")
        ]
        assert list(row[-4:]) == pytest.approx(expected)


def test_eviction_and_counter_reset_at_retention_boundary(spark, tmp_path):
    active_days = {
        "idle 90": [10],
        "idle 91": [9],
        "gap 91": [9, 100],
        "gap 92": [8, 100],
    }
    log = [
        make_log_row(day_offset, deviceid=device, show_type="1")
        for device, days in active_days.items()
        for day_offset in days
    ]
    totals_df = profile_store.profile_backfill(
        spark, write_table(tmp_path, "push_log", log)
    ).filter("ctx = 'cnt'")
    expected = [("idle 90", 0.98**90), ("gap 91", 1 + 0.98**91), ("gap 92", 1.0)]
    assert_same_rows(totals_df.select("deviceid", "weight"), expected)


def test_daily_update_is_idempotent_and_preserves_previous_snapshot(spark, tmp_path):
    lines = [
        make_snapshot_row(0, "twice", 0, imp={"cnt": 4, "hour": {"3": 0}}),
        make_snapshot_row(0, "twice", -5, imp={"cnt": 6}),
        make_snapshot_row(0, "no time", imp={"cnt": 1}),
        make_snapshot_row(0, "future", 50, imp={"cnt": 1}),
        make_snapshot_row(0, "idle", -90, imp={"cnt": 1}),
        make_snapshot_row(0, "no numbers", 0),
        {"snap_day": key(0), "line": ""},
    ]
    write_table(tmp_path, "profile_lines", lines)
    data_dir = write_table(
        tmp_path, "push_log", [make_log_row(1, deviceid="future", show_type="1")]
    )
    out_dir = tmp_path / "out"
    expected = [
        ("twice", 9.8, day(0)),
        ("no time", 0.98, None),
        ("future", 1.98, day(1)),
    ]

    first_run_rows = collect_rows(
        profile_store.profile_daily_fold(spark, data_dir, out_dir=str(out_dir))
    )
    snapshot_mtimes = get_file_mtimes(out_dir / "snapshots")
    rerun_df = profile_store.profile_daily_fold(spark, data_dir, out_dir=str(out_dir))

    assert_same_rows(
        rerun_df.filter("ctx IN ('cnt', 'hour')").select("uid", "weight", "last_day"),
        expected,
    )
    assert_same_rows(rerun_df, first_run_rows)
    assert get_file_mtimes(out_dir / "snapshots") == snapshot_mtimes
    assert read_output_lines(out_dir / f"snapshots/snap_day={key(0)}") == sorted(
        row["line"] for row in lines
    )
    assert 'no numbers\t\t{"time":1704067260}' in read_output_lines(
        out_dir / f"snapshots/snap_day={key(1)}"
    )
    assert report(out_dir, f"fold-{key(1)}") == {"unreadable_lines": 1}
    with pytest.raises(ValueError, match="no profile snapshot"):
        profile_store.profile_daily_fold(spark, data_dir, day(5), str(out_dir))


def test_interrupted_catch_up_resumes_to_same_state(spark, tmp_path):
    write_table(
        tmp_path,
        "profile_lines",
        [
            make_snapshot_row(0, "d", 0, imp={"cnt": 10}),
            make_snapshot_row(1, "lost", 1, imp={"cnt": 1}),
        ],
    )
    data_dir = write_table(
        tmp_path, "push_log", [make_log_row(2, deviceid="d", show_type="1")] * 5
    )
    out_dir = tmp_path / "out"
    first_run_rows = collect_rows(
        profile_store.profile_catch_up(spark, data_dir, str(out_dir))
    )
    completed_mtimes = get_file_mtimes(out_dir / f"snapshots/snap_day={key(1)}")
    # Simulate a partially written day partition.
    (out_dir / f"snapshots/snap_day={key(2)}/_SUCCESS").unlink()
    (out_dir / f"snapshots/snap_day={key(2)}/part-9.gz").write_bytes(
        gzip.compress(b'x\t\t{"imp":{"cnt":1}}')
    )

    resumed_df = profile_store.profile_catch_up(spark, data_dir, str(out_dir))

    assert_same_rows(resumed_df, first_run_rows)
    assert_same_rows(
        resumed_df.filter("ctx = 'cnt'").select("uid", "weight"), [("d", 14.604)]
    )
    assert list_completed_days(out_dir / "snapshots") == [key(0), key(1), key(2)]
    assert get_file_mtimes(out_dir / f"snapshots/snap_day={key(1)}") == completed_mtimes


def test_parser_requires_id_two_tabs_and_complete_json_object(spark):
    valid_lines = [
        "d\t\t{}",
        "\t\t {} ",
        'd\te\t\t{ "imp" : {"cid": {"\\u5e7f": 1e0}}, "time": -1}',
    ]
    # Synthetic malformed documents.
    documents = [
        "",
        "null",
        "3",
        "[]",
        "[{}]",
        "{",
        '{"imp":{"cnt":1}',
        "{}}",
        "{}{}",
        "{} x",
        "{'time':1}",
        "{}\t\t",
    ]
    documents += [
        '{"imp":{"cnt":1}},"clk":{"cnt":2}',
        "{},{}",
        '{}],"docs":[{},{}',
        '{"%s\\x":1}' % ("k" * 60_000),
    ]
    malformed_lines = [
        "",
        "d",
        "d\t{}",
        *(f"d\t\t{document}" for document in documents),
    ]
    lines_df = create_literal_df(
        spark, ([line] for line in valid_lines + malformed_lines), "line string"
    )

    assert_same_rows(
        profile_text.parse_valid_documents(lines_df).select("line"),
        [(line,) for line in valid_lines],
    )
    assert_same_rows(
        profile_text.unreadable_lines(lines_df), [(line,) for line in malformed_lines]
    )
    assert_same_rows(
        profile_text.stored_counters(lines_df), [("d\te", -1, "imp", "cid", "广", 1.0)]
    )


def test_malformed_lines_are_quarantined_with_snapshot_day(spark, tmp_path):
    lines = [
        make_snapshot_row(0, "d", imp={"cnt": 0}),
        {"snap_day": key(1), "line": "d"},
    ]
    data_dir = write_table(tmp_path, "profile_lines", lines)
    result = profile_store.profile_lines_parse(
        spark, data_dir, out_dir=str(tmp_path / "out")
    )
    assert_same_rows(result, [(key(0), "d", None, "imp", "cnt", "", 0.0)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), [("d", int(key(1)))]
    )


def test_completed_daily_documents_are_never_rewritten(spark, tmp_path):
    pushes = [
        make_log_row(0, deviceid="d", click_type="1", cid=cid)
        for cid in ("😀", "￮", 'q"\x1f\n', "😀")
    ]
    data_dir = write_table(tmp_path, "push_log", pushes)
    out_dir = tmp_path / "out"
    profile_store.profile_daily_documents(
        spark, data_dir, out_dir=str(out_dir), rule=SHORT_RETENTION_RULE
    )
    new_pushes = [
        make_log_row(0, deviceid="late", show_type="1"),
        make_log_row(1, deviceid="a\tb", show_type="1"),
    ]
    write_table(tmp_path, "push_log", new_pushes)

    result = profile_store.profile_daily_documents(
        spark, data_dir, out_dir=str(out_dir), rule=SHORT_RETENTION_RULE
    )

    expected_line = 'd\t\t{"time":1704067200,"clk":{"cnt":4,"cid":{"q\\"\\u001F\\n":1,"￮":1,"😀":2}}}'
    assert_same_rows(result, [(day(0), "d", expected_line)])
    assert list_completed_days(out_dir / "daily") == [key(0), key(1)]
    assert [path.name for path in out_dir.iterdir()] == ["daily"]


def test_snapshot_overlay_is_order_independent(spark, tmp_path):
    lines = [
        make_snapshot_row(0, "d", imp={"cnt": 1, "cid": {"old": 1}}, clk={"cnt": 2}),
        make_snapshot_row(0, "emptied", imp={"cnt": 1}),
        make_snapshot_row(1, "d", imp={"cnt": 3}),
        make_snapshot_row(1, "d", imp={"cnt": 4}),
        make_snapshot_row(1, "emptied", imp={}),
    ]
    data_dir = write_table(tmp_path, "profile_lines", lines)
    out_dir = str(tmp_path / "out")
    profile_store.profile_overlay(spark, data_dir, DayRange.of(day(1)), out_dir)
    expected = [
        ("d", "imp", "cnt", "", 4.0, key(1)),
        ("d", "clk", "cnt", "", 2.0, key(0)),
    ]
    for _ in range(2):
        assert_same_rows(
            profile_store.profile_overlay(spark, data_dir, out_dir=out_dir), expected
        )


def test_eviction_preserves_all_lines_of_retained_devices(spark, tmp_path):
    retained_rows = [
        make_snapshot_row(0, "90 days", -89),
        make_snapshot_row(0, "90 days", -200),
        make_snapshot_row(0, "unknown"),
    ]
    data_dir = write_table(
        tmp_path,
        "profile_lines",
        [
            *retained_rows,
            make_snapshot_row(0, "91 days", -90),
            make_snapshot_row(-1, "older", -1),
        ],
    )
    result = profile_store.profile_eviction(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(result.filter("evicted").select("uid"), [("91 days",)])
    assert read_output_lines(tmp_path / "out/kept") == sorted(
        row["line"] for row in retained_rows
    )


def test_daily_counts_accept_custom_contexts_and_overwrite_only_requested_days(
    spark, tmp_path
):
    data_dir = write_table(
        tmp_path,
        "push_log",
        [make_log_row(n, deviceid="d", show_type="1", city="X") for n in (0, 1)],
    )
    out_dir = tmp_path / "out"
    profile_store.profile_daily_counts(spark, data_dir, out_dir=str(out_dir))
    first_day_mtimes = get_file_mtimes(out_dir / f"counts/day={key(0)}")

    result = profile_store.profile_daily_counts(
        spark, data_dir, DayRange.of(day(1)), str(out_dir), ["city"]
    )

    assert_same_rows(
        result,
        [(day(1), "d", "imp", "cnt", "", 1), (day(1), "d", "imp", "city", "X", 1)],
    )
    assert get_file_mtimes(out_dir / f"counts/day={key(0)}") == first_day_mtimes
