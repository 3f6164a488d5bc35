from __future__ import annotations

import json

import pytest

from adloom.days import DayRange
from adloom.plans import attribution
from adloom.plans.inputs import read_samples_with_interests
from tests.support import assert_same_rows, day, key, make_log_row, write_table


def make_impression_rows(day_offset: int, count: int, **columns: str) -> list[dict]:
    return [
        make_log_row(day_offset, **{"show_type": "1", "click_type": "0", **columns})
    ] * count


def make_conversion_row(
    day_offset: int, affpub: str | None, aff_id: str = "157"
) -> dict:
    return {"affpub": affpub, "aff_id": aff_id, "day": key(day_offset)}


@pytest.fixture
def converting_clicks(tmp_path) -> str:
    uids = ("thrice", "last day", "too late", "early", "other network", None)
    clicks = [make_log_row(0, uid=uid, click_type="1") for uid in uids] + [
        make_log_row(1, uid="young", click_type="1")
    ] * 3
    write_table(tmp_path, "push_log", [*clicks, make_log_row(6)])
    conversions = [make_conversion_row(2, "thrice")] * 2 + [
        make_conversion_row(0, "thrice"),
        make_conversion_row(6, "last day"),
    ]
    conversions += [
        make_conversion_row(7, "too late"),
        make_conversion_row(-1, "early"),
        make_conversion_row(1, "other network", "0157"),
    ]
    return write_table(
        tmp_path, "conversion_log", [*conversions, make_conversion_row(1, None)]
    )


def test_single_day_cvr_samples_include_later_conversions(spark, converting_clicks):
    result = attribution.cvr_samples_one_per_click(
        spark, converting_clicks, DayRange.of(day(0))
    ).filter("label = 1")
    expected = [("thrice", 3, day(0)), ("last day", 1, day(6))]
    assert_same_rows(result.select("uid", "n_conversions", "first_conv_day"), expected)


def test_audit_reports_reasons_for_unattributed_conversions(spark, converting_clicks):
    status_counts_df = (
        attribution.attribution_audit(spark, converting_clicks)
        .groupBy("status")
        .sum("n")
    )
    expected = {
        "attributed": 4,
        "too_late": 1,
        "before_click": 1,
        "other_network": 1,
        "no_click": 1,
    }
    assert dict(status_counts_df.collect()) == expected


def test_profile_join_does_not_broadcast(spark, tmp_path, capsys):
    write_table(
        tmp_path,
        "profile_lines",
        [{"snap_day": key(0), "line": 'd\t\t{"imp":{"cnt":3}}'}],
    )
    data_dir = write_table(
        tmp_path,
        "show_click_log",
        [make_log_row(2, deviceid=device, isclick=1) for device in "de"],
    )
    joined_df = read_samples_with_interests(spark, data_dir, DayRange.of(day(2)))
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(
        joined_df.select("deviceid", "profile.imp"), [("d", 3.0), ("e", None)]
    )
