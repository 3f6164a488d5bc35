"""Tests for the report jobs using small input datasets and manually calculated expected results."""

from __future__ import annotations

import json
import math

import pytest

from adloom.plans import (
    attribution,
    embeddings,
    metrics,
    profile_features,
    profile_store,
    sample_files,
    scoring,
    signatures,
    vocabulary,
)
from tests.support import assert_same_rows, day, key, make_log_row, write_table


@pytest.fixture
def given(tmp_path):
    """Return a helper that appends rows to the named tables and returns the data directory."""

    def write_tables(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


def columns(*names: str, unread: str = "") -> list[dict]:
    return [
        {"name": name, "pos": pos, "type_text": "STRING", "is_slot": name != unread}
        for pos, name in enumerate(names)
    ]


def profile(day_offset: int, device_id: str, **payload: object) -> dict:
    return {
        "snap_day": key(day_offset),
        "line": f"{device_id}\t\t{json.dumps(payload)}",
    }


def make_conversion_row(
    day_offset: int, click_id: str, network_id: str = "157"
) -> dict:
    return {"affpub": click_id, "aff_id": network_id, "day": key(day_offset)}


def test_lag_curve_and_funnel_count_each_click_once(spark, given):
    clicks = [
        make_log_row(0, uid=uid, click_type="1", show_type=show_type)
        for uid, show_type in zip("abcd", "1110")
    ]
    conversions = [
        make_conversion_row(0, "a"),
        make_conversion_row(3, "a"),
        make_conversion_row(6, "b"),
        make_conversion_row(7, "c"),
        make_conversion_row(1, "d", " 157"),
    ]
    data_dir = given(
        push_log=[*clicks, make_log_row(0, show_type="1"), make_log_row(6, cid="x")],
        conversion_log=conversions * 2,
    )
    expected_curve = [
        ("_", 0, 4, 1, 0.25),
        *(("_", lag, 4, 0, 0.25) for lag in range(1, 6)),
        ("_", 6, 4, 1, 0.5),
    ]
    assert_same_rows(attribution.conversion_lag_curve(spark, data_dir), expected_curve)
    expected_funnel = [
        (day(0), "_", "_", 5, 4, 4, 2, 0.75, 0.5),
        (day(6), "_", "x", 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        attribution.campaign_funnel_daily(spark, data_dir), expected_funnel
    )


def test_profile_merge_sums_weights_and_drops_zero_totals(spark, given):
    duplicate_row = profile(0, "d", time=5, imp={"cnt": 2, "cid": {"x": 1, "y": 1}})
    other_rows = [
        profile(1, "d", time=9, imp={"cid": {"y": -2}}),
        profile(1, "d"),
        profile(0, "e", time=-7, clk={"cnt": 1}),
    ]
    merged_df = profile_store.profile_merge(
        spark,
        given(profile_lines=[duplicate_row, duplicate_row, *other_rows, {"line": "d"}]),
    )
    assert_same_rows(
        merged_df,
        [
            ("d", "imp", "cnt", "", 4.0, 9),
            ("d", "imp", "cid", "x", 2.0, 9),
            ("e", "clk", "cnt", "", 1.0, -1),
        ],
    )


def test_store_size_tracks_insertions_and_evictions(spark, given):
    log_rows = [
        make_log_row(day_offset, deviceid=device_id, show_type="1")
        for device_id, day_offset in (("a", 0), ("b", 0), ("b", 91), ("a", 92))
    ]
    inactive_days = [(day(day_offset), 0, 0, 0, 0, 2) for day_offset in range(1, 91)]
    expected = [
        (day(0), 2, 2, 0, 0, 2),
        *inactive_days,
        (day(91), 1, 0, 0, 1, 1),
        (day(92), 1, 0, 1, 0, 2),
    ]
    assert_same_rows(
        profile_store.profile_store_size_daily(spark, given(push_log=log_rows)),
        expected,
    )


def test_profile_lists_are_sorted_by_weight_desc_and_truncated_or_padded(spark, given):
    impressions = {
        "cnt": 10,
        "cid": {"b": 3, "a": 3, "_": 150, "z": 0},
        "adid": {f"{i:02d}": 1 for i in range(60)},
    }
    data_dir = given(profile_lines=[profile(0, "d", imp=impressions, clk={"cnt": 1})])

    [features] = profile_features.profile_feature_table(spark, data_dir).collect()
    assert (features.u_imp_cnt_d90, features.u_clk_cnt_d90, features.u_ctr_d90) == (
        "6",
        "2",
        "2",
    )
    assert features.u_cid_imp_cnt_d90 == ["__12", "a_4", "b_4", "z_1", *"_" * 46]
    assert (
        features.u_v_adid_imp_d90 == list(impressions["adid"])[:50]
        and features.u_city_clk_cnt_d90 == ["_"] * 50
    )

    sequences = {
        (row.evt, row.ctx): row
        for row in profile_features.profile_sequences_masked(spark, data_dir).collect()
    }
    assert sequences["imp", "cid"][4:] == (
        [*"_abz", *"_" * 46],
        [0, 1, 1, 1, *[0] * 46],
        "_,a,b,z" + ",_" * 46,
        4,
    )
    assert (
        len(sequences),
        sequences["imp", "adid"].n_keys,
        sequences["clk", "crid"].n_keys,
    ) == (8, 60, 0)


def test_top_keys_are_ranked_by_decayed_weight(spark, given):
    log_rows = [
        make_log_row(day_offset, deviceid="d", show_type="1", cid=cid)
        for day_offset, cid in ((0, "x"), (0, "x"), (1, "b"), (1, "a"))
    ]
    ranked_df = profile_features.profile_top_keys(
        spark, given(push_log=log_rows)
    ).filter("ctx = 'cid'")
    assert_same_rows(
        ranked_df.drop("deviceid", "evt", "ctx"),
        [(1, "x", 1.96, 2), (2, "a", 1.0, 2), (3, "b", 1.0, 2)],
    )


def test_join_coverage_assigns_first_matching_status(spark, given):
    impressions = [
        make_log_row(2, deviceid=device_id, isclick=is_click)
        for device_id, is_click in (("d", 1), ("d", 0), ("D", 0), (None, 1))
    ]
    profile_rows = [profile(0, "d"), profile(0, "d"), profile(0, "_")]
    data_dir = given(
        show_click_log=[*impressions, make_log_row(3, isclick=0)],
        profile_lines=profile_rows,
    )
    expected = [
        (day(2), "matched", 2, 1, 0.5, 0.5),
        (day(2), "unmatched", 1, 1, 0.0, 0.25),
        (day(2), "anonymous", 1, 1, 1.0, 0.25),
        (day(3), "no_snapshot", 1, 1, 0.0, 1.0),
    ]
    assert_same_rows(profile_features.profile_join_coverage(spark, data_dir), expected)


def test_first_samples_exclude_invalid_rows_and_sort_nulls_last(spark, given):
    samples = [
        (0, 1, 2),
        (0, None, 1),
        (0, 7, 0),
        (1, 5, 1),
        (1, 5, 1),
        (1, 6, 0),
        (2, 0, 0),
    ]
    rows = [
        {
            "idx_date": key(day_offset),
            "requestid": request_id,
            "is_click": is_click,
            "features": "\x02" * 550,
        }
        for day_offset, request_id, is_click in samples
    ]
    data_dir = given(rank_samples=rows)
    first_samples_df = sample_files.first_thousand_samples(spark, data_dir, n_samples=4)
    assert_same_rows(
        first_samples_df.select("position", "requestid"),
        [(1, 7), (2, None), (3, 5), (4, 5)],
    )
    assert sample_files.first_thousand_samples(spark, data_dir).count() == 6


@pytest.fixture
def tiny_model(given) -> str:
    """Write five samples (three valid) and a model whose logit is the first element of the first slot's embedding."""
    samples = [
        (0, 1, "x|1|x"),
        (0, 0, "x|1\x00|"),
        (2, 1, "y|2|x"),
        (1, 2, "z|1|z"),
        (1, 1, "short"),
    ]
    rows = [
        {
            "idx_date": key(day_offset),
            "is_click": is_click,
            "features": features.replace("|", "\x02"),
        }
        for day_offset, is_click, features in samples
    ]
    vectors = [
        {"token": f"a\x01\x01{feature_value}", "emb": [emb_value] * 9}
        for feature_value, emb_value in (("y", 2.0), ("retired", 5.0))
    ]
    dense_unit = {"layer": 1, "unit": 0, "bias": 0.0, "weights": [1.0, *[0.0] * 17]}
    schema = columns("a", "b", "c", unread="b")
    return given(
        feature_schema=schema,
        rank_samples=rows,
        token_vectors=vectors,
        dense_layers=[dense_unit],
    )


def test_trailing_null_byte_causes_signature_collision(spark, tiny_model):
    assert_same_rows(
        signatures.signature_collisions(spark, tiny_model),
        [("a", 3, 3, 0), ("b", 3, 2, 2), ("c", 3, 3, 0)],
    )


def test_token_vocabulary_and_daily_growth(spark, tiny_model):
    tokens = [
        ("a", "x", 2, 1, 0, 0),
        ("a", "y", 1, 1, 2, 2),
        ("c", "x", 2, 2, 0, 2),
        ("c", "", 1, 0, 0, 0),
    ]
    expected = [
        (
            f"{slot}\x01\x01{feature_value}",
            slot,
            count,
            clicks,
            key(first_day),
            key(last_day),
        )
        for slot, feature_value, count, clicks, first_day, last_day in tokens
    ]
    assert_same_rows(vocabulary.token_vocabulary(spark, tiny_model), expected)
    assert_same_rows(
        vocabulary.vocabulary_growth_daily(spark, tiny_model),
        [(key(0), 2, 3, 3, 3), (key(2), 1, 2, 1, 4)],
    )


def test_embedding_lookup_and_coverage(spark, tiny_model):
    inputs_df = embeddings.embedding_lookup(spark, tiny_model).select(
        "label", "inputs", "n_unknown"
    )
    assert_same_rows(
        inputs_df,
        [(1, [0.0] * 18, 2), (0, [0.0] * 18, 2), (1, [2.0] * 9 + [0.0] * 9, 1)],
    )
    assert_same_rows(
        embeddings.embedding_coverage(spark, tiny_model),
        [("a", 2, 1, 2, 1 / 3, 1), ("c", 2, 2, 3, 0.0, 0)],
    )


def test_checkpoint_offline_report(spark, tiny_model):
    max_prob = 1 / (1 + math.exp(-2))
    expected = [
        (
            1,
            3,
            0.75,
            0.0,
            (1 + max_prob) / 2,
            (2 - max_prob) / 3,
            2 / 3,
            (1 + max_prob) / 3,
        )
    ]
    assert_same_rows(scoring.checkpoint_offline_report(spark, tiny_model), expected)


@pytest.fixture
def scores(given) -> str:
    """Write a score log with three valid predictions for task 1 and none for task 2."""
    rows = [
        (0, 1, 1.0, 2.0),
        (0, 0, 0.5, -3.0),
        (1, 0, 0.25, 0.0),
        (1, -1, 0.5, 1.0),
        (1, 1, math.nan, 1.0),
    ]
    return given(
        score_log=[
            {
                "pred_day": key(day_offset),
                "label_1": label,
                "prob_1": prob,
                "weight": weight,
            }
            for day_offset, label, prob, weight in rows
        ]
    )


def test_roc_curve(spark, scores):
    expected = [
        (1, bucket, int(bucket < 4067), (bucket < 1017) + (bucket < 2034), 1.0)
        for bucket in range(4068)
    ]
    assert_same_rows(metrics.roc_curve_bucketed(spark, scores), expected)


def test_calibration(spark, scores):
    expected = [
        (1, key(0), 2, 0.5, 0.75, 0.25, 1.5, 1.5),
        (1, key(1), 1, 0.0, 0.25, 0.25, 0.0, 0.25e10),
    ]
    assert_same_rows(metrics.calibration_daily(spark, scores), expected)


def test_log_loss_clips_extreme_probabilities(spark, scores):
    day0_loss = (math.log1p(math.exp(-15)) + math.log(2)) / 2
    day1_loss = -math.log(0.75)
    expected = [
        (key(0), 2, 0, day0_loss, None, day0_loss),
        (key(1), 1, 0, day1_loss, None, day1_loss),
    ]
    assert_same_rows(metrics.logloss_daily(spark, scores), expected)


def test_running_totals_apply_sample_weights(spark, scores):
    expected = [
        (1, key(0), 2, 1, 3.0, 2.0, 2.5, 1.25),
        (1, key(1), 3, 1, 3.0, 2.0, 2.5, 1.25),
    ]
    assert_same_rows(metrics.running_metric_totals(spark, scores), expected)
