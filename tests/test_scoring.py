from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from adloom.days import DayRange
from adloom.plans import sample_files, scoring
from adloom.sources.model_text import read_predictions
from tests.support import assert_same_rows, day, key, pairwise_auc, report, write_table

SLOTS = ("a", "never_known", "c")


@pytest.fixture(scope="module")
def small_model(tmp_path_factory):
    """Write a three-slot model and samples; return their directory, labels and a scorer that can ablate a slot."""
    data_dir = tmp_path_factory.mktemp("model")
    rng = np.random.default_rng(2)
    names = ("a", "unused", "never_known", "c")
    schema = [
        {"name": n, "pos": pos, "type_text": "STRING", "is_slot": n in SLOTS}
        for pos, n in enumerate(names)
    ]
    fields = ["", "x", "X", "x\x01\x01y", "é\n"]
    randn = partial(rng.standard_normal, dtype=np.float32)
    vectors = {
        (slot, field): randn(9)
        for slot in ("a", "c", "unused")
        for field in fields[:-1]
    }
    vectors["a", "X"] *= 100
    layers = [
        (randn((n_units, n_inputs)), randn(n_units))
        for n_units, n_inputs in ((6, 27), (1, 6))
    ]
    samples = [dict(zip(names, rng.choice(fields, 4))) for _ in range(1200)]
    labels = rng.integers(0, 2, len(samples))

    schema[0]["tag"] = "item"
    write_table(data_dir, "feature_schema", schema)
    embedding_rows = [
        {"token": "\x01\x01".join(pair), "emb": emb} for pair, emb in vectors.items()
    ]
    write_table(data_dir, "token_vectors", embedding_rows)
    units = [
        {"layer": layer, "unit": unit, "bias": bias[unit], "weights": weights[unit]}
        for layer, (weights, bias) in enumerate(layers, start=1)
        for unit in range(len(bias))
    ]
    write_table(data_dir, "dense_layers", units[::-1])
    rows = [
        {
            "requestid": i,
            "user_id": row["a"] or None,
            "is_click": labels[i],
            "idx_date": key(i % 2),
        }
        | {"features": "\x02".join(row.values())}
        for i, row in enumerate(samples)
    ]
    write_table(
        data_dir,
        "rank_samples",
        [*rows, rows[0] | {"is_click": 2}, rows[0] | {"features": None}],
    )

    def predict_proba(ablated_slot: str | None = None) -> np.ndarray:
        lookup = {pair: emb for pair, emb in vectors.items() if pair[0] != ablated_slot}
        inputs = np.array(
            [
                np.hstack(
                    [lookup.get((slot, row[slot]), np.zeros(9)) for slot in SLOTS]
                )
                for row in samples
            ]
        )
        hidden = np.maximum(inputs @ layers[0][0].T + layers[0][1], 0)
        return 1 / (
            1 + np.exp(-np.clip(hidden @ layers[1][0][0] + layers[1][1], -15, 15))
        )

    return str(data_dir), labels, predict_proba


def test_scores_match_reference_forward_pass_and_rerun_overwrites_day(
    spark, tmp_path, small_model
):
    data_dir, _, predict_proba = small_model
    scores = scoring.score_samples(spark, data_dir, out_dir=str(tmp_path)).toArrow()
    assert report(tmp_path, "samples") == {"valid": 1200, "malformed": 2}

    scoring.score_samples(spark, data_dir, DayRange.of(day(1)), out_dir=str(tmp_path))

    assert_same_rows(
        scores.select(["requestid", "prob"]), list(enumerate(predict_proba().tolist()))
    )
    predictions_df = read_predictions(spark, str(tmp_path / "predictions")).selectExpr(
        "user_id", "int(label_1)", "prob_1"
    )
    assert_same_rows(predictions_df, scores.select(["user_id", "label", "prob"]))


def test_exported_sample_scores_match_source_table_scores(spark, tmp_path, small_model):
    data_dir, _, predict_proba = small_model
    n_lines = sample_files.sample_export_daily(
        spark, data_dir, out_dir=str(tmp_path)
    ).count()
    scores = scoring.score_samples(
        spark, data_dir, out_dir=str(tmp_path), export_dir=f"{tmp_path}/samples"
    ).toArrow()
    assert scores["prob"].to_numpy() == pytest.approx(
        predict_proba()[scores["requestid"].to_numpy()]
    )
    assert report(tmp_path, "samples") == {
        "valid": len(scores),
        "malformed": n_lines - len(scores),
    }
    assert 400 < len(scores) < n_lines


def test_ablation_matches_rescoring_with_each_slot_zeroed(spark, tmp_path, small_model):
    data_dir, labels, predict_proba = small_model
    expected = []
    for slot in (*SLOTS, "(none)"):
        prob = predict_proba(ablated_slot=slot)
        loss = -np.log(np.where(labels == 1, prob, 1 - prob)).mean()
        expected.append(
            (
                slot,
                1200,
                prob.mean(),
                loss,
                pairwise_auc(labels, np.maximum(np.ceil(prob * 4067), 1)),
            )
        )

    result = scoring.slot_ablation(spark, data_dir, out_dir=str(tmp_path))

    assert_same_rows(result, expected)
    report_df = spark.read.json(str(tmp_path / "report"))
    assert_same_rows(
        report_df.filter("auc = baseline_auc").select("slot"),
        [("never_known",), ("(none)",)],
    )


def test_each_evaluation_appends_one_log_record_per_day(spark, tmp_path, small_model):
    scoring.evaluate_checkpoint(spark, small_model[0], out_dir=str(tmp_path))
    scoring.evaluate_checkpoint(
        spark, small_model[0], DayRange.of(day(1)), out_dir=str(tmp_path)
    )
    log_df = spark.read.json(str(tmp_path / "evaluation_log"))
    assert_same_rows(
        log_df.select("idx_date", "cnt"), [(key(0), 600), (key(1), 600), (key(1), 600)]
    )
