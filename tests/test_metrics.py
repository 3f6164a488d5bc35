from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from adloom.operators import metrics
from adloom.plans.metrics import offline_metrics_report
from adloom.session import HOT_KEY_ROWS
from adloom.sources.model_text import read_predictions
from tests.support import assert_same_rows, pairwise_auc, report


@pytest.mark.parametrize("hot_key_rows", [10, 10**6])
def test_exact_auc_matches_pairwise_auc(spark, set_conf, hot_key_rows):
    set_conf(HOT_KEY_ROWS.key, hot_key_rows)
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 400)
    rank = rng.integers(0, 50, 400) + 10 * labels
    groups = {
        "spread": rank / 60,
        "adjacent doubles": 0.3 + rank * np.spacing(0.3),
        "narrow": 0.3 + rank * 1e-10,
        "tiny": rank * 5e-324,
        "near one": 1 - (59 - rank) * 2.0**-53,
        "tied": np.full(400, 0.5),
        "certain": labels.astype(float),
    }
    table = pa.concat_tables(
        pa.table({"g": [g] * 400, "label": labels, "prob": probs})
        for g, probs in groups.items()
    )

    result = metrics.exact_metrics(spark.createDataFrame(table), ["g"]).select(
        "g", "auc"
    )

    assert_same_rows(
        result, [(name, pairwise_auc(labels, probs)) for name, probs in groups.items()]
    )


def test_group_auc_requires_ten_rows_and_both_labels_per_user(spark):
    def make_user_rows(
        user_id: str | None, n_rows: int, positive_prob: float | None
    ) -> list[dict]:
        first = (
            {"label": 0, "prob": 0.5}
            if positive_prob is None
            else {"label": 1, "prob": positive_prob}
        )
        return [
            {"g": 0, "user_id": user_id, **row}
            for row in [first] + [{"label": 0, "prob": 0.5}] * (n_rows - 1)
        ]

    rows = (
        make_user_rows("", 30, 0.9)
        + make_user_rows("ten", 10, 0.1)
        + make_user_rows("nine", 9, 0.1)
        + make_user_rows("one class", 20, None)
    )
    rows += make_user_rows(None, 20, 0.1) + [
        {"g": 1, "user_id": None, "label": 1, "prob": 0.5}
    ]
    result = metrics.group_auc(spark.createDataFrame(pa.Table.from_pylist(rows)), ["g"])
    assert_same_rows(result, [(0, 4, 2, 40, 0.75), (1, 0, 0, 0, 0.0)])


@pytest.mark.parametrize(("place", "cut_off"), [(0, "short\t1\t0"), (3, "short\t1")])
def test_offline_metrics_report_counts_invalid_prediction_rows(
    spark, tmp_path, place, cut_off
):
    lines = ["a\t1\t0\t0.75\t0.5", "b\t0\t-1\t0.25\t0.5", "c\t0\t0\tnan\t1.5"]
    lines.insert(place, cut_off)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/pred.tsv").write_text("\n".join(lines))

    result = offline_metrics_report(
        spark, "", predictions_dir=str(tmp_path / "in"), out_dir=str(tmp_path)
    )

    assert_same_rows(
        result,
        [
            (1, 2, 1.0, 0.0, 1.0, 0.25, 0.5, 0.5),
            (2, 1, None, 0.0, 0.5e10, 0.5, 0.0, 0.5),
        ],
    )
    assert report(tmp_path, "unusable_rows") == {"1": 2, "2": 3}


def test_read_predictions_requires_n_tasks_when_column_counts_differ(spark, tmp_path):
    (tmp_path / "pred.tsv").write_text("a\t1\t0.75\nb\t1\t0\t0.75\t0.5\n")
    with pytest.raises(ValueError, match="do not agree"):
        read_predictions(spark, str(tmp_path))
    assert_same_rows(
        read_predictions(spark, str(tmp_path), n_tasks=1),
        [("a", 1.0, 0.75), ("b", None, None)],
    )


def test_rejects_mismatched_label_and_probability_columns(spark, tmp_path):
    (tmp_path / "pred.tsv").write_text("a\t1\t0\t0.75\n")
    with pytest.raises(ValueError, match="as many label as probability"):
        offline_metrics_report(spark, "", predictions_dir=str(tmp_path))
    with pytest.raises(ValueError, match="as many label as probability"):
        metrics.unpivot_tasks(
            spark.sql("SELECT 1 AS label_1, 0 AS label_2, 0.5 AS prob_1")
        )
