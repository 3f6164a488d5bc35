"""Jobs that score packed samples with a saved model. ``model_dir`` defaults to the input data directory.

If ``export_dir`` or ``list_file`` is given, a job reads those exported files instead of the sample table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, EMPTY_DAY_RANGE, DayRange
from adloom.models.checkpoint import Model
from adloom.models.scoring import ablation_tallies, predict
from adloom.operators import metrics
from adloom.plans.inputs import read_valid_samples, report_malformed
from adloom.plans.metrics import offline_metrics_report
from adloom.sources import model_text, sample_text
from adloom.sources.day_folders import JSON, TEXT, DayFolders
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.files import write_report
from adloom.sources.tables import create_literal_df
from adloom.sources.workspace import resolve_output_dir, save_table

NO_SLOT = "(none)"


def score_samples(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    model_dir: str | None = None,
    out_dir: str | None = None,
    export_dir: str | None = None,
    list_file: str | None = None,
) -> DataFrame:
    """Score every valid sample and overwrite each day's prediction files (user, label and probability)."""
    folder = resolve_output_dir(spark, out_dir, "scores")
    lines = _read_exported_lines(spark, export_dir, days, list_file)
    model, samples = _load_model_and_samples(spark, data_dir, days, model_dir, lines)
    scores = save_table(predict(model, samples), f"{folder}/latest_scores")
    line = model_text.format_prediction_line(
        F.col("user_id"), F.col("label"), F.col("prob")
    )
    overwrite_days = EMPTY_DAY_RANGE if list_file else days
    DayFolders(spark, f"{folder}/predictions", "idx_date", TEXT).write(
        scores.select("idx_date", line), overwrite_days
    )
    _report_skipped(spark, data_dir, days, lines, folder, scores.count())
    return scores


def evaluate_checkpoint(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    model_dir: str | None = None,
    out_dir: str | None = None,
    export_dir: str | None = None,
    list_file: str | None = None,
) -> DataFrame:
    """Evaluate the model on each day's samples and append the metrics to the evaluation log."""
    folder = resolve_output_dir(spark, out_dir, "evaluation")
    lines = _read_exported_lines(spark, export_dir, days, list_file)
    model, samples = _load_model_and_samples(spark, data_dir, days, model_dir, lines)
    daily_metrics = metrics.bucketed_metrics(
        predict(model, samples.select("idx_date", "label", "features")), ["idx_date"]
    )
    daily_metrics = daily_metrics.select(
        "idx_date", "cnt", "ctr", "prob", "pcoc", "mae", "auc", "loss"
    )
    saved_metrics = save_table(daily_metrics, f"{folder}/latest_metrics")
    model_text.append_evaluation(saved_metrics, folder)
    _report_skipped(
        spark,
        data_dir,
        days,
        lines,
        folder,
        saved_metrics.agg(F.sum("cnt")).first()[0] or 0,
    )
    return saved_metrics


def checkpoint_offline_report(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score ``days``, then report exact AUC, per-user AUC and calibration over all prediction files in ``out_dir``."""
    folder = resolve_output_dir(spark, out_dir, "checkpoint-report")
    score_samples(spark, data_dir, days, model_dir, folder)
    return offline_metrics_report(
        spark,
        data_dir,
        predictions_dir=f"{folder}/predictions",
        out_dir=folder,
        n_tasks=1,
    )


def slot_ablation(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Measure feature importance by masking each slot in turn and comparing against an unmasked baseline.

    The report in ``out_dir`` lists each slot's metrics alongside the baseline, most important slot first.
    """
    folder = resolve_output_dir(spark, out_dir, "slot-ablation")
    model, samples = _load_model_and_samples(spark, data_dir, days, model_dir)
    slot_metrics = metrics.summarize_buckets(ablation_tallies(model, samples), ["slot"])
    slot_names = create_literal_df(
        spark,
        enumerate([*model.schema.slot_names, NO_SLOT]),
        "slot bigint, name string",
    )
    joined = slot_names.join(slot_metrics, "slot", "left").fillna({"cnt": 0})
    result = save_table(
        joined.select(F.col("name").alias("slot"), "cnt", "prob", "loss", "auc"),
        f"{folder}/metrics",
    )

    baseline = result.filter(F.col("slot") == NO_SLOT).first()
    with_baseline = result.withColumns(
        {
            f"baseline_{name}": F.lit(baseline[name]).cast("double")
            for name in ("prob", "loss", "auc")
        }
    )
    JSON.writer(with_baseline.coalesce(1).sortWithinPartitions(F.desc("loss"))).save(
        f"{folder}/report"
    )
    report_malformed(spark, data_dir, days, folder, baseline.cnt)
    return result


def _read_exported_lines(
    spark: SparkSession, export_dir: str | None, days: DayRange, list_file: str | None
) -> DataFrame | None:
    if not export_dir and not list_file:
        return None
    return sample_text.read_sample_lines(
        spark, export_dir, None if days == ALL_DAYS else days, list_file
    )


def _load_model_and_samples(
    spark: SparkSession,
    data_dir: str,
    days: DayRange,
    model_dir: str | None,
    lines: DataFrame | None = None,
) -> tuple[Model, DataFrame]:
    schema = FeatureSchema.load(spark, data_dir)
    model = Model.load(spark, model_dir or data_dir, schema)
    if lines is None:
        return model, read_valid_samples(spark, data_dir, schema, days)
    return model, sample_text.select_valid_samples(
        sample_text.parse_lines(lines, schema.width)
    )


def _report_skipped(
    spark: SparkSession,
    data_dir: str,
    days: DayRange,
    lines: DataFrame | None,
    folder: str,
    n_valid: int,
) -> None:
    if lines is None:
        report_malformed(spark, data_dir, days, folder, n_valid)
    else:
        write_report(
            spark,
            folder,
            "samples",
            {"valid": n_valid, "malformed": lines.count() - n_valid},
        )
