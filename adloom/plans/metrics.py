"""Metric reports on logged predictions. A row is valid for a task if its label is 0 or 1 and probability in [0, 1]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange
from adloom.functions.scores import log_loss, ratio_or_zero
from adloom.operators import metrics
from adloom.operators.skew import find_hot_keys_from_counts
from adloom.sources.files import write_report
from adloom.sources.model_text import read_predictions
from adloom.sources.tables import read_table
from adloom.sources.workspace import ScratchSpace, resolve_output_dir


def offline_metrics_report(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    predictions_dir: str | None = None,
    out_dir: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Report each task's exact AUC, group AUC (GAUC), calibration and MAE, aggregated across days.

    Reads the tab-separated prediction files under ``predictions_dir`` if given, otherwise the score log.
    ``n_tasks`` is the number of tasks in those files and defaults to the most common task count per line.
    """
    if predictions_dir:
        scores = read_predictions(spark, predictions_dir, n_tasks)
    else:
        scores = read_table(spark, data_dir, "score_log", days)
    count_exprs = (
        F.count("*").alias("n"),
        F.count_if(metrics.is_valid_prediction()).alias("n_usable"),
    )
    with ScratchSpace(spark) as scratch:
        user_counts = scratch.save(
            metrics.unpivot_tasks(scores).groupBy("task", "user_id").agg(*count_exprs),
            "users",
        )
        invalid_counts = dict(
            user_counts.groupBy("task").agg(F.sum("n") - F.sum("n_usable")).collect()
        )
        hot_tasks, hot_users = (
            find_hot_keys_from_counts(user_counts, keys, F.sum("n_usable"))
            for keys in (["task"], ["user_id", "task"])
        )
    write_report(
        spark,
        resolve_output_dir(spark, out_dir, "offline-metrics"),
        "unusable_rows",
        invalid_counts,
    )

    predictions = metrics.get_valid_predictions(scores)
    report = metrics.exact_metrics(predictions, ["task"], hot_tasks).join(
        metrics.group_auc(predictions, ["task"], hot_users), "task"
    )
    columns = (
        "task",
        "cnt AS n",
        "auc",
        "gauc",
        "pcoc_offline AS pcoc",
        "mae",
        "ctr AS real_ctr",
        "prob",
    )
    return report.selectExpr(*columns)


def auc_exact_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the exact ROC AUC per task and day."""
    daily_metrics = metrics.exact_metrics(
        _read_valid_predictions(spark, data_dir, days), ["task", "pred_day"]
    )
    return daily_metrics.select("task", "pred_day", "n_pos", "n_neg", "auc")


def roc_curve_bucketed(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute each task's ROC curve and AUC using the trainer's 4,068 thresholds."""
    return metrics.roc_curve(_read_valid_predictions(spark, data_dir, days), ["task"])


def user_auc(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the AUC per task and user, for users with at least ten rows and both label classes."""
    user_metrics = metrics.exact_metrics(
        _read_valid_predictions(spark, data_dir, days), ["user_id", "task"]
    )
    return user_metrics.filter(metrics.is_eligible_user()).select(
        "task", "user_id", F.col("cnt").alias("n"), "n_pos", "auc"
    )


def gauc_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute GAUC (the row-weighted mean of per-user AUC) per task and day, with eligible user and row counts."""
    return metrics.group_auc(
        _read_valid_predictions(spark, data_dir, days), ["task", "pred_day"]
    )


def calibration_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compare predicted with observed rates per task and day.

    With no positive labels, the trainer's ``pcoc`` is 0, while the offline report's ``pcoc_offline`` is very large.
    """
    daily_metrics = metrics.with_means(
        metrics.aggregate_stats(
            _read_valid_predictions(spark, data_dir, days), ["task", "pred_day"]
        )
    )
    return daily_metrics.select(
        "task", "pred_day", "cnt", "ctr", "prob", "mae", "pcoc", "pcoc_offline"
    )


def logloss_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute the training objective per day: each task's mean log loss with clipped logits, and their sum."""
    scores = read_table(spark, data_dir, "score_log", days)
    loss = log_loss(F.col("label"), F.col("prob"))
    losses = {
        task: F.when(F.col("task") == task, loss)
        for task in range(1, metrics.count_tasks(scores) + 1)
    }
    return (
        metrics.get_valid_predictions(scores)
        .groupBy("pred_day")
        .agg(
            *(F.count_if(F.col("task") == task).alias(f"n_{task}") for task in losses),
            *(
                F.avg(task_loss).alias(f"loss_{task}")
                for task, task_loss in losses.items()
            ),
            sum(
                F.coalesce(F.avg(task_loss), F.lit(0.0))
                for task_loss in losses.values()
            ).alias("loss"),
        )
    )


def running_metric_totals(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute each task's cumulative counts and weighted sums by day. Null, negative or non-finite weights become 1."""
    weight = F.when(
        (F.col("weight") >= 0) & (F.col("weight") < float("inf")), F.col("weight")
    ).otherwise(1.0)
    agg_exprs = {
        "cnt": F.count("*"),
        "n_pos": F.count_if(F.col("label") == 1),
        "weight_sum": F.sum(weight),
        "label_sum": F.sum(weight * F.col("label")),
        "prob_sum": F.sum(weight * F.col("prob")),
    }
    by_day = _read_valid_predictions(spark, data_dir, days).groupBy("task", "pred_day")
    daily_totals = by_day.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    cumulative_window = Window.partitionBy("task").orderBy("pred_day")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in agg_exprs}
    )
    return running_totals.withColumn(
        "pcoc", ratio_or_zero(F.col("prob_sum"), F.col("label_sum"))
    )


def _read_valid_predictions(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    return metrics.get_valid_predictions(read_table(spark, data_dir, "score_log", days))
