"""Prediction metrics: calibration, error, log loss, and bucketed, exact and per-user AUC.

Inputs have a 0/1 ``label`` and a ``prob``. They are first aggregated into statistics that are additive across
tasks, days and streaming batches; every metric is derived from these statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.scores import N_SCORE_BUCKETS, band, log_loss, ratio_or_zero
from adloom.operators.skew import HotKeys, find_hot_keys, sample_keys

MIN_USER_ROWS = 10
# The offline report adds this to its denominators instead of testing them for zero.
EPSILON = 1e-10

STAT_COLUMNS = ("n_pos", "n_neg", "prob_sum", "error_sum", "loss_sum")
_SMALLEST_DOUBLE = 5e-324
_FAN_IN_BITS = 21


def count_tasks(scores: DataFrame) -> int:
    """Return the number of tasks in a table with the columns ``label_1``, ``prob_1``, ``label_2``, ..."""
    label_cols, prob_cols = (
        {name for name in scores.columns if name.startswith(prefix)}
        for prefix in ("label_", "prob_")
    )
    tasks = range(1, len(label_cols) + 1)
    if (
        not label_cols
        or label_cols != {f"label_{t}" for t in tasks}
        or prob_cols != {f"prob_{t}" for t in tasks}
    ):
        raise ValueError(
            f"Expected as many label as probability columns, found {sorted(label_cols | prob_cols)}."
        )
    return len(label_cols)


def unpivot_tasks(scores: DataFrame) -> DataFrame:
    """Unpivot the label and probability columns into one (``task``, ``label``, ``prob``) row per task."""
    tasks = (
        F.struct(
            F.lit(task).alias("task"),
            F.col(f"label_{task}").alias("label"),
            F.col(f"prob_{task}").alias("prob"),
        )
        for task in range(1, count_tasks(scores) + 1)
    )
    other_cols = (
        name for name in scores.columns if not name.startswith(("label_", "prob_"))
    )
    return scores.select(*other_cols, F.inline(F.array(*tasks)))


def is_valid_prediction() -> Column:
    """Check that the label is 0 or 1 and the probability is in [0, 1]. Null and NaN do not pass."""
    return F.col("label").isin(0, 1) & F.col("prob").between(0, 1)


def get_valid_predictions(scores: DataFrame) -> DataFrame:
    return unpivot_tasks(scores).filter(is_valid_prediction())


def aggregate_stats(predictions: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count positives and negatives and sum the probability, absolute error and log loss per group."""
    label, prob = F.col("label"), F.col("prob")
    return predictions.groupBy(*keys).agg(
        F.count_if(label == 1).alias("n_pos"),
        F.count_if(label == 0).alias("n_neg"),
        F.sum(prob).alias("prob_sum"),
        F.sum(F.abs(label - prob)).alias("error_sum"),
        F.sum(log_loss(label, prob)).alias("loss_sum"),
    )


def aggregate_bucket_stats(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate statistics per group and probability bucket (``band``)."""
    return aggregate_stats(predictions, [*keys, band(F.col("prob")).alias("band")])


def merge_stats(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial statistics into one row per group."""
    sums = (
        F.sum(name).cast("bigint" if name.startswith("n_") else "double").alias(name)
        for name in STAT_COLUMNS
    )
    return stats.groupBy(*keys).agg(*sums)


def with_means(stats: DataFrame) -> DataFrame:
    """Add ``cnt``, the means ``ctr``, ``prob``, ``mae`` and ``loss``, and both predicted-to-observed (PCOC) ratios."""
    cnt = F.col("n_pos") + F.col("n_neg")
    sums = {"ctr": "n_pos", "prob": "prob_sum", "mae": "error_sum", "loss": "loss_sum"}
    means = {name: F.try_divide(total, cnt) for name, total in sums.items()}
    ratios = {
        "pcoc": ratio_or_zero(means["prob"], means["ctr"]),
        "pcoc_offline": means["prob"] / (means["ctr"] + EPSILON),
    }
    return stats.withColumns({"cnt": cnt, **means, **ratios})


def summarize_buckets(bucket_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the means and ``auc`` per group, treating probabilities in the same bucket as ties."""
    return _finalize_metrics(
        _merge_in_order(_with_tied_wins(bucket_stats), keys, "band")
    )


def bucketed_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize_buckets(aggregate_bucket_stats(predictions, keys), keys)


def exact_metrics(
    predictions: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the means and the exact ``auc`` per group.

    A hot key can have billions of distinct probabilities, too many to sort in one task. They are instead merged
    in three stages over progressively wider ranges of log(prob). Regardless of the distribution, a range holds
    at most about 2^21 doubles or subranges, which bounds the size of every window partition. All other groups
    are fully merged after the first stage.
    """
    stats = _with_tied_wins(aggregate_stats(predictions, [*keys, "prob"]))
    if hot_keys is None:
        hot_keys = find_hot_keys(sample_keys(predictions.select(*keys)), keys)
    if not hot_keys:
        return _finalize_metrics(_merge_in_order(stats, keys, "prob"))
    log_prob = F.log(F.greatest("prob", F.lit(_SMALLEST_DOUBLE)))
    stats = stats.withColumn(
        "narrow",
        F.when(hot_keys.includes_row(), F.floor(log_prob * 2**32)).otherwise(0),
    )
    stats = _merge_in_order(stats, ["narrow", *keys], "prob")
    stats = stats.withColumn("wide", F.shiftright("narrow", _FAN_IN_BITS))
    stats = _merge_in_order(stats, ["wide", *keys], "narrow")
    return _finalize_metrics(_merge_in_order(stats, keys, "wide"))


def is_eligible_user() -> Column:
    """Check that a per-user :func:`exact_metrics` row has a non-null user id, enough samples and both classes."""
    return (
        F.col("user_id").isNotNull()
        & (F.col("cnt") >= MIN_USER_ROWS)
        & F.col("auc").isNotNull()
    )


def group_auc(
    predictions: DataFrame, keys: Sequence[str], hot_users: HotKeys | None = None
) -> DataFrame:
    """Compute ``gauc``, the row-weighted mean AUC of eligible users, and the underlying counts per group.

    Rows with a null user id are not counted, but a group that has only such rows still appears in the output.
    """
    user_metrics = exact_metrics(predictions, ["user_id", *keys], hot_users)
    eligible_row_count = F.when(is_eligible_user(), F.col("cnt")).otherwise(0)
    weighted_auc_sum = F.sum(eligible_row_count * F.coalesce("auc", F.lit(0.0)))
    return user_metrics.groupBy(*keys).agg(
        F.count("user_id").alias("n_users"),
        F.count_if(is_eligible_user()).alias("n_eligible"),
        F.sum(eligible_row_count).alias("n_eligible_rows"),
        (weighted_auc_sum / (F.sum(eligible_row_count) + EPSILON)).alias("gauc"),
    )


def roc_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts per group and ``threshold_index``, along with the group's AUC."""
    buckets = aggregate_bucket_stats(predictions, keys).select(
        *keys, F.col("band").alias("threshold_index"), "n_pos", "n_neg"
    )
    ordered_window = Window.partitionBy(*keys).orderBy("threshold_index")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {name: F.sum(name).over(full_window) for name in ("n_pos", "n_neg")}
    above_threshold = {
        name: totals[name] - F.sum(name).over(ordered_window) for name in totals
    }
    roc_points = buckets.select(
        "*",
        above_threshold["n_pos"].alias("true_pos"),
        above_threshold["n_neg"].alias("false_pos"),
        F.lag("threshold_index").over(ordered_window).isNull().alias("is_lowest"),
        F.lead("threshold_index", default=N_SCORE_BUCKETS + 1)
        .over(ordered_window)
        .alias("next_index"),
    )
    concordant_pairs = F.sum(
        F.col("n_neg") * (F.col("true_pos") + F.col("n_pos") / 2)
    ).over(full_window)
    roc_points = roc_points.withColumn(
        "auc",
        F.try_divide(
            concordant_pairs, totals["n_pos"].cast("double") * totals["n_neg"]
        ),
    )
    # Forward-fill empty buckets from the previous non-empty one; the lowest also covers the buckets below it.
    start_index = F.when(F.col("is_lowest"), 0).otherwise(F.col("threshold_index"))
    dense_points = roc_points.withColumn(
        "k", F.explode(F.sequence(start_index, F.col("next_index") - 1))
    )
    is_below = (F.col("k") < F.col("threshold_index")).cast("int")
    return dense_points.select(
        *keys,
        F.col("k").alias("threshold_index"),
        (F.col("true_pos") + is_below * F.col("n_pos")).alias("true_pos"),
        (F.col("false_pos") + is_below * F.col("n_neg")).alias("false_pos"),
        "auc",
    )


def _with_tied_wins(stats: DataFrame) -> DataFrame:
    """Add ``wins``, the count of concordant positive-negative pairs. Pairs within a row are tied and count as half."""
    return stats.withColumn("wins", F.col("n_pos").cast("double") * F.col("n_neg") / 2)


def _merge_in_order(stats: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Merge each group's statistics, ranking a row's positives above the negatives of all preceding rows."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = F.coalesce(F.sum("n_neg").over(preceding_window), F.lit(0))
    ranked = stats.withColumn(
        "wins", F.col("wins") + F.col("n_pos").cast("double") * preceding_negatives
    )
    return ranked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*STAT_COLUMNS, "wins"))
    )


def _finalize_metrics(stats: DataFrame) -> DataFrame:
    n_pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return with_means(stats).withColumn("auc", F.try_divide("wins", n_pairs))
