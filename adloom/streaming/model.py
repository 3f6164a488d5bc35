"""Streaming jobs for a deployed model: request scoring, evaluation metrics and vocabulary updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.models.checkpoint import Model
from adloom.models.scoring import predict
from adloom.operators import metrics, packed, vocabulary
from adloom.operators.skew import spread
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.files import write_report
from adloom.sources.state_table import StateTable
from adloom.sources.tables import stream_table
from adloom.sources.workspace import resolve_output_dir
from adloom.streaming import sinks

_METRICS = "task int, pred_day string, cnt bigint, ctr double, prob double, pcoc double, mae double, auc double"
_TALLIES = """task int, pred_day string, band int, n_pos bigint, n_neg bigint, prob_sum double, error_sum double,
    loss_sum double"""
_VOCABULARY = "token string, n_samples bigint, last_date string"
_SCORES = "requestid bigint, request_time timestamp_ntz, prob double"


def stream_eval_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each task's daily count, calibration, error and bucketed AUC as predictions arrive.

    State is aggregated per task, day and probability bucket, so it does not grow with traffic. Each micro-batch
    updates the aggregates and recomputes the metrics only for the days it contains.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream-metrics")
    metrics_table = StateTable(spark, f"{job_dir}/metrics", _METRICS)
    stats_table = StateTable(spark, f"{job_dir}/tallies", _TALLIES)
    keys = ["task", "pred_day"]
    day_col = F.col("pred_day")
    predictions = metrics.get_valid_predictions(
        stream_table(spark, data_dir, "score_log", files_per_batch)
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = metrics.aggregate_bucket_stats(batch_df, keys).withColumn(
            "band", F.col("band").cast("int")
        )
        sinks.upsert(
            stats_table,
            batch_stats,
            batch_id,
            day_col,
            lambda df: metrics.merge_stats(df, [*keys, "band"]),
        )
        days = sinks.collect_partition_values(batch_df, day_col)
        summary = metrics.summarize_buckets(stats_table.read(days), keys)
        metrics_table.replace_parts(
            summary.select(*keys, "cnt", "ctr", "prob", "pcoc", "mae", "auc"),
            day_col,
            days,
        )

    sinks.run_stream(predictions, job_dir, update_metrics)
    return metrics_table.read()


def stream_vocabulary_last_seen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    n_parts: int = 32,
) -> DataFrame:
    """Incrementally update each token's frequency and last-seen day, skipping malformed samples.

    The table has one up-to-date row per token after every micro-batch. It is hash-partitioned by token into
    ``n_parts`` partitions, and each micro-batch rewrites only the affected ones.
    """
    job_dir = resolve_output_dir(spark, out_dir, "stream-vocabulary")
    schema = FeatureSchema.load(spark, data_dir)
    table = StateTable(spark, f"{job_dir}/vocabulary", _VOCABULARY)
    partition_expr = sinks.hash_partition(spark, job_dir, "token", n_parts)

    def merge_token_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("token").agg(
            F.sum("n_samples").alias("n_samples"), F.max("last_date").alias("last_date")
        )

    def update_vocabulary(batch_df: DataFrame, batch_id: int) -> None:
        if sinks.is_batch_applied(table, batch_id):
            return
        n_malformed = batch_df.filter(
            ~packed.is_valid_sample(schema.width).eqNullSafe(True)
        ).count()
        counts = vocabulary.count_tokens(
            packed.valid_samples(spread(batch_df), schema.width), schema
        )
        sinks.upsert(
            table,
            counts,
            batch_id,
            partition_expr,
            merge_token_stats,
            malformed=table.progress.get("malformed", 0) + n_malformed,
        )

    sinks.run_stream(
        stream_table(spark, data_dir, "rank_samples", files_per_batch),
        job_dir,
        update_vocabulary,
    )
    write_report(
        spark, job_dir, "samples", {"malformed": table.progress.get("malformed", 0)}
    )
    return table.read()


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score raw serving requests as they arrive. Requests that cannot be encoded are written to ``rejected``."""
    job_dir = resolve_output_dir(spark, out_dir, "stream-scores")
    schema = FeatureSchema.load(spark, data_dir)
    model = Model.load(spark, model_dir or data_dir, schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = spread(batch_df)
        encoded_df = packed.encode_requests(requests, schema).drop("raw_features")
        sinks.append(predict(model, encoded_df), f"{job_dir}/scores", batch_id)
        sinks.append(
            packed.rejected_requests(requests, schema), f"{job_dir}/rejected", batch_id
        )

    sinks.run_stream(
        stream_table(spark, data_dir, "serving_requests", files_per_batch),
        job_dir,
        score_batch,
    )
    return sinks.read_appended(spark, f"{job_dir}/scores", _SCORES)
