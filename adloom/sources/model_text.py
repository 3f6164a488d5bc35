"""Text outputs of a model: prediction files, embedding dumps and the evaluation log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.text import escape, parse_number, unescape
from adloom.functions.tokens import VECTOR_SIZE


def format_prediction_line(user_id: Column, *labels_and_probs: Column) -> Column:
    """Format a tab-separated prediction line: the escaped id, then the labels, then the probabilities."""
    numeric_fields = (
        F.coalesce(value.cast("string"), F.lit("")) for value in labels_and_probs
    )
    return F.concat_ws("\t", escape(user_id), *numeric_fields).alias("line")


def read_predictions(
    spark: SparkSession, path: str, n_tasks: int | None = None
) -> DataFrame:
    """Read the prediction files under ``path`` as ``user_id``, ``label_1``, ... and ``prob_1``, ...

    If ``n_tasks`` is omitted, it is inferred from the field count, which more than half of the lines must share.
    Lines with a different field count and non-numeric fields yield nulls.
    """
    df = spark.read.text(path, recursiveFileLookup=True).select(
        F.split("value", "\t").alias("fields")
    )
    n_numeric = _infer_numeric_field_count(df, path) if n_tasks is None else 2 * n_tasks
    if n_numeric <= 0 or n_numeric % 2:
        raise ValueError(
            f"Expected as many label as probability columns in {path}, found {n_numeric} in all."
        )
    names = [
        f"{prefix}_{task + 1}"
        for prefix in ("label", "prob")
        for task in range(n_numeric // 2)
    ]
    fields = F.col("fields")
    numeric_fields = (
        F.when(F.size(fields) == n_numeric + 1, parse_number(fields[index])).alias(name)
        for index, name in enumerate(names, start=1)
    )
    return df.select(unescape(fields[0]).alias("user_id"), *numeric_fields)


def format_vector(vector: Column, decimals: int) -> Column:
    """Format a vector as space-separated values in fixed-point notation."""
    pattern = " ".join([f"%.{decimals}f"] * VECTOR_SIZE)
    return F.format_string(
        pattern, *(vector[i].cast("double") for i in range(VECTOR_SIZE))
    )


def write_dump(embeddings: DataFrame, path: str, with_ids: bool = True) -> None:
    """Write one line per embedding: its id (omitted in previews) and its values to 16 decimal places."""
    values = format_vector(F.col("emb"), 16)
    embeddings.select(
        F.concat_ws(" ", "sign", values) if with_ids else values
    ).write.mode("overwrite").text(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read an embedding dump as ``sign``, ``emb`` and ``line``. ``sign`` is null for previews."""
    df = spark.read.text(path).withColumn("fields", F.split("value", " "))
    return df.select(
        F.when(F.size("fields") > VECTOR_SIZE, F.col("fields")[0].cast("bigint")).alias(
            "sign"
        ),
        F.slice("fields", -VECTOR_SIZE, VECTOR_SIZE).cast("array<float>").alias("emb"),
        F.col("value").alias("line"),
    )


def write_token_export(embeddings: DataFrame, path: str) -> None:
    """Write tab-separated lines of id (empty if unknown), escaped token, and embedding to six decimal places."""
    sign = F.coalesce(F.col("sign").cast("string"), F.lit(""))
    line = F.concat_ws(
        "\t", sign, escape(F.col("token")), format_vector(F.col("emb"), 6)
    )
    embeddings.select(line).write.mode("overwrite").text(path)


def read_token_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a token export as ``token``, ``sign`` and ``emb``."""
    fields = F.split("value", "\t")
    return spark.read.text(path).select(
        unescape(fields[1]).alias("token"),
        fields[0].try_cast("bigint").alias("sign"),
        F.split(fields[2], " ").cast("array<float>").alias("emb"),
    )


def append_evaluation(daily_metrics: DataFrame, folder: str) -> None:
    """Append one JSON line per row, with the current timestamp, to the ``evaluation_log`` in ``folder``."""
    timestamped = daily_metrics.withColumn("evaluated_at", F.current_timestamp())
    timestamped.coalesce(1).write.mode("append").json(f"{folder}/evaluation_log")


def _infer_numeric_field_count(df: DataFrame, path: str) -> int:
    histogram = dict(df.groupBy(F.size("fields") - 1).count().collect()) or {2: 1}
    most_common = max(histogram, key=histogram.get)
    if 2 * histogram[most_common] <= sum(histogram.values()):
        raise ValueError(
            f"The lines in {path} do not agree on a number of tasks; give it as n_tasks."
        )
    return most_common
