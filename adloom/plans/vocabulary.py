"""Jobs that build and analyze the feature token vocabulary of the packed samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange
from adloom.functions.sketches import distinct_estimate
from adloom.functions.tokens import token_id
from adloom.operators import vocabulary
from adloom.plans.inputs import read_token_counts, read_valid_samples
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.tables import create_literal_df
from adloom.sources.workspace import resolve_output_dir, save_table

ALL_SLOTS = "(all)"


def token_vocabulary(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the vocabulary table with each token's frequency, click count, and first and last seen dates."""
    output_dir = resolve_output_dir(spark, out_dir, "vocabulary")
    return save_table(
        read_token_counts(spark, data_dir, days), f"{output_dir}/vocabulary"
    )


def vocabulary_size_approx(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Estimate the vocabulary size per slot and overall using HyperLogLog (about 1% error)."""
    schema = FeatureSchema.load(spark, data_dir)
    sketches = vocabulary.build_slot_sketches(
        read_valid_samples(spark, data_dir, schema, days), schema
    )
    sizes = sketches.rollup("slot").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        distinct_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
    )
    slots = create_literal_df(
        spark, ([name] for name in (*schema.slot_names, ALL_SLOTS)), "slot string"
    )
    return slots.join(sizes.fillna({"slot": ALL_SLOTS}), "slot", "left").fillna(0)


def vocabulary_growth_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute daily vocabulary growth when training in date order, starting from an empty dictionary."""
    schema = FeatureSchema.load(spark, data_dir)
    return vocabulary.compute_daily_growth(
        read_valid_samples(spark, data_dir, schema, days), schema
    )


def token_hash_ids(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Hash each token to a 63-bit id that training and serving can both compute from its text alone."""
    counts = read_token_counts(spark, data_dir, days)
    return counts.select(
        "token", token_id(F.col("token")).alias("token_id"), "n_samples"
    )
