"""Build the feature token vocabulary and reconcile it with an embedding dictionary.

Samples are counted by slot index and field, using only numeric aggregation buffers. This keeps the
378x row expansion inside one hash aggregation per task; token strings are built from the much smaller result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.arrays import constant
from adloom.functions.dates import key_to_date
from adloom.functions.sketches import distinct_sketch
from adloom.functions.tokens import (
    VECTOR_SIZE,
    random_vector,
    split_fields,
    token,
    token_id,
    token_slot,
)
from adloom.operators.packed import explode_slot_fields
from adloom.sources.feature_schema import FeatureSchema

INIT_MEAN = -1.0
INIT_STDDEV = 1.0

# Above 128 groups per task, Spark falls back to sort-based aggregation for sketches.
_MAX_SKETCH_GROUPS = 120


def count_tokens(samples: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Return the ``slot``, sample and click counts, and first and last dates of each ``token`` in valid samples."""
    counts = (
        explode_slot_fields(samples, schema, "label", _day_number())
        .groupBy("slot", "field")
        .agg(
            F.count("*").alias("n_samples"),
            F.sum("label").alias("n_clicks"),
            _format_day_key(F.min("day")).alias("first_date"),
            _format_day_key(F.max("day")).alias("last_date"),
        )
    )
    with_slot_names = counts.withColumn("slot", schema.slot_name(F.col("slot")))
    token_column = token(F.col("slot"), F.col("field")).alias("token")
    return with_slot_names.select(
        token_column, "slot", "n_samples", "n_clicks", "first_date", "last_date"
    )


def compute_daily_growth(samples: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Compute daily counts of samples, distinct tokens and new tokens, and the cumulative vocabulary size."""
    token_days = (
        explode_slot_fields(samples, schema, _day_number())
        .groupBy("slot", "field", "day")
        .count()
    )
    first_day = F.min("day").over(Window.partitionBy("field", "slot"))
    daily = (
        token_days.withColumn("first_day", first_day)
        .groupBy("day")
        .agg(
            F.sum(F.when(F.col("slot") == 0, F.col("count"))).alias("n_samples"),
            F.count("*").alias("n_tokens"),
            F.count_if(F.col("day") == F.col("first_day")).alias("n_new"),
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    dictionary_size = (
        F.sum("n_new").over(Window.orderBy("day")).alias("dictionary_size")
    )
    return daily.select(
        _format_day_key(F.col("day")).alias("idx_date"),
        "n_samples",
        "n_tokens",
        "n_new",
        dictionary_size,
    )


def build_slot_sketches(samples: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Compute ``n_occurrences`` and a distinct-token ``sketch`` per ``slot`` name. Only sketches are shuffled.

    Slots are batched into groups, with one sketch per slot, to keep the number of aggregation groups small.
    """
    slots_per_group = math.ceil(len(schema.slots) / _MAX_SKETCH_GROUPS)
    positions = constant(schema.slot_positions, "array<int>")
    fields = samples.select(split_fields(F.col("features")).alias("fields"))
    groups = fields.withColumn(
        "group",
        F.explode(constant(range(0, len(schema.slots), slots_per_group), "array<int>")),
    )
    group_positions = (
        F.get(positions, F.col("group") + offset) for offset in range(slots_per_group)
    )
    hash_columns = (
        F.xxhash64(pos, F.get("fields", pos)).alias(f"hash_{i}")
        for i, pos in enumerate(group_positions)
    )
    hashes = groups.select("group", *hash_columns)
    sketches = F.array(
        *(distinct_sketch(F.col(f"hash_{i}")) for i in range(slots_per_group))
    )
    grouped = hashes.groupBy("group").agg(
        F.count("*").alias("n_occurrences"), sketches.alias("sketches")
    )
    exploded = grouped.select(
        "group", "n_occurrences", F.posexplode("sketches").alias("offset", "sketch")
    )
    slot = F.col("group") + F.col("offset")
    return exploded.filter(slot < len(schema.slots)).select(
        schema.slot_name(slot).alias("slot"), "n_occurrences", "sketch"
    )


def with_embeddings(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Look up each token's ``sign`` and ``emb``. Out-of-vocabulary tokens get a null ``sign`` and a zero vector."""
    joined = tokens.join(dictionary.select("token", "sign", "emb"), "token", "left")
    return joined.withColumn(
        "emb", F.coalesce("emb", constant([0.0] * VECTOR_SIZE, "array<float>"))
    )


def build_new_entries(token_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build entries, including ``n_samples``, for tokens in ``token_counts`` that are missing from the dictionary."""
    # An anti join would be pushed down below the aggregation and probe the dictionary once per occurrence.
    new_tokens = token_counts.join(
        dictionary.select("token", "sign"), "token", "left"
    ).filter(F.col("sign").isNull())
    return new_tokens.select(
        token_id(F.col("token")).alias("sign"),
        "token",
        _initial_embedding().alias("emb"),
        _last_seen_timestamp().alias("last_seen"),
        "n_samples",
    )


def merge_last_seen(dictionary: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Upsert tokens into the dictionary, keeping the latest ``last_seen`` and recording each entry's ``change`` type.

    New tokens are inserted without an ID or embedding; :func:`initialize_entries` fills them in.
    """
    merged = dictionary.join(
        token_counts.select("token", _last_seen_timestamp().alias("seen_at")),
        "token",
        "full",
    )
    last_seen = F.col("last_seen")
    seen_at = F.col("seen_at")
    change = (
        F.when(last_seen.isNull(), "inserted")
        .when(seen_at > last_seen, "updated")
        .otherwise("kept")
    )
    return merged.select(
        "sign",
        "token",
        "emb",
        F.greatest(last_seen, seen_at).alias("last_seen"),
        change.alias("change"),
    )


def initialize_entries(entries: DataFrame) -> DataFrame:
    """Fill missing IDs with the token hash and missing embeddings with an initial vector."""
    sign = F.coalesce("sign", token_id(F.col("token"))).alias("sign")
    return entries.select(
        sign, "token", F.coalesce("emb", _initial_embedding()).alias("emb"), "last_seen"
    )


def compute_coverage(token_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the dictionary's traffic coverage and unused entry count for each slot name in either input."""
    known_tokens = dictionary.select("token", F.lit(True).alias("known"))
    joined = token_counts.select("token", "n_samples").join(
        known_tokens, "token", "full"
    )
    n_missed = F.sum(F.when(F.col("known").isNull(), F.col("n_samples")).otherwise(0))
    return joined.groupBy(token_slot(F.col("token")).alias("slot")).agg(
        F.count("n_samples").alias("n_tokens"),
        F.count_if(F.col("known").isNull()).alias("n_unknown_tokens"),
        n_missed.alias("n_missed_samples"),
        F.try_divide(F.sum("n_samples") - n_missed, F.sum("n_samples")).alias(
            "hit_rate"
        ),
        F.count_if(F.col("n_samples").isNull()).alias("n_unused_entries"),
    )


def _initial_embedding() -> Column:
    return random_vector(F.col("token"), INIT_MEAN, INIT_STDDEV)


def _last_seen_timestamp() -> Column:
    return key_to_date(F.col("last_date")).cast("timestamp_ntz")


def _day_number() -> Column:
    return F.col("idx_date").cast("int").alias("day")


def _format_day_key(day: Column) -> Column:
    return F.lpad(day.cast("string"), 8, "0")
