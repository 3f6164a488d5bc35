"""Jobs that read, extend, cap and export the embedding dictionary of a saved model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange
from adloom.functions.dates import epoch_micros
from adloom.models.vectors import VectorLookup
from adloom.operators import vocabulary
from adloom.operators.ranking import top_n_with_ties
from adloom.operators.skew import spread
from adloom.plans.inputs import read_token_counts, read_valid_samples
from adloom.sources import model_text
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.files import write_report
from adloom.sources.state_table import StateTable
from adloom.sources.tables import SCHEMAS, create_literal_df, read_table, table_path
from adloom.sources.workspace import resolve_output_dir, save_table

MAX_DICTIONARY_ENTRIES = 100_000_000


def embedding_lookup(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build each valid sample's dense input from its token embeddings in slot order. Unknown tokens map to zeros."""
    schema = FeatureSchema.load(spark, data_dir)
    lookup = VectorLookup(read_table(spark, data_dir, "token_vectors"), schema)
    return lookup.dense_inputs(read_valid_samples(spark, data_dir, schema, days))


def embedding_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Dump the dictionary as text, one ID and embedding per line, and return the dump. ``preview`` omits the IDs."""
    path = f"{resolve_output_dir(spark, out_dir, 'embedding-dump')}/{'preview' if preview else 'dump'}"
    dictionary = read_table(spark, data_dir, "token_vectors")
    model_text.write_dump(spread(dictionary), path, with_ids=not preview)
    dump = model_text.read_dump(spark, path)
    if (n_lines := dump.count()) != (n_entries := dictionary.count()):
        raise RuntimeError(
            f"The dump has {n_lines} lines for {n_entries} dictionary entries."
        )
    return dump


def embedding_export_seen(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the ID, text and embedding of every token in the samples. The returned embeddings are not rounded."""
    folder = resolve_output_dir(spark, out_dir, "embedding-export")
    tokens = read_token_counts(spark, data_dir, days).select("token")
    dictionary = read_table(spark, data_dir, "token_vectors")
    entries = save_table(
        vocabulary.with_embeddings(tokens, dictionary), f"{folder}/table"
    )
    model_text.write_token_export(entries, f"{folder}/text")
    return entries


def embedding_init_new_tokens(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Initialize embeddings for sample tokens missing from the saved dictionary and add them to a working copy."""
    folder = resolve_output_dir(spark, out_dir, "dictionary")
    saved_entries = read_table(spark, data_dir, "token_vectors")
    new_entries = save_table(
        vocabulary.build_new_entries(
            read_token_counts(spark, data_dir, days), saved_entries
        ),
        f"{folder}/new_tokens",
    )
    working_table = open_working_dictionary(spark, folder)
    current_entries = working_table.read() if working_table.exists else saved_entries
    working_table.replace(
        current_entries.unionByName(
            new_entries.drop("n_samples").join(current_entries, "token", "left_anti")
        )
    )
    return new_entries.select("token", "emb", "n_samples")


def vocabulary_last_seen_merge(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert tokens into the working dictionary, advancing ``last_seen``, and return each token's change type."""
    folder = resolve_output_dir(spark, out_dir, "dictionary")
    working_table = open_working_dictionary(spark, folder)
    current_entries = (
        working_table.read()
        if working_table.exists
        else read_table(spark, data_dir, "token_vectors")
    )
    token_counts = read_token_counts(spark, data_dir, days)
    merged_entries = save_table(
        vocabulary.merge_last_seen(current_entries, token_counts), f"{folder}/changes"
    )
    working_table.replace(vocabulary.initialize_entries(merged_entries))
    return merged_entries.select("token", "sign", "last_seen", "change")


def vocabulary_restrict(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a dictionary limited to the ``cap`` most recently seen entries, breaking ties by ID.

    ``cap`` defaults to half of the entries, up to ``MAX_DICTIONARY_ENTRIES``.
    """
    folder = resolve_output_dir(spark, out_dir, "dictionary-cap")
    dictionary = read_table(spark, data_dir, "token_vectors")
    n_entries = dictionary.count()
    cap = min(MAX_DICTIONARY_ENTRIES, math.ceil(n_entries / 2)) if cap is None else cap
    latest_entries = top_n_with_ties(
        dictionary, [-epoch_micros(F.col("last_seen")), F.col("sign")], cap
    )
    retained_entries = save_table(
        latest_entries, table_path(f"{folder}/restricted", "token_vectors")
    )
    n_retained, min_last_seen = retained_entries.agg(
        F.count("*"), F.min("last_seen")
    ).first()
    write_report(
        spark,
        folder,
        "restriction",
        {
            "kept": n_retained,
            "dropped": n_entries - n_retained,
            "oldest_kept": min_last_seen,
        },
    )
    return retained_entries


def embedding_coverage(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the saved dictionary's hit rate and number of unused entries per slot."""
    schema = FeatureSchema.load(spark, data_dir)
    token_counts = vocabulary.count_tokens(
        read_valid_samples(spark, data_dir, schema, days), schema
    )
    coverage = vocabulary.compute_coverage(
        token_counts, read_table(spark, data_dir, "token_vectors")
    )
    slots = create_literal_df(
        spark, ([name] for name in schema.slot_names), "slot string"
    )
    return slots.join(coverage, "slot", "left").fillna(
        0, [name for name in coverage.columns if name.startswith("n_")]
    )


def open_working_dictionary(spark: SparkSession, folder: str) -> StateTable:
    """Open the working copy that these jobs update. The saved model's dictionary is never modified."""
    return StateTable(spark, f"{folder}/dictionary", SCHEMAS["token_vectors"])
