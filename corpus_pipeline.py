"""Pipeline that turns raw documents into chunks of token ids, each assigned a position in a packed training sequence.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages but the
last return the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.corpus import read_corpus_table
from adloom.llm.mixing import mix_sources
from adloom.llm.near_duplicates import drop_near_duplicates
from adloom.llm.packing import assign_pieces_to_sequences
from adloom.llm.quality import fit_language_references, with_quality
from adloom.llm.queries import MIXTURE, SEQUENCE_TOKENS, document_pieces
from adloom.llm.secret_scan import (
    fit_tagger,
    generate_training_examples,
    redact_secrets,
)
from adloom.sources.workspace import resolve_output_dir, save_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), are too repetitive, or match no language."""
    return (
        with_quality(docs, fit_language_references(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS), fit_tagger(generate_training_examples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, then shuffle. Repeated documents keep their id."""
    return mix_sources(docs, MIXTURE).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates and empty texts, into sequences. Chunks keep their ``ids``."""
    return assign_pieces_to_sequences(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is written to ``out_dir`` and read by the next."""
    job_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs
