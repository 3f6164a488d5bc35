"""Corpus processing jobs. Each applies one operator, with its production settings, to a full table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.corpus import is_held_out, read_corpus_table
from adloom.llm.language_model import score_documents
from adloom.llm.mixing import Mixture, mix_sources
from adloom.llm.near_duplicates import find_near_duplicate_groups
from adloom.llm.nearest_neighbours import find_nearest_neighbours
from adloom.llm.packing import assign_pieces_to_sequences
from adloom.llm.quality import fit_language_references, with_quality
from adloom.llm.repeated_passages import remove_repeated_passages
from adloom.llm.secret_scan import (
    PATTERNS,
    CRF_KIND,
    fit_tagger,
    generate_training_examples,
    with_secrets,
)
from adloom.llm.tokenizing import TokenizerFile, token_pieces
from adloom.llm.toxicity import fit_toxicity, with_toxicity
from adloom.llm.url_filter import UrlRule, filter_urls

# Sources contribute equal amounts of text, except for two that are upweighted and one that is downweighted.
MIXTURE = Mixture({"src1": 3.0, "src2": 2.0, "src3": 0.5})
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 100


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and return them in shuffled order."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), MIXTURE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return whether each page is allowed, applying ``URL_RULES`` first and falling back to ``blocklist``."""
    verdicts = filter_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        is_held_out(LANGUAGE_MODEL_FOLDS),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using language references fitted on the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_quality(
        docs.select("doc_id", "text", "lang"), fit_language_references(docs)
    ).drop("text", "lang")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a SHA-256 digest of the remaining text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of every 100th ``vec_id``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit in one sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return token_pieces(
        docs, TokenizerFile(path, END_ID, by_word=True), SEQUENCE_TOKENS
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with a CRC32 checksum."""
    pieces = document_pieces(docs, tokenizer_dir)
    checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_pieces_to_sequences(checksums, SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(docs, fit_tagger(generate_training_examples(docs))).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != CRF_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(TOXICITY_FOLDS)
    scored = with_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
