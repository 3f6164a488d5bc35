"""Document quality filters based on distribution divergence, using only built-in Spark functions.

Prose in each language has a typical distribution of character classes and common words. Menus, all-caps text, symbol
noise and keyword lists have a large Jensen-Shannon distance from every language's distribution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.arrays import constant, total
from adloom.functions.evaluation import let, with_column_evaluated_once
from adloom.llm import text_measures
from adloom.llm.corpus import unique_column_name, sanitized_text
from adloom.llm.text_measures import (
    N_CHARACTER_CLASSES,
    SPACE_CLASS,
    count_char_classes,
    split_words,
)
from adloom.session import Setting
from adloom.sources.workspace import save_result_table

# Maximum number of references to inline in the query plan as a literal; larger sets are joined from a table.
MAX_LITERAL_REFERENCES = Setting("spark.adloom.literalReferences", 500)

_REFERENCES_TYPE = "array<struct<lang: string, classes: array<double>, words: array<string>, word_shares: array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes and common words, with a final bin for all other words."""

    lang: str | None
    classes: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Histograms with fewer than ``min_class_chars`` characters or ``min_histogram_words`` words are too noisy and are
    not checked. For the rest, the distance limits are relaxed by the sampling noise expected at the document's length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.23
    min_class_chars: int = 200
    min_histogram_words: int = 100


def fit_language_references(
    docs: DataFrame, n_words: int = 20, min_texts: int = 10, min_words: int = 2000
) -> list[LanguageReference] | DataFrame:
    """Fit a reference on all documents of each ``lang`` (including null) that has at least ``min_texts`` non-empty
    texts and ``min_words`` words, regardless of the total corpus size.

    Returns a list (empty for empty input), or a DataFrame with the same fields above ``MAX_LITERAL_REFERENCES``.
    Class frequencies are medians across documents and common words contain only letters, so references are robust to
    low-quality text. Ties between words are broken lexicographically.
    """
    texts = docs.filter(F.col("text") != "").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    class_freqs = _char_class_distribution(texts, min_texts)
    common_words = _common_words(texts, n_words, min_words).withColumnRenamed(
        "lang", "label"
    )
    references = class_freqs.join(
        common_words, F.col("lang").eqNullSafe(F.col("label"))
    ).drop("label")
    references = save_result_table(references, "references")
    if references.count() > MAX_LITERAL_REFERENCES.get(docs.sparkSession):
        return references
    return sorted(
        (LanguageReference(*row) for row in references.collect()),
        key=lambda ref: repr(ref.lang),
    )


def with_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and flags for each row's ``text`` and ``lang``. A list of references needs no shuffle.

    Adds or overwrites these columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``reference_lang``, ``class_distance``, ``word_distance``; ``base_failed`` (too short or too
    repetitive) and ``kept``.

    As ``lang`` may be wrong, a text is first compared with the reference whose common words match it best (ties go to
    the last). If it diverges from that one, the check falls back to the reference for its declared ``lang``. A distance
    is null, and does not fail the row, if the text is below the minimum histogram size or its ``lang`` has no
    reference; ``reference_lang`` then still reports the closest reference, if any. Null text is treated as empty and
    fails. Duplicate rows get the same result.
    """
    metrics_col, declared_col, closest_col = (
        unique_column_name(docs, name) for name in ("measures", "own", "closest")
    )
    is_dataframe = isinstance(references, DataFrame)
    if is_dataframe:
        docs = _join_references(docs, references, declared_col, closest_col)

    def compute_metrics(text: Column, words: Column) -> Column:
        ref_pair = (
            F.array(declared_col, closest_col)
            if is_dataframe
            else _look_up_references(words, references)
        )
        return let(
            ref_pair,
            lambda refs: _quality_metrics(text, words, refs[0], refs[1], thresholds),
        )

    metrics_df = with_column_evaluated_once(
        docs,
        metrics_col,
        let(
            sanitized_text(),
            lambda text: let(
                split_words(text), lambda words: compute_metrics(text, words)
            ),
        ),
    )
    metrics = F.col(metrics_col)
    base_failed = (metrics.n_words < thresholds.min_words) | (
        100 * metrics.n_repeat_words > thresholds.max_repeated_percent * metrics.n_words
    )
    columns = {
        name: metrics[name]
        for name in metrics_df.schema[metrics_col].dataType.names
        if name != "diverges"
    }
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~metrics.diverges}
    return metrics_df.withColumns(columns | flags).drop(
        metrics_col, declared_col, closest_col
    )


def jensen_shannon_distance(counts: Column, size: Column, probs: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) from a histogram of ``size`` items to the distribution ``probs``."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        probs,
        lambda count, prob: kl_term(count / size, prob) + kl_term(prob, count / size),
    )
    return F.sqrt(F.greatest(total(terms, "double") / 2, F.lit(0.0)))


def _char_class_distribution(texts: DataFrame, min_texts: int) -> DataFrame:
    """Return the character class distribution, ``classes``, of each ``lang`` with at least ``min_texts`` texts."""
    counts_df = with_column_evaluated_once(
        texts, "counts", count_char_classes(F.col("text"))
    ).withColumn("size", total(F.col("counts")))
    # An exact median keeps a counter per distinct value, so round to bound the cardinality.
    freqs = (
        F.rint(F.col("counts")[class_id] / F.col("size") * 2000)
        for class_id in range(N_CHARACTER_CLASSES)
    )
    languages = counts_df.groupBy("lang").agg(
        F.count("*").alias("n"), F.array(*map(F.median, freqs)).alias("medians")
    )
    median_sum = total(F.col("medians"), "double")
    class_freqs = F.transform(
        "medians",
        lambda median: F.when(median_sum > 0, median / median_sum).otherwise(0.0),
    )
    return languages.filter(F.col("n") >= min_texts).select(
        "lang", class_freqs.alias("classes")
    )


def _common_words(texts: DataFrame, n_words: int, min_words: int) -> DataFrame:
    """Return the most common ``words`` and their ``word_shares`` for each ``lang`` with at least ``min_words`` words.

    The empty string is a sentinel that holds the total word count, so it ranks first.
    """
    tokenized = with_column_evaluated_once(texts, "words", split_words(F.col("text")))
    words = tokenized.select(
        "lang",
        F.size("words").alias("size"),
        F.explode(F.array_append("words", "")).alias("word"),
    )
    is_total = F.col("word") == ""
    counts = words.groupBy("lang", "word").agg(
        F.sum(F.when(is_total, F.col("size")).otherwise(1)).alias("n")
    )
    eligible = counts.withColumn(
        "n", F.when(F.col("word").rlike(r"^[\p{L}\p{M}]*\z"), F.col("n")).otherwise(0)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = eligible.withColumn("rank", rank).filter(
        (F.col("rank") <= n_words + 1) & (F.col("n") > 0)
    )
    ranked = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("ranked")
    )
    total_words = F.col("ranked")[0].n
    common_words = F.slice("ranked", 2, n_words)
    freqs = F.transform(common_words.n, lambda n: n / total_words)
    freqs_with_other = F.array_append(
        freqs, F.greatest(1 - total(freqs, "double"), F.lit(0.0))
    )
    return ranked.filter(total_words >= min_words).select(
        "lang", common_words.word.alias("words"), freqs_with_other.alias("word_shares")
    )


def _quality_metrics(
    text: Column,
    words: Column,
    declared_ref: Column,
    closest_ref: Column,
    thresholds: QualityThresholds,
) -> Column:
    def compute_metrics(class_counts: Column) -> Column:
        n_words = F.size(words).cast("long")
        n_chars = total(class_counts)

        def compare_with(reference: Column) -> Column:
            class_distance = _distance_or_null(
                class_counts, n_chars, reference.classes, thresholds.min_class_chars
            )
            word_counts = _word_histogram(words, n_words, reference.words)
            word_distance = _distance_or_null(
                word_counts,
                n_words,
                reference.word_shares,
                thresholds.min_histogram_words,
            )

            def check_distances(distances: Column) -> Column:
                classes_diverge = _exceeds_distance_limit(
                    distances[0],
                    thresholds.max_class_distance,
                    F.size(class_counts),
                    n_words,
                )
                words_diverge = _exceeds_distance_limit(
                    distances[1],
                    thresholds.max_word_distance,
                    F.size(reference.word_shares),
                    n_words,
                )
                diverges = classes_diverge | words_diverge
                return F.struct(
                    reference.lang.alias("lang"),
                    distances.alias("distances"),
                    diverges.alias("diverges"),
                )

            return let(
                F.when(
                    declared_ref.isNotNull(), F.array(class_distance, word_distance)
                ),
                check_distances,
            )

        def build_metrics_struct(comparison: Column) -> Column:
            return F.struct(
                n_words.alias("n_words"),
                (n_chars - class_counts[SPACE_CLASS]).alias("word_chars"),
                text_measures.n_symbols(text).cast("long").alias("n_symbols"),
                text_measures.count_duplicate_lines(text)
                .cast("long")
                .alias("n_dup_lines"),
                text_measures.count_repeated_words(words)
                .cast("long")
                .alias("n_repeat_words"),
                comparison.lang.alias("reference_lang"),
                comparison.distances[0].alias("class_distance"),
                comparison.distances[1].alias("word_distance"),
                comparison.diverges.alias("diverges"),
            )

        initial_result = compare_with(F.coalesce(closest_ref, declared_ref))
        return let(
            let(
                initial_result,
                lambda result: F.when(
                    result.diverges, compare_with(declared_ref)
                ).otherwise(result),
            ),
            build_metrics_struct,
        )

    return let(count_char_classes(text), compute_metrics)


def _look_up_references(
    words: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return the reference for the row's ``lang`` and the one where its words are most frequent. Either may be null."""
    reference_array = constant(
        [asdict(reference) for reference in references], _REFERENCES_TYPE
    )
    vocabulary = sorted({word for reference in references for word in reference.words})

    def find_closest(doc_words: Column) -> Column:
        def score_reference(reference: Column) -> Column:
            freqs = F.zip_with(
                reference.words,
                reference.word_shares,
                lambda word, freq: F.when(
                    F.array_contains(doc_words, word), freq
                ).otherwise(0.0),
            )
            return F.struct(
                total(freqs, "double").alias("share"), reference.alias("reference")
            )

        return F.array_max(
            F.filter(
                F.transform(reference_array, score_reference), lambda x: x.share > 0
            )
        ).reference

    declared_ref = F.get(
        F.filter(
            reference_array,
            lambda ref: ref.lang.eqNullSafe(F.col("lang").cast("string")),
        ),
        0,
    )
    return F.array(
        declared_ref,
        let(
            F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary))),
            find_closest,
        ),
    )


def _join_references(
    docs: DataFrame, references: DataFrame, declared_col: str, closest_col: str
) -> DataFrame:
    """Join the declared-language and closest references from a table of any size. Texts are keyed by SHA-256."""
    join_key = unique_column_name(docs, "digest")
    digest = F.unhex(F.sha2(sanitized_text(), 256))
    ref_structs = references.select(
        F.struct("lang", "classes", "words", "word_shares").alias(declared_col)
    )
    common_words = references.select(
        "lang", "word_shares", F.posexplode("words").alias("rank", "word")
    )
    common_words = common_words.select(
        "lang",
        "word",
        F.struct("rank", F.get("word_shares", "rank").alias("share")).alias("use"),
    )

    doc_words = docs.select(
        digest.alias(join_key),
        F.explode(F.array_distinct(split_words(sanitized_text()))).alias("word"),
    )
    # Sum frequencies in rank order so that floating-point rounding cannot change how ties are broken.
    total_freq = total(F.sort_array(F.collect_set("use")).share, "double")
    scored = (
        doc_words.join(common_words, "word")
        .groupBy(join_key, "lang")
        .agg(total_freq.alias("share"))
    )
    best_langs = scored.groupBy(join_key).agg(
        F.max(F.struct("share", "lang")).lang.alias("lang")
    )

    lang_matches = F.col("lang").cast("string").eqNullSafe(F.col(declared_col).lang)
    closest_refs = best_langs.join(ref_structs, lang_matches).select(
        join_key, F.col(declared_col).alias(closest_col)
    )
    return (
        docs.join(ref_structs, lang_matches, "left")
        .withColumn(join_key, digest)
        .join(closest_refs, join_key, "left")
        .drop(join_key)
    )


def _word_histogram(words: Column, n_words: Column, bins: Column) -> Column:
    def count_per_bin(matched: Column) -> Column:
        return F.transform(
            bins,
            lambda word: (F.size(matched) - F.size(F.array_remove(matched, word))).cast(
                "long"
            ),
        )

    counts = let(
        F.filter(words, lambda word: F.array_contains(bins, word)), count_per_bin
    )
    return let(
        counts, lambda counts: F.concat(counts, F.array(n_words - total(counts)))
    )


def _distance_or_null(
    counts: Column, size: Column, probs: Column, min_size: int
) -> Column:
    return F.when(
        (size >= max(min_size, 1)) & probs.isNotNull(),
        jensen_shannon_distance(counts, size, probs),
    )


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: Column, n_words: Column
) -> Column:
    """Check whether ``distance`` exceeds ``limit`` after allowing for sampling noise.

    Words are treated as independent samples; n samples over k bins have an expected divergence of (k - 1) / (8 n ln 2).
    """
    sampling_noise = F.try_divide(n_bins - 1, n_words * (8 * math.log(2)))
    return F.coalesce(distance * distance > sampling_noise + limit**2, F.lit(False))
