from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adloom.llm.quality import (
    MAX_LITERAL_REFERENCES,
    jensen_shannon_distance,
    fit_language_references,
    with_quality,
)
from adloom.llm.queries import document_quality
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, load_table, get_shared_data_dir


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    noise_texts = [
        "".join(rng.choices("ab #<\n\n \t", k=rng.randint(1, 300))) for _ in range(100)
    ]
    half_repeated = " ".join([*map(str, range(50)), *"x" * 50])
    texts = [
        *EDGE_CASE_TEXTS,
        *noise_texts,
        half_repeated,
        f"{half_repeated} x",
        "a a a",
        "a a a a",
        generate_text(rng, 30_000),
        "spam " * 30_000,
    ]
    rows = [*enumerate(texts), (None, half_repeated), (0, None)]
    scored_df = with_quality(documents(spark, rows, "measures kept n_words"), [])
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept measures".split()
    assert_same_rows(
        scored_df.select(columns),
        [(doc_id, *reference_metrics(text), "extra") for doc_id, text in rows],
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    distributions_df = table(
        spark,
        [([2, 2], [0.5, 0.5]), ([4, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])],
        "n array<long>, p array<double>",
    )
    distances = [
        row[0]
        for row in distributions_df.select(
            jensen_shannon_distance(F.col("n"), F.lit(4), F.col("p"))
        ).collect()
    ]
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_keeps_prose_regardless_of_language_label_and_rejects_junk(spark):
    rng = random.Random(2)
    clean_rows = [
        (generate_text(rng, rng.randint(50, 600), lang), lang)
        for lang in ("en", "de") * 60
    ]
    clean_rows += [(generate_text(rng, 400, "de"), label) for label in ("en", None)]
    words = generate_text(rng, 400).split()
    content_words = [word for word in words if word not in COMMON_WORDS["en"]]
    junk_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(content_words),
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, *row)
            for doc_id, row in enumerate(
                clean_rows + [(text, "en") for text in junk_texts]
            )
        ],
    )

    references = fit_language_references(docs_df, n_words=10)
    assert {ref.lang: set(ref.words) for ref in references} == {
        lang: set(common_words) for lang, common_words in COMMON_WORDS.items()
    }
    scored_rows = with_quality(docs_df, references).orderBy("doc_id").collect()
    assert [row.kept for row in scored_rows] == [True] * len(clean_rows) + [
        False
    ] * len(junk_texts)
    assert [
        row.reference_lang for row in scored_rows[len(clean_rows) - 2 : len(clean_rows)]
    ] == ["de", "de"]


def generate_foreign_text(rng: random.Random, n_words: int, shift: int) -> str:
    """Generate text in a synthetic language by rotating the alphabet by ``shift`` letters."""
    letters = string.ascii_lowercase
    return generate_text(rng, n_words).translate(
        str.maketrans(letters, letters[shift:] + letters[:shift])
    )


def test_rare_language_uses_own_reference_or_skips_distance_checks(spark):
    rng = random.Random(3)
    rare_rows = [(generate_foreign_text(rng, 300, 1), "rare") for _ in range(12)]
    rows = [
        *rare_rows,
        (rare_rows[0][0].upper(), "rare"),
        (generate_foreign_text(rng, 300, 2) + " the", "lone"),
    ]
    english_rows = [(generate_text(rng, 12), "en") for _ in range(8000)]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows + english_rows)]
    )

    scored_df = with_quality(
        docs_df.where("lang != 'en'"), fit_language_references(docs_df)
    )
    *clean_rows, junk_row, singleton_row = scored_df.orderBy("doc_id").collect()
    assert {(row.kept, row.reference_lang) for row in clean_rows} == {(True, "rare")}
    assert (junk_row.kept, junk_row.reference_lang) == (False, "rare")
    assert (
        singleton_row.kept,
        singleton_row.class_distance,
        singleton_row.word_distance,
    ) == (True, None, None)


def test_joined_and_literal_references_match_and_keep_prose_despite_junk_reference(
    spark, set_conf
):
    rng = random.Random(4)
    clean_rows = [
        (generate_foreign_text(rng, 250, shift), lang)
        for shift, lang in [*enumerate(["en", "b", None])] * 12
    ]
    clean_rows += [
        clean_rows[0],
        (generate_foreign_text(rng, 250, 1), "en"),
        (generate_foreign_text(rng, 250, 5), "lone"),
    ]
    junk_rows = [("the " * 250, "spam")] * 12 + [
        (text, "en") for text in (clean_rows[0][0].upper(), *EDGE_CASE_TEXTS)
    ]
    docs_df = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(clean_rows + junk_rows)],
        "own closest digest",
    )

    literal_results = (
        with_quality(docs_df, fit_language_references(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in literal_results] == [True] * len(clean_rows) + [
        False
    ] * len(junk_rows)
    set_conf(MAX_LITERAL_REFERENCES.key, 2)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    references_df = fit_language_references(docs_df)
    assert references_df.count() == 4
    assert (
        with_quality(docs_df, references_df).orderBy("doc_id").collect()
        == literal_results
    )


def test_language_references_handle_edge_cases_and_empty_input(spark):
    edge_cases_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert with_quality(edge_cases_df, fit_language_references(edge_cases_df)).where(
        "NOT kept"
    ).count() == len(EDGE_CASE_TEXTS)
    assert fit_language_references(documents(spark, [])) == []
    assert with_quality(documents(spark, []), []).collect() == []


def test_document_quality_agrees_with_labels(spark):
    data_dir = get_shared_data_dir("sf0.1")
    scored_pdf = (
        document_quality(spark, data_dir)
        .toPandas()
        .merge(load_table(data_dir, "labels").to_pandas())
    )
    keep_rates = scored_pdf[~scored_pdf.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.05
