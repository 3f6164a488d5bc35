from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from adloom.llm import language_model
from adloom.llm.corpus import is_held_out
from adloom.llm.language_model import score_documents
from adloom.llm.suffix_tree import SuffixTreeConfig
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import assert_same_rows

END, UNKNOWN = 0, 1


def reference_scores(rows: list[tuple], config: SuffixTreeConfig) -> list[tuple]:
    """Compute the expected scores by brute force, building the full distribution for every context."""
    tokenized_docs = [(*split_words(text, lower=True), END) for _, text in rows]
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    next_token_counts = defaultdict(Counter)
    for tokens in (
        tokens
        for tokens, held_out in zip(tokenized_docs, held_out_flags)
        if not held_out
    ):
        for i, token in enumerate(tokens):
            for depth in range(min(i, config.max_depth) + 1):
                next_token_counts[tokens[i - depth : i]][token] += 1
    counts = next_token_counts[()]
    root_probs = {
        word: (counts[word] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        for word in [*counts, UNKNOWN]
    }

    @cache
    def get_distribution(context: tuple) -> dict:
        if not context:
            return root_probs
        parent_probs = get_distribution(context[1:])
        context_counts = next_token_counts[context]
        explicit_probs = {
            word: (n - config.discount + config.prior_weight * parent_probs[word])
            / (context_counts.total() + config.prior_weight)
            for word, n in context_counts.items()
            if n >= config.min_count
        }
        backoff_weight = (1 - sum(explicit_probs.values())) / (
            1 - sum(parent_probs[word] for word in explicit_probs)
        )
        probs = {
            word: explicit_probs.get(word, backoff_weight * prob)
            for word, prob in parent_probs.items()
        }
        assert sum(probs.values()) == pytest.approx(1)
        gain = context_counts.total() * sum(
            prob * math.log(prob / parent_probs[word]) for word, prob in probs.items()
        )
        return probs if gain > config.min_gain * len(explicit_probs) else parent_probs

    def score_tokens(tokens: tuple, depth: int) -> float:
        distributions = (
            get_distribution(tokens[max(i - depth, 0) : i]) for i in range(len(tokens))
        )
        return sum(
            math.log10(probs.get(token, probs[UNKNOWN]))
            for probs, token in zip(distributions, tokens)
        )

    return [
        (
            row[0],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (score_tokens(tokens, 0), score_tokens(tokens, config.max_depth))
        for row, held_out, tokens in zip(rows, held_out_flags, tokenized_docs)
    ]


def test_scores_match_brute_force_and_beat_unigram_baseline_on_held_out_docs(spark):
    rng = random.Random(1)
    phrases = ["x a b c", "y a b d", "A e", *(f"w{i}" for i in range(12))]
    texts = [" ".join(rng.choices(phrases, k=20)) + f" rare{i}" for i in range(150)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "x a b c " * 5000]),
        (None, texts[0]),
        (3, texts[3]),
    ]
    docs = documents(spark, rows, "held_out block score")
    scores = score_documents(docs, is_held_out(10), block_bytes=2000).collect()
    assert_same_rows(scores, reference_scores(rows, SuffixTreeConfig()))
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )


def test_retains_context_seen_four_times_among_millions_of_tokens(spark):
    rows = list(enumerate(["p q r s"] * 5 + ["z " * 100_000] * 45))
    scores = score_documents(documents(spark, rows), F.col("doc_id") == 0)
    held_out_row = scores.filter("held_out").first()
    assert held_out_row.train_tokens > 4_000_000
    word_prob, end_prob = (
        (n + 0.1) / (held_out_row.train_tokens + 0.7) for n in (4, 49)
    )
    # Each word determines the next, so longer contexts add too little gain and are pruned.
    bigram_probs = [
        (4 - 0.75 + 10 * prior) / (4 + 10)
        for prior in (word_prob, word_prob, word_prob, end_prob)
    ]
    assert held_out_row.score == pytest.approx(
        math.log10(word_prob * math.prod(bigram_probs))
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []


def test_rare_sequences_are_not_shuffled_row_by_row(spark, monkeypatch):
    distinct_sequences = language_model._distinct_sequences
    shuffled_row_counts = []

    def spy_distinct_sequences(*args):
        sequences = distinct_sequences(*args)
        shuffled_row_counts.append(sequences.count())
        return sequences

    monkeypatch.setattr(language_model, "_distinct_sequences", spy_distinct_sequences)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(1000)]
    docs = documents(
        spark, [(doc_id, " ".join(rng.choices(words, k=5000))) for doc_id in range(20)]
    )
    scores = score_documents(
        docs, is_held_out(10), SuffixTreeConfig(max_depth=1)
    ).collect()
    assert sum(row.n_tokens for row in scores) == 20 * 5001
    assert 0 < sum(shuffled_row_counts) < 100
