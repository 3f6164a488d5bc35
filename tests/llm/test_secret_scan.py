"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm.crf import marginals, viterbi
from adloom.llm.queries import document_secrets
from adloom.llm.secret_examples import Example, generate_example
from adloom.llm.secret_scan import (
    fit_tagger,
    generate_training_examples,
    redact_secrets,
    scan_texts,
    with_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import load_table, get_shared_data_dir, write_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_GITHUB_TOKEN = "ghp_Zq7Rk2Lm9Xc4Vb8Nw1Ty6Hs3Df5Gj0PuAeOi"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    return fit_tagger(
        generate_training_examples(
            documents(spark, enumerate(generate_text(rng, 40) for _ in range(500))),
            2000,
        )
    )


def reference_spans(text: str | None) -> list[str]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, regex, group, min_length) in enumerate(rules)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


@pytest.mark.parametrize("n_steps", [1, 3, 7, 16])
def test_viterbi_matches_brute_force(n_steps):
    rng = np.random.default_rng(n_steps)
    emissions = rng.integers(-999, 999, (3, 7), np.int32)
    transitions = rng.integers(-999, 999, (3, 3), np.int32)
    best_path = max(
        product(range(3), repeat=7),
        key=lambda path: emissions[path, range(7)].sum()
        + transitions[(0, *path), (*path, 0)].sum(),
    )
    assert tuple(viterbi(emissions, transitions, n_steps)) == best_path


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    paths = np.array([*product(range(3), repeat=4)])
    weights = np.exp(
        emissions[range(4), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    one_hot_tags = np.eye(3)[paths]
    path_probs = weights / weights.sum()
    unary_marginals, pairwise_marginals = marginals(emissions[:, None], transitions)
    assert unary_marginals[:, 0] == pytest.approx(
        np.einsum("p,pst->st", path_probs, one_hot_tags)
    )
    assert pairwise_marginals == pytest.approx(
        np.einsum(
            "p,psa,psb->ab", path_probs, one_hot_tags[:, :-1], one_hot_tags[:, 1:]
        )
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(tagger):
    rng = random.Random(99)
    examples = [
        generate_example(Example(generate_text(rng, 80), []), rng) for _ in range(600)
    ]
    predicted_spans = scan_texts(
        pa.array([example.text for example in examples]), tagger
    ).to_pylist()
    detected = [
        set(range(*example.spans[0]))
        <= {pos for span in spans for pos in range(span["start"], span["end"])}
        for example, spans in zip(examples, predicted_spans)
        if example.spans
    ]
    false_positives = [
        bool(spans)
        for example, spans in zip(examples, predicted_spans)
        if not example.spans
    ]
    assert np.mean(detected) > 0.9 and np.mean(false_positives) < 0.03


def test_document_secrets_matches_reference_regex_spans(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é😀 API_KEY' :  \"{'ab12' * 8}\" AKIA{'Q7' * 6} AKIA{'Q' * 11} {'f' * 31}",
        "token=short secret=token=12345678 paſſword=abcdefgh to\u212aen=abcdefgh passwd\n=abcdefgh apikey:é1234567",
        *load_table(get_shared_data_dir("sf0.01"), "documents")["text"].to_pylist(),
    ]
    data_dir = write_table(
        tmp_path, "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    rows = document_secrets(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = reference_spans(text)
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span and not span.startswith("crf")
        ] == spans
    assert sum("crf" in row.spans for row in rows) < 5


def test_redaction_replaces_only_secrets(spark, tagger):
    long_text = generate_text(random.Random(2), 30_000)
    cases = {
        f"é😀 use {FAKE_GITHUB_TOKEN} now": "é😀 use [REDACTED] now",
        f"token={'ab12' * 8} and the password is Xk29sLq0vB": "[REDACTED] and the password is [REDACTED]",
        f"{long_text} {FAKE_GITHUB_TOKEN}": f"{long_text} [REDACTED]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(
        spark, [(None, text) for text in cases] * 2, "secrets own_secrets"
    )
    redacted_df = redact_secrets(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert [(row.text, row.secrets) for row in redacted_df.collect()] == [
        (text, "extra") for text in cases.values()
    ] * 2


def test_redacts_every_line_of_large_credential_dump(spark, tagger):
    rng = random.Random(3)
    dump = "".join(
        f"é the token={rng.getrandbits(128):032x} and\n" for _ in range(40_000)
    )
    redacted = redact_secrets(documents(spark, [(1, dump)]), tagger).first().text
    assert Counter(redacted.splitlines()) == {"é the [REDACTED] and": 40_000}


def test_example_generation_and_scan_handle_empty_input(spark, tagger):
    assert len(generate_training_examples(documents(spark, []), 10)) == 10
    assert with_secrets(documents(spark, []), tagger).collect() == []
