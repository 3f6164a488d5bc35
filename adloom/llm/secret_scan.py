"""Secret detection and redaction using three regex patterns and a token-level conditional random field (CRF)."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.batches import make_text_udf
from adloom.llm.corpus import sanitized_text
from adloom.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from adloom.llm.secret_examples import Example, generate_example
from adloom.llm.secret_features import tokenize


class SecretPattern(NamedTuple):
    """A regex detection rule. A match is a secret if its ``value_group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    value_group: int
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretPattern("hex", "[0-9a-f]{32,}", 0, 32),
)
CRF_KIND = "crf"
SECRET_KINDS = (*(pattern.kind for pattern in PATTERNS), CRF_KIND)

# Every pattern match also matches this prefilter, which Arrow evaluates much faster than Python runs the patterns.
_PREFILTER_PATTERN = "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_BACKGROUND_CHARS = 240


def fit_tagger(examples: Sequence[Example]) -> Crf:
    """Train the CRF tagger. Requires at least one labelled example."""
    tokens = tokenize(pa.array([example.text for example in examples], pa.string()))
    tags = np.full(len(tokens.starts), OUTSIDE)
    token_offsets = np.searchsorted(tokens.texts, np.arange(len(examples) + 1))
    for (text, spans), token_start, token_end in zip(
        examples, token_offsets, token_offsets[1:]
    ):
        for span in spans:
            begin, end = token_start + np.searchsorted(
                tokens.starts[token_start:token_end],
                [len(text[:offset].encode()) for offset in span],
            )
            tags[begin:end] = [BEGIN, *[INSIDE] * (end - begin)][: end - begin]
    return Crf.fit(tokens.features, tags, tokens.n_features)


def generate_training_examples(
    docs: DataFrame, n_examples: int = 3000, seed: int = 0
) -> list[Example]:
    """Sample ``n_examples`` short passages from ``docs`` by hash and insert a random secret or hard negative into each.

    Existing regex matches in a passage are also labelled as secrets. If ``docs`` is empty, empty passages are used.
    """
    sample_hash = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(
            sample_hash, F.greatest(F.length("text") - _BACKGROUND_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    texts = docs.select(sanitized_text().alias("text"))
    passage = F.substring(
        "text", start, F.pmod(sample_hash, F.lit(_BACKGROUND_CHARS)).cast("int")
    )
    passages = texts.select(sample_hash.alias("draw"), passage.alias("text")).distinct()
    backgrounds = [
        Example(
            text,
            [
                match.span(pattern.value_group)
                for pattern, match in _iter_pattern_matches(text)
            ],
        )
        for text in [row.text for row in passages.orderBy("draw").take(n_examples)]
        or [""]
    ]
    rng = random.Random(seed)
    return [
        generate_example(background, rng)
        for background in islice(cycle(backgrounds), n_examples)
    ]


def with_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each span in the full ``text``.

    Offsets are in code points, and spans are sorted by start, then in ``SECRET_KINDS`` order. A regex span is the
    whole match; tagger spans are added unless fully covered by regex matches. Null text has no spans. Rows are scanned
    independently without a shuffle, so ids, duplicate rows and empty input need no special handling.
    """
    scan_udf = make_text_udf(
        partial(scan_texts, tagger=tagger),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", scan_udf(sanitized_text()))


def redact_secrets(
    docs: DataFrame, tagger: Crf, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace secret spans in ``text`` with ``placeholder``. Texts without secrets and other columns are unchanged.

    Adjacent or overlapping spans are merged. Runtime is linear in the text length, regardless of the number of secrets.
    """
    redact_udf = make_text_udf(
        partial(_redact_texts, tagger=tagger, placeholder=placeholder), "string"
    )
    return docs.withColumn("text", F.coalesce(redact_udf(sanitized_text()), "text"))


def scan_texts(texts: pa.Array, tagger: Crf) -> pa.ListArray:
    """Return the secret spans of each text. Texts must be non-null."""
    predicted_spans = _predict_byte_spans(texts, tagger)
    spans = [[]] * len(texts)
    for row in {
        *predicted_spans,
        *pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist(),
    }:
        text = texts[row].as_py()
        row_spans = [
            (pattern.kind, *match.span())
            for pattern, match in _iter_pattern_matches(text)
        ]
        row_spans += _uncovered_spans(
            text, predicted_spans.get(row, []), (span[1:] for span in row_spans)
        )
        spans[row] = sorted(
            row_spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
        )
    return pa.array(spans, _SPANS_TYPE)


def _redact_texts(texts: pa.Array, tagger: Crf, placeholder: str) -> pa.Array:
    """Return the redacted texts, with null for texts without secrets to avoid sending them back to the JVM."""
    spans = scan_texts(texts, tagger)
    redacted = [None] * len(texts)
    for row in pc.indices_nonzero(spans.value_lengths()).to_pylist():
        text, gaps, end = texts[row].as_py(), [], 0
        for span in spans[row].as_py():
            if span["start"] > end or not gaps:
                gaps.append(text[end : span["start"]])
            end = max(end, span["end"])
        redacted[row] = placeholder.join([*gaps, text[end:]])
    return pa.array(redacted, pa.string())


def _iter_pattern_matches(text: str) -> Iterator[tuple[SecretPattern, re.Match]]:
    for pattern in PATTERNS:
        for match in re.finditer(pattern.regex, text):
            if len(match[pattern.value_group]) >= pattern.min_length:
                yield pattern, match


def _predict_byte_spans(
    texts: pa.Array, tagger: Crf
) -> dict[int, list[tuple[int, int]]]:
    """Return the byte spans predicted by the tagger, keyed by text index."""
    tokens = tokenize(texts)
    tags = tagger.tag(tokens.features, tokens.allowed)
    is_secret = tags != OUTSIDE
    continues_span = (tags == INSIDE) & np.roll(is_secret, 1)
    spans = defaultdict(list)
    for first, last in zip(
        np.flatnonzero(is_secret & ~continues_span),
        np.flatnonzero(is_secret & ~np.roll(continues_span, -1)),
    ):
        spans[int(tokens.texts[first])].append(
            (tokens.starts[first], tokens.ends[last])
        )
    return spans


def _uncovered_spans(
    text: str, byte_spans: list[tuple[int, int]], regex_spans: Iterable[tuple[int, int]]
) -> list[tuple[str, int, int]]:
    """Convert the tagger's byte spans to code point offsets, dropping those fully covered by ``regex_spans``."""
    is_covered = np.zeros(len(text), bool)
    for start, end in regex_spans:
        is_covered[start:end] = True
    character_starts = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
    )
    spans = np.searchsorted(character_starts, byte_spans).tolist()
    return [
        (CRF_KIND, start, end)
        for start, end in spans
        if not is_covered[start:end].all()
    ]
