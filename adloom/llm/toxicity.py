"""Toxicity scoring for deobfuscated text (see ``deobfuscation``).

A toxic text differs from a clean one in only a few words, regardless of its length. The classifier therefore first
learns which words and word prefixes are toxicity markers, then fits a logistic regression on marker count, marker
density and the text's emphasis ratio.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.batches import (
    EncodedWords,
    iter_chunk_slices,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    make_text_udf,
)
from adloom.llm.corpus import sanitized_text
from adloom.llm.deobfuscation import CharacterModel
from adloom.llm.shingles import shingle_sets
from adloom.sources.workspace import ScratchSpace

# A word's terms are its prefixes of these lengths, with a trailing hyphen if the word was truncated.
_TERM_LENGTHS = (3, 4, 5, 6, 7, 40)
# Sliding window size in words. Only the peak marker count is used, so spurious matches in long texts do not accumulate.
_PASSAGE_WORDS = 300
_EMPHASIS_CHARS = string.punctuation.replace(",", "").replace(".", "")


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings for the toxicity classifier.

    Training uses at most ``max_labelled_rows`` labelled documents, sampled by hash, and keeps at most ``max_terms``
    terms. ``marker_prior`` is the prior probability that a term is a marker, and ``marker_odds`` is the factor by
    which a marker raises the odds of toxicity.
    """

    max_labelled_rows: int = 20_000
    max_terms: int = 100_000
    marker_prior: float = 1e-3
    marker_odds: float = 40.0


@dataclass(frozen=True)
class ToxicityMarkers:
    """Terms, and the log odds that each is a marker of toxicity."""

    terms: pa.Array
    log_odds: np.ndarray

    def evidence(
        self, texts: pa.Array, own_contributions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the logistic regression feature matrix for deobfuscated ``texts``.

        ``own_contributions`` holds what each text's label added to the log odds of its terms. Subtracting it gives
        leave-one-out features, so a training text is treated like an unseen one.
        """
        words, terms = _extract_terms(texts)
        term_ids = pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        max_log_odds = (
            np.append(self.log_odds, -np.inf)[term_ids]
            .reshape(len(_TERM_LENGTHS), -1)
            .max(axis=0)
        )
        hits = np.flatnonzero(np.isfinite(max_log_odds)[words.ids])
        text_indices = (
            np.searchsorted(lengths_to_offsets(words.lengths), hits, side="right") - 1
        )
        log_odds = max_log_odds[words.ids[hits]] - (
            0 if own_contributions is None else own_contributions[text_indices]
        )
        percents = np.rint(100 * _sigmoid(log_odds) * (log_odds > 0)).astype(np.int64)
        density = np.bincount(text_indices, percents, len(texts)) / np.maximum(
            words.lengths, 1
        )

        positions = hits + text_indices * _PASSAGE_WORDS
        prefix_sums = lengths_to_offsets(percents)
        peak = np.zeros(len(texts))
        np.maximum.at(
            peak,
            text_indices,
            (
                prefix_sums[np.searchsorted(positions, positions + _PASSAGE_WORDS)]
                - prefix_sums[:-1]
            )
            / 100,
        )
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(peak),
                np.log1p(density),
                _emphasis_ratio(words),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    markers: ToxicityMarkers
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                self.markers.evidence(self.characters.restore(texts))
                @ self.coefficients
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with conflicting labels
    is treated as toxic. Exact and near duplicates are approximately deduplicated. With no labels, every text scores
    just under 0.5.
    """
    char_model = CharacterModel.fit(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.save(
            _build_training_examples(
                docs, labels, char_model, config.max_labelled_rows
            ),
            "examples",
        )
        n_toxic, n_clean = examples.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        ).first()
        odds = (n_toxic + 1) / (n_clean + 1)
        clean_weight = math.log((1 + odds) / (1 + odds * config.marker_odds))
        label_weights = np.array(
            [clean_weight, clean_weight + math.log(config.marker_odds)]
        )
        markers = _fit_markers(examples, label_weights, config)
        return ToxicityModel(
            char_model,
            markers,
            _fit_logistic_regression(
                *_leave_one_out_features(examples, markers, label_weights)
            ),
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` as a whole is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null text is scored as an empty string.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "score",
        make_text_udf(lambda texts: broadcast_model.value.score(texts), "double")(
            sanitized_text()
        ),
    )


def with_restored_text(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add or replace ``restored``, the deobfuscated text used for scoring. Null text becomes an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)
    return docs.withColumn(
        "restored",
        make_text_udf(lambda texts: broadcast_model.value.restore(texts), "string")(
            sanitized_text()
        ),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_rows: int
) -> DataFrame:
    """Return labelled, deobfuscated texts, deduplicated by minimum and then by maximum shingle hash."""
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = with_restored_text(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        char_model,
    )
    min_max_hashes = make_text_udf(_min_max_shingle_hashes, "array<long>")(
        F.col("restored")
    )
    examples = labelled.select(
        F.col("toxic").cast("int"), "restored", min_max_hashes.alias("extremes")
    )
    for hash_index in (0, 1):
        grouped = examples.groupBy(F.get("extremes", hash_index))
        examples = grouped.agg(
            F.max(F.struct("toxic", "restored", "extremes")).alias("one")
        ).select("one.*")
    return examples.drop("extremes")


def _min_max_shingle_hashes(texts: pa.Array) -> pa.ListArray:
    hashes, sizes = shingle_sets(texts, 5)
    ends = np.cumsum(sizes)[sizes > 0]
    return list_array(
        hashes[np.column_stack([ends - sizes[sizes > 0], ends - 1]).ravel()],
        2 * (sizes > 0),
    )


def _extract_terms(texts: pa.Array) -> tuple[EncodedWords, pa.Array]:
    """Return the encoded words of ``texts`` and their vocabulary's terms, concatenated across prefix lengths."""
    words = EncodedWords.of(texts)
    trimmed = pc.ascii_trim(words.vocabulary, string.punctuation)
    word_lengths = pc.utf8_length(trimmed).to_numpy()
    prefixes = [
        pc.if_else(
            word_lengths > n, pc.utf8_replace_slice(trimmed, n, 2**31, "-"), trimmed
        )
        for n in _TERM_LENGTHS
    ]
    return words, pa.concat_arrays(prefixes)


def _emphasis_ratio(words: EncodedWords) -> np.ndarray:
    """Return the fraction of emphasized words in each text.

    A word is emphasized if it repeats the previous word or ends in punctuation other than a comma or period.
    """
    text_indices = lengths_to_parent_indices(words.lengths)
    has_emphasis_suffix = pc.not_equal(
        pc.ascii_rtrim(words.vocabulary, _EMPHASIS_CHARS), words.vocabulary
    )
    is_emphasized = has_emphasis_suffix.to_numpy(zero_copy_only=False)[
        words.ids
    ] | ~run_start_mask(words.ids, text_indices)
    return np.bincount(
        text_indices[is_emphasized], minlength=len(words.lengths)
    ) / np.maximum(words.lengths, 1)


def _labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["restored"]):
            yield batch["restored"][chunk], batch["toxic"][chunk].to_numpy()


def _fit_markers(
    examples: DataFrame, label_weights: np.ndarray, config: ToxicityConfig
) -> ToxicityMarkers:
    """Estimate the log odds that each term is a marker and keep the top terms.

    Each text containing a term adds its label's weight, a log-likelihood ratio, to the term's log odds.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, toxic in _labelled_chunks(batches):
            words, terms = _extract_terms(texts)
            encoded = terms.dictionary_encode()
            term_ids = (
                encoded.indices.to_numpy()
                .astype(np.int64)
                .reshape(len(_TERM_LENGTHS), -1)
            )
            pairs = np.sort(
                term_ids[:, words.ids] * len(texts)
                + lengths_to_parent_indices(words.lengths),
                axis=None,
            )
            pair_term_ids, text_indices = np.divmod(
                pairs[run_start_mask(pairs)], len(texts)
            )
            counts = [
                np.bincount(
                    pair_term_ids[toxic[text_indices] == label],
                    minlength=len(encoded.dictionary),
                )
                for label in (0, 1)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", "n_clean", "n_toxic"]
            )

    clean_weight, toxic_weight = label_weights.tolist()
    log_odds = (
        math.log(config.marker_prior)
        + F.sum("n_clean") * clean_weight
        + F.sum("n_toxic") * toxic_weight
    )
    counts = examples.mapInArrow(
        count_doc_frequencies, "term string, n_clean long, n_toxic long"
    )
    candidates = (
        counts.groupBy("term")
        .agg(log_odds.alias("log_odds"))
        .filter(F.col("log_odds") > clean_weight)
    )
    table = (
        candidates.orderBy(F.desc("log_odds"), "term").limit(config.max_terms).toArrow()
    )
    return ToxicityMarkers(table["term"].combine_chunks(), table["log_odds"].to_numpy())


def _leave_one_out_features(
    examples: DataFrame, markers: ToxicityMarkers, label_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    names = ["toxic", "constant", "peak", "density", "ranting"]

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in _labelled_chunks(batches):
            yield pa.record_batch(
                [toxic.astype(float), *markers.evidence(texts, label_weights[toxic]).T],
                names,
            )

    table = examples.mapInArrow(
        compute_features, ", ".join(f"{name} double" for name in names)
    ).toArrow()
    toxic, *features = (
        column.to_numpy()
        for column in table.sort_by([(name, "ascending") for name in names])
    )
    return np.column_stack(features), toxic


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit coefficients by Newton's method, with an L2 ``penalty`` towards a prior that favors the clean class."""
    prior = np.append(-0.1, np.zeros(features.shape[1] - 1))
    coefficients = prior.copy()
    for _ in range(30):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(prior))
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (labels - predicted) - penalty * (coefficients - prior),
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
