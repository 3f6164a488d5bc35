"""Noisy-channel deobfuscation of leetspeak, spaced-out letters and repeated characters.

Each character of a word has a few weighted candidates: keep it, replace it with a letter it resembles, or delete it.
Viterbi decoding of this lattice, under a character 4-gram model trained on the corpus, gives the restored word.
"""

from __future__ import annotations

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
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from adloom.llm.corpus import sanitized_text

# Maps each digit or symbol to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
_SEPARATORS = " *-._~"

# Channel model cost of each candidate type, in hundredths of a nat.
_HOMOGLYPH_COST = 150
_DROPPED_SEPARATOR_COST = 100
_DROPPED_DOUBLE_COST = 600
_DROPPED_ELONGATION_COST = 50
_STRAY_SYMBOL_COST = 500
_NO_ARC = -1

# Model alphabet: the word boundary (any non-letter), a-z, and five buckets for all other letters.
_SYMBOL_BITS, _HISTORY = 5, 3
_N_SYMBOLS = 2**_SYMBOL_BITS
_N_STATES = 2 ** (_SYMBOL_BITS * _HISTORY)
_DROPPED, _CLOSE = -1, ord("\n")
# Longer words are decoded in segments of this many characters.
_PIECE_CHARS = 64
_COST_BITS = 20
_MIN_SPACED_LETTERS = 3


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model. ``costs[state, symbol]`` is -log P(symbol | previous three), in hundredths of a nat."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit on the alphabetic words of all texts with Witten-Bell smoothing. Collects at most 32^4 counts."""
        ngrams = docs.select(sanitized_text().alias("text")).mapInArrow(
            _count_ngrams, "gram long, n double"
        )
        table = ngrams.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.bincount(
            table["gram"].to_numpy(), table["n"].to_numpy(), _N_STATES * _N_SYMBOLS
        )
        probabilities = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS)
        for context_length in range(_HISTORY + 1):
            ngram_counts = counts.reshape(
                -1, _N_SYMBOLS**context_length, _N_SYMBOLS
            ).sum(axis=0)
            n_distinct = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
            backoff = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            probabilities = (ngram_counts + n_distinct * backoff) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_distinct
            )
        return cls(np.rint(-100 * np.log(probabilities)).astype(np.int16))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of non-null ``texts``, lowercased and single-spaced."""
        words = _join_spaced_letters(EncodedWords.of(pc.utf8_lower(texts)))
        code_points = _terminated_code_points(words.vocabulary)
        decoded = _decode(
            *_build_lattice(code_points), code_points == _CLOSE, self.costs
        )
        lines = decoded[decoded != _DROPPED].astype("<u4").tobytes().decode("utf-32-le")
        return EncodedWords(
            pc.split_pattern(pa.array([lines]), "\n").flatten(),
            words.ids,
            words.lengths,
        ).joined()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_STATES * _N_SYMBOLS)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    ):
        words = EncodedWords.of(pc.utf8_lower(texts))
        alphabetic_ids = np.flatnonzero(
            pc.match_substring_regex(words.vocabulary, r"^\pP*\pL+\pP*$")
        )
        word_counts = np.bincount(words.ids)[alphabetic_ids]
        vocabulary = words.vocabulary.take(alphabetic_ids)
        symbols = _to_symbol_ids(_terminated_code_points(vocabulary))
        ngrams, in_word = symbols.copy(), True
        for lag in range(1, _HISTORY + 1):
            lagged = np.roll(symbols, lag) * in_word
            ngrams = ngrams | lagged << (_SYMBOL_BITS * lag)
            in_word = lagged > 0
        counts += np.bincount(
            ngrams,
            np.repeat(word_counts, pc.utf8_length(vocabulary).to_numpy() + 1),
            len(counts),
        )
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _join_spaced_letters(words: EncodedWords) -> EncodedWords:
    """Merge each run of single characters into one word, so the decoder can delete the spaces between them."""
    is_single = pc.match_substring_regex(
        words.vocabulary, r"^[\pL\d!$@+]\pP*$"
    ).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(is_single[words.ids])
    offsets = lengths_to_offsets(words.lengths)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)), text_indices)
    )
    run_sizes = np.diff(run_starts, append=len(positions))
    run_starts = run_starts[run_sizes >= _MIN_SPACED_LETTERS]
    run_sizes = run_sizes[run_sizes >= _MIN_SPACED_LETTERS]

    joined = EncodedWords(
        words.vocabulary,
        words.ids[concat_ranges(positions[run_starts], run_sizes)],
        run_sizes,
    ).joined()
    ids = words.ids.copy()
    ids[positions[run_starts]] = len(words.vocabulary) + np.arange(len(run_starts))
    n_removed = np.bincount(
        text_indices[run_starts], run_sizes - 1, len(words.lengths)
    ).astype(np.int64)
    remaining_ids = np.delete(
        ids, concat_ranges(positions[run_starts] + 1, run_sizes - 1)
    )
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, joined]),
        remaining_ids,
        words.lengths - n_removed,
    )


def _terminated_code_points(words: pa.Array) -> np.ndarray:
    """Return the concatenated code points of ``words``, with a newline terminating each word."""
    data, _ = flatten_to_bytes(pc.binary_join_element_wise(words, "", chr(_CLOSE)))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")


def _to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    symbols = np.where(
        (code_points >= ord("a")) & (code_points <= ord("z")),
        code_points - ord("a") + 1,
        0,
    )
    non_ascii = np.flatnonzero(code_points > 127)
    encoded = pa.array(code_points[non_ascii]).dictionary_encode()
    buckets = [
        27 + point % 5 if chr(point).isalpha() else 0
        for point in encoded.dictionary.to_pylist()
    ]
    symbols[non_ascii] = np.array(buckets, np.int32)[encoded.indices.to_numpy()]
    return symbols


def _build_lattice(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates and their costs: the original, up to two homoglyph letters, and deletion.

    Words with no letters, such as numbers, have only their original characters as candidates.
    """
    is_letter = _to_symbol_ids(code_points) > 0
    is_terminator = code_points == _CLOSE
    word_ends = np.flatnonzero(is_terminator)
    lengths = np.diff(word_ends, prepend=-1)
    letter_cumsum = np.cumsum(is_letter, dtype=np.int32)
    letter_follows = letter_cumsum < np.repeat(letter_cumsum[word_ends], lengths)
    is_editable = (
        np.repeat(np.diff(letter_cumsum[word_ends], prepend=0) > 0, lengths)
        & ~is_terminator
    )
    homoglyph_table = np.zeros((128, 2), np.int32)
    is_separator = np.zeros(128, bool)
    for glyph, letters in HOMOGLYPHS.items():
        homoglyph_table[ord(glyph), : len(letters)] = list(map(ord, letters))
    is_separator[list(map(ord, _SEPARATORS))] = True

    substitutions = homoglyph_table.take(code_points, 0, mode="clip")
    candidates = np.column_stack(
        [code_points, substitutions, np.full_like(code_points, _DROPPED)]
    )
    costs = np.full(candidates.shape, _NO_ARC, np.int16)
    is_repeat = is_editable & ~run_start_mask(code_points)
    is_stray = (
        ~is_letter
        & ~is_repeat
        & (letter_follows | ((candidates[:, 1] > 0) & (code_points != ord("!"))))
    )
    costs[:, 0] = (is_editable & is_stray) * _STRAY_SYMBOL_COST
    for arc in (1, 2):
        costs[is_editable & (candidates[:, arc] > 0), arc] = _HOMOGLYPH_COST
    is_repeat &= is_letter | (candidates[:, 1] > 0)
    costs[is_repeat, 3] = _DROPPED_DOUBLE_COST
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    costs[is_elongated & (is_letter | letter_follows), 3] = _DROPPED_ELONGATION_COST
    is_interior = is_editable & ~np.roll(is_terminator, 1) & ~np.roll(is_terminator, -1)
    costs[is_interior & is_separator.take(code_points, mode="clip"), 3] = (
        _DROPPED_SEPARATOR_COST
    )
    return candidates, costs


def _decode(
    candidates: np.ndarray,
    arc_costs: np.ndarray,
    is_terminator: np.ndarray,
    lm_costs: np.ndarray,
) -> np.ndarray:
    """Return each character's candidate on its word's Viterbi path. Vectorized across all ambiguous words."""
    word_lengths = np.diff(np.flatnonzero(is_terminator), prepend=-1)
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(word_lengths), word_lengths) % _PIECE_CHARS == 0
    )
    lengths = np.diff(starts, append=len(candidates))
    is_ambiguous = (arc_costs[:, 1] != _NO_ARC) | (arc_costs[:, 3] != _NO_ARC)
    segments = np.flatnonzero(
        np.bincount(lengths_to_parent_indices(lengths)[is_ambiguous])
    )

    paths = np.arange(len(segments))
    states = np.zeros_like(segments)
    costs = np.zeros_like(segments)
    trellis = []
    while len(segments):
        positions = starts[segments] + len(trellis)
        sources, arcs = np.nonzero(arc_costs.take(positions, 0) != _NO_ARC)
        segments = segments[sources]
        states = states[sources]
        positions = positions[sources]
        labels = candidates[positions, arcs]
        symbols = _to_symbol_ids(labels)
        is_scored = (labels != _DROPPED) & ((states | symbols) > 0)
        costs = (
            costs[sources]
            + arc_costs[positions, arcs]
            + lm_costs[states, symbols] * is_scored
        )
        states = np.where(
            labels == _DROPPED,
            states,
            (symbols > 0) * ((states << _SYMBOL_BITS | symbols) % _N_STATES),
        )

        is_final = lengths[segments] == len(trellis) + 1
        state_keys = segments * _N_STATES + states * ~is_final
        order = np.argsort(state_keys << _COST_BITS | costs, kind="stable")
        best = order[run_start_mask(state_keys[order])]
        trellis.append(
            (
                paths[sources[best]],
                positions[best],
                labels[best],
                np.flatnonzero(is_final[best]),
            )
        )
        paths = np.flatnonzero(~is_final[best])
        segments = segments[best[paths]]
        states = states[best[paths]]
        costs = costs[best[paths]]

    decoded = candidates[:, 0].copy()
    for backpointers, positions, labels, finished in reversed(trellis):
        paths = np.concatenate([paths, finished])
        decoded[positions[paths]] = labels[paths]
        paths = backpointers[paths]
    return decoded
