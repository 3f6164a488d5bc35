"""Tokenization and feature extraction (shape, neighbour and file-level features) for the secret tagger.

A token is a run of letters and digits, or any other single non-whitespace byte.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.batches import flatten_to_bytes, lengths_to_offsets

# The tagger's lexicon: cue words that precede a secret, known secret prefixes, and other context tokens. Entries are
# matched case-insensitively on their first eight bytes.
CUES = "password passwd passphrase pwd pass secret token key apikey credentials auth bearer".split()
_PREFIXES = "ghp gho github glpat hf npm sk rk xoxb xoxp live test pat".split()
_CONTEXT_WORDS = (
    "is basic authorization id uuid sha commit version http https www".split()
)
_PAD_TOKEN = "\x00"
_LEXICON = [*CUES, *_PREFIXES, *_CONTEXT_WORDS, *string.punctuation, _PAD_TOKEN]

# Each character class is one bit in a token's shape bitmask. Hexadecimal letters have their own classes.
_CHAR_CLASSES = (
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    string.digits,
)
_UPPER = 0b1100
_DIGIT = 16
_BEYOND_ASCII = 32
_SIGN = 64
_LENGTH_EDGES = (2, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_TRANSITION_EDGES = (1, 2, 3, 5, 8, 12)
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1)
# Bucket edges for the fraction of a file's tokens that are cues or assignment operators (low in prose, high in config).
_FILE_EDGES = (0.001, 0.02, 0.1)


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of a batch: each token's text index (``texts``) and byte offsets in it (``starts``, ``ends``).

    Padding tokens follow each text so that features never cross text boundaries. The ``allowed[tag, token]`` mask
    prevents padding from being tagged as a secret, and prevents a secret from spanning whitespace.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    n_features: int
    allowed: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    n_pad_tokens = -min(_NEIGHBOUR_OFFSETS)
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(texts, _PAD_TOKEN * n_pad_tokens, " ")
    )
    char_classes = _build_char_class_table().take(data)
    in_word = (char_classes > 0) & (char_classes < _SIGN)
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero((char_classes > 0) & ~continues_word)
    ends = np.flatnonzero((char_classes > 0) & ~np.roll(continues_word, -1)) + 1
    token_offsets = np.searchsorted(starts, offsets)
    is_adjacent = starts == np.roll(ends, 1)
    is_adjacent[token_offsets[:-1]] = False

    shape = np.bitwise_or.reduceat(char_classes, starts).astype(np.int16)
    cases = _case_classes(char_classes)
    transition_bin = _bucketize(
        np.add.reduceat(
            continues_word & (cases != np.roll(cases, 1)), starts, dtype=np.int32
        ),
        _TRANSITION_EDGES,
    )
    length_bin = _bucketize(ends - starts, _LENGTH_EDGES)
    word_ids = _lexicon_indices(data, starts, ends)
    n_length_bins = len(_LENGTH_EDGES) + 1
    n_transition_bins = len(_TRANSITION_EDGES) + 1
    n_words = len(_LEXICON) + 1
    crossed_bin = transition_bin * n_length_bins + length_bin
    n_crossed_bins = n_transition_bins * n_length_bins
    is_cue = word_ids < len(CUES)
    is_assignment = _is_one_of(word_ids, "=", ":")
    is_assigned = _is_assigned(word_ids, is_cue, is_assignment)
    config_token_ratio = np.add.reduceat(
        is_cue | is_assignment, token_offsets[:-1], dtype=np.int64
    ) / np.diff(token_offsets)
    file_bin = np.repeat(
        np.searchsorted(_FILE_EDGES, config_token_ratio).astype(np.int16),
        np.diff(token_offsets),
    )

    templates = [
        (shape * n_length_bins + length_bin, (_SIGN + 1) * n_length_bins),
        (crossed_bin, n_crossed_bins),
        (word_ids * 2 + is_adjacent, n_words * 2),
        *((np.roll(word_ids, -offset), n_words) for offset in _NEIGHBOUR_OFFSETS),
        (np.roll(crossed_bin + 1, 1) * is_adjacent, n_crossed_bins + 1),
        (
            np.roll((crossed_bin + 1) * (is_adjacent & np.roll(is_adjacent, 1)), -2),
            n_crossed_bins + 1,
        ),
        (is_assigned * (length_bin + 1), n_length_bins + 1),
        (is_assigned * (transition_bin + 1), n_transition_bins + 1),
        (is_assigned * (np.sign(shape & _DIGIT) + 1), 3),
        (
            file_bin * n_transition_bins + transition_bin,
            (len(_FILE_EDGES) + 1) * n_transition_bins,
        ),
    ]
    feature_offsets = lengths_to_offsets([size for _, size in templates]).tolist()
    features = np.stack(
        [values + offset for (values, _), offset in zip(templates, feature_offsets)]
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(token_offsets)
    )
    is_text = ~_is_one_of(word_ids, _PAD_TOKEN)
    allowed = np.stack([np.ones_like(is_text), is_text, is_text & is_adjacent])
    return Tokens(
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        features,
        feature_offsets[-1],
        allowed,
    )


def _build_char_class_table() -> np.ndarray:
    table = np.where(np.arange(256) < 128, _SIGN, _BEYOND_ASCII).astype(np.uint8)
    table[list(string.whitespace.encode())] = 0
    for bit, characters in enumerate(_CHAR_CLASSES):
        table[list(characters.encode())] = 1 << bit
    return table


def _case_classes(char_classes: np.ndarray) -> np.ndarray:
    """Collapse character classes into uppercase, digit and other."""
    return (char_classes & _DIGIT) | ((char_classes & _UPPER) > 0)


def _bucketize(values: np.ndarray, edges: tuple[int, ...]) -> np.ndarray:
    return (
        np.searchsorted(edges, np.arange(edges[-1] + 1), side="right")
        .astype(np.int16)
        .take(values, mode="clip")
    )


def _lexicon_indices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's lexicon index, or the lexicon size for out-of-vocabulary tokens."""
    token_keys = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )[starts]
    token_keys &= np.array([256**length - 1 for length in range(9)], np.uint64).take(
        ends - starts, mode="clip"
    )
    lexicon_keys = pa.array(
        [int.from_bytes(word.encode()[:8], "little") for word in _LEXICON], pa.uint64()
    )
    return (
        pc.index_in(token_keys, lexicon_keys)
        .fill_null(len(_LEXICON))
        .to_numpy()
        .astype(np.int16)
    )


def _is_one_of(word_ids: np.ndarray, *entries: str) -> np.ndarray:
    return np.logical_or.reduce(
        [word_ids == _LEXICON.index(entry) for entry in entries]
    )


def _is_assigned(
    word_ids: np.ndarray, is_cue: np.ndarray, is_assignment: np.ndarray
) -> np.ndarray:
    """Flag tokens that follow a cue and ``=``, ``:`` or ``is``, with optional quotes in between."""
    is_quote = _is_one_of(word_ids, '"', "'")

    def follows(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask | (np.roll(mask, 1) & is_quote), 1) & ~is_quote

    return follows(follows(is_cue) & (is_assignment | _is_one_of(word_ids, "is")))
