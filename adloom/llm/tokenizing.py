"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adloom.llm.batches import (
    EncodedWords,
    iter_chunk_slices,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    release_memory,
)
from adloom.llm.corpus import sanitized_text

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 2000
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` vocabulary file and the end-of-document token id.

    Set ``by_word`` only if the tokenizer lowercases, drops whitespace, and never merges across whitespace or from a
    letter into punctuation. Each distinct word is then encoded once per task, giving the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def token_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, piece_tokens: int
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``end_id``, and split into pieces of at most ``piece_tokens`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text
    produces only ``end_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer.path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_CachingWordEncoder if tokenizer.by_word else _TextEncoder)(
            tokenizer_broadcast.value
        )
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids, lengths = encoder.encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, np.cumsum(lengths), tokenizer.end_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], terminated_ids, lengths + 1, piece_tokens
                )
        del encoder
        release_memory()

    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the token count of each text."""
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)


class _CachingWordEncoder(_TextEncoder):
    """An encoder that caches token ids per word and clears the cache when it exceeds ``_MAX_CACHED_WORDS``."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        words = EncodedWords.of(texts)
        normalized = EncodedWords.of(_normalize_words(words.vocabulary))
        cache_indices = (
            pc.index_in(normalized.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(normalized.vocabulary.take(cache_misses))
        ids = _gather_token_ids(
            words, _gather_token_ids(normalized, self._ids.take(cache_indices))
        )
        return ids.values.to_numpy(), ids.value_lengths().to_numpy().astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            id_arrays.append(list_array(np.array(encoding.ids, np.uint32), lengths))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off trailing punctuation so that variants share one cache entry."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    data, offsets = flatten_to_bytes(pc.ascii_lower(words))
    spaced_data = np.insert(
        data, offsets[:-1] + pc.binary_length(stripped).to_numpy(), ord(" ")
    )
    buffers = ((offsets + np.arange(len(offsets))).astype(np.int32), spaced_data)
    normalized = pa.Array.from_buffers(
        pa.string(), len(words), [None, *map(pa.py_buffer, buffers)]
    )
    return pc.if_else(
        pc.match_substring_regex(stripped, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"), normalized, words
    )


def _gather_token_ids(
    texts: EncodedWords, vocab_token_ids: pa.ListArray
) -> pa.ListArray:
    """Assemble each text's token ids from the token ids of its vocabulary entries."""
    ids_per_word = vocab_token_ids.take(texts.ids)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(lengths_to_offsets(texts.lengths)),
        ids_per_word.values,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, piece_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // piece_tokens)
    doc_indices = lengths_to_parent_indices(n_pieces)
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * piece_tokens
    lengths = np.minimum(doc_tokens[doc_indices] - starts, piece_tokens)
    buffers = (
        lengths_to_offsets(lengths * ID_BYTES).astype(np.int32),
        ids.astype("<u4", copy=False),
    )
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, buffers)]
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": packed_ids,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})
