"""Array helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on in runs of about this size, which bounds a worker's temporary arrays.
CHUNK_BYTES = 3_000_000


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut non-null ``texts`` into even runs of whole texts, each longer than ``chunk_bytes`` by one text at most."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    size = int(sizes.sum())
    cuts = np.searchsorted(starts, np.linspace(0, size, -(-size // chunk_bytes) + 1))
    return (slice(first, last) for first, last in pairwise(np.unique(cuts).tolist()))


def release_memory() -> None:
    """Hand freed memory back to the system. Executors keep idle workers, which would otherwise hold their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to chunks of non-null texts.

    It is declared non-deterministic only so that the optimiser never copies it into a filter.
    """

    def on_batch(texts: pa.Array) -> pa.Array:
        results = [compute(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(on_batch, return_type).asNondeterministic()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null ``texts`` end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these ``lengths`` starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in any of ``keys``."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each non-null text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts end to end, as ``ids`` into their ``vocabulary``, and how many each text has."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null ``texts`` at ASCII white space."""
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = split.flatten().dictionary_encode()
        lengths = split.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def joined(self) -> pa.Array:
        """The texts, with one space between words."""
        return pc.binary_join(
            list_array(self.vocabulary.take(self.ids), self.lengths), " "
        )
