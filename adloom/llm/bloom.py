"""A blocked Bloom filter that is built and probed with built-in functions only.

A key chooses one block of 512 bits, the size of a cache line, and sets one bit in each of the block's eight words.
The filter is a table with one row per block, so a probe is one lookup in a broadcast hash table.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import unique_column_name

_WORDS_PER_BLOCK = 8
# 16 bits per key let about one in a thousand other keys through.
_KEYS_PER_BLOCK = 32
# 64 MiB, which bounds the broadcast. Beyond 33 million keys the filter passes more keys, but never misses one.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, most_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """The filter of the values in column ``key``."""
        n_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, most_blocks)
        hashed = keys.select(F.xxhash64(key).alias("hash"))
        words = F.array(*map(F.bit_or, _bit_masks(F.col("hash"))))
        return cls(
            hashed.groupBy(F.pmod("hash", F.lit(n_blocks)).alias("block")).agg(
                words.alias("words")
            ),
            n_blocks,
        )

    def probe(self, rows: DataFrame, key: str, flag: str) -> DataFrame:
        """Add the column ``flag``, which is false only where ``key`` is surely not in the filter."""
        hashed, block, words = (
            unique_column_name(rows, name) for name in ("hash", "block", "words")
        )
        placed = rows.withColumn(hashed, F.xxhash64(key)).withColumn(
            block, F.pmod(hashed, F.lit(self.n_blocks))
        )
        joined = placed.join(F.broadcast(self.blocks.toDF(block, words)), block, "left")
        are_set = [
            F.col(words)[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bit_masks(F.col(hashed)))
        ]
        possible = F.coalesce(reduce(operator.and_, are_set), F.lit(False))
        return joined.withColumn(flag, possible).drop(hashed, block, words)


def _bit_masks(hashed: Column) -> list[Column]:
    """The bit that a key sets in each word of its block, chosen by six bits of a second hash."""
    choices = (
        F.shiftright(F.xxhash64(hashed), 6 * index).bitwiseAND(63)
        for index in range(_WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
        for bit in choices
    ]
