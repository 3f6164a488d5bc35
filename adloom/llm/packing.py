"""Pack document pieces into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence length rather than
the corpus size. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.corpus import unique_column_name
from adloom.llm.tokenizing import ID_BYTES
from adloom.session import get_shuffle_partitions
from adloom.sources.tables import create_literal_df
from adloom.sources.workspace import save_result_table

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences of ``size`` tokens. ``runs`` holds (piece length, count) pairs."""

    size: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, n_sequences: int) -> PackingPattern:
        *previous_runs, (last_length, count) = self.runs
        runs = (
            (*previous_runs, (length, count + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.size + length, runs, n_sequences)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths, longest first, to the shortest packs that have room, and create new packs for the rest."""
    packs: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and packs and packs[0].size + length <= capacity:
            shortest = heapq.heappop(packs)
            n_assigned = min(shortest.n_sequences, n_remaining)
            heapq.heappush(packs, shortest.extended(length, n_assigned))
            if n_assigned < shortest.n_sequences:
                heapq.heappush(
                    packs,
                    shortest._replace(n_sequences=shortest.n_sequences - n_assigned),
                )
            n_remaining -= n_assigned
        while n_remaining:
            count = min(capacity // length, n_remaining)
            n_sequences, n_remaining = divmod(n_remaining, count)
            heapq.heappush(
                packs, PackingPattern(length * count, ((length, count),), n_sequences)
            )
    return sorted(packs, reverse=True)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a 0-based ``sequence_id`` and an ``offset`` within it.

    Existing columns with those two names are overwritten, and others are preserved. Every row is assigned exactly
    once, including duplicates and rows with a null id. The order of pieces that tie on all three columns is
    nondeterministic. Empty input gives empty output.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    pieces = save_result_table(pieces, "pieces")
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens."
        )
    slots = create_literal_df(
        pieces.sparkSession,
        _iter_slots(plan_patterns(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    slot = F.col(slot_col)
    join_condition = (
        (length == slot.length)
        & (F.col(rank_col) >= slot.first_rank)
        & (F.col(rank_col) < slot.end_rank)
    )
    assigned = _with_rank(pieces, rank_col).join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    index_in_slot = F.col(rank_col) - slot.first_rank
    position_columns = {
        "sequence_id": slot.first_sequence
        + F.call_function("div", index_in_slot, slot.per_sequence),
        "offset": slot.first_offset + index_in_slot % slot.per_sequence * length,
    }
    return (
        assigned.select(*pieces.columns, rank_col, slot_col)
        .withColumns(position_columns)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into sequences: ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``ids``.

    ``ids`` is padded to ``capacity``, unless the number of tokens is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    n_tokens = F.col("n_tokens")
    padded_size = (
        F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(capacity)
        * ID_BYTES
    )
    padded = F.rpad(
        ids, padded_size.cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield slots that map each length's rank ranges to sequences and offsets.

    Each length adds at most three patterns, so the number of slots stays small.
    """
    first_sequence, n_assigned = 0, Counter()
    for pattern in patterns:
        offset = 0
        for length, count in pattern.runs:
            first_rank = n_assigned[length]
            n_assigned[length] += count * pattern.n_sequences
            yield length, first_rank, n_assigned[length], count, first_sequence, offset
            offset += length * count
        first_sequence += pattern.n_sequences


def _with_rank(pieces: DataFrame, rank_col: str) -> DataFrame:
    """Add a 0-based rank within each length. Rows are salted to avoid skew, as most pieces may share one length."""
    salt_col = unique_column_name(pieces, "salt")
    n_salts = F.lit(get_shuffle_partitions(pieces.sparkSession))
    salted = pieces.withColumn(salt_col, F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    counts = salted.groupBy("length", salt_col).count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy("doc_id", "start")
        )
        - 1
    )
    offsets = counts.select("length", salt_col, rank_offset.alias(rank_col))
    return salted.join(offsets, ["length", salt_col]).withColumn(
        rank_col, F.col(rank_col) + local_rank
    )
