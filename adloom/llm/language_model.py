"""Document scoring with a probabilistic suffix tree trained on the corpus.

Texts are dictionary-encoded once, into blocks that each have a local vocabulary. The corpus vocabulary stays in a
table of any size and is joined to the local ones, so a word is shuffled once per block instead of once per occurrence.
Each deeper tree level is also a table. A block has nearly as many distinct n-grams as tokens, so n-grams are shuffled
as packed payloads: each is hash-partitioned to a shard, counted there, and returned only if it is frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.batches import (
    EncodedWords,
    iter_chunk_slices,
    list_array,
    lengths_to_offsets,
    release_memory,
    run_start_mask,
    mix64,
)
from adloom.llm.corpus import sanitized_text
from adloom.llm.parcels import pack_payload, pack_by_key, pack_grouped, unpack_payloads
from adloom.llm.suffix_tree import RootState, SuffixTreeConfig, build_next_level
from adloom.session import configured
from adloom.sources.workspace import ScratchSpace, save_result_table

BLOCK_BYTES = 8_000_000

# A shard covers one token per this many bytes of block size, so shards and blocks use similar amounts of memory.
_BYTES_PER_SHARD_TOKEN = 4
# Score blocks in this many passes, so only a fraction of their probabilities is on disk at a time.
_SCORING_TURNS = 3
_BLOCKS = """doc_ids array<long>, held_out array<boolean>, lengths array<long>, words array<string>,
    train_counts array<long>, tokens binary"""
_TO_SHARD = "shard long, parcel binary, block long"
_TO_BLOCK = "block long, parcel binary"
# A shard outputs one payload per block and one row per frequent n-gram.
_COUNTED = f"{_TO_BLOCK}, shard long, context long, suffix long, n long, id long"
_SCORES = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""
# End-of-text token. The empty string cannot collide with a real word.
_END = ""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    rule: SuffixTreeConfig = SuffixTreeConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, and the text's log10 probability at the tree's root
    (``base_score``) and under the full tree (``score``).

    A null text is scored as just the end token. Every row is counted and scored, including duplicates and null ids.
    With no training data, all scores are 0. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), held_out.eqNullSafe(True), sanitized_text()
    )
    with configured(docs.sparkSession, _block_spark_conf(block_bytes)), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        blocks = scratch.save(_encode_blocks(texts, block_bytes), "blocks")
        counts = (
            blocks.select(F.inline(F.arrays_zip("words", "train_counts")))
            .toDF("word", "n")
            .filter("n > 0")
        )
        vocabulary = (
            counts.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .withColumn("id", F.monotonically_increasing_id())
        )
        vocabulary = scratch.save(vocabulary, "vocabulary")
        root = RootState(
            *vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        )

        block_words = blocks.select(
            "block", F.posexplode("words").alias("number", "word")
        )
        known_words = block_words.join(vocabulary.hint("shuffle_hash"), "word")
        known_words = known_words.withColumn(
            "id", F.when(F.col("n") >= rule.min_count, F.col("id")).otherwise(-1)
        )
        known_words = scratch.save(
            _collect_by_block(known_words, number0="number", id0="id", counts="n"),
            "known",
        )

        n_tokens = (
            blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0]
            or 0
        )
        n_shards = n_tokens * _BYTES_PER_SHARD_TOKEN // block_bytes + 1
        tokens = blocks.drop("words", "train_counts")
        levels = _build_tree_levels(
            tokens,
            _pack_word_payloads(known_words, "id0"),
            vocabulary,
            root,
            rule,
            n_shards,
            scratch,
        )
        n_passes = min(_SCORING_TURNS, n_shards)
        scores = []
        for pass_index in range(n_passes):
            in_pass = F.pmod(F.xxhash64("block"), F.lit(n_passes)) == pass_index
            lookups = [_fetch_level(level, in_pass, n_shards) for level in levels]
            lookups.append(_pack_word_payloads(known_words.filter(in_pass), "counts"))
            scores.append(
                save_result_table(
                    _score_blocks(
                        tokens.filter(in_pass), lookups, root, rule.max_depth
                    ),
                    "scores",
                )
            )
        return reduce(DataFrame.union, scores)


class _TreeLevel(NamedTuple):
    """One tree level: each block's node ids, packed by shard (``reached``), and their ``probability`` and ``scale``."""

    depth: int
    reached: DataFrame
    values: DataFrame


@dataclass(frozen=True)
class _Block:
    """One row of the blocks table, with its lookup payloads (``parcels``).

    A block assigns local ids to its words and, per depth, to its n-grams. Each payload maps local ids to values for
    one named lookup: word ``counts``, the tree node ``id<depth>``, the ``probability<depth>`` set by a retained
    context, or the ``scale<depth>`` of an n-gram that is itself a retained context.
    """

    row: pa.Table
    parcels: pa.Table

    def array(self, name: str) -> np.ndarray:
        return pc.list_flatten(self.row[name]).to_numpy()

    def tokens(self) -> np.ndarray:
        return unpack_payloads(self.row["tokens"], 1)[0][0]

    def look_up(self, local_ids: np.ndarray, name: str, default: float) -> np.ndarray:
        """Map ``local_ids`` through the lookup ``name``. ``default`` fills missing values and sets the dtype."""
        (keys, values), _ = unpack_payloads(
            self.parcels["parcel"].filter(pc.equal(self.parcels["list"], name)), 2
        )
        table = np.full(max(local_ids.max(initial=0), keys.max(initial=0)) + 2, default)
        table[keys] = values.view(table.dtype)
        return table[local_ids]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, with -1 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.array("lengths"))[:-1]] = -1
        return shifted

    def walk(self, max_depth: int) -> list[np.ndarray]:
        """Return the local id of the n-gram ending at each token, for each depth from 0.

        The id is -1 where the n-gram cannot be frequent because its context or suffix is infrequent.
        """
        local_ids = [self.tokens()]
        for depth in range(max_depth):
            suffixes = np.where(
                self.look_up(local_ids[-1], f"id{depth}", -1) >= 0, local_ids[-1], -1
            )
            contexts = self.before(suffixes)
            positions = np.flatnonzero((contexts >= 0) & (suffixes >= 0))
            keys = (
                contexts[positions].astype(np.int64) * (int(suffixes.max()) + 1)
                + suffixes[positions]
            )
            local_ids.append(np.full(len(suffixes), -1, np.int32))
            local_ids[-1][positions] = _dense_ranks(keys)
        return local_ids

    def probabilities(self, root_probs: np.ndarray, max_depth: int) -> np.ndarray:
        """Return each token's probability given the longest retained context that is a suffix of its history."""
        probs = root_probs
        local_ids = self.walk(max_depth)
        for depth in range(1, max_depth + 1):
            scales = self.look_up(
                self.before(local_ids[depth - 1]), f"scale{depth - 1}", 1.0
            )
            explicit_probs = self.look_up(local_ids[depth], f"probability{depth}", -1.0)
            probs = np.where(explicit_probs >= 0, explicit_probs, probs * scales)
        return probs


def _block_spark_conf(block_bytes: int) -> dict[str, str]:
    """Return Spark settings for multi-megabyte rows: few rows per Arrow batch and compact storage."""
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(block_bytes * 9 // 10),
        "spark.sql.parquet.compression.codec": "zstd",
    }


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, held_out, batch_texts in (batch.columns for batch in batches):
            for chunk in iter_chunk_slices(batch_texts, block_bytes):
                words = EncodedWords.of(pc.ascii_lower(batch_texts[chunk]))
                tokens = np.insert(
                    words.ids, np.cumsum(words.lengths), len(words.vocabulary)
                )
                is_train = np.repeat(
                    ~held_out[chunk].to_numpy(zero_copy_only=False), words.lengths + 1
                )
                arrays = {
                    "doc_ids": doc_ids[chunk],
                    "held_out": held_out[chunk],
                    "lengths": words.lengths + 1,
                    "words": pa.concat_arrays([words.vocabulary, pa.array([_END])]),
                    "train_counts": np.bincount(
                        tokens[is_train], minlength=len(words.vocabulary) + 1
                    ),
                }
                list_columns = {
                    name: list_array(values, [len(values)])
                    for name, values in arrays.items()
                }
                yield pa.record_batch(list_columns | {"tokens": [pack_payload(tokens)]})
                release_memory()

    blocks = texts.toDF("doc_id", "held_out", "text").mapInArrow(encode, _BLOCKS)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _collect_by_block(entries: DataFrame, **columns: str) -> DataFrame:
    """Return one row per block, with the given columns collected into aligned arrays."""
    grouped = entries.groupBy("block").agg(
        F.collect_list(F.struct(*columns.values())).alias("entries")
    )
    return grouped.select(
        "block",
        *(F.col("entries")[column].alias(name) for name, column in columns.items()),
    )


def _pack_word_payloads(known_words: DataFrame, name: str) -> DataFrame:
    """Pack the per-word array column ``name`` into one lookup payload per block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *arrays in zip(*batch.columns):
                local_ids, values = (array.values.to_numpy() for array in arrays)
                order = np.argsort(local_ids)
                yield pa.record_batch(
                    {
                        "block": [block],
                        "parcel": [pack_payload(local_ids[order], values[order])],
                    }
                )

    return (
        known_words.select("block", "number0", name)
        .mapInArrow(pack, _TO_BLOCK)
        .withColumn("list", F.lit(name))
    )


def _map_blocks(
    blocks: DataFrame,
    lookups: Sequence[DataFrame],
    func: Callable[[_Block], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its payloads from ``lookups``."""

    def apply(row: pa.Table, payloads: pa.Table) -> pa.Table:
        result = func(_Block(row, payloads))
        release_memory()
        return result

    projected = (lookup.select("block", "parcel", "list") for lookup in lookups)
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, projected).groupBy("block"))
        .applyInArrow(apply, schema)
    )


def _build_tree_levels(
    blocks: DataFrame,
    word_ids: DataFrame,
    vocabulary: DataFrame,
    root: RootState,
    rule: SuffixTreeConfig,
    n_shards: int,
    scratch: ScratchSpace,
) -> list[_TreeLevel]:
    """Build the tree level by level, recording which nodes each block's texts reach."""
    level = vocabulary.filter(F.col("n") >= rule.min_count).withColumn(
        "probability", root.probabilities(F.col("n"))
    )
    null = F.lit(None).cast("double")
    ids, levels = [word_ids], []
    reached = scratch.save(_split_by_shard(word_ids, n_shards), "word-ids")
    probs = level.select("id", null.alias("probability"), null.alias("scale")).limit(0)
    for depth in range(1, rule.max_depth + 1):
        counted = _count_sequences(
            _distinct_sequences(blocks, ids, depth, n_shards), rule.min_count, n_shards
        )
        counted = scratch.save(
            counted.withColumn("is_parcel", F.isnotnull("parcel")),
            f"counted{depth}",
            "is_parcel",
        )
        frequent_ngrams = counted.filter("NOT is_parcel").select(
            "context", "suffix", "n", "id"
        )
        level, retained_contexts = build_next_level(
            level, frequent_ngrams, rule, scratch, f"level{depth}"
        )

        levels.append(
            _TreeLevel(
                depth - 1,
                reached,
                probs.union(retained_contexts.select("context", null, "scale")),
            )
        )
        reached = counted.filter("is_parcel").select("shard", "block", "parcel")
        probs = scratch.save(
            level.filter("is_own").select("id", "probability"), f"own{depth}"
        ).withColumn("scale", null)
        ids.append(reached.withColumn("list", F.lit(f"id{depth}")))
    return [*levels, _TreeLevel(rule.max_depth, reached, probs)]


def _split_by_shard(word_ids: DataFrame, n_shards: int) -> DataFrame:
    """Split each block's word id payload by shard, assigning each id to shard ``id % n_shards``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            entries, _ = unpack_payloads(row["parcel"], 2)
            local_ids, ids = entries[:, entries[1] >= 0]
            payloads = pack_by_key("shard", ids % n_shards, local_ids, ids)
            yield from payloads.append_column(
                "block", pa.repeat(row["block"][0], len(payloads))
            ).to_batches()

    return word_ids.mapInArrow(split, _TO_SHARD)


def _distinct_sequences(
    blocks: DataFrame, ids: Sequence[DataFrame], depth: int, n_shards: int
) -> DataFrame:
    """Return each block's potentially frequent n-grams of ``depth + 1`` words, with their training counts."""

    def count_ngrams(block: _Block) -> pa.Table:
        *_, prev_local_ids, local_ids = block.walk(depth)
        prev_node_ids = block.look_up(prev_local_ids, f"id{depth - 1}", -1)
        positions = np.flatnonzero(local_ids >= 0)
        end_positions = np.zeros(local_ids.max() + 1, np.int64)
        end_positions[local_ids[positions]] = positions
        is_train = np.repeat(~block.array("held_out"), block.array("lengths"))
        counts = np.bincount(
            local_ids[positions[is_train[positions]]], minlength=len(end_positions)
        )
        contexts = prev_node_ids[end_positions - 1]
        suffixes = prev_node_ids[end_positions]
        shards = mix64(
            mix64(contexts.view(np.uint64)) + suffixes.view(np.uint64)
        ) % np.uint64(n_shards)
        shards = shards.astype(np.min_scalar_type(n_shards))
        payloads = pack_by_key(
            "shard", shards, np.arange(len(end_positions)), contexts, suffixes, counts
        )
        return payloads.append_column(
            "block", pa.repeat(block.row["block"][0], len(payloads))
        )

    return _map_blocks(blocks.drop("doc_ids"), ids, count_ngrams, _TO_SHARD)


def _count_sequences(ngrams: DataFrame, min_count: int, n_shards: int) -> DataFrame:
    """Sum counts across blocks, assign each frequent n-gram an id, and return the ids to the blocks that use them."""

    def aggregate_shard(payloads: pa.Table) -> pa.Table:
        release_memory()
        (local_ids, contexts, suffixes, counts), lengths = unpack_payloads(
            payloads["parcel"], 4
        )
        suffix_ranks = _dense_ranks(suffixes)
        codes = _dense_ranks(
            _dense_ranks(contexts) * (suffix_ranks.max() + np.int64(1)) + suffix_ranks
        )
        totals, key_rows = np.zeros((2, codes.max() + 1), np.int64)
        np.add.at(totals, codes, counts)
        key_rows[codes] = np.arange(len(codes))
        is_frequent = totals >= min_count
        shard = payloads["shard"][0]
        ids = np.cumsum(is_frequent) * n_shards + shard.as_py()

        rows = np.flatnonzero(is_frequent[codes])
        key_rows = key_rows[is_frequent]
        id_payloads = pack_grouped(
            "block",
            np.repeat(payloads["block"].to_numpy(), lengths)[rows],
            local_ids[rows],
            ids[codes[rows]],
        )
        id_payloads = id_payloads.append_column(
            "shard", pa.repeat(shard, len(id_payloads))
        )
        keys = {"context": contexts[key_rows], "suffix": suffixes[key_rows]}
        frequent_ngrams = pa.table(
            keys | {"n": totals[is_frequent], "id": ids[is_frequent]}
        )
        return pa.concat_tables(
            [id_payloads, frequent_ngrams], promote_options="default"
        )

    return ngrams.groupBy("shard").applyInArrow(aggregate_shard, _COUNTED)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each of the non-negative ``values``.

    When there is room, each value's index is packed into its low bits so that a direct sort suffices. This is much
    faster than an argsort or a hash table.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)[1]
    packed = values << index_bits
    packed |= np.arange(len(values), dtype=np.int32)
    packed.sort()
    indices = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    ranks = np.empty(len(values), np.int32)
    ranks[indices] = run_start_mask(packed).cumsum(dtype=np.int32) - 1
    return ranks


def _fetch_level(level: _TreeLevel, block_filter: Column, n_shards: int) -> DataFrame:
    """Fetch a level's lookups for the selected blocks. Scoring only checks that an id exists, so all ids are 0."""
    depth = level.depth

    def build_lookups(payloads: pa.Table, entries: pa.Table) -> pa.Table:
        (local_ids, ids), lengths = unpack_payloads(payloads["parcel"], 2)
        blocks = np.repeat(payloads["block"].to_numpy(), lengths)
        lookups = {"id": pack_grouped("block", blocks, local_ids, np.zeros_like(ids))}
        for name in ("probability", "scale"):
            non_null = entries.filter(entries[name].is_valid())
            indices = (
                pc.index_in(ids, non_null["id"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            matched = np.flatnonzero(indices >= 0)
            values = non_null[name].to_numpy()[indices[matched]]
            lookups[name] = pack_grouped(
                "block", blocks[matched], local_ids[matched], values.view(np.int64)
            )
        return pa.concat_tables(
            table.append_column("list", pa.repeat(f"{name}{depth}", len(table)))
            for name, table in lookups.items()
        )

    values_by_shard = level.values.withColumn("home", F.col("id") % n_shards).groupBy(
        "home"
    )
    requests_by_shard = level.reached.filter(block_filter).groupBy("shard")
    return requests_by_shard.cogroup(values_by_shard).applyInArrow(
        build_lookups, f"{_TO_BLOCK}, list string"
    )


def _score_blocks(
    blocks: DataFrame, lookups: Sequence[DataFrame], root: RootState, max_depth: int
) -> DataFrame:
    def score(block: _Block) -> pa.Table:
        counts = block.look_up(block.tokens(), "counts", 0)
        lengths = block.array("lengths")
        root_probs = root.probabilities(counts)
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": pc.list_flatten(block.row["doc_ids"]),
                "held_out": block.array("held_out"),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), root.n_tokens),
                "base_score": np.add.reduceat(np.log10(root_probs), starts),
                "score": np.add.reduceat(
                    np.log10(block.probabilities(root_probs, max_depth)), starts
                ),
            }
        )

    return _map_blocks(blocks, lookups, score, _SCORES)
