"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text by its smallest shingle hashes. Texts with identical shingle sets share one representative.
2. Build an inverted index of sketch values and apply prefix filtering. Two sketches that meet the estimate threshold
   must share one of their rarest values, so only those are indexed. This prunes boilerplate without losing a pair.
3. Compare documents in *tiles* of bounded size: overlaps and the union-sketch estimate select candidates, exact
   Jaccard on the full sets verifies them, and each tile emits one edge per document instead of all matching pairs.
4. A first pass tiles each bucket in linear time, which connects even a very large group of near-duplicates. A second
   pass covers every pair that shares a posting list but still spans two components, so no list needs to be capped.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.batches import make_text_udf
from adloom.llm.components import connected_components
from adloom.llm.corpus import unique_column_name, sanitized_text
from adloom.llm.shingles import (
    SKETCH_TYPE,
    SimilarityConfig,
    find_component_roots,
    has_candidate_match,
    sketch_texts,
)
from adloom.operators.skew import salted_lookup_join
from adloom.sources.workspace import ScratchSpace, save_result_table

# A tile is one or two cells. A cell holds about this many documents; long ones count once per 1,000 shingles.
DOCS_PER_CELL = 300
_SHINGLES_PER_DOC = 1000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    docs_per_cell: int = DOCS_PER_CELL,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true if that is the row's
    own id. Texts that are null or have no words match nothing. Rows that share an id are treated as one document and
    can match through any of their texts. A row with a null id matches nothing, has a null component and is kept.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    sketch_udf = make_text_udf(
        partial(sketch_texts, similarity=similarity), SKETCH_TYPE
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = texts.select("doc_id", sketch_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
        sketches = scratch.save(sketches, "sketches")
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        duplicates = scratch.save(_copies(valid_sketches, scratch), "copies")
        distinct_sketches = valid_sketches.join(
            duplicates, ["doc_id", "fingerprint"], "left_anti"
        )

        search = _SimilarityJoin(
            texts, valid_sketches, similarity, docs_per_cell, scratch
        )
        postings = search.rare_postings(distinct_sketches)
        members = search.neighbourhoods(postings)
        local_roots = connected_components(
            search.links_within(members), scratch, "near"
        )
        edges = local_roots.union(
            search.links_across(members, postings, local_roots)
        ).union(duplicates.select("doc_id", "original"))
        roots = connected_components(edges, scratch, "all").toDF("doc_id", "root")

        component = F.coalesce("root", "doc_id").alias("component_id")
        groups = sketches.join(roots, "doc_id", "left")
        return save_result_table(
            groups.select(
                "doc_id", "n_shingles", component, F.isnull("root").alias("kept")
            ),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text.

    All rows with a null id are kept.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    rank_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first_per_id = (
        docs.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(F.isnull("doc_id")).unionByName(
        first_per_id.join(canonical_ids, "doc_id", "left_semi")
    )


def _copies(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the documents with the same shingle set as an ``original`` that has a smaller id."""
    fingerprints = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    originals = scratch.save(fingerprints.filter("n > 1").drop("n"), "originals")
    joined = salted_lookup_join(
        sketches.select("doc_id", "fingerprint"), originals, ["fingerprint"], "inner"
    )
    return joined.filter(F.col("doc_id") != F.col("original"))


class _SimilarityJoin:
    """Similarity self-join that turns sketches into verified edges.

    Lookup tables for potentially skewed keys are materialized first, so adaptive query execution can split the join.
    """

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        docs_per_cell: int,
        scratch: ScratchSpace,
    ):
        self._texts, self._sketches = texts, sketches
        self._similarity = similarity
        self._cell_docs = docs_per_cell
        self._save = scratch.save

    def rare_postings(self, sketches: DataFrame) -> DataFrame:
        """Return the prefix-filtered postings: ``doc_id``, ``value`` and the posting list's two ``heads``.

        A sketch that needs an overlap of m can be dropped from its m - 1 longest lists. Singleton lists are the
        rarest and need not be stored. The heads encode the minimum and maximum ``doc_id`` hash in a list.
        """
        min_overlap = F.ceil(
            F.size("sketch") * self._similarity.least_estimate - 1e-9
        ).cast("int")
        postings = sketches.select(
            "doc_id",
            min_overlap.alias("must_share"),
            F.explode("sketch").alias("value"),
        )
        heads = F.array(
            F.min(F.xxhash64("doc_id")), F.bitwise_not(F.max(F.xxhash64("doc_id")))
        )
        list_stats = postings.groupBy("value").agg(
            F.count("*").alias("n"), heads.alias("heads")
        )
        shared_postings = postings.join(
            self._save(list_stats.filter("n > 1"), "lists").hint("shuffle_hash"),
            "value",
        )
        by_rarity = F.sort_array(F.collect_set(F.struct("n", "value", "heads")))
        docs = shared_postings.groupBy("doc_id").agg(
            by_rarity.alias("lists"), F.min("must_share").alias("must_share")
        )
        prefix = F.slice(
            "lists", 1, F.greatest(F.size("lists") - F.col("must_share") + 1, F.lit(0))
        )
        return self._save(docs.select("doc_id", F.inline(prefix)).drop("n"), "postings")

    def neighbourhoods(self, postings: DataFrame) -> DataFrame:
        """Bucket documents in two rounds, one per head, by the minimum of that head over their posting lists.

        Returns ``doc_id``, its ``weight`` in cells and, for each round (``deal``), its bucket (``hood``) and that
        bucket's ``n_cells``.
        """
        bucket_keys = F.array(
            *(F.min(F.col("heads")[round_id]) for round_id in (0, 1))
        ).alias("hoods")
        weight = (
            F.greatest(F.max("n_shingles") / _SHINGLES_PER_DOC, F.lit(1.0))
            / self._cell_docs
        )
        weights = self._sketches.groupBy("doc_id").agg(weight.alias("weight"))
        docs = postings.groupBy("doc_id").agg(bucket_keys).join(weights, "doc_id")
        members = self._save(
            docs.select(
                "doc_id", "weight", F.posexplode("hoods").alias("deal", "hood")
            ),
            "weights",
        )
        bucket_sizes = members.groupBy("deal", "hood").agg(
            F.ceil(F.sum("weight")).alias("n_cells")
        )
        return self._save(
            members.join(self._save(bucket_sizes, "hoods"), ["deal", "hood"]), "members"
        )

    def links_within(self, members: DataFrame) -> DataFrame:
        """Find edges within cells. Multi-cell buckets also use the second round, which bridges first-round cells."""
        selected = members.filter((F.col("deal") == 0) | (F.col("n_cells") > 1))
        tile = _cell_key(F.col("deal"), F.col("n_cells"))
        return self._links(
            selected.select(tile.alias("tile"), "doc_id", F.col("doc_id").alias("root"))
        )

    def links_across(
        self, members: DataFrame, postings: DataFrame, known_roots: DataFrame
    ) -> DataFrame:
        """Find edges across cells, for all documents that share a posting list but no component in ``known_roots``.

        Only cells outside a list's dominant component (the one spanning the most cells) probe for matches, so a
        single-component list needs no comparisons, regardless of its length.
        """
        doc_cells = self._save(self._cells_by_component(members, known_roots), "cells")
        unique_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias(
            "root"
        )
        cell_postings = (
            postings.join(doc_cells, "doc_id")
            .groupBy("value", "cell", "is_stray")
            .agg(unique_root)
        )
        cell_postings = self._save(cell_postings, "parts")
        cell_counts = cell_postings.groupBy("value", "root").agg(
            F.count("root").alias("width")
        )
        dominant_roots = cell_counts.groupBy("value").agg(
            F.max(F.struct("width", "root")).root.alias("root")
        )
        probes = cell_postings.join(dominant_roots, ["value", "root"], "left_anti")
        probes = probes.select("value", F.struct("cell", "root").alias("own"))

        probe, cell = F.col("own"), F.col("cell")
        may_differ = F.coalesce(probe.root != F.col("root"), F.lit(True))
        candidates = probes.join(cell_postings, "value").filter(
            may_differ & ((probe.cell != cell) | F.col("is_stray"))
        )
        pairs = candidates.select(
            F.sort_array(F.array_distinct(F.array(probe.cell, cell))).alias("cells")
        ).distinct()
        tile_cells = pairs.select(
            F.xxhash64("cells").alias("tile"), F.explode("cells").alias("cell")
        )
        return self._links(
            self._save(tile_cells, "sides")
            .join(doc_cells, "cell")
            .select("tile", "doc_id", "root")
        )

    def _cells_by_component(
        self, members: DataFrame, known_roots: DataFrame
    ) -> DataFrame:
        """Assign first-round cells, with separate cells for documents outside a multi-cell bucket's main component."""
        labeled = members.filter("deal = 0").join(
            known_roots.toDF("doc_id", "root"), "doc_id", "left"
        )
        labeled = labeled.withColumn("root", F.coalesce("root", "doc_id"))
        components = (
            labeled.filter("n_cells > 1")
            .groupBy("hood", "root")
            .agg(F.sum("weight").alias("weight"))
        )
        bucket_stats = components.groupBy("hood").agg(
            F.max(F.struct("weight", "root")).root.alias("main"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("n_stray_cells"),
        )
        is_outlier = F.coalesce(F.col("root") != F.col("main"), F.lit(False))
        cell = F.when(
            is_outlier, _cell_key(F.lit(-1), F.col("n_stray_cells"))
        ).otherwise(_cell_key(F.lit(0), F.col("n_cells")))
        joined = labeled.join(self._save(bucket_stats, "mains"), "hood", "left")
        return joined.select(
            "doc_id", "root", is_outlier.alias("is_stray"), cell.alias("cell")
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile's verified matches. Documents with the same ``root`` need no edge."""
        similarity = self._similarity
        min_estimate = self._similarity.least_estimate

        def filter_candidates(tile: pa.Table) -> pa.Table:
            sketches = tile["sketch"].combine_chunks()
            roots = tile["root"].to_numpy()
            is_candidate = has_candidate_match(
                sketches, roots, similarity.sketch_size, min_estimate
            )
            return tile.select(["tile", "doc_id"]).filter(is_candidate)

        def verify_candidates(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            parents = tile["doc_id"].take(
                find_component_roots(tile["text"].combine_chunks(), similarity)
            )
            return pa.table({"node": tile["doc_id"], "parent": parents}).filter(
                pc.not_equal(tile["doc_id"], parents)
            )

        sketches = (
            tiles.hint("shuffle_hash")
            .join(self._sketches.select("doc_id", "sketch"), "doc_id")
            .distinct()
        )
        candidates = sketches.groupBy("tile").applyInArrow(
            filter_candidates, "tile long, doc_id long"
        )
        texts = candidates.hint("shuffle_hash").join(self._texts, "doc_id").distinct()
        return texts.groupBy("tile").applyInArrow(
            verify_candidates, "node long, parent long"
        )


def _cell_key(round_id: Column, n_cells: Column) -> Column:
    return F.xxhash64("hood", round_id, F.pmod(F.xxhash64(round_id, "doc_id"), n_cells))
