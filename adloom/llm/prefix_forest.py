"""An LSH forest (Bawa, Condie and Ganesan, 2005) that indexes the vectors of one shard by hash prefix.

Each tree hashes every vector to one bit per random hyperplane and keeps the hashes sorted. A query descends to its
longest prefix match in each tree; then all trees ascend synchronously, one bit at a time, until they yield enough
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from adloom.llm.batches import concat_ranges

HASH_BITS = 48


class PrefixForest:
    """An LSH forest stored as a single sorted array, with the tree index in the high bits above each hash."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._vectors = vectors
        self._normals = rng.standard_normal((n_trees, HASH_BITS, vectors.shape[1]))
        # Hyperplanes pass through the centroid of a few sampled vectors, so they split by magnitude as well as angle.
        centroids = vectors[
            rng.integers(len(vectors), size=(4, n_trees, HASH_BITS))
        ].mean(axis=0)
        self._levels = (self._normals * centroids).sum(axis=2)
        hashes = self._hash(vectors).ravel()
        order = np.argsort(hashes)
        self._strings = hashes[order]
        self._rows = (order // n_trees).astype(np.int32)

    def candidates(
        self, queries: np.ndarray, n_entries: int, n_distinct: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate row indices for each query, shortening its prefixes until they match ``n_entries`` index
        entries and ``n_distinct`` distinct rows, or the whole index."""
        hashes = self._hash(queries)
        for query_hashes, depth in zip(
            hashes, self._ascend(hashes, self._descend(hashes), n_entries)
        ):
            candidate_rows = self._rows_under(query_hashes, depth)
            while len(candidate_rows) < n_distinct and depth:
                depth -= 1
                candidate_rows = self._rows_under(query_hashes, depth)
            yield candidate_rows

    def entries_for_recall(self, probes: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many index entries a query must scan to reach ``recall``, using the brute-force ``k`` nearest
        neighbours of the indexed rows ``probes`` as ground truth."""
        required_entries = []
        for probe in probes:
            order = np.argsort(distances(self._vectors, self._vectors[probe]))
            hashes = self._hash(self._vectors[[probe, *order[order != probe][:k]]])
            depths = _common_prefix_length(hashes[0], hashes[1:]).max(axis=1)
            starts, ends = self._spans(
                hashes[0], np.minimum(depths + 1, HASH_BITS)[:, None]
            )
            required_entries += np.where(
                depths < HASH_BITS, (ends - starts).sum(axis=1) + 1, 1
            ).tolist()
        return int(np.quantile(required_entries or [1], recall, method="higher"))

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        weights = 2.0 ** np.arange(HASH_BITS)
        hashes = [
            (vectors @ normals.T > offsets) @ weights
            for normals, offsets in zip(self._normals, self._levels)
        ]
        return np.column_stack(hashes).astype(np.int64) | (
            np.arange(len(hashes)) << HASH_BITS
        )

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match, which is always adjacent in sort order."""
        positions = np.searchsorted(self._strings, hashes)
        prefix_lengths = [
            _common_prefix_length(
                hashes, self._strings.take(positions - step, mode="clip")
            )
            for step in (0, 1)
        ]
        return np.maximum(*prefix_lengths).max(axis=1)

    def _ascend(
        self, hashes: np.ndarray, depths: np.ndarray, n_entries: int
    ) -> np.ndarray:
        active = np.flatnonzero(depths > 0)
        while len(active):
            starts, ends = self._spans(hashes[active], depths[active, None])
            active = active[(ends - starts).sum(axis=1) < n_entries]
            depths[active] -= 1
            active = active[depths[active] > 0]
        return depths

    def _spans(
        self, hashes: np.ndarray, depths: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_bits = HASH_BITS - depths
        lower_bounds = hashes >> suffix_bits << suffix_bits
        return np.searchsorted(self._strings, lower_bounds), np.searchsorted(
            self._strings, lower_bounds + (1 << suffix_bits)
        )

    def _rows_under(self, hashes: np.ndarray, depth: int) -> np.ndarray:
        starts, ends = self._spans(hashes, depth)
        matches_prefix = np.zeros(len(self._vectors), bool)
        matches_prefix[self._rows[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(matches_prefix)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _common_prefix_length(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    suffix_bits = np.frexp(hashes ^ other_hashes)[1].astype(np.int64)
    return np.maximum(HASH_BITS - suffix_bits, 0)
