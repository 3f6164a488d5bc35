"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored in DataFrames to scale to any size.

The root predicts from unigram counts over the whole vocabulary. Deeper states are sequences of frequent words. Each
has smoothed probabilities for the words that often follow it, and backs off to its parent to distribute the remaining
probability mass over all other words. A state's parent is the same sequence without its first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.sources.workspace import ScratchSpace

# Additive smoothing at the root, applied to every word and to the single unknown word.
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing settings for a suffix tree.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. A context is retained
    if its count times its Kullback-Leibler divergence from its parent exceeds ``min_gain`` nats per probability it
    stores. Counts are reduced by ``discount`` and smoothed towards the parent with ``prior_weight`` pseudo-counts.
    """

    max_depth: int = 3
    min_count: int = 4
    min_gain: float = 2.0
    discount: float = 0.75
    prior_weight: float = 10.0


@dataclass(frozen=True)
class RootState:
    """The empty-context (unigram) state, fitted on ``n_tokens`` tokens with a vocabulary of ``n_words`` words."""

    n_tokens: int
    n_words: int

    def probabilities(self, counts: np.ndarray | Column) -> np.ndarray | Column:
        return (counts + _PSEUDO_COUNT) / (
            self.n_tokens + _PSEUDO_COUNT * (self.n_words + 1)
        )


def build_next_level(
    previous_level: DataFrame,
    frequent_ngrams: DataFrame,
    config: SuffixTreeConfig,
    scratch: ScratchSpace,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Build the level after ``previous_level`` from ``frequent_ngrams`` and prune its contexts.

    Each n-gram has an ``id``, a count ``n`` and two ids in the previous level: ``context`` (without the last word) and
    ``suffix`` (without the first). The new level adds the ``probability`` of the last word: its smoothed estimate if
    the context is retained (``is_own``), otherwise the suffix's probability. Returns the level and the retained
    contexts, as ``context`` and ``scale``, the backoff weight for words with no explicit probability.
    """
    n, context_n, own_prob, parent_prob = map(
        F.col, ("n", "context_n", "own", "inherited")
    )
    contexts = previous_level.select(F.col("id").alias("context"), n.alias("context_n"))
    suffixes = previous_level.select(
        F.col("id").alias("suffix"), F.col("probability").alias("inherited")
    )
    smoothed_prob = (n - config.discount + config.prior_weight * parent_prob) / (
        context_n + config.prior_weight
    )
    ngrams = frequent_ngrams.join(suffixes, "suffix").join(contexts, "context")
    ngrams = scratch.save(ngrams.withColumn("own", smoothed_prob), f"{name}-sequences")

    remaining_mass = 1 - F.sum(own_prob)
    backoff_weight = remaining_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(
        own_prob * F.log(own_prob / parent_prob)
    ) + remaining_mass * F.log(backoff_weight)
    is_retained = F.max(context_n) * divergence > config.min_gain * F.count("*")
    context_stats = ngrams.groupBy("context").agg(
        backoff_weight.alias("scale"), is_retained.alias("is_retained")
    )
    retained_contexts = scratch.save(
        context_stats.filter("is_retained").drop("is_retained"), f"{name}-contexts"
    )

    is_own = F.col("scale").isNotNull()
    level = ngrams.join(retained_contexts, "context", "left")
    level = level.withColumns(
        {
            "probability": F.when(is_own, own_prob).otherwise(parent_prob),
            "is_own": is_own,
        }
    )
    return (
        level.select("context", "suffix", "id", n, "probability", "is_own"),
        retained_contexts,
    )
