"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.sources.workspace import ScratchSpace


def connected_components(
    edges_df: DataFrame, scratch: ScratchSpace, name: str
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (``node``, ``parent``) with parent < node.

    Each iteration links a node's other parents to its smallest parent and shortcuts to the grandparent, halving path
    lengths (Liu and Tarjan, 2019). Adjacency lists are never collected, and all joins are between materialised tables,
    so adaptive query execution can split skewed parent keys. The smallest node of a component has no output row.
    """
    edges_df = scratch.save(edges_df, f"{name}-links-0")
    for iteration in count(1):
        parents_df = edges_df.groupBy("node").agg(
            F.min("parent").alias("smallest"), F.max("parent").alias("greatest")
        )
        parents_df = scratch.save(parents_df, f"{name}-parents-{iteration}")
        grandparents_df = parents_df.select(
            F.col("node").alias("parent"), F.col("smallest").alias("grandparent")
        )
        joined_df = (
            edges_df.select("node", "parent")
            .join(parents_df, "node")
            .join(grandparents_df, "parent", "left")
        )
        src = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
            F.col("smallest")
        )
        dst = F.coalesce("grandparent", "parent")
        updated_edges_df = joined_df.filter(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("parent"),
            (
                F.col("grandparent").isNotNull()
                | (F.col("smallest") != F.col("greatest"))
            ).alias("changed"),
        )
        edges_df = scratch.save(
            updated_edges_df.distinct(), f"{name}-links-{iteration}"
        )
        if not edges_df.filter("changed").count():
            return edges_df.drop("changed")
