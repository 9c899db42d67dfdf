"""Distributed connected components (union-find by alternating stars)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.session import drop_staged, stage_table


def _hook(edges: DataFrame) -> DataFrame:
    """Attach every node's neighbours to the smallest of them.

    `edges` has columns (u, v); each u's smallest v is found with map-side
    combination and joined back, so a node with very many neighbours is never
    gathered in one place.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("root"))
    return edges.join(least, "u").select("u", "v", F.least("u", "root").alias("root"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _hook(both).where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()
    )
    small = _hook(large)
    return (
        small.select(F.col("v").alias("u"), F.col("root").alias("v"))
        .union(small.select("u", F.col("root").alias("v")))
        .where(F.col("u") != F.col("v")).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that an edge touches.

    `edges`: two columns of one orderable type, in any order; loops, repeated
    edges and rows with a null end are allowed and ignored. Returns
    (node, component), where component is the smallest node reachable; nodes
    without an edge to another node are absent. Every round is written to
    the shared checkpoint folder, so a lost executor costs one round at most;
    the round before it is deleted then.
    """
    a, b = edges.columns[:2]
    state = stage_table(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "components",
    )
    before = None
    while True:
        after = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before or after[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        last, state = state, stage_table(_round(state), "components")
        drop_staged(last)
        before = after
