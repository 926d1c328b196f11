"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmforge.llm.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (``a, b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller ones, are tied
    to its smallest neighbour. The number of rounds grows with the logarithm of the nodes. Minima are
    aggregated before the shuffle, so a node with very many edges does not burden one task. Edges with a
    null end are ignored; no edges give no rows.
    """
    space = Workspace(edges.sparkSession, "components")
    down = space.save("round0", edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    rounds, before = 0, None
    while True:
        state = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        both = down.union(down.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        up = (both.join(low, "a").where(F.col("b") > F.col("a"))
              .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        tied = up.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        rounds, before = rounds + 1, state
        down = space.save(f"round{rounds}", tied.union(low).distinct())
        space.drop(f"round{rounds - 1}")
