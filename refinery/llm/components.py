"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the nodes of ``edges`` (columns ``a`` and ``b``).

    In each round every node that has a smaller neighbour moves to the smallest,
    and on until it reaches one that stays, doubling its step each time. Edges
    follow, and those inside one node vanish. At least half of the nodes with
    edges go in a round, so rounds and steps grow with the graph's logarithm.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    places = cut_lineage(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    edges = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while not edges.isEmpty():
        moves = edges.groupBy(F.col("b").alias("at")).agg(F.min("a").alias("to"))
        climbing = True
        while climbing:
            further = moves.select(F.col("at").alias("to"), F.col("to").alias("further"))
            moves = cut_lineage(moves.join(further, "to", "left").select("at", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")))
            climbing = not moves.where("moved").isEmpty()
        places = cut_lineage(
            places.join(moves, places["component"] == moves["at"], "left").select("node", F.coalesce("to", "component").alias("component"))
        )
        ends = [moves.select(F.col("at").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        moved = edges.join(ends[0], "a", "left").join(ends[1], "b", "left").select(F.coalesce("a_to", "a").alias("x"), F.coalesce("b_to", "b").alias("y"))
        edges = cut_lineage(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b").distinct())
    return places
