"""The graph of trip flows between zones: importance ranking and busy clusters.

Both algorithms iterate DataFrame joins and aggregates over the edge list,
which is first reduced to one row per zone pair by a map-side combined
aggregate. Per-node state is one row per zone; it is re-joined to the cached
edges each round, and the lineage is cut through the shared checkpoint
folder every few rounds so that the plan stays short and a lost executor
replays at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.joins import DEFAULT_BROADCAST_ROWS
from refinery.functions.lineage import cut_lineage
from refinery.sources.tables import TRIP_RECORDS_RAW, read_table


def zone_nodes(raw: DataFrame) -> DataFrame:
    """Every zone id seen as a pickup or a dropoff (a missing id is not a zone)."""
    return (
        raw.select(F.col("pu_location_id").alias("node"))
        .union(raw.select(F.col("do_location_id").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )


def flow_edges(raw: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): trips from src to dst, self-loops dropped."""
    return (
        raw.filter(F.col("pu_location_id") != F.col("do_location_id"))  # also drops NULL ids
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def zone_flow_rank(
    raw: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_rounds: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank of zones over trip flows; ranks add to 1.

    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / out(u) + sum_{u dangling} r(u) / N).

    Each round is a single join of the rank table with an extended link
    table and one grouped sum, so the plan grows by one join per round:

    * (u, v, w/out(u)) for every flow,
    * (u, NULL, 1) for every zone without outgoing flows -- the NULL group
      collects the dangling mass, spread evenly by a window sum,
    * (u, u, 0) for every zone, so that zones nobody flows into keep a row.

    The lineage is cut every ``check_every`` rounds, when the L1 change
    against the previous checkpoint is also measured; iteration stops
    once the per-round change is below ``tolerance``. Ranks that have not
    settled after ``max_rounds`` rounds raise an error.
    """
    nodes = zone_nodes(raw)
    edges = flow_edges(raw)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    flows = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    dangling = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(nodes.schema["node"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    keep = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    links = cut_lineage(flows.unionByName(dangling).unionByName(keep))
    ranks = cut_lineage(nodes.select("node", F.lit(1.0).alias("rank")))
    n = ranks.count()
    if n == 0:
        return ranks.select(F.col("node").cast("int").alias("location_id"), "rank")
    ranks = cut_lineage(ranks.select("node", F.lit(1.0 / n).alias("rank")))
    small = n <= DEFAULT_BROADCAST_ROWS
    everything = Window.partitionBy()
    checked = ranks
    for done in range(1, max_rounds + 1):
        side = ranks.select(F.col("node").alias("src"), "rank")
        received = (
            links.join(F.broadcast(side) if small else side, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        ranks = (
            received.withColumn("dangling_mass", F.sum(F.when(F.col("dst").isNull(), F.col("inflow"))).over(everything))
            .filter(F.col("dst").isNotNull())
            .select(
                F.col("dst").alias("node"),
                (F.lit((1 - damping) / n)
                 + F.lit(damping) * (F.col("inflow") + F.coalesce("dangling_mass", F.lit(0.0)) / F.lit(n))).alias("rank"),
            )
        )
        if done % check_every == 0 or done == max_rounds:
            ranks = cut_lineage(ranks)
            change = (
                ranks.join(checked.withColumnRenamed("rank", "prev"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("prev"))))
                .first()[0]
            )
            checked = ranks
            if change < tolerance * check_every:
                break
    else:
        raise RuntimeError(f"zone ranks still change after {max_rounds} rounds; raise max_rounds or tolerance")
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank")


def zone_flow_components(raw: DataFrame, min_trips: int = 20) -> DataFrame:
    """Connected clusters of zones linked by at least ``min_trips`` trips (both directions together).

    Labels start as the zone's own id and each round takes the smallest
    label among a zone and its neighbours, until no label changes. A zone
    without links is its own cluster. ``component`` is the smallest id in
    the cluster and ``size`` its zone count.
    """
    nodes = zone_nodes(raw)
    pairs = (
        raw.filter(F.col("pu_location_id") != F.col("do_location_id"))
        .select(
            F.least("pu_location_id", "do_location_id").alias("a"),
            F.greatest("pu_location_id", "do_location_id").alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("trips"))
        .filter(F.col("trips") >= min_trips)
    )
    links = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = cut_lineage(links)
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    changed = 1
    while changed:
        offered = (
            links.join(labels.select(F.col("node").alias("a"), "label"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        nxt = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("prev")
        )
        nxt = cut_lineage(nxt)
        changed = nxt.filter(F.col("label") != F.col("prev")).limit(1).count()
        labels = nxt.drop("prev")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").cast("int").alias("location_id"), F.col("label").cast("int").alias("component"), "size"
    )


def zone_flow_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_flow_rank(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def zone_flow_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_flow_components(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


# Zone clusters by reachability over links of at least 20 trips (both directions).
ZONE_FLOW_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT pu_location_id AS n FROM trip_records_raw UNION SELECT do_location_id FROM trip_records_raw),
pairs AS (
  SELECT least(pu_location_id, do_location_id) AS a, greatest(pu_location_id, do_location_id) AS b
  FROM trip_records_raw WHERE pu_location_id <> do_location_id
  GROUP BY 1, 2 HAVING count(*) >= 20),
links AS (SELECT a AS s, b AS d FROM pairs UNION SELECT b, a FROM pairs),
reach(s, d) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.s, l.d FROM reach r JOIN links l ON r.d = l.s),
comp AS (SELECT s AS location_id, min(d) AS component FROM reach GROUP BY s)
SELECT CAST(location_id AS INTEGER) AS location_id, CAST(component AS INTEGER) AS component,
  count(*) OVER (PARTITION BY component) AS size
FROM comp
"""
