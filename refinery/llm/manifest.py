"""A manifest that lets anybody check single documents of a dataset against one published hash.

The documents' digests are the leaves of one tree per group (say, per language).
The roots of these trees are the leaves of a last one, whose root stands for the
whole dataset. With a document's proof, the digests that its ancestors are made
of besides it, the root can be worked out again from the document alone.

Every node carries the interval of leaves that it covers. Nodes are kept in
buckets of some levels, and joined with their ancestors bucket by bucket: within
one, everything below the same node has its interval inside that node's and forms
one small group, whatever the size of the trees. The siblings of a node are what
its parent's interval covers besides its own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.lineage import cut_lineage

OWN = "*"  # stands for a node's own digest among its siblings'
_GROUP = 1024  # nodes under one ancestor that are hashed together


def record_digest(*values: Column) -> Column:
    """SHA-256, in hexadecimal, of some values as text: each one's UTF-8 byte count, a colon and the text, or ``-`` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof as one text, from the leaf's level up and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _leaves(rows: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """``tree``, ``digest`` and ``row`` as leaves: each with its interval within its tree and the tree's height.

    Rows are sorted in ranges, so a tree may be as large as the whole table. Only
    the number of rows per range and tree is added up further.
    """
    ranges = rows.withColumn("any", F.monotonically_increasing_id())  # spreads equal rows, whose order doesn't matter
    placed = ranges.repartitionByRange("tree", *order, "any").sortWithinPartitions("tree", *order, "any")
    at = F.struct("tree", F.shiftright("place", 33).alias("range")).alias("at")
    placed = cut_lineage(placed.select("tree", "digest", "row", F.monotonically_increasing_id().alias("place"))).withColumn("at", at)

    tree = Window.partitionBy("at.tree")
    earlier = tree.orderBy("at.range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("at").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    sizes = sizes.select("at", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("zero"), F.sum("n").over(tree).alias("leaves"))
    powers = F.array(*(F.lit(fanout**level).cast("long") for level in range(63) if fanout**level < 2**63))
    height = F.size(F.filter(powers, lambda nodes: nodes < F.col("leaves")))
    low = F.col("place") - F.col("zero")
    placed = placed.join(sizes.withColumn("height", height), "at")
    return placed.select("tree", F.lit(0).alias("level"), low.alias("low"), (low + 1).alias("high"), "height", "digest", "row")


def _climb(nodes: pa.Table, fanout: int, levels: int) -> pa.Table:
    """The ancestors of neighbouring nodes, ``levels`` up or to the root of their tree."""
    nodes = nodes.sort_by("low")
    level, height = nodes["level"][0].as_py(), nodes["height"][0].as_py()
    below = [(x["low"], x["high"], x["digest"]) for x in nodes.select(["low", "high", "digest"]).to_pylist()]
    found = []
    for up in range(level + 1, min(level + levels, height) + 1):
        runs = [below[i : i + fanout] for i in range(0, len(below), fanout)]
        below = [(run[0][0], run[-1][1], hashlib.sha256("".join(d for *_, d in run).encode()).hexdigest()) for run in runs]
        found += [(up, *node) for node in below]
    ups, lows, highs, digests = zip(*found, strict=True) if found else ((),) * 4
    tree = pa.chunked_array([nodes["tree"].combine_chunks()]).take(pa.array([0] * len(found), pa.int64()))
    return pa.table({
        "tree": tree, "level": pa.array(ups, pa.int32()), "low": pa.array(lows, pa.int64()), "high": pa.array(highs, pa.int64()),
        "height": pa.array([height] * len(found), pa.int32()), "digest": pa.array(digests, pa.string()),
    })


def _descend(nodes: pa.Table) -> pa.Table:
    """The lowest of the nodes under one ancestor with their proofs, given the row that holds the ancestor's."""
    nodes = nodes.sort_by([("level", "ascending"), ("low", "ascending")])
    ends, above = next((x["ends"], x["proof"]) for x in nodes.select(["ends", "proof"]).to_pylist() if x["proof"] is not None)
    nodes = nodes.filter(pa.compute.is_null(nodes["proof"]))
    levels, lows, highs, digests = (nodes[c].to_pylist() for c in ("level", "low", "high", "digest"))
    proofs: list[list[str]] = [above] * len(levels)
    for parent in reversed(range(len(levels))):
        first, last = bisect_left(levels, levels[parent] - 1), bisect_left(levels, levels[parent])
        children = range(bisect_left(lows, lows[parent], first, last), bisect_left(lows, highs[parent], first, last))
        for child in children:
            others = [OWN if i == child else digests[i] for i in children]
            proofs[child] = ["".join(others), *proofs[parent]]
    lowest = bisect_left(levels, levels[0] + 1)
    found = nodes.slice(0, lowest).drop_columns(["ends", "proof"])
    return found.append_column("ends", pa.array([ends] * lowest, pa.list_(pa.string()))).append_column("proof", pa.array(proofs[:lowest], pa.list_(pa.string())))


class _Trees:
    """The nodes over some leaves, in buckets of a few levels."""

    def __init__(self, leaves: DataFrame, fanout: int):
        self.levels = max(n for n in range(1, 11) if n == 1 or fanout**n <= _GROUP)
        self.fanout, self.buckets = fanout, []
        levels, plain = self.levels, leaves.drop("row").schema
        climb = lambda nodes: _climb(nodes, fanout, levels)
        highest = leaves.agg(F.max("height")).first()[0] or 0
        bottom = leaves
        for level in range(0, max(highest, 1), self.levels):
            nodes = bottom.drop("row").groupBy("tree", self._under(level)).applyInArrow(climb, plain)
            nodes = cut_lineage(nodes.withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType)))
            self.buckets.append((level, bottom, nodes))
            bottom = nodes.where((F.col("level") == level + self.levels) & (F.col("height") > F.col("level")))

    def _under(self, level: int) -> Column:
        """Where the interval of a node's ancestor at the top of the bucket from ``level`` on starts."""
        return F.col("low") - F.col("low") % F.lit(min(self.fanout ** (level + self.levels), 2**62))

    def roots(self) -> DataFrame:
        """The root node of every tree."""
        return reduce(DataFrame.union, (nodes.where("level = height") for nodes in (self.buckets[0][1], *(x for *_, x in self.buckets))))

    def proofs(self, roots: DataFrame) -> DataFrame:
        """All leaves with ``ends`` and ``proof``, given those of the roots."""
        fields = [*self.buckets[0][1].schema, *roots.select("ends", "proof").schema]
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
        above = None
        for level, bottom, nodes in reversed(self.buckets):
            here = roots.where((F.col("height") <= level + self.levels) & ((F.col("height") > level) | F.lit(level == 0)))
            above = here if above is None else here.unionByName(above, allowMissingColumns=True)
            group = bottom.union(nodes).unionByName(above, allowMissingColumns=True)
            above = group.groupBy("tree", self._under(level)).applyInArrow(_descend, schema)
        return above


def prove_rows(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and the ``proof`` that leads there.

    Within a group the leaves stand by ``order``, nulls first, and equal ones by
    digest. While a level has several nodes, every ``fanout`` consecutive ones,
    the last of them perhaps fewer, become one: the SHA-256 of their digests. The
    roots of the groups, by group with null first, are joined likewise. Each step
    of the proof is what an ancestor is the hash of, with ``*`` for the digest one
    step below.

    Every row has its own leaf, repeated rows too. An empty table gives no rows.
    Columns named like a result are replaced. Runs a job for every few levels.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), own.alias("row"))
    lower = _Trees(_leaves(leaves, ["order", "digest"], fanout), fanout)
    subroots = lower.roots().select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "height").alias("row"))
    upper = _Trees(_leaves(subroots, ["order"], fanout), fanout)
    proved = upper.proofs(upper.roots().drop("row").withColumns({"ends": F.array("digest"), "proof": F.array().cast("array<string>")}))
    tops = proved.select(
        "row.tree", F.col("row.height").alias("level"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), "row.height", "digest",
        F.concat(F.array("digest"), "ends").alias("ends"), "proof",
    )
    results = {"subroot": F.col("ends")[0], "root": F.col("ends")[1], "proof": F.col("proof")}
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in results]
    return lower.proofs(tops).select(*kept, *(value.alias(name) for name, value in results.items()))
