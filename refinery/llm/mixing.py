"""Mixing overlapping sources to target weights.

A document may belong to several sources. Documents with the same sources form
one pool. Words flow from pools to the quotas of their sources at least cost,
where a second and third pass over a pool cost more than a first one, so text is
repeated only when fresh text cannot fill a quota. Each pool then takes whole
passes, plus a seeded choice of documents for the remainder.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.llm.words import words_of
from refinery.sources.tables import read_table

MOST_PASSES = 3
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """How many words a text holds; 0 for null."""
    return F.coalesce(F.size(words_of(text)).cast("long"), F.lit(0))


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float = MOST_PASSES) -> dict[str | None, float]:
    """Share the summed sizes by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared among the others by weight,
    until none is above its cap.
    """
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), dict(weights)
    while open_sources:
        unit = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_sources.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del open_sources[s]
    return targets


def route(pools: Sequence[tuple[frozenset, int]], quotas: Mapping[str | None, int], passes: int = MOST_PASSES) -> list[int]:
    """Words taken from each pool in the cheapest flow that fills the quotas as far as possible.

    A pool is its sources and its size. Every pass over a pool costs more per
    word than the one before, in any pool. Paths of least cost are then those
    that start at the earliest open pass, so passes are opened one after the
    other, each until no path to an unfilled quota is left.
    """
    pools_of: dict[str | None, list[int]] = {s: [] for s in quotas}
    for i, (sources, _) in enumerate(pools):
        for s in sources:
            pools_of[s].append(i)
    flow: list[dict[str | None, int]] = [dict.fromkeys(sources, 0) for sources, _ in pools]
    need = dict(quotas)
    for _ in range(passes):
        for first, (_, spare) in enumerate(pools):
            while spare:
                came_from: dict = {("pool", first): None}
                queue, end = deque([("pool", first)]), None
                while queue and end is None:
                    node = kind, at = queue.popleft()
                    if kind == "pool":
                        steps = [("source", s) for s in flow[at]]
                    elif need[at]:
                        end = node
                        break
                    else:  # another pool can give way to this one
                        steps = [("pool", i) for i in pools_of[at] if flow[i][at]]
                    for step in steps:
                        if step not in came_from:
                            came_from[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came_from[path[-1]] is not None:
                    path.append(came_from[path[-1]])
                path.reverse()
                amount = min([spare, need[end[1]], *(flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2))])
                for i, (kind, at) in enumerate(path[:-1]):
                    if kind == "pool":
                        flow[at][path[i + 1][1]] += amount
                    else:
                        flow[path[i + 1][1]][at] -= amount
                spare, need[end[1]] = spare - amount, need[end[1]] - amount
    return [sum(x.values()) for x in flow]


@dataclass(frozen=True)
class Mix:
    """Size and target of each source, and how far each pool of documents is taken.

    That is a number of whole passes, then all documents up to the order number
    ``last``, and the one with the number ``extra`` that best fills what is left.
    """

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    pools: DataFrame  # pool, passes, last, extra


def _pool(sources: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def _order(seed: int, *identity: Column) -> Column:
    """A seeded order number: the same for the same row on every run."""
    return F.xxhash64(F.lit(seed), *identity)


def plan_mix(sized: DataFrame, weights=None, seed: int = 0, most_pools: int = 100_000) -> Mix:
    """Plan a mix of ``sized``, whose columns are ``sources`` (an array), ``size`` and ``place`` (an order number).

    ``weights`` maps the sorted list of sources (null last) to their weights; by
    default 1, 2, 3, repeating. Only one row per pool and source reaches the
    driver; more than ``most_pools`` pools raise an error. An empty table gives
    an empty plan.
    """
    spark = sized.sparkSession
    rows = sized.select(_pool(F.col("sources")).alias("pool"), "sources", "size", "place")
    found = rows.groupBy("pool").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).limit(most_pools + 1).collect()
    if len(found) > most_pools:
        raise ValueError(f"more than {most_pools} combinations of sources; merge rare sources first")
    found.sort(key=lambda x: x.pool)
    sizes: dict[str | None, int] = {}
    for row in found:
        for s in set(row.sources):
            sizes[s] = sizes.get(s, 0) + row.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = weights(names) if weights else {s: 1 + i % 3 for i, s in enumerate(names)}
    total = sum(row.size for row in found)
    targets = capped_targets(sizes, share) if len(found) == len(names) else {s: t * total / (sum(sizes.values()) or 1) for s, t in capped_targets(sizes, share).items()}
    taken = route([(frozenset(row.sources), row.size) for row in found], {s: round(t) for s, t in targets.items()})
    split = [(row.pool, *divmod(words, row.size or 1)) for row, words in zip(found, taken, strict=True)]
    wanted = spark.createDataFrame(split, "pool string, passes long, rest long")

    # The rest of a pool is its first documents by order number. Sums per range of
    # numbers tell in which range the cut falls; only that range is looked at closely.
    rows = rows.withColumn("bucket", F.shiftright("place", 64 - _BUCKET_BITS))
    so_far = Window.partitionBy("pool").orderBy("bucket")
    cuts = (
        rows.groupBy("pool", "bucket").agg(F.sum("size").alias("inside"))
        .withColumn("before", F.sum("inside").over(so_far) - F.col("inside"))
        .join(wanted, "pool")
        .where("before < rest AND rest <= before + inside")
        .select("pool", "bucket", "before", "rest")
    )
    running = F.col("before") + F.sum("size").over(Window.partitionBy("pool").orderBy("place"))
    within = F.when(running <= F.col("rest"), F.struct("place", running.alias("reached")))
    ends = (
        rows.join(cuts, ["pool", "bucket"]).withColumn("within", within)
        .groupBy("pool").agg(F.max("within").alias("within"), F.first("bucket").alias("bucket"), F.first("before").alias("before"), F.first("rest").alias("rest"))
        .select(
            "pool", F.coalesce("within.place", F.shiftleft("bucket", 64 - _BUCKET_BITS) - 1).alias("last"),
            (F.col("rest") - F.coalesce("within.reached", "before")).alias("gap"),
        )
    )
    # Few and large documents leave a wide gap; one later document of about its size fills it.
    ends = spark.createDataFrame(ends.collect(), ends.schema)
    off = F.abs(F.col("gap") - F.col("size"))
    extras = rows.join(F.broadcast(ends), "pool").where((F.col("place") > F.col("last")) & (off < F.col("gap"))).groupBy("pool").agg(F.min_by("place", F.struct(off, "place")).alias("extra"))
    none = F.lit(-(2**63))
    pools = wanted.join(ends, "pool", "left").join(extras, "pool", "left").select("pool", "passes", F.coalesce("last", none).alias("last"), F.coalesce("extra", none).alias("extra"))
    return Mix(sizes, targets, spark.createDataFrame(pools.collect(), pools.schema))


def times_taken(docs: DataFrame, mix: Mix, sources: Column, place: Column, name: str = "times") -> DataFrame:
    """``docs`` with how often the mix takes each row, 0 to 3 times.

    The plan has one row per pool, so joining it moves no document. A column
    called ``name`` is replaced.
    """
    plan = mix.pools.select(*(F.col(c).alias(f"mix_{c}") for c in mix.pools.columns))
    return (
        docs.withColumns({"mix_of": _pool(sources), "mix_place": place})
        .join(F.broadcast(plan), F.col("mix_of") == F.col("mix_pool"), "left")
        .withColumn(name, F.col("mix_passes") + ((F.col("mix_place") <= F.col("mix_last")) | (F.col("mix_place") == F.col("mix_extra"))).cast("long"))
        .drop("mix_of", "mix_place", *plan.columns)
    )


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` mixed by source: rows the mix leaves out are gone, rows it repeats appear up to three times.

    Rows without a source form a source of their own. Rows that are equal in key
    and text are taken or left together. Runs jobs to size the sources.
    """
    place = _order(seed, F.col(key), F.col(text))
    sources = F.array(F.col(source).cast("string"))
    sized = cut_lineage(docs.select(sources.alias("sources"), word_count(F.col(text)).alias("size"), place.alias("place")))
    taken = times_taken(docs, plan_mix(sized, seed=seed), sources, place, "mix_times")
    copies = F.array_repeat(F.lit(0), F.col("mix_times").cast("int"))
    return taken.where("mix_times > 0").withColumn("mix_times", F.explode(copies)).drop("mix_times")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = read_table(spark, tables_dir, "documents")
    sized = cut_lineage(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.array(F.col("source").cast("string")).alias("sources"),
        word_count(F.col("text")).alias("size"), _order(0, F.col("doc_id"), F.col("text")).alias("place"),
    ))
    mix = plan_mix(sized)
    goals = spark.createDataFrame([(s, mix.sizes[s], float(mix.targets[s])) for s in mix.sizes], "goal_source string, source_size long, target double")
    return (
        times_taken(sized, mix, F.col("sources"), F.col("place"))
        .join(goals, F.col("source").eqNullSafe(F.col("goal_source")), "left")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
    )
