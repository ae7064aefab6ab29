"""Groups of near-duplicate documents: an exact Jaccard join over word shingles.

Two documents link when their shingle sets share at least three quarters of their
union. The join keeps to the shingles that can matter. Ordered from rare to
frequent, linked sets meet within the first quarter of either, so a set whose first
quarter occurs nowhere else is alone; equal sets are joined once.

What remains is split by size. Small sets are joined by enumerating subsets as large
as the overlap that a link needs: sets with a subset in common are linked, and no
pair is ever formed. For large sets, the inverted lists of their shingles are
scanned. The boundary is where enumerating would cost more than scanning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions.lineage import cut_lineage
from refinery.llm.blocks import Hashes, in_blocks, with_counts
from refinery.llm.components import connected_components
from refinery.llm.hashing import SECOND_MULTIPLIER, avalanche, span_hashes, window_hashes, windows_within, word_hashes, word_spans
from refinery.sources.tables import read_table

# Linked: 100 * shared >= LIKENESS * union.
LIKENESS = 75
LARGEST_SMALL_SET = 12
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def needed_overlap(a, b):
    """The fewest common elements with which sets of these sizes link."""
    return -(-LIKENESS * (a + b) // (100 + LIKENESS))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Hashes:
    """The distinct shingles of each text, in order of their hash; of a shorter text, all its words as one."""
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    lengths = np.diff(bounds)
    inside = windows_within(bounds, width)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    whole = span_hashes(words, bounds[short], bounds[short + 1]) ^ avalanche(lengths[short].astype(np.uint64))
    values = np.concatenate([window_hashes(words, width)[inside], whole])
    second = np.concatenate([window_hashes(words, width, SECOND_MULTIPLIER)[inside], avalanche(whole)])
    owner = np.concatenate([np.repeat(np.arange(len(lengths)), np.maximum(lengths - width + 1, 0)), short])
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(lengths) < 1 << 16 else np.uint32), kind="stable")]
    values, second, owner = values[order], second[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], second[new], np.bincount(owner[new], minlength=len(lengths))


def _candidates(rows: pa.Table, hashes: Hashes, counts: np.ndarray) -> pa.Table:
    """Size of each set; for sets that may link, also an identity, the shingles found elsewhere, and those of them that come first."""
    values, second, sizes = hashes
    ids, shared, first = [], [], []
    end = 0
    for size in sizes.tolist():
        own, times = values[end : end + size], counts[end : end + size]
        alone = int((times == 1).sum())
        prefix = size - -(-LIKENESS * size // 100) + 1
        if size and alone < prefix:
            mixed = avalanche(own ^ second[end : end + size])
            ids.append(int(np.uint64(mixed.sum()).view(np.int64)))
            shared.append(own[times > 1].tobytes())
            order = np.lexsort((own, times))[alone:prefix]
            first.append(own[order].view(np.int64))
        else:
            ids.append(None)
            shared.append(None)
            first.append(None)
        end += size
    return pa.table({
        "key": rows["key"], "row": rows["row"], "n_shingles": pa.array(sizes.astype(np.int64)),
        "id": pa.array(ids, pa.int64()), "shared": pa.array(shared, pa.binary()), "first": pa.array(first, pa.list_(pa.int64())),
    })


def _subsets(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every subset of a small set that is as large as the overlap it needs with a partner of some size."""
    for batch in batches:
        ids, keys = [], []
        for i, size, shared in zip(*(batch.column(c).to_pylist() for c in ("id", "n_shingles", "shared")), strict=True):
            own = np.frombuffer(shared, np.uint64).tolist()
            for other in range(-(-LIKENESS * size // 100), min(most, 100 * size // LIKENESS) + 1):
                for subset in combinations(own, needed_overlap(size, other)):
                    ids.append(i)
                    keys.append(hash((min(size, other), max(size, other), subset)))
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "place": pa.array(keys, pa.int64())})


def link_sets(sizes: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """For each set, the first set of its connected component, over all links between the given sets.

    ``elements`` holds the sets' elements one after the other; elements that no
    other set has may be left out, ``sizes`` then still counts them:
    column 0 has full sizes, column 1 the number of elements given. Sets are
    visited from one to its unvisited partners, whose overlaps come from scanning
    the inverted lists of its elements; visited sets leave the lists, so a dense
    group costs little more than its first scans.
    """
    full, given = sizes[:, 0], sizes[:, 1]
    owner = np.repeat(np.arange(len(full)), given)
    _, code = np.unique(elements, return_inverse=True)
    own_ends = np.cumsum(given)
    component = np.full(len(full), -1)
    n_lists = int(code.max(initial=-1)) + 1

    def build(keep: np.ndarray):
        chosen = keep[owner]
        codes, owners = code[chosen], owner[chosen]
        order = np.argsort(codes, kind="stable")
        return owners[order], np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_lists))])

    waiting = np.ones(len(full), bool)
    lists, bounds = build(waiting)
    listed = left = len(full)
    reach = np.add.reduceat(np.append(np.diff(bounds)[code], 0), own_ends - given) * (given > 0) / np.maximum(full, 1)
    for seed in np.argsort(-reach, kind="stable").tolist():
        if not waiting[seed]:
            continue
        waiting[seed] = False
        left -= 1
        stack, members = [seed], [seed]
        while stack and left:
            at = stack.pop()
            if left < listed / 2:
                lists, bounds = build(waiting)
                listed = left
            codes = code[own_ends[at] - given[at] : own_ends[at]]
            lengths = bounds[codes + 1] - bounds[codes]
            ends = np.cumsum(lengths)
            if not len(ends) or not ends[-1]:
                continue
            index = np.arange(ends[-1]) + np.repeat(bounds[codes] - (ends - lengths), lengths)
            overlap = np.bincount(lists[index], minlength=len(full))
            found = np.flatnonzero(waiting & (overlap > 0) & (overlap >= needed_overlap(full, full[at])))
            waiting[found] = False
            left -= len(found)
            stack += found.tolist()
            members += found.tolist()
        component[members] = min(members)
    return component


def _link_cell(rows: pa.Table) -> pa.Table:
    """Edges that join the linked sets of a cell."""
    shared = rows["shared"].to_pylist()
    sizes = np.stack([np.asarray(rows["n_shingles"]), np.array([len(x) // 8 for x in shared])], axis=1)
    ids = np.asarray(rows["id"])
    component = link_sets(sizes, np.frombuffer(b"".join(shared), np.uint64))
    return pa.table({"a": pa.array(ids), "b": pa.array(ids[component])})


def _boundary(sets: DataFrame) -> int:
    """The set size up to which enumerating subsets costs less than scanning inverted lists."""
    scan = F.sum(F.octet_length("shared") / 8)
    by_size = {r.n: (r.sets, r.scan) for r in sets.where(F.col("n_shingles") <= LARGEST_SMALL_SET).groupBy(F.col("n_shingles").alias("n")).agg(F.count("*").alias("sets"), scan.alias("scan")).collect()}
    lists = sum(scan for _, scan in by_size.values())
    best = 0
    for size in range(1, LARGEST_SMALL_SET + 1):
        subsets = sum(comb(size, needed_overlap(size, other)) for other in range(-(-LIKENESS * size // 100), 100 * size // LIKENESS + 1))
        n, scanned = by_size.get(size, (0, 0))
        # A scanned element meets the sets that share it; subsets meet only their partners.
        if n * subsets <= scanned * max(1.0, lists / 1000):
            best = size
        else:
            break
    return best


def _stars(places: DataFrame) -> DataFrame:
    """An edge from each ``id`` to the smallest ``id`` at each ``place`` it has."""
    centres = places.groupBy("place").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").select("place", "b")
    return places.join(centres, "place").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def _members(docs: DataFrame, text: str, key: str, width: int, cell_bytes: int) -> DataFrame:
    """``key``, a hash of key and text (``row``), ``n_shingles`` and the ``component`` of each row, null if it can link with nothing."""
    blocks, n = in_blocks(docs, text, key)
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("key", kind), T.StructField("row", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("id", T.LongType()),
        T.StructField("shared", T.BinaryType()), T.StructField("first", T.ArrayType(T.LongType())),
    ])
    rows = cut_lineage(with_counts(blocks, n, partial(shingle_sets, width=width), _candidates, schema))
    candidates = rows.where("id IS NOT NULL")

    most = _boundary(candidates)
    subsets = candidates.where(F.col("n_shingles") <= most).select("id", "n_shingles", "shared").mapInArrow(partial(_subsets, most), "id long, place long")
    large = candidates.where(100 * F.col("n_shingles") > LIKENESS * most)
    cells = connected_components(_stars(large.select("id", F.explode("first").alias("place"))))
    # Of equal sets one takes part. Which one, and where, is settled before the sets themselves move.
    sizes = large.groupBy(F.col("id").alias("node")).agg(F.min("row").alias("chosen"), F.first(F.octet_length("shared")).alias("bytes"))
    chosen = cells.join(sizes, "node")
    parts = chosen.groupBy("component").agg(F.ceil(F.sum("bytes") / cell_bytes).cast("int").alias("parts"))
    places = chosen.join(parts, "component").select(F.col("node").alias("id"), F.col("chosen").alias("row"), F.col("component").alias("cell"), "parts")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, own), F.greatest(i, own)))
    linked = (
        large.select("id", "row", "n_shingles", "shared").join(places, ["id", "row"]).withColumn("pair", F.explode(pairs))
        .select("cell", "pair", "id", "n_shingles", "shared")
        .groupBy("cell", "pair").applyInArrow(lambda cell: _link_cell(cell), "a long, b long")
    )
    groups = connected_components(linked.union(_stars(subsets)))

    member = rows.select("key", "row", "n_shingles", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return member.withColumn("component", F.coalesce("component", "id"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, cell_bytes: int = 8 << 20) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach from the row.

    Texts are compared by their distinct shingles of ``width`` words, ASCII letters in
    lower case; a shorter text is one shingle. A null text or one without words links
    with nothing. No link is missed: every pair that reaches the likeness is in one
    component. Rows with equal keys and texts are copies of each other; a null
    key is never a component's smallest unless all its keys are null.

    Sets that may link are gathered in cells; a cell above ``cell_bytes`` is
    split into blocks that are compared two by two, so the work on a group of
    *different* texts that are all alike grows with its square. Runs jobs.
    """
    member = _members(docs, text, key, width, cell_bytes)
    smallest = member.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("smallest"))
    return member.join(smallest, "component", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("smallest", "key").alias("component_id"))


def first_of_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, cell_bytes: int = 8 << 20) -> DataFrame:
    """One row of ``docs`` for every group of near duplicates: the smallest key (null last), of equal keys by a hash of the text.

    Groups are those of ``near_duplicate_groups``. Texts without words are in no
    group; of those, only rows equal in key and text count as copies. Runs jobs.
    """
    alone = F.when(F.col("component").isNull(), F.col("row"))
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    first = _members(docs, text, key, width, cell_bytes).groupBy("component", alone.alias("alone")).agg(F.min(order).alias("first")).select("first.row")
    return docs.join(first, F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit(""))) == F.col("row"), "left_semi").dropDuplicates([key, text])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
