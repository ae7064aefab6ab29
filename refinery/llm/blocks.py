"""Counting hashes of whole collections in blocks.

Some operators need to know which of very many hashes occur more than once. A row
per hash would make the shuffle several times the input, so rows of texts are
grouped into blocks of a few megabytes; each block sends the distinct hashes it
holds, packed into one binary per range of hashes, and gets back how often each
occurs over all blocks. A block sends a hash at most twice however often it holds
it, so a hash that is everywhere costs each block no more than a rare one.

Blocks are built twice, before and after counting, from the same shuffled rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from refinery.llm.hashing import chunks, text_buffer

# Hashes of some texts: the values, a second, independent hash of the same things
# that picks the range, and how many of them each text has.
Hashes = tuple[np.ndarray, np.ndarray, np.ndarray]
_MOST = 255


def in_blocks(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, int]:
    """``key`` and ``text`` (null as empty) with a hash of both (``row``) and the row's block, and the number of blocks.

    Blocks grow with the square root of the collection, from 4 to 64 MB, so that
    neither their number nor their size runs away.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    n = max(1, math.ceil(size / min(64 << 20, max(4 << 20, 256 * math.isqrt(size)))))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.withColumn("row", F.xxhash64("key", "text")).withColumn("block", F.pmod("row", F.lit(n))), n


def _entries(hashes: Hashes, n: int):
    """The distinct hashes by range and value, which occur twice, and where each given hash is among them."""
    values, second, _ = hashes
    ranges = ((second >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.uint16 if n < 1 << 16 else np.uint32)
    order = np.argsort(values)
    order = order[np.argsort(ranges[order], kind="stable")]
    values, ranges = values[order], ranges[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (ranges[1:] != ranges[:-1])
    index = np.empty(len(values), np.int64)
    index[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    twice = np.diff(np.append(first, len(values))) > 1
    return values[first], ranges[first], twice, index


def _pack(values: np.ndarray) -> bytes:
    """The upper 56 bits of sorted hashes, byte plane by byte plane: the highest bytes hardly vary, and compress.

    Together with the range, which an independent hash picks, that tells apart 2**56
    values per range. Ranges hold a few million, so about one hash in 10**10 is
    taken for another.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, 1:].T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(7, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, 1:] = planes.T
    return values.view(np.uint64).ravel()


def block_hashes(texts: pa.Array, hash_texts: Callable[[np.ndarray, np.ndarray], Hashes]) -> Hashes:
    """The hashes of all texts of a block in order, worked out a megabyte at a time."""
    data, offsets = text_buffer(texts)
    parts = [hash_texts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in chunks(offsets)]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def with_counts(
    blocks: DataFrame, n: int, hash_texts: Callable[[np.ndarray, np.ndarray], Hashes], finish: Callable[[pa.Table, Hashes, np.ndarray], pa.Table], schema: T.StructType | str
) -> DataFrame:
    """``finish(rows, hashes, counts)`` for every block.

    ``hash_texts`` gives the hashes of some texts from their bytes and offsets;
    ``counts`` says for each hash of the block, in the same order, how often it
    occurs in the collection: 1, or 2 and more (a block adds 2 at most, and
    counts stop at 255).
    """

    def send(rows: pa.Table) -> pa.Table:
        values, ranges, twice, _ = _entries(block_hashes(rows["text"], hash_texts), n)
        first = np.flatnonzero(np.diff(ranges.astype(np.int64), prepend=-1))
        last = np.append(first[1:], len(values))
        return pa.table({
            "sender": pa.array(np.full(len(first), rows["block"][0].as_py()), pa.int64()),
            "part": pa.array(ranges[first].astype(np.int64)),
            "hashes": pa.array([_pack(values[a:b]) for a, b in zip(first, last, strict=True)], pa.binary()),
            "twice": pa.array([np.packbits(twice[a:b]).tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
        })

    def count(sent: pa.Table) -> pa.Table:
        parts = [_unpack(x) for x in sent["hashes"].to_pylist()]
        times = np.concatenate([1 + np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)) for x, p in zip(sent["twice"].to_pylist(), parts, strict=True)]).astype(np.int64)
        values = np.concatenate(parts)
        order = np.argsort(values)
        ordered = values[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        totals = np.minimum(np.add.reduceat(times[order], first), _MOST).astype(np.uint8)
        counts = np.empty(len(values), np.uint8)
        counts[order] = np.repeat(totals, np.diff(np.append(first, len(values))))
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({
            "block": sent["sender"], "part": sent["part"],
            "counts": pa.array([counts[e - len(p) : e].tobytes() for e, p in zip(ends, parts, strict=True)], pa.binary()),
        })

    def receive(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.Table.from_pylist([], to_arrow)
        hashes = block_hashes(rows["text"], hash_texts)
        *_, index = _entries(hashes, n)
        order = np.argsort(np.asarray(replies["part"]))
        packed = replies["counts"].to_pylist()
        counts = np.frombuffer(b"".join(packed[i] for i in order), np.uint8)
        return finish(rows, hashes, counts[index])

    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    to_arrow = to_arrow_schema(schema)
    sent = blocks.groupBy("block").applyInArrow(send, "sender long, part long, hashes binary, twice binary")
    replies = sent.groupBy("part").applyInArrow(count, "block long, part long, counts binary")
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(receive, schema)
