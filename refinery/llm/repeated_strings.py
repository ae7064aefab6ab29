"""Removal of long byte strings that occur more than once.

Every window of ``width`` bytes is represented by the smallest hash of the short
grams in it. Windows with equal content have the same one, so text is cut into
segments of windows that share theirs, and all copies of a window come together
by it. Segments whose hash occurs once in the collection cannot repeat and are
left out. The others are collected by range of hashes, equal ones once from each
block of texts, and a run-length index of each collection finds the windows that
occur elsewhere. Copies within a block are settled there and only passed on.

A common passage with other text around it everywhere gives a great many distinct
segments with one hash. Those are found in the first block; their windows are
spread by hashes of their own and counted instead.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm.blocks import Hashes, block_hashes, in_blocks, with_counts
from refinery.llm.hashing import BYTE_VALUES, avalanche, chunks, text_buffer, window_hashes, windows_within
from refinery.llm.run_index import SEPARATOR, longest_matches
from refinery.sources.tables import read_table

_GRAM = 24
_PLACES = np.uint64((1 << 28) - 1)
_SENT = "block long, row long, start long, end long, part long, several boolean, segment binary, windows binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segment_starts(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First windows of all segments, and the gram hash that each is found by.

    A segment ends where the smallest gram of its windows, the last of equal
    ones, stands at another place: text that repeats itself gives several segments.
    """
    inside = windows_within(offsets, width)
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram = min(_GRAM, width)
    hashes = window_hashes(BYTE_VALUES[data], gram)
    back = _PLACES - np.arange(len(hashes), dtype=np.uint64)
    smallest = _sliding_minimum((hashes & ~_PLACES) | back, width - gram + 1)
    first = inside.copy()
    first[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    first[offsets[:-1][np.diff(offsets) >= width]] = True
    starts = np.flatnonzero(first)
    return starts, hashes[(_PLACES - (smallest[starts] & _PLACES)).astype(np.int64)]


def segment_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> Hashes:
    """The hash of every segment of each text."""
    starts, values = _segment_starts(data, offsets, width)
    return values, avalanche(values ^ np.uint64(0x5851F42D4C957F2D)), np.diff(np.searchsorted(starts, offsets))


def _segments(width: int, rows: pa.Table, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the wanted segments of a block, which distinct one each is, and the distinct ones."""
    data, offsets = text_buffer(rows["text"])
    raw = data.tobytes()
    row = np.repeat(np.arange(len(sizes)), sizes)
    found = [_segment_starts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)[0] + offsets[a] for a, b in chunks(offsets)]
    starts = np.concatenate(found) - offsets[row]
    last = np.append(starts[1:], 0)
    final = np.append(row[1:] != row[:-1], True) if len(row) else np.empty(0, bool)
    ends = np.where(final, np.diff(offsets)[row] - width + 1, last) + width - 1
    row, starts, ends = row[wanted], starts[wanted], ends[wanted]
    base = offsets[row]
    which, distinct = pd.factorize(np.array([raw[a:b] for a, b in zip((base + starts).tolist(), (base + ends).tolist(), strict=True)], object))
    return row, starts, ends, which, distinct


def _crowded(width: int, most: int, rows: pa.Table) -> pa.Table:
    """The hashes that more than ``most`` distinct segments of a block have."""
    values, _, sizes = block_hashes(rows["text"], partial(segment_hashes, width=width))
    _, index, times = np.unique(values, return_inverse=True, return_counts=True)
    wanted = times[index] > most
    *_, which, _ = _segments(width, rows, sizes, wanted)
    hashes, times = np.unique(values[wanted][np.unique(which, return_index=True)[1]], return_counts=True)
    return pa.table({"hash": pa.array(hashes[times > most].view(np.int64), pa.int64())})


def _windows(width: int, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every window of the segments, the segment it is in, and its place there."""
    data, offsets = text_buffer(pa.array(segments, pa.large_binary()))
    parts = [window_hashes(BYTE_VALUES[data[offsets[a] : offsets[b]]], width)[windows_within(offsets[a : b + 1] - offsets[a], width)] for a, b in chunks(offsets)]
    sizes = np.diff(offsets) - width + 1
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _candidates(width: int, parts: int, crowded: np.ndarray, rows: pa.Table, hashes: Hashes, counts: np.ndarray) -> pa.Table:
    """The distinct segments of a block whose hash occurs elsewhere too, and the intervals of what it has several times.

    Of segments with a crowded hash, the distinct windows are sent, packed by part:
    hash, row and start, which is -1 if the block has the window several times.
    The intervals have neither; they take the way of the segments, spread by block.
    """
    values, second, sizes = hashes
    wanted = counts > 1
    row, starts, ends, which, distinct = _segments(width, rows, sizes, wanted)
    values, second = values[wanted], second[wanted]
    once = np.unique(which, return_index=True)[1]
    several = np.bincount(which, minlength=len(distinct)) > 1
    block, names = rows["block"][0].as_py(), rows["row"].to_numpy()

    part_of = lambda x: ((x >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def table(row: np.ndarray, start: np.ndarray, end: np.ndarray, part: np.ndarray, several: np.ndarray, segment: list | None = None, windows: list | None = None) -> pa.Table:
        n = len(part)
        return pa.table({
            "block": pa.array(np.full(n, block), pa.int64()), "row": pa.array(row, pa.int64()), "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()),
            "part": pa.array(part, pa.int64()), "several": pa.array(several, pa.bool_()),
            "segment": pa.array(segment or [None] * n, pa.binary()), "windows": pa.array(windows or [None] * n, pa.binary()),
        })

    def intervals(row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Overlapping ones in a row of the table as one."""
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (starts[1:] > ends[:-1]))[: len(row)])
        last = np.append(first[1:], len(row))[: len(first)] - 1
        return table(names[row[first]], starts[first], ends[last], np.full(len(first), block), np.ones(len(first), bool))

    crowd = np.isin(values[once], crowded)
    alone = once[~crowd]
    sent = [table(names[row[alone]], starts[alone], ends[alone], part_of(second[alone]), several[~crowd], distinct[~crowd].tolist())]
    copies = several[which]
    sent.append(intervals(row[copies], starts[copies], ends[copies]))
    if crowd.any():
        window, of, place = _windows(width, distinct[crowd].tolist())
        settled, of = several[crowd][of], once[crowd][of]
        _, first, index, times = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
        again = times[index] > 1
        own = again & ~settled
        sent.append(intervals(row[of[own]], (starts[of] + place)[own], (starts[of] + place)[own] + width))
        packed = np.stack([window.view(np.int64), names[row[of]], np.where(again | settled, -1, starts[of] + place)])[:, first]
        part = part_of(avalanche(window[first] ^ np.uint64(0x5851F42D4C957F2D)))
        order = np.argsort(part, kind="stable")
        packed, (own_part, heads) = packed[:, order], np.unique(part[order], return_index=True)
        none = np.zeros(len(own_part), np.int64)
        sent.append(table(none, none, none, own_part, none > 0, windows=[x.tobytes() for x in np.split(packed, heads[1:], axis=1)]))
    return pa.concat_tables(sent)


def _count_windows(width: int, rows: pa.Table) -> pa.Table:
    """The intervals of packed windows that another block has too."""
    each = [np.frombuffer(x, np.int64).reshape(3, -1) for x in rows["windows"].to_pylist()]
    window, row, start = np.concatenate([np.empty((3, 0), np.int64), *each], axis=1)
    block = np.repeat(rows["block"].to_numpy(), [x.shape[1] for x in each]) if each else window
    _, index, times = np.unique(window, return_inverse=True, return_counts=True)
    hit = (times[index] > 1) & (start >= 0)
    return pa.table({"block": block[hit], "row": row[hit], "start": start[hit], "end": start[hit] + width})


def _find_repeats(width: int, rows: pa.Table) -> pa.Table:
    """Byte intervals covered by windows that occur elsewhere, for every segment of a part, and those known before."""
    whole, packed = pc.is_valid(rows["segment"]), pc.is_valid(rows["windows"])
    known = rows.filter(pc.invert(pc.or_(whole, packed))).select(["block", "row", "start", "end"])
    known = pa.concat_tables([known, _count_windows(width, rows.filter(packed))])
    rows = rows.filter(whole)
    if not rows.num_rows:
        return known
    settled = rows["several"].to_numpy()
    which, distinct = pd.factorize(np.array(rows["segment"].to_pylist(), object))
    lengths = np.array([len(x) for x in distinct])
    several = np.bincount(which, 1 + settled) > 1
    text = np.frombuffer(b"".join(x + bytes([SEPARATOR]) for x in distinct), np.uint8)
    ends = np.cumsum(lengths + 1) - 1
    owner = np.repeat(np.arange(len(distinct)), lengths + 1)
    at = np.arange(len(text))
    hit = ((longest_matches(text) >= width) | several[owner]) & (at + width <= ends[owner])
    # Runs of hits within a segment, as intervals of the windows' bytes.
    first = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
    last = np.flatnonzero(hit & ~np.append(hit[1:], False))
    of = owner[first]
    begin = ends[of] - lengths[of]
    spans = np.stack([first - begin, last - begin + width], axis=1)
    n_spans = np.bincount(of, minlength=len(distinct))
    heads = np.cumsum(n_spans) - n_spans
    counts = np.where(settled, 0, n_spans[which])
    index = np.repeat(heads[which] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    source = np.repeat(np.arange(len(which)), counts)
    start = np.asarray(rows["start"])[source]
    found = pa.table({
        "block": rows["block"].take(pa.array(source)), "row": rows["row"].take(pa.array(source)),
        "start": pa.array(start + spans[index, 0]), "end": pa.array(start + spans[index, 1]),
    })
    return pa.concat_tables([known, found])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    """The texts of a block without the given intervals."""
    found = pd.DataFrame({c: np.asarray(repeats[c]) for c in ("row", "start", "end")}).sort_values(["row", "start"])
    own_row = found["row"].to_numpy()
    n_bytes, n_removed, spans, kept = [], [], [], []
    for row, text in zip(rows["row"].to_pylist(), rows["text"].to_pylist(), strict=True):
        data = text.encode()
        a, b = np.searchsorted(own_row, [row, row + 1] if row < 2**63 - 1 else [row, row]) if len(own_row) else (0, 0)
        merged: list[list[int]] = []
        for start, end in zip(found["start"].to_numpy()[a:b].tolist(), found["end"].to_numpy()[a:b].tolist(), strict=True):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        borders = [0, *(x for span in merged for x in span), len(data)]
        left = b"".join(data[x:y] for x, y in zip(borders[::2], borders[1::2], strict=True))
        n_bytes.append(len(data))
        n_removed.append(len(data) - len(left))
        spans.append([{"start": x, "end": y} for x, y in merged])
        kept.append(left)
    return pa.table({
        "key": rows["key"], "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
        "removed": pa.array(spans, _SPANS), "kept": pa.array(kept, pa.binary()),
    })


def remove_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 200, crowd: int = 1 << 13) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, the ``removed`` byte intervals and the ``kept`` bytes of each text.

    Texts are taken as UTF-8. A byte is removed if any string of ``width`` bytes
    around it also starts at another place, in the same text or another; all
    copies go, judged on the texts as given. A null or empty text has no bytes.
    Equal rows count as copies of each other; other columns are not read. What
    is kept can begin or end inside a character, so it is binary.

    Where more than about ``crowd`` distinct surroundings of a string would meet in
    one task, windows are compared by 64-bit hashes. Runs jobs that measure the texts.
    """
    blocks, n = in_blocks(docs, text, key)
    parts = 4 * n
    found = blocks.where("block = 0").groupBy("block").applyInArrow(lambda block: _crowded(width, math.ceil(crowd / n), block), "hash long").collect()
    crowded = np.array([x["hash"] for x in found], np.int64).view(np.uint64)
    segments = with_counts(blocks, n, partial(segment_hashes, width=width), partial(_candidates, width, parts, crowded), _SENT)
    repeats = segments.groupBy("part").applyInArrow(lambda part: _find_repeats(width, part), "block long, row long, start long, end long")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType()),
    ])
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(_cut, schema).withColumnRenamed("key", key)


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    left = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
