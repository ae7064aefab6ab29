"""Detection of periodic runs: stretches of a text that say the same words over and over.

A run with period q repeats every word q words later. If it is long enough, one of
the places q, 2q, 3q and so on apart on a grid lies in it, so comparing each of
these with the word q further on finds a place in every run. A grammar of the
words then tells exactly how far the run reaches to both sides. The grids of all
periods together have about n log n places for n words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.grammar import Grammar
from refinery.llm.hashing import chunks, text_buffer

_AT_ONCE = 1 << 18  # places of the grid that are extended together


def find_runs(symbols: np.ndarray, texts: int, longest: int, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period.

    ``symbols`` holds the words of several texts as numbers, each text ended by a
    number of its own; the longest text has ``longest`` words.
    """
    grammar, found, places, waiting = None, [np.empty((3, 0), np.int64)], [], 0
    widest = longest // least_repeats
    for period in range(1, widest + 1):
        grid = slice(0, len(symbols) - period, (least_repeats - 1) * period)
        same = np.flatnonzero(symbols[grid] == symbols[period:][grid]) * grid.step
        if len(same):
            places.append(np.stack([same, np.full(len(same), period)]))
            waiting += len(same)
        if waiting > _AT_ONCE or (waiting and period == widest):
            at, periods = np.concatenate(places, axis=1)
            grammar = grammar or Grammar(symbols, most_left=texts)
            start = at - grammar.match(at, at + periods, onward=False)
            end = at + periods + grammar.match(at, at + periods)
            runs = np.stack([start, end, periods])[:, end - start >= np.maximum(least_length, least_repeats * periods)]
            found, places, waiting = [*found, np.unique(runs, axis=1)], [], 0
    start, end, period = np.concatenate(found, axis=1)
    # A run is also found with multiples of its period; the first of each start and end has the smallest.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _of_texts(texts: pa.Array, least_length: int, least_repeats: int) -> Iterator[tuple[int, list[dict], str]]:
    """Number of words, runs, and the words that stay, for each text."""
    data, offsets = text_buffer(texts)
    for a, b in chunks(offsets):
        split = [data[offsets[i] : offsets[i + 1]].tobytes().split() for i in range(a, b)]
        sizes = np.array([len(words) for words in split])
        bounds = np.append(0, np.cumsum(sizes + 1))
        ends = bounds[1:] - 1
        encoded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
        symbols = np.empty(bounds[-1], np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = encoded.indices.to_numpy()
        symbols[ends] = len(encoded.dictionary) + np.arange(b - a)

        start, end, period = find_runs(symbols, b - a, int(sizes.max()), least_length, least_repeats)
        copies = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(copies, start + period, 1)
        np.add.at(copies, end, -1)
        stays = np.cumsum(copies) == 0
        border = np.searchsorted(start, bounds)
        for i, words in enumerate(split):
            own = slice(border[i], border[i + 1])
            runs = [{"start": s, "length": n, "period": p} for s, n, p in zip((start[own] - bounds[i]).tolist(), (end - start)[own].tolist(), period[own].tolist(), strict=True)]
            kept = words if not runs else [words[j] for j in np.flatnonzero(stays[bounds[i] : ends[i]]).tolist()]
            yield len(words), runs, b" ".join(kept).decode()


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def periodic_runs(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """The columns ``keep`` of every row with ``n_words``, its ``runs`` and the ``collapsed`` text.

    A run (start, length, period, counted in words from 0) is a stretch in which
    every word equals the one a period later, that no neighbouring word continues,
    and that has ``least_length`` words and ``least_repeats`` (2 or more) periods
    at least; its period is the smallest there is. Runs are ordered by start, then
    period, and may overlap. The collapsed text has the words joined by spaces,
    without those that a run holds after its first period.

    A null or empty text has no words and no runs. Every row gives one row. A text
    is held by one task, with about 200 bytes for each of its words. Kept columns
    named like a result are not allowed.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least once")
    rows = docs.select(*keep, F.col(text).alias("collapsed"))
    schema = rows.select(*keep, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start:long,length:long,period:long>>").alias("runs"), "collapsed").schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_of_texts(batch.column("collapsed"), least_length, least_repeats))
            n_words, runs, collapsed = zip(*found, strict=True) if found else ((), (), ())
            results = [pa.array(n_words, pa.int64()), pa.array(runs, _RUNS), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results], names=schema.names)

    return rows.mapInArrow(search, schema)


def longest_run(runs: Column) -> Column:
    """The longest of some runs; the first one of equal length, then the one with the smaller period. Null if there is none."""
    ranked = F.transform(runs, lambda x: F.struct(x["length"].alias("length"), (-x["start"]).alias("early"), (-x["period"]).alias("short")))
    best = F.array_max(ranked)
    return F.when(F.size(runs) > 0, F.struct((-best["early"]).alias("start"), best["length"].alias("length"), (-best["short"]).alias("period")))
