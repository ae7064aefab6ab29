"""Removal of passages that occur more than once.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are
counted over the whole collection; windows counted twice or more are merged into
the longest intervals they cover, and those words are removed.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm.blocks import Hashes, in_blocks, with_counts
from refinery.llm.hashing import SECOND_MULTIPLIER, text_buffer, window_hashes, windows_within, word_hashes, word_spans
from refinery.sources.tables import read_table


def word_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> Hashes:
    """Two independent hashes of every window of ``width`` words inside a text."""
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    inside = windows_within(bounds, width)
    sizes = np.maximum(np.diff(bounds) - width + 1, 0)
    return window_hashes(words, width)[inside], window_hashes(words, width, SECOND_MULTIPLIER)[inside], sizes


def _remove(width: int, rows: pa.Table, hashes: Hashes, counts: np.ndarray) -> pa.Table:
    """The texts of a block without the words of repeated windows."""
    data, offsets = text_buffer(rows["text"])
    raw, ends = data.tobytes(), np.cumsum(hashes[2])
    n_words, removed, kept, spans = [], [], [], []
    for i, (end, windows) in enumerate(zip(ends.tolist(), hashes[2].tolist(), strict=True)):
        words = raw[offsets[i] : offsets[i + 1]].split()
        n_words.append(len(words))
        own = []
        hit = np.flatnonzero(counts[end - windows : end] > 1)
        if len(hit):
            first = np.flatnonzero(np.diff(hit, prepend=-width - 1) > width)
            own = list(zip(hit[first].tolist(), (hit[np.append(first[1:], len(hit)) - 1] + width).tolist(), strict=True))
            keep = np.ones(len(words), bool)
            for start, stop in own:
                keep[start:stop] = False
            words = list(compress(words, keep))
        removed.append(n_words[-1] - len(words))
        spans.append([{"start": start, "end": stop} for start, stop in own])
        kept.append(b" ".join(words).decode())
    return pa.table({
        "key": rows["key"],
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        "kept": pa.array(kept, pa.string()),
    })


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 35) -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, the ``removed`` word intervals, and the ``kept`` words joined by spaces.

    A word is removed if any window of ``width`` words around it occurs at
    another place, in the same text or another; all copies go. Windows are judged
    on the texts as given. A null or empty text has no words and keeps an empty
    one; equal rows count as copies of each other; other columns are not read.

    Runs a job that measures the texts.
    """
    blocks, n = in_blocks(docs, text, key)
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
        T.StructField("kept", T.StringType()),
    ])
    return with_counts(blocks, n, partial(word_windows, width=width), partial(_remove, width), schema).withColumnRenamed("key", key)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
