"""Document fingerprints from randomised subsets of a lexicon (I-Match).

The lexicon holds the terms in a band of inverse document frequency: neither in
most documents nor in hardly any. A seed settles, before any document is seen,
which of its terms belong to which subset. A document's distinct terms in a subset
are sorted and hashed together, so the hash stays the same exactly as long as no
edit touches a term of that subset.

How many edits a hash survives depends on how dense its subset is. There are
subsets of several densities, each half as dense as the one before, so that
documents of any length have some that hold a few of their terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.joins import broadcast_if_bounded
from refinery.functions.lineage import cut_lineage
from refinery.llm.hashing import avalanche, chunks, span_hashes, text_buffer
from refinery.llm.similar import shingle_sets
from refinery.sources.tables import read_table

# Subsets of each density, and densities: a half of the lexicon, a quarter, and so on.
SUBSETS, DENSITIES = 20, 13
SEEDS = avalanche(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Prints(NamedTuple):
    """Hashes of some texts: over the whole lexicon, and over each subset by density; 0 where a text has no term."""

    whole: np.ndarray
    subsets: np.ndarray

    def take(self, rows) -> Prints:
        return Prints(self.whole[rows], self.subsets[rows])


def _count_terms(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each batch that at least this share of its documents hold, with how many do."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        terms = [shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], 1)[0] for a, b in chunks(offsets)]
        values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]), return_counts=True)
        often = counts >= least * batch.num_rows
        yield pa.RecordBatch.from_pydict({"term": pa.array(values[often].view(np.int64)), "documents": pa.array(counts[often].astype(np.int64))})


def band_lexicon(docs: DataFrame, text: str = "text", rarest: float = 5e-4, most_common: float = 0.2) -> np.ndarray:
    """Sorted hashes of the terms that between ``rarest`` and ``most_common`` of all documents hold, and two at least.

    A term that enough of all documents hold is held by as large a share of at
    least one batch. So a first pass finds the terms for which that is true, and a
    second one counts only those, over all rows; the many rare terms never leave
    their task. The lexicon cannot have more than (terms per document) /
    ``rarest`` entries, however many rows there are.
    """
    rows = docs.count()
    texts, schema = docs.select(F.col(text)), "term long, documents long"
    likely = cut_lineage(texts.mapInArrow(partial(_count_terms, 0.999 * rarest), schema).select("term").distinct())
    counted = texts.mapInArrow(partial(_count_terms, 0.0), schema).join(broadcast_if_bounded(likely), "term", "left_semi")
    totals = counted.groupBy("term").agg(F.sum("documents").alias("documents"))
    found = totals.where(F.col("documents").between(max(2, rarest * rows), most_common * rows)).select("term").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> Prints:
    """The hashes of each text; one without a term in the lexicon is hashed over all its terms."""
    data, offsets = text_buffer(texts)
    whole, subsets = np.zeros(len(texts), np.uint64), np.zeros((len(texts), DENSITIES, SUBSETS), np.uint16)
    for a, b in chunks(offsets):
        terms, _, sizes = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], 1)
        owner = np.repeat(np.arange(a, b), sizes)
        at = np.searchsorted(lexicon, terms)
        known = lexicon[np.minimum(at, len(lexicon) - 1)] == terms if len(lexicon) else np.zeros(len(terms), bool)
        keep = known | (np.bincount(owner - a, known, b - a) == 0)[owner - a]
        terms, owner = terms[keep], owner[keep]
        if len(terms):
            rows, hashes = _hash_terms(terms, owner)
            whole[rows] = hashes
        for k, seed in enumerate(SEEDS):
            place, left, own = avalanche(terms ^ seed), terms, owner
            for density in range(DENSITIES):
                inside = place < np.uint64(1 << (63 - density))
                place, left, own = place[inside], left[inside], own[inside]
                if not len(left):
                    break
                rows, hashes = _hash_terms(left, own)
                subsets[rows, density, k] = np.maximum(hashes >> np.uint64(48), np.uint64(1))
    return Prints(whole, subsets)


def _hash_terms(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text that owns terms, and one hash over its terms in order."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[first], span_hashes(terms, first, np.append(first[1:], len(terms)))


def likeness(a: Prints, b: Prints) -> np.ndarray:
    """How alike the texts behind two sets of fingerprints are, row by row, from 0 to 1.

    1 if the whole lexicon's hashes are equal. Otherwise the share of equal hashes
    among the sparsest subsets of which at least half hold a term of either text:
    denser ones change with nearly every edit, sparser ones are mostly empty.
    """
    filled = (a.subsets | b.subsets) != 0
    n_filled = filled.sum(axis=2)
    n_equal = (filled & (a.subsets == b.subsets)).sum(axis=2)
    sparsest = (2 * n_filled >= SUBSETS).sum(axis=1) - 1  # subsets are nested, so fuller densities come first
    rows = np.arange(len(a.whole))
    share = np.where(sparsest >= 0, n_equal[rows, sparsest] / np.maximum(n_filled[rows, sparsest], 1), 0.0)
    return np.where(a.whole == b.whole, 1.0, share)


def _hex(prints: Prints) -> pa.Array:
    whole, subsets = prints.whole.astype(">u8"), prints.subsets.astype(">u2")
    return pa.array([w.tobytes().hex() + s.tobytes().hex() for w, s in zip(whole, subsets, strict=True)], pa.string())


def fingerprint_documents(docs: DataFrame, lexicon: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint``: 16 hex digits for the whole lexicon, then 4 for each subset, densest first.

    Equal texts have equal fingerprints; a null text counts as empty, and texts
    without words have zeros. Every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _hex(fingerprints(batch.column(1), lexicon))], names=[key, "fingerprint"])

    source = docs.select(key, F.col(text).alias("fingerprint"))
    return source.mapInArrow(run, source.schema)


_ROBUSTNESS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
_ROWS = 1000  # compared at a time
_KEY = np.dtype([("place", np.int64), ("tie", np.int64)])


def _robustness(rows: pa.Table, lexicon: np.ndarray) -> pa.RecordBatch:
    """Fingerprints of the texts that have a successor, of their edited versions, and how alike they are.

    A row's successor is the next one, if both are in one range. Rows lent by
    another range are successors only.
    """
    ranges, lent, texts = np.asarray(rows["range"]), np.asarray(rows["lent"]), rows["text"].to_pylist()
    own = np.flatnonzero(~lent[:-1] & (ranges[:-1] == ranges[1:]))
    edited = []
    for i in own.tolist():
        cut = len(texts[i]) // 3
        edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
    prints, other = fingerprints(rows["text"], lexicon), fingerprints(pa.array(edited, pa.large_string()), lexicon)
    mine = prints.take(own)
    return pa.RecordBatch.from_pydict({
        "doc_id": rows["doc_id"].take(pa.array(own)).combine_chunks(),
        "n_chars": pa.array([len(texts[i]) for i in own.tolist()], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": _hex(mine), "edited_fingerprint": _hex(other),
        "near_edited": pa.array(likeness(mine, other)), "near_next": pa.array(likeness(mine, prints.take(own + 1))),
    })


def fingerprint_robustness(docs: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """How fingerprints react when the last third of each text is replaced by the start of the next document's.

    The next document is the one with the next smaller ``doc_id`` (null last,
    equal ones by a hash of the text); the last one is followed by the first. An
    empty table gives no rows. Runs jobs.

    Keys are sorted first, to learn where each range of about ``range_bytes`` of
    text starts: 16 bytes per range. Then the texts are shuffled once, the first of
    each range also to the range before it, and each range is read as a stream.
    """
    lexicon = band_lexicon(docs)
    n = ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / range_bytes)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Bitwise complements, so that the highest id comes first in ascending order.
    rows = rows.withColumns({"place": F.bitwise_not(F.coalesce("doc_id", F.lit(-(2**63)))), "tie": F.bitwise_not(F.xxhash64("text"))})
    sorted_keys = rows.select("place", "tie").repartitionByRange(n, "place", "tie")
    starts = sorted_keys.groupBy(F.spark_partition_id()).agg(F.min(F.struct("place", "tie")).alias("first")).select("first.*").toArrow()
    first = np.empty(starts.num_rows, _KEY)
    first["place"], first["tie"] = np.asarray(starts["place"]), np.asarray(starts["tie"])
    first.sort()

    @F.pandas_udf("array<int>")
    def ranges(place: pd.Series, tie: pd.Series) -> pd.Series:
        """The range of each row and, if it is the first there, the one before."""
        keys = np.empty(len(place), _KEY)
        keys["place"], keys["tie"] = place, tie
        at = np.searchsorted(first, keys, "right") - 1
        return pd.Series([[i, (i - 1) % len(first)] if starts else [i] for i, starts in zip(at.tolist(), (first[at] == keys).tolist(), strict=True)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = pa.Table.from_batches([batch.slice(start, _ROWS)])
                joined = part if last is None else pa.concat_tables([last, part])
                last = part.slice(part.num_rows - 1)
                yield _robustness(joined, lexicon)

    sent = rows.select("*", F.posexplode(ranges("place", "tie")).alias("lent", "range")).withColumn("lent", F.col("lent") == 1)
    streams = sent.repartition("range").sortWithinPartitions("range", "lent", "place", "tie")
    return streams.select("range", "lent", "doc_id", "text").mapInArrow(compare, _ROBUSTNESS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return fingerprint_robustness(read_table(spark, tables_dir, "documents"))
