"""Language identification: known words first, shorter and shorter character n-grams for the rest.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by its characters: at each position the longest known
n-gram (4 characters down to 1) that starts there gives its log frequency, and
the word counts with the mean over its positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm.hashing import avalanche, chunks, span_hashes, spans, text_buffer, window_hashes
from refinery.sources.tables import read_table

LONGEST_GRAM = 4
UNDETERMINED = "und"


@dataclass(frozen=True)
class Features:
    """Hashes of the known words or n-grams, and their log frequency in each language."""

    hashes: np.ndarray  # ascending
    scores: np.ndarray  # one row per language, one column per feature

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int64)
        index = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[index] == hashes, index, -1)


@dataclass(frozen=True)
class LanguageModel:
    """``features[0]`` holds whole words, ``features[n]`` n-grams of n characters."""

    languages: tuple[str, ...]
    features: tuple[Features, ...]


class _Characters:
    """Words and n-grams of lower-cased texts, by code point."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        first = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=first[1:])
        letter = (points >= 0x80) | ((points >= 97) & (points <= 122))
        self.starts, self.ends, self.words_of = spans(letter, first[offsets])
        self.values = avalanche(points.astype(np.uint64) + np.uint64(0x51ED27))
        self.words = span_hashes(self.values, self.starts, self.ends)

    def positions(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each character of the chosen words: position, characters left in the word, and word."""
        lengths = (self.ends - self.starts)[chosen]
        word = np.repeat(chosen, lengths)
        step = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self.starts[word] + step, (self.ends - self.starts)[word] - step, word

    def grams(self, n: int) -> np.ndarray:
        return window_hashes(self.values, n)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and n-gram per language, summed within a chunk of texts."""
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        codes = np.asarray(names.indices)
        data, offsets = text_buffer(pc.utf8_lower(batch.column("text")))
        for a, b in chunks(offsets):
            text = _Characters(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            language = np.repeat(codes[a:b], np.diff(text.words_of))
            at, left, word = text.positions(np.arange(len(text.words)))
            found = [(0, language, text.words)]
            for n in range(1, LONGEST_GRAM + 1):
                fits = left >= n
                found.append((n, language[word[fits]], text.grams(n)[at[fits]]))
            for n, owner, hashes in found:
                for code in np.unique(owner):
                    values, counts = np.unique(hashes[owner == code], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([names.dictionary[int(code)].as_py()] * len(values), pa.string()),
                        "n": pa.array(np.full(len(values), n, np.int32)),
                        "feature": pa.array(values.view(np.int64)),
                        "times": pa.array(counts.astype(np.int64)),
                    })


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 20_000, features_per_length: int = 40_000
) -> LanguageModel:
    """Learn the word and n-gram frequencies of every language in ``lang``.

    Rows without text or language are skipped. The model is fitted on about
    ``sample_rows`` rows, chosen by a hash of their text (all rows if there are
    fewer), and keeps the ``features_per_length`` most frequent words and
    n-grams of each length, so neither its cost nor its size grows with the
    input. An input without labelled rows gives a model that knows no language.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    total = rows.count()
    if total > sample_rows:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(1_000_000 * sample_rows / total) + 1))
    by_frequency = Window.partitionBy("n").orderBy(F.desc("total"), "feature")
    known = (
        rows.mapInArrow(_count_features, "lang string, n int, feature long, times long")
        .groupBy("n", "feature", "lang").agg(F.sum("times").alias("times"))
        .groupBy("n", "feature").agg(F.sum("times").alias("total"), F.collect_list(F.struct("lang", "times")).alias("counts"))
        .withColumn("place", F.row_number().over(by_frequency)).where(F.col("place") <= features_per_length)
        .orderBy("n", "place").select("n", "feature", "counts").collect()
    )
    languages = tuple(sorted({lang for row in known for lang, _ in row.counts}))
    code = {lang: i for i, lang in enumerate(languages)}
    features = []
    for n in range(LONGEST_GRAM + 1):
        own = [row for row in known if row.n == n]
        times = np.full((len(languages), len(own)), 0.5)
        for i, row in enumerate(own):
            for lang, count in row.counts:
                times[code[lang], i] += count
        hashes = np.array([row.feature for row in own], np.int64).view(np.uint64)
        order = np.argsort(hashes)
        features.append(Features(hashes[order], np.log(times / times.sum(axis=1, keepdims=True)).astype(np.float32)[:, order]))
    return LanguageModel(languages, tuple(features))


def _score(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Summed log frequencies: one row per language, one column per text."""
    text = _Characters(data, offsets)
    n_texts = len(offsets) - 1
    owner = np.repeat(np.arange(n_texts), np.diff(text.words_of))
    index = model.features[0].find(text.words)
    known = index >= 0
    parts = [(model.features[0], index[known], owner[known], None)]
    at, left, word = text.positions(np.flatnonzero(~known))
    for n in range(LONGEST_GRAM, 0, -1):
        index = np.full(len(at), -1)
        fits = left >= n
        index[fits] = model.features[n].find(text.grams(n)[at[fits]])
        hit = index >= 0
        parts.append((model.features[n], index[hit], owner[word[hit]], 1.0 / (text.ends - text.starts)[word[hit]]))
        at, left, word = at[~hit], left[~hit], word[~hit]
    totals = np.zeros((len(model.languages), n_texts))
    for features, index, texts, weight in parts:
        for code in range(len(model.languages)):
            values = features.scores[code][index]
            totals[code] += np.bincount(texts, values if weight is None else values * weight, n_texts)
    return totals


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score``, the chosen language's probability.

    A null text, a text without a letter, and any text under a model that knows
    no language give ``und`` and 0. Kept columns named ``lang_pred`` or
    ``score`` are replaced; every row gives one row, repeated or not.
    """
    kept = [c for c in dict.fromkeys(keep) if c not in ("lang_pred", "score")]
    source = docs.select(*(docs[c] for c in kept), F.when(docs[text].rlike(r"\p{L}"), docs[text]).alias("score"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        for batch in batches:
            texts = batch.column(len(kept))
            lettered = np.asarray(texts.is_valid()) & bool(model.languages)
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            data, offsets = text_buffer(pc.utf8_lower(texts))
            for a, b in chunks(offsets):
                if lettered[a:b].any():
                    totals = _score(model, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    best[a:b] = np.where(lettered[a:b], totals.argmax(axis=0), best[a:b])
                    score[a:b] = np.where(lettered[a:b], 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names.take(pa.array(best)), pa.array(score)], names=[*kept, "lang_pred", "score"])
        pa.default_memory_pool().release_unused()  # the worker process outlives the task

    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw a held-out third of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
