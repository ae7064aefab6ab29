"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few measures of its text. Quantile sketches of each
measure are built per language and source and merged upwards per language and
over everything; a document is rejected if a measure lies far outside the
middle half of its own group. Everything is column expressions: no text leaves
the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.llm.words import BLANKS, let, swap, words_of
from refinery.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Measure -> the least distance from the quartiles that counts as far, for groups whose values hardly vary.
MEASURES = {"word_length": 2.0, "symbols_per_word": 0.1, "dup_line_share": 0.3, "repeat_share": 0.3}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(places, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    windows = let(words, lambda w: F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2])))
    repeats = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) < 4, 0).otherwise(repeats)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its counts; a null text has no words.

    Columns of the same names as the counts are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counts = let(
        words_of(whole),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    return docs.withColumns({
        "word_chars": F.length(swap(whole, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(swap(whole, SYMBOLS, ""))).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeats"))),
        "word_counts": counts,
    }).withColumns({
        "n_words": F.col("word_counts.n_words"),
        "n_repeat_words": F.col("word_counts.n_repeat_words"),
        "n_dup_lines": F.col("line_counts.repeats"),
        "n_lines": F.col("line_counts.lines").cast("long"),
    }).drop("word_counts", "line_counts", text)


SHARES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def adaptive_limits(measured: DataFrame, lang: str, source: str, spread: float, least_rows: int) -> DataFrame:
    """Lower and upper limit of each measure, one row per language and source.

    The limits lie ``spread`` times the distance between the quartiles outside
    them, and no nearer than the distance in ``MEASURES``. A group of fewer than
    ``least_rows`` rows takes the limits of its language, and those of all rows
    if its language is as rare.
    """
    groups = measured.groupBy(lang, source).agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))

    def merged(name: str, *keys: str) -> DataFrame:
        parts = (F.kll_merge_agg_double(m).alias(m) for m in MEASURES)
        return groups.groupBy(*keys).agg(F.sum("rows").alias("rows"), *parts).select(*keys, F.struct("rows", *MEASURES).alias(name))

    def limits(measure: str) -> Column:
        sketch = F.when(F.col("rows") >= least_rows, F.col(measure)).when(F.col("of_lang.rows") >= least_rows, F.col(f"of_lang.{measure}")).otherwise(F.col(f"of_all.{measure}"))
        known = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        low, high = (F.kll_sketch_get_quantile_double(known, F.lit(q)) for q in (0.25, 0.75))
        away = F.greatest((high - low) * spread, F.lit(MEASURES[measure]))
        return F.struct((low - away).alias("low"), (high + away).alias("high")).alias(measure)

    of_lang = merged("of_lang", lang).withColumnRenamed(lang, "same_lang")
    levels = groups.join(of_lang, groups[lang].eqNullSafe(of_lang["same_lang"]), "left").join(merged("of_all"), F.lit(True), "left")
    return levels.select(F.col(lang).alias("limit_lang"), F.col(source).alias("limit_source"), F.struct(*(limits(m) for m in MEASURES)).alias("limits"))


def judge_quality(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: tuple[str, ...] = ("doc_id",), spread: float = 4.0, least_rows: int = 200
) -> DataFrame:
    """The ``keep`` columns, the text's counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks fewer than 50 words, or more than half of them in
    repeated three-word windows. The others are kept if every measure lies
    within the limits of their language and source; null languages and sources
    are groups of their own. A null or empty text has no words and fails. Every
    row gives one row; kept columns named like a result are replaced.

    Runs a job: the counts of all rows are written to the checkpoint folder once,
    then summarised and judged.
    """
    groups = {"group_lang": F.col(lang).cast("string"), "group_source": F.col(source).cast("string")}
    counts = text_measures(docs.withColumns(groups).select(*keep, *groups, F.col(text).alias("whole_text")), "whole_text")
    measured = cut_lineage(counts).withColumns({m: F.try_divide(*pair) for m, pair in SHARES.items()})
    limits = adaptive_limits(measured, "group_lang", "group_source", spread, least_rows)
    same_group = measured["group_lang"].eqNullSafe(limits["limit_lang"]) & measured["group_source"].eqNullSafe(limits["limit_source"])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = reduce(Column.__and__, (F.coalesce(F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high")), F.lit(True)) for m in MEASURES))
    return (
        measured.join(limits, same_group, "left")
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & within})
        .select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
