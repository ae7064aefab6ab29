"""Removal of benchmark passages from training documents.

The benchmark's windows of a few words are hashed into a set that every executor
holds. The windows of the documents run past it; a hash that matches is verified
by a digest of the words themselves. What is left are the places where a document
repeats a benchmark item: the words there can be cut out, or the document dropped.
Everything is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.sources.tables import read_table

# Words are runs of digits, letters and everything beyond ASCII.
_APART = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null."""
    lower = lambda x: F.when(F.octet_length(x) == F.length(x), F.lower(x)).otherwise(F.translate(x, ascii_uppercase, ascii_lowercase))
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_APART}]+"), ""), lower)


def _window(width: int) -> Column:
    """Hash of ``width`` of the ``words`` from ``start`` on."""
    return F.xxhash64(*(F.get("words", F.col("start") + i) for i in range(width)))


def _digest(width: Column | int) -> Column:
    """SHA-256 of ``width`` of the ``words`` from ``start`` on, in 32 bytes."""
    return F.unhex(F.sha2(F.array_join(F.slice("words", F.col("start") + 1, width), " "), 256))


def _windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Every window of one of the widths: where it starts, its width and its hash, beside the columns of ``texts``."""
    # The outer form, as the inner one would split every text once more to skip those without words.
    starts = texts.select("*", F.posexplode_outer("words").alias("start", "word")).drop("word")
    if len(widths) == 1:
        sized = starts.select("*", F.lit(widths[0]).alias("width"), _window(widths[0]).alias("hash"))
    else:
        sized = starts.select("*", F.inline(F.array(*(F.struct(F.lit(w).alias("width"), _window(w).alias("hash")) for w in widths))))
    return sized.where(F.col("start") + F.col("width") <= F.size("words"))


def benchmark_windows(benchmark: DataFrame, text: str, item: str, width: int) -> DataFrame:
    """Hash, digest and width of every distinct window of the benchmark, and the ``items`` it occurs in."""
    texts = benchmark.select(F.col(item).cast("string").alias("item"), plain_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    found = _windows(texts, [width])
    if width > 1:
        found = found.union(_windows(texts.where(F.size("words") < width), list(range(1, width))).where(F.col("width") == F.size("words")))
    return found.groupBy("hash", _digest(F.col("width")).alias("digest"), "width").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", width: int = 10, most_rows: int = 500_000
) -> DataFrame:
    """For every document that repeats benchmark windows: ``doc``, the word ``spans`` (start, end) and the ``items``.

    A window is ``width`` consecutive words of a benchmark item, or all words of
    a shorter one; an item without words has none. Case (A-Z), punctuation and
    white space don't matter. ``doc`` holds the key and a hash of the text, so
    that rows with a null or repeated key stay apart unless their texts are equal
    too. Spans are as long as they can be and don't touch. Items are the distinct
    ids as text, sorted; an item without an id marks spans but isn't listed.

    The set that executors hold has a fixed number of bytes per window and at
    most ``most_rows`` of them; the documents run past a larger benchmark in
    several turns. Runs jobs over the benchmark.
    """
    grams = cut_lineage(benchmark_windows(benchmark, text, item, width).withColumn("among", F.xxhash64("items")))
    among = grams.groupBy("among").agg(F.first("items").alias("items"))
    sizes = {row.width: row.n for row in grams.groupBy("width").agg(F.count("*").alias("n")).collect()}
    turns = ceil(sum(sizes.values()) / most_rows) or 1

    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    windows = _windows(docs.select(doc.alias("doc"), plain_words(F.col(text)).alias("words")), sorted(sizes) or [width])
    known = grams.select("hash", F.col("digest").alias("same"), "among")
    found = [
        windows.join(F.broadcast(known.where(F.pmod("hash", F.lit(turns)) == turn)), "hash")
        .select("doc", "start", (F.col("start") + F.col("width")).alias("end"), _digest(F.col("width")).alias("digest"), "same", "among")
        for turn in range(turns)
    ]
    # Verified only once written: in one plan the digest would become a join key, and be worked out for every window.
    hits = cut_lineage(reduce(DataFrame.union, found)).where("digest = same")

    earlier = Window.partitionBy("doc").orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    places = hits.select("doc", "start", "end").distinct()
    islands = places.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")).withColumn("island", F.sum("new").over(earlier))
    spans = (
        islands.groupBy("doc", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    items = (
        hits.select("doc", "among").distinct().join(among, "among")
        .groupBy("doc").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )
    return spans.join(items, "doc")


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """``key``, ``n_words``, ``spans`` and ``items`` of every document, as ``find_leaks`` gives them; no leak gives empty arrays.

    Every row gives one row. A null text has no words. Other columns are not read.
    """
    found = find_leaks(docs, benchmark, text, key, **options)
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    counted = docs.select(doc.alias("doc"), F.size(plain_words(F.col(text))).cast("long").alias("n_words"))
    none = [F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("spans", "items")]
    return counted.join(found, "doc", "left").select(F.col("doc.key").alias(key), "n_words", *none)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", whole: bool = False, **options) -> DataFrame:
    """``docs`` without what they repeat of the benchmark: the words there, or with ``whole`` the documents.

    A word goes with the punctuation and white space after it; all else stays as
    it was. Rows without a leak are unchanged, null texts and other columns
    included.
    """
    found = find_leaks(docs, benchmark, text, key, **options)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("doc"))
    if whole:
        return rows.join(found, "doc", "left_anti").select("row.*")
    whole_text = F.col(f"row.{text}")
    words = F.regexp_extract_all(whole_text, F.lit(f"[^{_APART}]+[{_APART}]*"), F.lit(0))
    ends = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(F.size(words)))
    left = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice(words, end + 1, start - end)))
    before = F.regexp_extract(whole_text, f"^[{_APART}]*", 0)
    shorter = F.when(F.col("spans").isNull(), whole_text).otherwise(F.concat(before, F.array_join(left, "")))
    return rows.join(found, "doc", "left").select(*(shorter.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of the benchmark, and in which items."""
    found = mark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
