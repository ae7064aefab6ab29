"""Removal of repeated lines by winnowing.

Of every few consecutive lines, the one with the smallest hash is selected. Equal
stretches of lines select the same one, so every repeated run shares a selected
line, and only about two lines in three are compared at all. Where a selected
line recurs, the match is extended to the lines before and after it, and the run
is removed at all places but the first. Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.llm.words import let, swap
from refinery.sources.tables import read_table


def _selected(lines: Column, run: int, alone: int) -> Column:
    """The smallest of every ``run`` consecutive lines with its neighbours that far, and every line of ``alone`` bytes or more by itself."""
    starts = F.slice(lines, 1, F.greatest(F.size(lines) - (run - 1), F.lit(0)))
    smallest = F.array_distinct(F.transform(starts, lambda _, i: F.array_min(F.slice(lines, i + 1, run))))
    around = lambda x: let(F.greatest(x["place"] - (run - 1), F.lit(0)), lambda first: F.slice(lines, first + 1, x["place"] + run - first))
    own = lambda x, near: F.struct(x["hash"].alias("mark"), near["hash"].alias("hashes"), near["at"].alias("places"))
    several = F.transform(smallest, lambda x: let(around(x), lambda near: own(x, near)))
    single = F.transform(F.filter(lines, lambda x: x["size"] >= alone), lambda x: own(x, F.array(x)))
    return F.concat(several, single)


def _runs(run: int) -> Column:
    """A hash and the places of every run of lines among a selected line and its neighbours."""
    length = F.least(F.size("hashes"), F.lit(run))
    starts = F.sequence(F.lit(0), F.size("hashes") - length)
    return F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("hashes", i + 1, length)).alias("hash"), F.slice("places", i + 1, length).alias("places")))


def _without(lines: Column, removed: Column) -> Column:
    """``lines`` without those at the sorted places ``removed``."""
    borders = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))
    return let(borders, lambda b: F.flatten(F.transform(F.sequence(F.lit(0), F.size(b) - 2), lambda i: F.slice(lines, b[i] + 2, b[i + 1] - b[i] - 1))))


def remove_repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id", run: int = 2, alone: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated lines, with ``n_lines`` and ``n_removed``.

    A line is removed if it also stands at an earlier place, and either has
    ``alone`` bytes or more, or belongs to ``run`` lines that stand there together
    and in the same order. Shorter lines that recur on their own are ordinary
    language and stay. Earlier is a document with a smaller key (null first, equal
    keys by a hash of the text), or further up in the same one. The first copy of
    every line stays.

    Lines without a word are neither compared nor removed; blanks at the ends of
    a line don't count. Rows equal in key and text get equal results. A null text
    stays null and has no lines. Columns named like the counts are replaced.

    Runs a job: the selected lines' hashes go to the checkpoint folder once.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    trimmed = F.transform(F.split(text, "\n"), lambda x, i: F.struct(F.trim(swap(x, "\t\x0b\x0c\r", " ")).alias("line"), i.alias("at")))
    filled = F.filter(trimmed, lambda x: x["line"] != "")
    fields = lambda x, i: F.struct(F.xxhash64(x["line"]).alias("hash"), i.alias("place"), x["at"].alias("at"), F.octet_length(x["line"]).alias("size"))
    selected = let(F.transform(filled, fields), lambda x: _selected(x, run, alone))
    selected = cut_lineage(docs.select(doc.alias("doc"), F.explode(selected).alias("line")).select("doc", "line.*"))
    recurring = selected.groupBy("mark").agg(F.count("*").alias("copies")).where("copies > 1").select("mark")
    runs = selected.join(recurring, "mark").select("doc", F.inline(_runs(run)))

    place = F.struct("doc", "places")
    first = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    removed = (
        runs.join(first, "hash").where("doc != first.doc OR places != first.places")
        .select("doc", F.explode("places").alias("at"))
        .groupBy("doc").agg(F.sort_array(F.collect_set("at")).alias("removed"))
    )

    whole = docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"))
    lines = F.split(F.col(f"row.{text}"), "\n")
    shorter = F.when(F.col("removed").isNull(), F.col(f"row.{text}")).otherwise(F.array_join(let(lines, lambda x: _without(x, F.col("removed"))), "\n"))
    counts = {"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"), "n_removed": F.coalesce(F.size("removed"), F.lit(0)).cast("long")}
    kept = [shorter.alias(text) if c == text else F.col(f"row.{c}") for c in docs.columns if c not in counts]
    return whole.join(removed, "doc", "left").select(*kept, *(value.alias(name) for name, value in counts.items()))


def document_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines."""
    return remove_repeated_runs(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
