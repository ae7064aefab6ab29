"""Analytic views of the staged sales: breakdowns, rankings, running totals and
delivery comparisons.

Scale notes. Grouped totals use partial hash aggregation, so a skewed key
(one publisher holds about a tenth of the rows) is collapsed inside each
map task before the shuffle. Top-k rankings filter ``row_number() <= k``,
which Spark turns into a partial window-group limit ahead of the exchange,
so at most k rows per key and task are shuffled however large a group is.
Running totals and year-over-year changes first reduce the data to one row
per year; the ordered window that follows runs on that handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.parsing import is_blank, parse_float32, parse_integer, parse_year
from refinery.operators.sales_cleaning import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    SALES_COLUMNS,
    STAGED_SALES_SQL,
    clean_sales,
    resolve,
)
from refinery.operators.sales_models import staged_sales
from refinery.sources.tables import GAME_SALES_PRIOR, GAME_SALES_RAW, read_table

_SUMS = {
    "total_global_sales": "global_sales",
    "total_na_sales": "na_sales",
    "total_eu_sales": "eu_sales",
    "total_jp_sales": "jp_sales",
    "total_other_sales": "other_sales",
}


# ---------------------------------------------------------------- breakdowns

def genre_year_sales(staged: DataFrame) -> DataFrame:
    """Rows and the five totals per (genre, year); NULL genre is its own group."""
    return staged.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("num_games"),
        *[F.sum(src).alias(dst) for dst, src in _SUMS.items()],
    )


def platform_year_sales(staged: DataFrame) -> DataFrame:
    """Rows and total global sales per (platform, year)."""
    return staged.groupBy("platform", "year").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("global_sales").alias("total_global_sales"),
    )


def publisher_sales_totals(staged: DataFrame) -> DataFrame:
    """Per exact publisher text: rows, distinct titles, total and mean sales, year span.

    The distinct count is planned as an aggregate on (publisher, name)
    first, whose shuffle spreads even the largest publisher over many tasks.
    """
    return staged.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.count_distinct("name").alias("num_titles"),
        F.sum("global_sales").alias("total_global_sales"),
        F.avg("global_sales").alias("avg_global_sales"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def regional_share_by_genre(staged: DataFrame) -> DataFrame:
    """Each region's share of the genre's summed regional sales (shares add to 1)."""
    regions = ("na", "eu", "jp", "other")
    sums = staged.groupBy("genre").agg(
        *[F.coalesce(F.sum(f"{r}_sales"), F.lit(0.0)).alias(r) for r in regions]
    )
    total = sum((F.col(r) for r in regions[1:]), F.col(regions[0]))
    return sums.select(
        "genre",
        *[F.when(total != 0, F.col(r) / total).alias(f"{r}_share") for r in regions],
    )


def sales_rollup_genre_platform(staged: DataFrame) -> DataFrame:
    """Rows and global sales per (genre, platform), per genre and overall.

    ``level`` tells the grouping levels apart, so a NULL genre in the data is
    never mistaken for the subtotal row.
    """
    gid = F.grouping_id("genre", "platform")
    return (
        staged.rollup("genre", "platform")
        .agg(
            gid.alias("gid"),
            F.count(F.lit(1)).alias("num_games"),
            F.sum("global_sales").alias("total_global_sales"),
        )
        .select(
            F.when(F.col("gid") == 0, "genre_platform").when(F.col("gid") == 1, "genre").otherwise("all").alias("level"),
            "genre", "platform", "num_games", "total_global_sales",
        )
    )


def genre_platform_matrix(staged: DataFrame) -> DataFrame:
    """Total global sales pivoted: one row per genre, one column per platform.

    The pivot runs on the (genre, platform) totals, so the job that
    discovers the platform values scans the small aggregate, not the rows.
    A cell is NULL where the genre has no row on that platform.
    """
    totals = staged.groupBy("genre", "platform").agg(F.sum("global_sales").alias("total"))
    return totals.groupBy("genre").pivot("platform").agg(F.first("total"))


def publisher_year_share(staged: DataFrame) -> DataFrame:
    """Each publisher's share of its release year's global sales.

    Totals per (year, publisher) skip NULLs (all-NULL counts as 0); the year
    total is a window over those per-publisher rows, never over the sales
    rows. The share is NULL when the year's total is 0.
    """
    totals = staged.groupBy("year", "publisher").agg(
        F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("total_global_sales")
    )
    year_total = F.sum("total_global_sales").over(Window.partitionBy("year"))
    return totals.withColumn("_year_total", year_total).select(
        "year", "publisher", "total_global_sales",
        F.when(F.col("_year_total") != 0, F.col("total_global_sales") / F.col("_year_total")).alias("share"),
    )


# ---------------------------------------------------------------- rankings

def top_titles_per_year(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling staged rows of each year by global sales.

    Ties are broken by rank (NULL last), then name, platform and publisher
    in code-point order; identical rows take separate positions.
    """
    order = Window.partitionBy("year").orderBy(
        F.desc("global_sales"), F.asc_nulls_last("rank"), "name", "platform", F.asc_nulls_last("publisher")
    )
    return (
        staged.filter(F.col("global_sales").isNotNull())
        .withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= k)
        .select("year", "pos", "rank", "name", "platform", "publisher", "global_sales")
    )


def top_publishers_per_genre(staged: DataFrame, k: int = 5) -> DataFrame:
    """The k publishers with the highest total global sales within each genre."""
    totals = (
        staged.groupBy("genre", "publisher")
        .agg(F.sum("global_sales").alias("total_global_sales"))
        .filter(F.col("total_global_sales").isNotNull())
    )
    order = Window.partitionBy("genre").orderBy(F.desc("total_global_sales"), F.asc_nulls_last("publisher"))
    return (
        totals.withColumn("pos", F.row_number().over(order))
        .filter(F.col("pos") <= k)
        .select("genre", "pos", "publisher", "total_global_sales")
    )


# ---------------------------------------------------------------- over time

def _per_year(staged: DataFrame) -> DataFrame:
    return staged.groupBy("year").agg(
        F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("year_global_sales"),
        F.count(F.lit(1)).alias("num_games"),
    )


def cumulative_sales_by_year(staged: DataFrame) -> DataFrame:
    """Running totals of global sales and of rows over the years, ascending."""
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _per_year(staged).select(
        "year",
        "year_global_sales",
        F.sum("year_global_sales").over(upto).alias("cumulative_global_sales"),
        F.sum("num_games").over(upto).alias("cumulative_games"),
    )


def yearly_sales_growth(staged: DataFrame) -> DataFrame:
    """Change in total global sales against the previous year present."""
    prev = Window.orderBy("year")
    per_year = _per_year(staged).select("year", F.col("year_global_sales").alias("total_global_sales"))
    return (
        per_year.withColumn("prev_year", F.lag("year").over(prev))
        .withColumn("prev_total_global_sales", F.lag("total_global_sales").over(prev))
        .withColumn(
            "growth",
            F.when(
                F.col("prev_total_global_sales") != 0,
                (F.col("total_global_sales") - F.col("prev_total_global_sales")) / F.col("prev_total_global_sales"),
            ),
        )
    )


def platform_lifecycle(staged: DataFrame) -> DataFrame:
    """Per platform: first and last year, total sales, and the best year.

    The best year has the greatest yearly total, the earliest on ties; it is
    taken as the maximum of (total, -year), which needs no second shuffle.
    """
    yearly = staged.groupBy("platform", "year").agg(
        F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("ysum")
    )
    return yearly.groupBy("platform").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("ysum").alias("total_global_sales"),
        F.max(F.struct(F.col("ysum"), (-F.col("year")).alias("neg_year"))).alias("peak"),
    ).select(
        "platform", "first_year", "last_year", "total_global_sales",
        (-F.col("peak.neg_year")).alias("peak_year"),
        F.col("peak.ysum").alias("peak_global_sales"),
    )


# ---------------------------------------------------------------- titles

def multi_platform_titles(staged: DataFrame) -> DataFrame:
    """Titles found on at least two distinct platforms."""
    return (
        staged.groupBy("name")
        .agg(
            F.count_distinct("platform").alias("num_platforms"),
            F.count(F.lit(1)).alias("num_rows"),
            F.sum("global_sales").alias("total_global_sales"),
            F.min("year").alias("first_year"),
        )
        .filter(F.col("num_platforms") >= 2)
    )


def sales_title_lifetime(staged: DataFrame) -> DataFrame:
    """Per title: first and last release year, platforms, and how its global sales
    split between the first release year and later re-releases.

    Sales are summed per (title, year) first and then per title; the first
    year's total is taken as the minimum of (year, total), so no window has
    to hold all rows of a popular title. NULL sales are skipped (a year with
    none counts 0).
    """
    per_year = (
        staged.filter(F.col("year").isNotNull())
        .groupBy("name", "year")
        .agg(F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("ysum"))
    )
    platforms = staged.groupBy("name").agg(F.count_distinct("platform").alias("num_platforms"))
    lifetime = per_year.groupBy("name").agg(
        F.min(F.struct("year", "ysum")).alias("first"),
        F.max("year").alias("last_year"),
        F.sum("ysum").alias("total"),
    )
    return lifetime.join(platforms, "name").select(
        "name",
        F.col("first.year").alias("first_year"),
        "last_year",
        "num_platforms",
        F.col("first.ysum").alias("first_release_sales"),
        (F.col("total") - F.col("first.ysum")).alias("later_sales"),
    )


# ---------------------------------------------------------------- consistency

def global_sales_mismatch(staged: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Rows whose delivered global sales differ from the regional sum by more than a cent.

    All values are rounded to two decimals first; rows with any NULL
    measure are skipped.
    """
    r = {m: F.round(F.col(m), 2) for m in MEASURE_COLUMNS}
    regional = r["na_sales"] + r["eu_sales"] + r["jp_sales"] + r["other_sales"]
    complete = F.lit(True)
    for m in MEASURE_COLUMNS:
        complete = complete & F.col(m).isNotNull()
    return (
        staged.filter(complete)
        .withColumn("regional_sum", regional)
        .filter(F.abs(r["global_sales"] - F.col("regional_sum")) > tolerance)
        .select(
            "rank", "name", "platform", "year", "global_sales", "regional_sum",
            F.round(r["global_sales"] - F.col("regional_sum"), 2).alias("diff"),
        )
    )


def rank_order_inversions(staged: DataFrame, block: int = 4096) -> DataFrame:
    """Rows that outsell a better-ranked row: the delivered rank contradicts sales.

    A row with rank r and global sales g is an inversion when some row with
    a smaller rank sold strictly less than g. ``best_ranked_min_sales`` is the
    least global sales among the rows ranked better than it.

    This needs the running minimum of sales in rank order. Instead of one
    ordered window over the whole table (a single task), ranks are cut into
    blocks of ``block`` consecutive values: each block's minimum is found by a
    grouped aggregate, a running minimum runs over the (few) block minima,
    and an ordered window runs within each block separately.
    """
    rows = staged.filter(F.col("rank").isNotNull() & F.col("global_sales").isNotNull())
    per_rank = rows.groupBy("rank").agg(F.min("global_sales").alias("rank_min"))
    per_rank = per_rank.withColumn("blk", F.floor(F.col("rank") / block))
    block_min = per_rank.groupBy("blk").agg(F.min("rank_min").alias("blk_min"))
    before_block = block_min.select(
        "blk",
        F.min("blk_min").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_blocks_min"),
    )
    within = Window.partitionBy("blk").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        per_rank.withColumn("in_block_min", F.min("rank_min").over(within))
        .join(before_block, "blk")
        .select(
            "rank",
            F.least(F.col("in_block_min"), F.col("prev_blocks_min")).alias("best_ranked_min_sales"),
        )
    )
    return (
        rows.join(prefix, "rank")
        .filter(F.col("global_sales") > F.col("best_ranked_min_sales"))
        .select("rank", "name", "platform", "year", "global_sales", "best_ranked_min_sales")
    )


# ---------------------------------------------------------------- raw delivery

def sales_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Delivered rows that occur more than once, identical in all eleven columns."""
    cols = [resolve(raw, c) for c in SALES_COLUMNS]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= 2)


def sales_delivery_changes(prior_raw: DataFrame, current_raw: DataFrame) -> DataFrame:
    """Compare two full deliveries per (name, platform, year).

    ``change`` is 'added' (only in the current delivery), 'removed' (only in
    the prior one), 'same' (equal row counts and equal global totals, NULL
    equal to NULL) or 'changed'. Each side is reduced to one row per key
    before the full outer join, so the join shuffles keys, not rows.
    """
    def side(raw: DataFrame, label: str) -> DataFrame:
        cleaned = clean_sales(raw)
        keys = [F.col(resolve(cleaned, k)).alias(k) for k in KEY_COLUMNS]
        return cleaned.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{label}_rows"),
            F.sum(F.col(resolve(cleaned, "global_sales")).cast("double")).alias(f"{label}_global"),
        ).withColumn(f"in_{label}", F.lit(True))

    joined = side(prior_raw, "prior").join(side(current_raw, "current"), list(KEY_COLUMNS), "full_outer")
    change = (
        F.when(F.col("in_prior").isNull(), "added")
        .when(F.col("in_current").isNull(), "removed")
        .when(
            (F.col("prior_rows") == F.col("current_rows"))
            & F.col("prior_global").eqNullSafe(F.col("current_global")),
            "same",
        )
        .otherwise("changed")
    )
    return joined.select(
        "name", "platform", "year",
        F.coalesce("prior_rows", F.lit(0)).alias("prior_rows"),
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        "prior_global", "current_global",
        change.alias("change"),
    )


def sales_column_profile(raw: DataFrame) -> DataFrame:
    """One row per delivered column: rows, NULLs, distinct values, unreadable and blank values.

    The table is unpivoted to (column, value) pairs and reduced to one row
    per distinct pair with its count; every figure, including the parse
    check, is then computed on distinct values only. Repeated values
    collapse in the map-side aggregate, so a dominant value does not flood
    one reducer.
    """
    spark = raw.sparkSession
    cols = [resolve(raw, c) for c in SALES_COLUMNS]
    pairs = ", ".join(f"'{c.lower()}', CAST(`{c}` AS STRING)" for c in cols)
    values = raw.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    kind = F.col("column_name")
    parsed_null = (
        F.when(kind == "rank", parse_integer("value").isNull())
        .when(kind == "year", parse_year("value").isNull())
        .when(kind.isin(*MEASURE_COLUMNS), parse_float32("value").isNull())
        .otherwise(F.lit(False))
    )
    value = F.col("value")
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(value.isNotNull() & parsed_null, F.col("n"))), F.lit(0)).alias("unparseable_count"),
        F.coalesce(F.sum(F.when(value.isNotNull() & is_blank(value), F.col("n"))), F.lit(0)).alias("blank_count"),
    )
    names = spark.createDataFrame([(c.lower(),) for c in cols], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_rows", "null_count", "distinct_count", "unparseable_count", "blank_count")],
    )


def publisher_name_variants(raw: DataFrame) -> DataFrame:
    """Publisher spellings that differ only in letter case or surrounding white space."""
    publisher = F.col(resolve(raw, "publisher"))
    spellings = (
        raw.filter(publisher.isNotNull())
        .groupBy(publisher.alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", fold_spelling(F.col("variant")))
    )
    return (
        spellings.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("normalized")))
        .filter(F.col("variants") >= 2)
        .select("normalized", "variant", "rows", "variants")
    )


def fold_spelling(c) -> "F.Column":
    """Text with surrounding white space removed and letters lower-cased (NULL stays NULL)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def sales_genre_spelling_totals(staged: DataFrame) -> DataFrame:
    """Rows and global sales per genre after folding spellings that differ only in
    case or surrounding white space (``ACTION``, ``action `` and ``Action`` are one
    genre), with the number of spellings folded together."""
    return staged.groupBy(fold_spelling(F.col("genre")).alias("genre")).agg(
        F.count_distinct("genre").alias("spellings"),
        F.count(F.lit(1)).alias("num_games"),
        F.sum("global_sales").alias("total_global_sales"),
    )


# ---------------------------------------------------------------- queries

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_sales(spark, tables_dir)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GAME_SALES_RAW)


def genre_year_sales_query(spark, tables_dir):
    return genre_year_sales(_staged(spark, tables_dir))


def platform_year_sales_query(spark, tables_dir):
    return platform_year_sales(_staged(spark, tables_dir))


def publisher_sales_totals_query(spark, tables_dir):
    return publisher_sales_totals(_staged(spark, tables_dir))


def regional_share_by_genre_query(spark, tables_dir):
    return regional_share_by_genre(_staged(spark, tables_dir))


def sales_rollup_genre_platform_query(spark, tables_dir):
    return sales_rollup_genre_platform(_staged(spark, tables_dir))


def genre_platform_matrix_query(spark, tables_dir):
    return genre_platform_matrix(_staged(spark, tables_dir))


def publisher_year_share_query(spark, tables_dir):
    return publisher_year_share(_staged(spark, tables_dir))


def top_titles_per_year_query(spark, tables_dir):
    return top_titles_per_year(_staged(spark, tables_dir))


def top_publishers_per_genre_query(spark, tables_dir):
    return top_publishers_per_genre(_staged(spark, tables_dir))


def cumulative_sales_by_year_query(spark, tables_dir):
    return cumulative_sales_by_year(_staged(spark, tables_dir))


def yearly_sales_growth_query(spark, tables_dir):
    return yearly_sales_growth(_staged(spark, tables_dir))


def platform_lifecycle_query(spark, tables_dir):
    return platform_lifecycle(_staged(spark, tables_dir))


def multi_platform_titles_query(spark, tables_dir):
    return multi_platform_titles(_staged(spark, tables_dir))


def sales_title_lifetime_query(spark, tables_dir):
    return sales_title_lifetime(_staged(spark, tables_dir))


def global_sales_mismatch_query(spark, tables_dir):
    return global_sales_mismatch(_staged(spark, tables_dir))


def rank_order_inversions_query(spark, tables_dir):
    return rank_order_inversions(_staged(spark, tables_dir))


def sales_exact_duplicates_query(spark, tables_dir):
    return sales_exact_duplicates(_raw(spark, tables_dir))


def sales_delivery_changes_query(spark, tables_dir):
    return sales_delivery_changes(read_table(spark, tables_dir, GAME_SALES_PRIOR), _raw(spark, tables_dir))


def sales_column_profile_query(spark, tables_dir):
    return sales_column_profile(_raw(spark, tables_dir))


def sales_genre_spelling_totals_query(spark, tables_dir):
    return sales_genre_spelling_totals(_staged(spark, tables_dir))


def publisher_name_variants_query(spark, tables_dir):
    return publisher_name_variants(_raw(spark, tables_dir))


def sales_rejected_rows_query(spark, tables_dir):
    from refinery.operators.sales_cleaning import rejected_sales

    return rejected_sales(_raw(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

_STAGED = f"({STAGED_SALES_SQL}) staged"

# Rows and totals per genre and year.
GENRE_YEAR_SALES_SQL = f"""
SELECT genre, "year", count(*) AS num_games,
  sum(global_sales) AS total_global_sales, sum(na_sales) AS total_na_sales,
  sum(eu_sales) AS total_eu_sales, sum(jp_sales) AS total_jp_sales,
  sum(other_sales) AS total_other_sales
FROM {_STAGED} GROUP BY genre, "year"
"""

# Rows and global sales per platform and year.
PLATFORM_YEAR_SALES_SQL = f"""
SELECT platform, "year", count(*) AS num_games, sum(global_sales) AS total_global_sales
FROM {_STAGED} GROUP BY platform, "year"
"""

# Per-publisher totals.
PUBLISHER_SALES_TOTALS_SQL = f"""
SELECT publisher, count(*) AS num_games, count(DISTINCT name) AS num_titles,
  sum(global_sales) AS total_global_sales, avg(global_sales) AS avg_global_sales,
  min("year") AS first_year, max("year") AS last_year
FROM {_STAGED} GROUP BY publisher
"""

# Regional shares per genre.
REGIONAL_SHARE_BY_GENRE_SQL = f"""
WITH s AS (
  SELECT genre, coalesce(sum(na_sales), 0) AS na, coalesce(sum(eu_sales), 0) AS eu,
    coalesce(sum(jp_sales), 0) AS jp, coalesce(sum(other_sales), 0) AS other
  FROM {_STAGED} GROUP BY genre)
SELECT genre,
  CASE WHEN na + eu + jp + other <> 0 THEN na / (na + eu + jp + other) END AS na_share,
  CASE WHEN na + eu + jp + other <> 0 THEN eu / (na + eu + jp + other) END AS eu_share,
  CASE WHEN na + eu + jp + other <> 0 THEN jp / (na + eu + jp + other) END AS jp_share,
  CASE WHEN na + eu + jp + other <> 0 THEN other / (na + eu + jp + other) END AS other_share
FROM s
"""

# Rollup of rows and global sales over genre and platform.
SALES_ROLLUP_GENRE_PLATFORM_SQL = f"""
SELECT CASE grouping(genre, platform) WHEN 0 THEN 'genre_platform' WHEN 1 THEN 'genre' ELSE 'all' END AS level,
  genre, platform, count(*) AS num_games, sum(global_sales) AS total_global_sales
FROM {_STAGED} GROUP BY ROLLUP (genre, platform)
"""

# Ten best-selling rows per year.
TOP_TITLES_PER_YEAR_SQL = f"""
SELECT "year", pos, "rank", name, platform, publisher, global_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY "year" ORDER BY global_sales DESC,
      "rank" ASC NULLS LAST, name, platform, publisher ASC NULLS LAST) AS INTEGER) AS pos
  FROM {_STAGED} WHERE global_sales IS NOT NULL) t
WHERE pos <= 10
"""

# Five best publishers per genre.
TOP_PUBLISHERS_PER_GENRE_SQL = f"""
SELECT genre, pos, publisher, total_global_sales FROM (
  SELECT genre, publisher, total_global_sales,
    CAST(row_number() OVER (PARTITION BY genre ORDER BY total_global_sales DESC, publisher ASC NULLS LAST) AS INTEGER) AS pos
  FROM (SELECT genre, publisher, sum(global_sales) AS total_global_sales
        FROM {_STAGED} GROUP BY genre, publisher) g
  WHERE total_global_sales IS NOT NULL) t
WHERE pos <= 5
"""

# Running totals by year.
CUMULATIVE_SALES_BY_YEAR_SQL = f"""
WITH y AS (SELECT "year", coalesce(sum(global_sales), 0) AS year_global_sales, count(*) AS n
           FROM {_STAGED} GROUP BY "year")
SELECT "year", year_global_sales,
  sum(year_global_sales) OVER (ORDER BY "year" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_global_sales,
  CAST(sum(n) OVER (ORDER BY "year" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_games
FROM y
"""

# Year-over-year growth.
YEARLY_SALES_GROWTH_SQL = f"""
WITH y AS (SELECT "year", coalesce(sum(global_sales), 0) AS total_global_sales
           FROM {_STAGED} GROUP BY "year"),
l AS (SELECT "year", total_global_sales,
        lag("year") OVER (ORDER BY "year") AS prev_year,
        lag(total_global_sales) OVER (ORDER BY "year") AS prev_total_global_sales FROM y)
SELECT *, CASE WHEN prev_total_global_sales <> 0
               THEN (total_global_sales - prev_total_global_sales) / prev_total_global_sales END AS growth
FROM l
"""

# Platform lifecycles.
PLATFORM_LIFECYCLE_SQL = f"""
WITH py AS (SELECT platform, "year", coalesce(sum(global_sales), 0) AS ysum
            FROM {_STAGED} GROUP BY platform, "year"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY ysum DESC, "year" ASC) AS r FROM py)
SELECT platform, min("year") AS first_year, max("year") AS last_year, sum(ysum) AS total_global_sales,
  max(CASE WHEN r = 1 THEN "year" END) AS peak_year, max(CASE WHEN r = 1 THEN ysum END) AS peak_global_sales
FROM ranked GROUP BY platform
"""

# Titles on several platforms.
MULTI_PLATFORM_TITLES_SQL = f"""
SELECT name, count(DISTINCT platform) AS num_platforms, count(*) AS num_rows,
  sum(global_sales) AS total_global_sales, min("year") AS first_year
FROM {_STAGED} GROUP BY name HAVING count(DISTINCT platform) >= 2
"""

# Rows whose global sales disagree with the regional sum.
GLOBAL_SALES_MISMATCH_SQL = f"""
SELECT "rank", name, platform, "year", global_sales,
  round(na_sales, 2) + round(eu_sales, 2) + round(jp_sales, 2) + round(other_sales, 2) AS regional_sum,
  round(round(global_sales, 2) - (round(na_sales, 2) + round(eu_sales, 2) + round(jp_sales, 2) + round(other_sales, 2)), 2) AS diff
FROM {_STAGED}
WHERE na_sales IS NOT NULL AND eu_sales IS NOT NULL AND jp_sales IS NOT NULL
  AND other_sales IS NOT NULL AND global_sales IS NOT NULL
  AND abs(round(global_sales, 2) - (round(na_sales, 2) + round(eu_sales, 2) + round(jp_sales, 2) + round(other_sales, 2))) > 0.015
"""

# Rows outselling a better-ranked row.
RANK_ORDER_INVERSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_STAGED} WHERE "rank" IS NOT NULL AND global_sales IS NOT NULL),
m AS (SELECT "rank", min(global_sales) AS rank_min FROM r GROUP BY "rank"),
p AS (SELECT "rank", min(rank_min) OVER (ORDER BY "rank" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_ranked_min_sales FROM m)
SELECT r."rank", name, platform, "year", global_sales, best_ranked_min_sales
FROM r JOIN p ON r."rank" = p."rank"
WHERE global_sales > best_ranked_min_sales
"""

# Delivered rows occurring more than once.
SALES_EXACT_DUPLICATES_SQL = """
SELECT "rank", name, platform, "year", genre, publisher, na_sales, eu_sales, jp_sales,
  other_sales, global_sales, count(*) AS occurrences
FROM game_sales_raw
GROUP BY ALL HAVING count(*) >= 2
"""

_CLEANED_PRIOR = STAGED_SALES_SQL.replace("FROM game_sales_raw", "FROM game_sales_prior")

# Per-key comparison of the prior and current deliveries.
SALES_DELIVERY_CHANGES_SQL = f"""
WITH p AS (SELECT name, platform, CAST("year" AS INTEGER) AS "year", count(*) AS prior_rows,
             sum(CAST(CAST(global_sales AS FLOAT) AS DOUBLE)) AS prior_global
           FROM ({_CLEANED_PRIOR}) a GROUP BY ALL),
c AS (SELECT name, platform, CAST("year" AS INTEGER) AS "year", count(*) AS current_rows,
        sum(CAST(CAST(global_sales AS FLOAT) AS DOUBLE)) AS current_global
      FROM {_STAGED} GROUP BY ALL)
SELECT coalesce(p.name, c.name) AS name, coalesce(p.platform, c.platform) AS platform,
  coalesce(p."year", c."year") AS "year",
  coalesce(prior_rows, 0) AS prior_rows, coalesce(current_rows, 0) AS current_rows,
  prior_global, current_global,
  CASE WHEN p.name IS NULL THEN 'added' WHEN c.name IS NULL THEN 'removed'
       WHEN prior_rows = current_rows AND prior_global IS NOT DISTINCT FROM current_global THEN 'same'
       ELSE 'changed' END AS change
FROM p FULL OUTER JOIN c ON p.name = c.name AND p.platform = c.platform AND p."year" = c."year"
"""

_INT_RE = r"\s*[+-]?[0-9]+\s*"
_YEAR_RE = r"\s*[+-]?[0-9]+(\.[0-9]*)?\s*"
_DEC_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _profile_sql(column: str, bad: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE "{column}" IS NULL) AS null_count,
  count(DISTINCT "{column}") AS distinct_count,
  count(*) FILTER (WHERE "{column}" IS NOT NULL AND ({bad})) AS unparseable_count,
  count(*) FILTER (WHERE regexp_full_match("{column}", '\\s*')) AS blank_count
FROM game_sales_raw"""


def _bad(column: str) -> str:
    if column == "rank":
        return f"""NOT regexp_full_match("rank", '{_INT_RE}') OR TRY_CAST(trim("rank") AS BIGINT) IS NULL"""
    if column == "year":
        return (f"""NOT regexp_full_match("year", '{_YEAR_RE}') OR """
                f"""TRY_CAST(regexp_extract("year", '\\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL""")
    if column in MEASURE_COLUMNS:
        return f"""NOT regexp_full_match("{column}", '{_DEC_RE}') OR TRY_CAST(trim("{column}") AS FLOAT) IS NULL"""
    return "FALSE"


# Per-column profile of the delivered table.
SALES_COLUMN_PROFILE_SQL = "\nUNION ALL".join(_profile_sql(c, _bad(c)) for c in SALES_COLUMNS)

# Publisher spellings that differ only in case or surrounding white space.
PUBLISHER_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT publisher AS variant, count(*) AS "rows",
             lower(regexp_replace(publisher, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normalized
           FROM game_sales_raw WHERE publisher IS NOT NULL GROUP BY publisher),
v AS (SELECT *, count(*) OVER (PARTITION BY normalized) AS variants FROM s)
SELECT normalized, variant, "rows", variants FROM v WHERE variants >= 2
"""

# Genre totals with case and white-space variants folded together.
SALES_GENRE_SPELLING_TOTALS_SQL = f"""
SELECT lower(regexp_replace(genre, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS genre,
  count(DISTINCT genre) AS spellings, count(*) AS num_games, sum(global_sales) AS total_global_sales
FROM {_STAGED} GROUP BY 1
"""

# Each publisher's share of its year's global sales.
PUBLISHER_YEAR_SHARE_SQL = f"""
WITH t AS (SELECT "year", publisher, coalesce(sum(global_sales), 0) AS total_global_sales
           FROM {_STAGED} GROUP BY ALL)
SELECT "year", publisher, total_global_sales,
  CASE WHEN sum(total_global_sales) OVER (PARTITION BY "year") <> 0
       THEN total_global_sales / sum(total_global_sales) OVER (PARTITION BY "year") END AS share
FROM t
"""

# Title lifetimes across platforms and re-releases.
SALES_TITLE_LIFETIME_SQL = f"""
WITH s AS (SELECT * FROM {_STAGED}),
y AS (SELECT name, "year", coalesce(sum(global_sales), 0) AS ysum FROM s GROUP BY 1, 2),
p AS (SELECT name, count(DISTINCT platform) AS num_platforms FROM s GROUP BY 1)
SELECT y.name, min("year") AS first_year, max("year") AS last_year, p.num_platforms,
  arg_min(ysum, "year") AS first_release_sales, sum(ysum) - arg_min(ysum, "year") AS later_sales
FROM y JOIN p ON y.name = p.name GROUP BY y.name, p.num_platforms
"""
