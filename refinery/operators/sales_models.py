"""The published sales models: the yearly summary mart and per-genre totals.

Every aggregate here groups on a low-cardinality key (release year, genre),
so Spark computes it as a partial hash aggregate inside each scan task and
shuffles only one small row per key and task: the volume crossing the network
does not grow with the data, and a hot key cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.sales_cleaning import (
    STAGED_SALES_SQL,
    clean_sales,
    resolve,
    stage_sales_from_raw,
)
from refinery.sources.tables import GAME_SALES_RAW, read_table

# Columns of the yearly mart, in published order.
YEARLY_SUMMARY_COLUMNS = (
    "year", "num_games", "total_global_sales", "avg_global_sales",
    "total_na_sales", "total_eu_sales", "total_jp_sales", "total_other_sales",
)


def _yearly_count() -> list:
    return [F.count(F.lit(1)).alias("num_games")]


def _yearly_sums() -> list:
    return [
        F.sum("global_sales").alias("total_global_sales"),
        F.sum("na_sales").alias("total_na_sales"),
        F.sum("eu_sales").alias("total_eu_sales"),
        F.sum("jp_sales").alias("total_jp_sales"),
        F.sum("other_sales").alias("total_other_sales"),
    ]


def _yearly_avg() -> list:
    return [F.avg("global_sales").alias("avg_global_sales")]


def yearly_count(staged: DataFrame) -> DataFrame:
    """Rows per year: a title on two platforms, or a repeated row, counts each time."""
    return staged.groupBy("year").agg(*_yearly_count())


def yearly_sums(staged: DataFrame) -> DataFrame:
    """Global and regional sales totals per year (NULLs skipped, all-NULL gives NULL)."""
    return staged.groupBy("year").agg(*_yearly_sums())


def yearly_avg(staged: DataFrame) -> DataFrame:
    """Mean global sales per year over the non-null values."""
    return staged.groupBy("year").agg(*_yearly_avg())


def order_by_year(df: DataFrame) -> DataFrame:
    """Global ascending sort on year (unique and non-null in the mart)."""
    return df.orderBy("year")


def yearly_summary(staged: DataFrame) -> DataFrame:
    """The yearly mart: rows, sums and the average of global sales per year, by year.

    The count, the sums and the average are computed in one aggregate pass.
    Years without rows are absent.
    """
    agg = staged.groupBy("year").agg(*_yearly_count(), *_yearly_sums(), *_yearly_avg())
    return order_by_year(agg.select(*YEARLY_SUMMARY_COLUMNS))


def genre_sales(cleaned: DataFrame) -> DataFrame:
    """Regional and global totals per exact genre text (NULL genre is its own row).

    Works on the cleaning job's output, whatever the case of its column
    names; totals are doubles summed from the FLOAT measures. Unordered.
    """
    genre = resolve(cleaned, "genre")
    totals = [
        F.sum(F.col(resolve(cleaned, m)).cast("double")).alias(f"total_{m}")
        for m in ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
    ]
    return cleaned.groupBy(F.col(genre).alias("genre")).agg(*totals)


def yearly_distinct_titles(staged: DataFrame) -> DataFrame:
    """Distinct exact title texts per year: what the mart's documentation calls games."""
    return staged.groupBy("year").agg(F.count_distinct("name").alias("num_distinct_games"))


def staged_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging model over the delivered ``game_sales_raw`` table."""
    return stage_sales_from_raw(read_table(spark, tables_dir, GAME_SALES_RAW))


def yearly_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_summary(staged_sales(spark, tables_dir))


def genre_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_sales(clean_sales(read_table(spark, tables_dir, GAME_SALES_RAW)))


def yearly_distinct_titles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_distinct_titles(staged_sales(spark, tables_dir))


def sales_staging_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_sales(spark, tables_dir)


# The yearly mart stated in SQL over the delivered table.
YEARLY_SUMMARY_SQL = f"""
SELECT "year", count(*) AS num_games,
  sum(global_sales) AS total_global_sales, avg(global_sales) AS avg_global_sales,
  sum(na_sales) AS total_na_sales, sum(eu_sales) AS total_eu_sales,
  sum(jp_sales) AS total_jp_sales, sum(other_sales) AS total_other_sales
FROM ({STAGED_SALES_SQL}) staged
GROUP BY "year" ORDER BY "year"
"""

# Per-genre totals of the cleaned rows.
GENRE_SALES_SQL = f"""
SELECT genre,
  sum(na_sales) AS total_na_sales, sum(eu_sales) AS total_eu_sales,
  sum(jp_sales) AS total_jp_sales, sum(other_sales) AS total_other_sales,
  sum(global_sales) AS total_global_sales
FROM ({STAGED_SALES_SQL}) staged
GROUP BY genre
"""

# Distinct titles per year.
YEARLY_DISTINCT_TITLES_SQL = f"""
SELECT "year", count(DISTINCT name) AS num_distinct_games
FROM ({STAGED_SALES_SQL}) staged
GROUP BY "year"
"""
