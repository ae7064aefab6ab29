"""Sales deliveries kept side by side, to see how each one restates earlier years.

Every delivery's cleaned rows are a partition of one history table. Loading a
delivery again replaces its own partition as a whole and touches no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.sales_cleaning import STAGED_SALES_SQL, clean_sales, stage_rename
from refinery.sources.published import publish, read_partitions


def load_delivery(raw: DataFrame, history: str, delivery: int) -> str:
    """Clean a raw delivery and make it partition ``delivery`` of the history table at ``history``; returns its folder."""
    return publish(stage_rename(clean_sales(raw)), history, f"delivery={delivery}")


def delivery_history(spark: SparkSession, history: str) -> DataFrame:
    """The rows of all deliveries, each with its ``delivery`` number; a filter on it skips the other deliveries' files."""
    return read_partitions(spark, history, "delivery")


def restated_years(deliveries: DataFrame) -> DataFrame:
    """Rows and global sales per delivery and release year, beside the same year's sales in the delivery numbered one less.

    The earlier total is NULL if that delivery or the year in it doesn't exist.
    """
    totals = deliveries.groupBy("delivery", "year").agg(
        F.count(F.lit(1)).alias("num_games"), F.sum(F.col("global_sales").cast("double")).alias("total_global_sales")
    )
    before = totals.select((F.col("delivery") + 1).alias("delivery"), "year", F.col("total_global_sales").alias("prev_total_global_sales"))
    return totals.join(before, ["delivery", "year"], "left")


# Restated years over the previous and the current delivery.
RESTATED_YEARS_SQL = f"""
WITH deliveries AS (
  SELECT 1 AS delivery, * FROM ({STAGED_SALES_SQL.replace("game_sales_raw", "game_sales_prior")}) p
  UNION ALL SELECT 2, * FROM ({STAGED_SALES_SQL}) c),
totals AS (
  SELECT delivery, "year", count(*) AS num_games, sum(global_sales) AS total_global_sales FROM deliveries GROUP BY ALL)
SELECT t.*, b.total_global_sales AS prev_total_global_sales
FROM totals t LEFT JOIN totals b ON b.delivery = t.delivery - 1 AND b."year" = t."year"
"""
