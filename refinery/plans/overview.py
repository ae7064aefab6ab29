"""What the daily refreshes left: every published model with its size and failed checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.quality import MART_MODEL, SALES_QUALITY_REPORT_SQL, STAGING_MODEL
from refinery.operators.sales_cleaning import SALES_STAGING_SQL
from refinery.operators.sales_models import YEARLY_SUMMARY_SQL
from refinery.operators.trips import DAILY_TRIP_SUMMARY_SQL, TRIP_QUALITY_REPORT_SQL, TRIP_STAGING_MODEL, TRIP_STAGING_SQL, TRIP_SUMMARY_MODEL
from refinery.plans.sales_jobs import RefreshLayout
from refinery.sources.published import open_tables


def published_models(spark: SparkSession, root: str, database: str) -> DataFrame:
    """One row per model of both refreshes: its rows, read by name, and how many of its checks failed.

    A session whose catalog doesn't know the models gets them from the root folder.
    """
    layout = RefreshLayout(root)
    open_tables(spark, layout.warehouse, database)
    failed = (
        spark.read.parquet(layout.checks("sales"), layout.checks("trips"))
        .groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    )
    models = (STAGING_MODEL, MART_MODEL, TRIP_STAGING_MODEL, TRIP_SUMMARY_MODEL)
    counts = reduce(DataFrame.union, (spark.table(f"{database}.{m}").agg(F.lit(m).alias("model"), F.count("*").alias("row_count")) for m in models))
    return counts.join(failed, "model").select("model", "row_count", "failed_checks")


# Rows and failed checks of the four models.
PUBLISHED_MODELS_SQL = f"""
WITH c AS (SELECT model, passed FROM ({SALES_QUALITY_REPORT_SQL}) s UNION ALL SELECT model, passed FROM ({TRIP_QUALITY_REPORT_SQL}) t),
n AS (
  SELECT 'stg_game_sales' AS model, count(*) AS row_count FROM ({SALES_STAGING_SQL}) a
  UNION ALL SELECT 'fact_game_summary', count(*) FROM ({YEARLY_SUMMARY_SQL}) b
  UNION ALL SELECT 'stg_trips', count(*) FROM ({TRIP_STAGING_SQL}) d
  UNION ALL SELECT 'fact_trip_summary', count(*) FROM ({DAILY_TRIP_SUMMARY_SQL}) e)
SELECT model, any_value(row_count) AS row_count, count(*) FILTER (WHERE NOT passed) AS failed_checks
FROM n JOIN c USING (model) GROUP BY model
"""
