"""Sales models that pass every check, because the rows that would fail one are set aside.

Use it when a delivery may not hold up the models for a few bad rows: readers get
the checked models, and the quarantine says what is missing from them and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lineage import cut_lineage
from refinery.operators.quality import MART_MODEL, STAGING_MODEL
from refinery.operators.sales_cleaning import STAGED_SALES_SQL
from refinery.operators.sales_models import yearly_summary
from refinery.plans.sales_jobs import check_models
from refinery.sources.published import publish, replace_table

QUARANTINE = "quarantined_game_sales"
CHECKED = "_checked"


def judge_sales(staged: DataFrame) -> DataFrame:
    """Each distinct staged row once, with the ``reasons`` it would fail a check for, joined by ',' (empty if none).

    missing_rank, missing_global_sales, and shared_rank for all rows of a rank
    that different rows claim.
    """
    rows = staged.distinct()
    shared = rows.where(F.col("rank").isNotNull()).groupBy("rank").count().where("count > 1").select("rank", F.lit(True).alias("shared"))
    reasons = F.concat_ws(
        ",",
        F.when(F.col("rank").isNull(), F.lit("missing_rank")),
        F.when(F.col("global_sales").isNull(), F.lit("missing_global_sales")),
        F.when(F.col("shared"), F.lit("shared_rank")),
    )
    return rows.join(shared, "rank", "left").select(*staged.columns, reasons.alias("reasons"))


def publish_checked_models(spark: SparkSession, staged: DataFrame, root: str, database: str) -> DataFrame:
    """Publish the rows without a failing and their yearly mart as tables of ``database``, and return the mart by year.

    The tables are named like the plain models with ``_checked`` added. The other
    rows are published beside them with their reasons. The seven checks then run
    on what was published, and the gate raises if one fails after all.
    """
    judged = cut_lineage(judge_sales(staged))
    publish(judged.where("reasons != ''"), root, QUARANTINE)
    staging, mart = STAGING_MODEL + CHECKED, MART_MODEL + CHECKED
    kept = replace_table(judged.where("reasons = ''").drop("reasons"), f"{database}.{staging}", f"{root}/{staging}")
    replace_table(yearly_summary(kept).coalesce(1), f"{database}.{mart}", f"{root}/{mart}")
    check_models(spark, f"{database}.{staging}", f"{database}.{mart}")
    return spark.table(f"{database}.{mart}").orderBy("year")


# The yearly mart over the rows that fail no check.
CHECKED_MART_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({STAGED_SALES_SQL}) staged),
k AS (SELECT * FROM s WHERE "rank" IS NOT NULL AND global_sales IS NOT NULL AND "rank" NOT IN (
  SELECT "rank" FROM s WHERE "rank" IS NOT NULL GROUP BY "rank" HAVING count(*) > 1))
SELECT "year", count(*) AS num_games, sum(global_sales) AS total_global_sales, avg(global_sales) AS avg_global_sales,
  sum(na_sales) AS total_na_sales, sum(eu_sales) AS total_eu_sales, sum(jp_sales) AS total_jp_sales, sum(other_sales) AS total_other_sales
FROM k GROUP BY "year" ORDER BY "year"
"""
