"""Approximate answers from mergeable sketches: distinct counts, quantiles, heavy hitters.

Each sketch is a Spark aggregate with a partial (map-side) state of bounded
size: HyperLogLog++ registers for distinct counts, Greenwald-Khanna
summaries for quantiles. The state shuffled per group and task does not grow
with the rows, so a group holding a third of the data costs one small
sketch per task rather than a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.operators.sales_models import staged_sales
from refinery.operators.trips import with_trip_times
from refinery.sources.tables import TRIP_RECORDS_RAW, read_table

# Relative standard deviation asked of HyperLogLog++: 1%, so a 5% bound holds
# with a wide margin.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# The smallest support Spark's frequent-items sketch accepts.
MIN_SKETCH_SUPPORT = 1e-4


def approx_distinct_titles_per_year(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct title texts per year."""
    return staged.groupBy("year").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("est_distinct_titles")
    )


def approx_genre_sales_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of global sales per genre."""
    q = F.percentile_approx("global_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        staged.filter(F.col("global_sales").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_daily_fare_median(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median fare per pickup date."""
    return (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull() & F.col("fare_amount").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"),
        )
    )


def approx_distinct_routes_per_day(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup zone, dropoff zone) pairs per pickup date."""
    return (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd)
            .cast("double")
            .alias("est_routes")
        )
    )


def heavy_hitters(df: DataFrame, column: str, support: float, method: str = "exact") -> DataFrame:
    """Every value of ``column`` held by at least ``support`` of the rows, with its row count.

    ``method='exact'`` counts every value with a map-side combined
    aggregate: one pass, and the cheapest plan when the column has a small
    domain (zones, vendors). ``method='sketch'`` suits a high-cardinality
    column: a one-pass mergeable frequent-items sketch (``freqItems``)
    returns every value above half the support, plus some false positives
    -- at most about 2/support candidates, so the candidate list has a proven
    size bound and is broadcast -- and only those candidates are then
    counted exactly (NULL included, matched null-safely). Below the
    smallest support the sketch accepts, the exact path is used.
    """
    if method == "sketch" and support / 2 < MIN_SKETCH_SUPPORT:
        method = "exact"
    if method == "exact":
        counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        total = F.sum("rows").over(Window.partitionBy())
    elif method == "sketch":
        candidates = df.stat.freqItems([column], support / 2).first()[0]
        keyed = df.sparkSession.createDataFrame([(c,) for c in candidates], df.select(column).schema)
        keyed = keyed.withColumnRenamed(column, "_candidate")
        matched = df.join(F.broadcast(keyed), df[column].eqNullSafe(keyed["_candidate"]), "left_semi")
        counts = matched.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        total = F.lit(df.count())
    else:
        raise ValueError(f"unknown method {method!r}")
    return (
        counts.withColumn("_total", total)
        .filter(F.col("rows") >= F.lit(support) * F.col("_total"))
        .select(column, "rows")
    )


def approx_top_pickup_zones(raw: DataFrame, support: float = 0.02, method: str = "exact") -> DataFrame:
    """Every pickup zone holding at least ``support`` of all trips, with its trip count.

    Pickup zones form a small key domain, so by default the counts come
    from one map-side combined aggregate whose shuffled state is one counter
    per zone and task -- exact, and no larger than a frequent-items sketch
    with the same guarantee. ``method='sketch'`` takes the sketch path of
    ``heavy_hitters``.
    """
    return heavy_hitters(raw, "pu_location_id", support, method).withColumnRenamed("rows", "est_trips")


def approx_distinct_titles_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_titles_per_year(staged_sales(spark, tables_dir))


def approx_genre_sales_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_genre_sales_quantiles(staged_sales(spark, tables_dir))


def approx_daily_fare_median_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_fare_median(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def approx_distinct_routes_per_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_routes_per_day(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def approx_top_pickup_zones_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_pickup_zones(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


# Pickup zones holding at least 2% of all trips, counted exactly.
APPROX_TOP_PICKUP_ZONES_SQL = """
SELECT pu_location_id, count(*) AS est_trips
FROM trip_records_raw GROUP BY pu_location_id
HAVING count(*) >= 0.02 * (SELECT count(*) FROM trip_records_raw)
"""
