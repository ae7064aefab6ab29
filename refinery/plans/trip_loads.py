"""Trip reports loaded day by day as they arrive, and how late ones revise earlier dates.

A load only reads its own batch. Per pickup date it stores the batch's trips and its
distance and fares in whole cents; the daily summary is what all loads add up to.
Loading a batch again replaces what it stored before, so nothing counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.parsing import to_cents
from refinery.operators.trips import TRIP_SUMMARY_MODEL, clean_trips, local_ts_sql
from refinery.sources.published import publish, read_partitions, replace_table

_LOADED = "trip_date date, new_trips long, distance_cents long, fare_cents long, load_date date"


def batch_totals(batch: DataFrame) -> DataFrame:
    """Trips, distance and fares of the trips with passengers in a batch, per pickup date (NULL dates form one row)."""
    return clean_trips(batch).groupBy(F.col("lpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("new_trips"),
        F.sum(to_cents("trip_distance")).alias("distance_cents"),
        F.sum(to_cents("fare_amount")).alias("fare_cents"),
    )


def _dollars(cents: Column) -> Column:
    return cents / F.lit(100.0)


def summary_of_loads(loads: DataFrame) -> DataFrame:
    """The daily trip summary over all loads."""
    return loads.groupBy("trip_date").agg(
        F.sum("new_trips").alias("total_trips"), _dollars(F.sum("distance_cents")).alias("total_distance"), _dollars(F.sum("fare_cents")).alias("total_fare")
    )


def load_batch(batch: DataFrame, load_date: dt.date, root: str, database: str) -> DataFrame:
    """Load the reports that arrived on ``load_date`` and return the daily summary, a table of ``database``, read by name."""
    spark = batch.sparkSession
    publish(batch_totals(batch), f"{root}/trip_loads", f"load_date={load_date.isoformat()}")
    return replace_table(summary_of_loads(stored_loads(spark, root)).coalesce(1), f"{database}.{TRIP_SUMMARY_MODEL}", f"{root}/{TRIP_SUMMARY_MODEL}")


def stored_loads(spark: SparkSession, root: str) -> DataFrame:
    """What each load stored, with its ``load_date``."""
    return read_partitions(spark, f"{root}/trip_loads", "load_date", _LOADED)


def summary_revisions(loads: DataFrame) -> DataFrame:
    """Each pickup date's new trips and its summary after every load that held any."""
    so_far = Window.partitionBy("trip_date").orderBy("load_date")
    return loads.select(
        "trip_date", "load_date", "new_trips", F.sum("new_trips").over(so_far).alias("total_trips"),
        _dollars(F.sum("distance_cents").over(so_far)).alias("total_distance"), _dollars(F.sum("fare_cents").over(so_far)).alias("total_fare"),
    )


# Summary revisions with one load per calendar date of arrival.
SUMMARY_REVISIONS_SQL = f"""
WITH loads AS (
  SELECT CAST({local_ts_sql("lpep_pickup_datetime")} AS DATE) AS trip_date, CAST(received_at AS DATE) AS load_date, count(*) AS new_trips,
    sum(CAST(round(trip_distance * 100) AS BIGINT)) AS distance_cents, sum(CAST(round(fare_amount * 100) AS BIGINT)) AS fare_cents
  FROM trip_records_raw WHERE passenger_count > 0 GROUP BY ALL)
SELECT trip_date, load_date, new_trips, sum(new_trips) OVER w AS total_trips,
  sum(distance_cents) OVER w / 100.0 AS total_distance, sum(fare_cents) OVER w / 100.0 AS total_fare
FROM loads WINDOW w AS (PARTITION BY trip_date ORDER BY load_date)
"""
