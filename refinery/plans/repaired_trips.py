"""Trip models that pass every check, because times in other notations are read and unusable reports are set aside.

The plain trip job reads one notation of a time and leaves the others null. Here a
date alone, slashes, a ``T`` and fractions of a second are read as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.parsing import parse_local_date
from refinery.operators.quality import quality_gate
from refinery.operators.trips import (
    TRIP_STAGING_MODEL,
    TRIP_SUMMARY_MODEL,
    cents_sum_sql,
    daily_trip_summary,
    filter_positive_passengers,
    local_ts_sql,
    stage_trips,
)
from refinery.plans.trip_jobs import check_trip_models
from refinery.sources.published import publish, replace_table

QUARANTINE = "quarantined_trips"
REPAIRED = "_repaired"
TIMES = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
# A date with dashes or slashes, alone or followed by a time of day.
_DATE = r"[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_TIME = r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?"


def read_date(text: Column) -> Column:
    """The date of a time text in any notation of the feed, else NULL."""
    return F.when(text.rlike(rf"^{_DATE}{_TIME}\z"), F.replace(F.left(text, F.lit(10)), F.lit("/"), F.lit("-")).try_cast("date"))


def usable_trip() -> Column:
    """Whether a report has both dates, distance, fare and total; never NULL."""
    present = [read_date(F.col(c)).isNotNull() for c in TIMES] + [F.col(c).isNotNull() for c in ("trip_distance", "fare_amount", "total_amount")]
    return F.array_min(F.array(*present))


def publish_repaired_models(spark: SparkSession, raw: DataFrame, root: str, database: str) -> DataFrame:
    """Publish staging and daily summary of the usable reports with passengers, and return the summary with repairs counted.

    The tables are named like the plain models with ``_repaired`` added. The other
    reports with passengers are published beside them, unchanged. The gate raises
    if one of the seven checks fails on what was published. ``repaired_trips``
    counts the reports with a time that the plain job cannot read.
    """
    trips = filter_positive_passengers(raw)
    publish(trips.where(~usable_trip()), root, QUARANTINE)
    usable = trips.where(usable_trip())
    staging, summary = TRIP_STAGING_MODEL + REPAIRED, TRIP_SUMMARY_MODEL + REPAIRED
    staged = stage_trips(usable.withColumns({c: read_date(F.col(c)) for c in TIMES}))
    kept = replace_table(staged, f"{database}.{staging}", f"{root}/{staging}")
    daily = replace_table(daily_trip_summary(kept), f"{database}.{summary}", f"{root}/{summary}")
    quality_gate(check_trip_models(spark, f"{database}.{staging}", f"{database}.{summary}"))

    unread = parse_local_date(F.col(TIMES[0])).isNull() | parse_local_date(F.col(TIMES[1])).isNull()
    repaired = usable.where(unread).groupBy(read_date(F.col(TIMES[0])).alias("trip_date")).agg(F.count("*").alias("repaired_trips"))
    return daily.join(repaired, "trip_date", "left").select(
        "trip_date", "total_trips", F.coalesce("repaired_trips", F.lit(0)).alias("repaired_trips"), "total_distance", "total_fare"
    )


def _date_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_DATE}{_TIME}') THEN TRY_CAST(replace(left({column}, 10), '/', '-') AS DATE) END"


# The daily summary over usable reports, with those the plain job cannot date.
REPAIRED_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, {_date_sql(TIMES[0])} AS picked, {_date_sql(TIMES[1])} AS dropped,
    {local_ts_sql(TIMES[0])} IS NULL OR {local_ts_sql(TIMES[1])} IS NULL AS repaired
  FROM trip_records_raw WHERE passenger_count > 0)
SELECT picked AS trip_date, count(*) AS total_trips, count(*) FILTER (WHERE repaired) AS repaired_trips,
  {cents_sum_sql('trip_distance')} AS total_distance, {cents_sum_sql('fare_amount')} AS total_fare
FROM t
WHERE picked IS NOT NULL AND dropped IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND total_amount IS NOT NULL
GROUP BY picked
"""
