"""Cleaning, staging, the daily summary and validation of taxi trip records.

Trip reports carry their pickup and dropoff times as text. Only text of
exactly the form ``yyyy-MM-dd HH:mm:ss`` is a time; anything else is NULL
and the row stays. All money and distance sums are exact on the cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.joins import broadcast_if_bounded
from refinery.functions.parsing import cents_sum, parse_local_date, parse_local_timestamp
from refinery.operators.quality import ModelChecks, quality_report
from refinery.sources.tables import TAXI_ZONES, TRIP_RECORDS_RAW, read_table

# The fourteen columns of a trip report, in delivery order.
TRIP_COLUMNS = (
    "vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "ratecode_id", "pu_location_id", "do_location_id", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "total_amount", "payment_type", "received_at",
)
# Everything that identifies a trip; a resend differs only in received_at.
TRIP_IDENTITY = TRIP_COLUMNS[:-1]
# The six columns of the trip staging model.
STAGED_TRIP_COLUMNS = (
    "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "fare_amount", "total_amount",
)
# Zone ids that stand for unknown places.
UNKNOWN_ZONE_IDS = (264, 265)


def pickup_ts() -> Column:
    """The pickup time text read as a local timestamp, else NULL."""
    return parse_local_timestamp(F.col("lpep_pickup_datetime"))


def dropoff_ts() -> Column:
    """The dropoff time text read as a local timestamp, else NULL."""
    return parse_local_timestamp(F.col("lpep_dropoff_datetime"))


def _unknown_zone(id_column: str, known_flag: str) -> Column:
    return F.col(known_flag).isNull() | F.col(id_column).isin(*UNKNOWN_ZONE_IDS)


def with_trip_times(raw: DataFrame) -> DataFrame:
    """Add ``pickup_ts``, ``dropoff_ts`` (TIMESTAMP_NTZ or NULL) and ``pickup_date``."""
    return raw.withColumns({"pickup_ts": pickup_ts(), "dropoff_ts": dropoff_ts()}).withColumn(
        "pickup_date", F.col("pickup_ts").cast("date")
    )


def timestamp_to_date(df: DataFrame, columns=("lpep_pickup_datetime", "lpep_dropoff_datetime")) -> DataFrame:
    """Replace time text columns in place with their calendar dates (NULL when unreadable)."""
    return df.withColumns({c: parse_local_date(F.col(c)) for c in columns})


def filter_positive_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Keep rows carrying at least one passenger; NULL, zero and negative are dropped."""
    return df.filter(F.col(column) > 0)


def clean_trips(raw: DataFrame) -> DataFrame:
    """Trip reports with dates for times, keeping only trips with passengers.

    Every other column keeps its value and type. There is no shuffle: the
    passenger filter reaches the Parquet scan and the date parsing fuses
    into the same stage.
    """
    return timestamp_to_date(filter_positive_passengers(raw))


def stage_trips(cleaned: DataFrame) -> DataFrame:
    """The trip staging model: six columns, the ``lpep_`` prefix dropped."""
    return cleaned.select(
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "passenger_count", "trip_distance", "fare_amount", "total_amount",
    )


def daily_trip_summary(staged: DataFrame) -> DataFrame:
    """Trips, distance and fares per pickup date (NULL dates form one row)."""
    return staged.groupBy(F.col("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        cents_sum("trip_distance").alias("total_distance"),
        cents_sum("fare_amount").alias("total_fare"),
    )


TRIP_STAGING_MODEL = "stg_trips"
TRIP_SUMMARY_MODEL = "fact_trip_summary"


def trip_checks(staged: DataFrame, summary: DataFrame) -> list[ModelChecks]:
    """Not-null checks on the six staged columns and on the summary's date."""
    return [
        ModelChecks(TRIP_STAGING_MODEL, staged, not_null=STAGED_TRIP_COLUMNS),
        ModelChecks(TRIP_SUMMARY_MODEL, summary, not_null=("trip_date",)),
    ]


def trip_quality_report(staged: DataFrame, summary: DataFrame) -> DataFrame:
    return quality_report(trip_checks(staged, summary))


INVALID_REASONS = (
    "bad_pickup", "bad_dropoff", "dropoff_before_pickup", "no_passengers",
    "negative_distance", "negative_fare", "unknown_zone",
)


def trip_validation(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip report with ``reasons``: the failed rules joined by ',' (empty when valid).

    The zone list is broadcast after a size check, so the trip rows are
    never shuffled for the lookup, however skewed the pickup zones are.
    """
    known = broadcast_if_bounded(zones.select(F.col("location_id").alias("_zone")).distinct())
    pu_known = known.select(F.col("_zone").alias("_pu"), F.lit(True).alias("_pu_known"))
    do_known = known.select(F.col("_zone").alias("_do"), F.lit(True).alias("_do_known"))
    pick, drop = pickup_ts(), dropoff_ts()
    checked = (
        raw.join(pu_known, raw["pu_location_id"] == pu_known["_pu"], "left")
        .join(do_known, F.col("do_location_id") == do_known["_do"], "left")
    )
    reasons = F.concat_ws(
        ",",
        F.when(pick.isNull(), F.lit("bad_pickup")),
        F.when(drop.isNull(), F.lit("bad_dropoff")),
        F.when(drop < pick, F.lit("dropoff_before_pickup")),
        F.when(F.col("passenger_count").isNull() | (F.col("passenger_count") <= 0), F.lit("no_passengers")),
        F.when(F.col("trip_distance") < 0, F.lit("negative_distance")),
        F.when(F.col("fare_amount") < 0, F.lit("negative_fare")),
        F.when(
            _unknown_zone("pu_location_id", "_pu_known") | _unknown_zone("do_location_id", "_do_known"),
            F.lit("unknown_zone"),
        ),
    )
    return checked.select(*[F.col(c) for c in raw.columns], reasons.alias("reasons"))


def invalid_trip_records(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip reports failing at least one validation rule, unchanged, with all their reasons."""
    return trip_validation(raw, zones).filter(F.col("reasons") != "")


def valid_trip_records(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip reports passing every validation rule, unchanged."""
    return trip_validation(raw, zones).filter(F.col("reasons") == "").drop("reasons")


# ---------------------------------------------------------------- queries

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_RECORDS_RAW)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_ZONES)


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_trips(clean_trips(_raw(spark, tables_dir)))


def trip_staging_query(spark, tables_dir):
    return staged_trips(spark, tables_dir)


def daily_trip_summary_query(spark, tables_dir):
    return daily_trip_summary(staged_trips(spark, tables_dir))


def trip_quality_report_query(spark, tables_dir):
    staged = staged_trips(spark, tables_dir)
    return trip_quality_report(staged, daily_trip_summary(staged))


def trip_invalid_records_query(spark, tables_dir):
    return invalid_trip_records(_raw(spark, tables_dir), _zones(spark, tables_dir))


def trip_valid_records_query(spark, tables_dir):
    return valid_trip_records(_raw(spark, tables_dir), _zones(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def local_ts_sql(column: str) -> str:
    """SQL for a time text column read as a local timestamp, else NULL."""
    return f"CASE WHEN regexp_full_match({column}, '{_TS_RE}') THEN TRY_CAST({column} AS TIMESTAMP) END"


def cents_sum_sql(column: str) -> str:
    return f"CAST(sum(CAST({column} AS DECIMAL(18,2))) AS DOUBLE)"


# Trip rows with parsed times.
TRIPS_TIMED_SQL = f"""
SELECT *, {local_ts_sql('lpep_pickup_datetime')} AS pickup_ts,
  {local_ts_sql('lpep_dropoff_datetime')} AS dropoff_ts,
  CAST({local_ts_sql('lpep_pickup_datetime')} AS DATE) AS pickup_date
FROM trip_records_raw
"""

# The trip staging model.
TRIP_STAGING_SQL = f"""
SELECT CAST({local_ts_sql('lpep_pickup_datetime')} AS DATE) AS pickup_datetime,
  CAST({local_ts_sql('lpep_dropoff_datetime')} AS DATE) AS dropoff_datetime,
  passenger_count, trip_distance, fare_amount, total_amount
FROM trip_records_raw WHERE passenger_count > 0
"""

# The daily trip summary over staged trips.
DAILY_TRIP_SUMMARY_SQL = f"""
SELECT pickup_datetime AS trip_date, count(*) AS total_trips,
  {cents_sum_sql('trip_distance')} AS total_distance, {cents_sum_sql('fare_amount')} AS total_fare
FROM ({TRIP_STAGING_SQL}) s GROUP BY pickup_datetime
"""

# The seven trip checks.
TRIP_QUALITY_REPORT_SQL = f"""
WITH s AS ({TRIP_STAGING_SQL}), m AS (SELECT pickup_datetime AS trip_date FROM s GROUP BY 1),
r AS (
  SELECT 'stg_trips' AS model, 'pickup_datetime' AS column_name, count(*) FILTER (WHERE pickup_datetime IS NULL) AS failures FROM s
  UNION ALL SELECT 'stg_trips', 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM s
  UNION ALL SELECT 'stg_trips', 'passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM s
  UNION ALL SELECT 'stg_trips', 'trip_distance', count(*) FILTER (WHERE trip_distance IS NULL) FROM s
  UNION ALL SELECT 'stg_trips', 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM s
  UNION ALL SELECT 'stg_trips', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM s
  UNION ALL SELECT 'fact_trip_summary', 'trip_date', count(*) FILTER (WHERE trip_date IS NULL) FROM m)
SELECT model, column_name, 'not_null' AS check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

# Trip reports failing validation, with reasons.
TRIP_INVALID_RECORDS_SQL = f"""
WITH t AS ({TRIPS_TIMED_SQL}), z AS (SELECT DISTINCT location_id FROM taxi_zones),
r AS (
  SELECT t.*, concat_ws(',',
    CASE WHEN pickup_ts IS NULL THEN 'bad_pickup' END,
    CASE WHEN dropoff_ts IS NULL THEN 'bad_dropoff' END,
    CASE WHEN dropoff_ts < pickup_ts THEN 'dropoff_before_pickup' END,
    CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'no_passengers' END,
    CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
    CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
    CASE WHEN pu_location_id NOT IN (SELECT location_id FROM z) OR pu_location_id IN (264, 265)
           OR do_location_id NOT IN (SELECT location_id FROM z) OR do_location_id IN (264, 265)
         THEN 'unknown_zone' END) AS reasons
  FROM t)
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecode_id,
  pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
  total_amount, payment_type, received_at, reasons
FROM r WHERE reasons <> ''
"""

# The trip cleaning job's output: dates for times, only trips with passengers.
CLEANED_TRIPS_SQL = f"""
SELECT vendor_id, CAST({local_ts_sql('lpep_pickup_datetime')} AS DATE) AS lpep_pickup_datetime,
  CAST({local_ts_sql('lpep_dropoff_datetime')} AS DATE) AS lpep_dropoff_datetime,
  store_and_fwd_flag, ratecode_id, pu_location_id, do_location_id, passenger_count, trip_distance,
  fare_amount, tip_amount, total_amount, payment_type, received_at
FROM trip_records_raw WHERE passenger_count > 0
"""

# Trip reports passing every validation rule, unchanged.
TRIP_VALID_RECORDS_SQL = f"""
WITH t AS ({TRIPS_TIMED_SQL}), z AS (SELECT DISTINCT location_id FROM taxi_zones)
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecode_id,
  pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
  total_amount, payment_type, received_at
FROM t
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts >= pickup_ts
  AND passenger_count > 0 AND (trip_distance >= 0 OR trip_distance IS NULL)
  AND (fare_amount >= 0 OR fare_amount IS NULL)
  AND pu_location_id IN (SELECT location_id FROM z) AND pu_location_id NOT IN (264, 265)
  AND do_location_id IN (SELECT location_id FROM z) AND do_location_id NOT IN (264, 265)
"""
