"""Analytic views of trip reports: daily and zone summaries, flows, durations,
payments, outliers, duplicates and rankings.

Scale notes. Every summary groups on a small key (date, hour, zone, vendor,
payment type) and runs as a partial hash aggregate inside the scan stage, so
the hot pickup zone (about a tenth of all trips) is collapsed before any
shuffle. Zone names are attached after aggregation, to at most one row per
zone and key, from a zone list that is broadcast only after a size check.
Rolling and share computations first reduce to one row per date or zone and
run their window over that handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.joins import broadcast_if_bounded
from refinery.functions.parsing import cents_sum, hours_between, minutes_between, to_cents
from refinery.operators.trips import TRIP_COLUMNS, TRIP_IDENTITY, local_ts_sql, cents_sum_sql, with_trip_times
from refinery.sources.tables import TAXI_ZONES, TRIP_RECORDS_RAW, read_table


def _zone_names(zones: DataFrame, id_name: str, *cols: str) -> DataFrame:
    """The zone list keyed by ``id_name``, broadcast after a size check."""
    picked = zones.select(F.col("location_id").alias(id_name), *cols)
    return broadcast_if_bounded(picked)


# ---------------------------------------------------------------- summaries

def trip_daily_zone_summary(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, passengers, fares and totals per pickup date and pickup borough.

    Aggregated first per (date, zone), then re-aggregated per borough after
    the zone lookup; cent sums are exact, so the two-step total is exact.
    """
    per_zone = (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "pu_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum(to_cents("fare_amount")).alias("fare_cents"),
            F.sum(to_cents("total_amount")).alias("total_cents"),
        )
    )
    named = per_zone.join(_zone_names(zones, "pu_location_id", "borough"), "pu_location_id", "left")
    return named.groupBy("pickup_date", "borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("passengers").cast("bigint").alias("passengers"),
        (F.sum("fare_cents") / F.lit(100.0)).alias("total_fare"),
        (F.sum("total_cents") / F.lit(100.0)).alias("total_amount"),
    )


def trip_hourly_demand(raw: DataFrame) -> DataFrame:
    """Trips and mean passengers per pickup date and hour of day."""
    return (
        with_trip_times(raw)
        .filter(F.col("pickup_ts").isNotNull())
        .groupBy("pickup_date", F.hour("pickup_ts").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("avg_passengers"))
    )


def trip_od_flows(raw: DataFrame) -> DataFrame:
    """Trips, mean distance and total charged per (pickup zone, dropoff zone)."""
    return raw.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        cents_sum("total_amount").alias("total_amount"),
    )


def trip_borough_flows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fares between pickup and dropoff boroughs (zone pairs first, then boroughs)."""
    pairs = raw.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_cents("fare_amount")).alias("fare_cents")
    )
    pu = _zone_names(zones, "pu_location_id", F.col("borough").alias("pu_borough"))
    do = _zone_names(zones, "do_location_id", F.col("borough").alias("do_borough"))
    named = pairs.join(pu, "pu_location_id", "left").join(do, "do_location_id", "left")
    return named.groupBy("pu_borough", "do_borough").agg(
        F.sum("trips").alias("trips"), (F.sum("fare_cents") / F.lit(100.0)).alias("total_fare")
    )


def trip_vendor_daily_summary(raw: DataFrame) -> DataFrame:
    """Trips, distance and total charged per vendor and pickup date."""
    return (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("vendor_id", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            cents_sum("trip_distance").alias("total_distance"),
            cents_sum("total_amount").alias("total_amount"),
        )
    )


def trip_payment_summary(raw: DataFrame) -> DataFrame:
    """Trips, fares, tips and the tip rate (over trips with a positive fare) per payment type."""
    paid = F.col("fare_amount") > 0
    return raw.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        cents_sum("fare_amount").alias("total_fare"),
        cents_sum("tip_amount").alias("total_tip"),
        F.try_divide(
            F.sum(F.when(paid, F.coalesce(to_cents("tip_amount"), F.lit(0)))),
            F.sum(F.when(paid, to_cents("fare_amount"))),
        ).alias("tip_rate"),
    )


def trip_passenger_distribution(raw: DataFrame) -> DataFrame:
    """Trips and share of all trips per recorded passenger count (NULL and 0 included)."""
    counts = raw.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def trip_distance_histogram(raw: DataFrame) -> DataFrame:
    """Trips and mean fare per one-mile bin; 20 holds longer trips, -1 negative distances."""
    d = F.col("trip_distance")
    bin_ = F.when(d < 0, -1).when(d >= 20, 20).otherwise(F.floor(d)).cast("int")
    return raw.groupBy(bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def zone_trip_share(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Each pickup zone's trips and share of all trips, with its name and borough."""
    counts = raw.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    shared = counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))
    return shared.join(_zone_names(zones, "pu_location_id", "zone", "borough"), "pu_location_id", "left").select(
        "pu_location_id", "zone", "borough", "trips", "share"
    )


# ---------------------------------------------------------------- times

def trip_duration_stats(raw: DataFrame) -> DataFrame:
    """Per pickup date: timed trips, non-positive durations, mean and longest positive duration."""
    timed = with_trip_times(raw).filter(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    minutes = minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (
        timed.withColumn("minutes", minutes)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            F.count_if(F.col("minutes") <= 0).alias("nonpositive"),
            F.avg(F.when(F.col("minutes") > 0, F.col("minutes"))).alias("avg_minutes"),
            F.max(F.when(F.col("minutes") > 0, F.col("minutes"))).alias("max_minutes"),
        )
    )


def trip_late_arrivals(raw: DataFrame, late_hours: float = 3.0) -> DataFrame:
    """Per pickup date: reports with a dropoff, those arriving over ``late_hours`` after it, and the longest delay."""
    timed = with_trip_times(raw).filter(F.col("dropoff_ts").isNotNull())
    delay = hours_between(F.col("dropoff_ts"), F.col("received_at").cast("timestamp_ntz"))
    return (
        timed.withColumn("delay", delay)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("delay") > late_hours).alias("late_reports"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def trip_rolling_7day_counts(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per pickup date: its trips and the trips of the ``days`` calendar days ending that day.

    The range frame is on the day number, so days without trips count 0.
    """
    daily = (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    frame = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(frame))


def zone_daily_fare_median(raw: DataFrame) -> DataFrame:
    """Exact median fare per pickup zone and pickup date (mean of the middle two when even).

    ``percentile`` keeps a value-to-count map per group and merges the maps
    across tasks, so a hot zone costs memory in its distinct fares, not in
    its rows.
    """
    return (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull() & F.col("fare_amount").isNotNull())
        .groupBy("pu_location_id", "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.percentile("fare_amount", F.lit(0.5)).alias("median_fare"))
    )


# ---------------------------------------------------------------- anomalies

def trip_fare_outliers(raw: DataFrame) -> DataFrame:
    """Rows with a negative fare, a fare over $1000, or over $50 a mile (first reason wins)."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    reason = (
        F.when(fare < 0, "negative")
        .when(fare > 1000, "huge")
        .when((dist >= 0.1) & (F.try_divide(fare, dist) > 50), "per_mile")
    )
    return (
        raw.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("vendor_id", "lpep_pickup_datetime", "pu_location_id", "trip_distance",
                "fare_amount", "total_amount", "received_at", "reason")
    )


def trip_speed_anomalies(raw: DataFrame, max_mph: float = 80.0, max_hours: float = 24.0) -> DataFrame:
    """Rows whose average speed exceeds ``max_mph`` or that last ``max_hours`` or longer."""
    timed = with_trip_times(raw).filter(F.col("dropoff_ts") > F.col("pickup_ts"))
    hours = hours_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (
        timed.withColumn("hours", hours)
        .withColumn("mph", F.try_divide(F.col("trip_distance"), F.col("hours")))
        .filter((F.col("hours") >= max_hours) | (F.col("mph") > max_mph))
        .select("lpep_pickup_datetime", "lpep_dropoff_datetime", "pu_location_id",
                "do_location_id", "trip_distance", "hours", "mph")
    )


def trip_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Per pickup text: reports received more than once, and trips resent with a new arrival time.

    The rows are shuffled once, hash-partitioned on the thirteen columns
    that identify a trip. That partitioning already clusters both the
    distinct reports (all fourteen columns) and the distinct trips, so both
    reductions run inside the same tasks with no further exchange; only the
    per-pickup totals, combined map-side, cross the network again. Keying
    the shuffle on the whole trip keeps a common pickup time (or NULL) from
    landing in one task.
    """
    by_trip = raw.repartition(*[F.col(c) for c in TRIP_IDENTITY])
    reports = by_trip.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    trips = reports.groupBy(*TRIP_IDENTITY).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("reports")
    )
    return (
        trips.groupBy("lpep_pickup_datetime")
        .agg(
            (F.sum("rows") - F.sum("reports")).alias("extra_reports"),
            (F.sum("reports") - F.count(F.lit(1))).alias("extra_trips"),
        )
        .filter((F.col("extra_reports") > 0) | (F.col("extra_trips") > 0))
    )


# ---------------------------------------------------------------- rankings

def top_pickup_zones_per_day(raw: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest pickup zones of each pickup date (ties by zone id), with names."""
    counts = (
        with_trip_times(raw)
        .filter(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "pu_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = Window.partitionBy("pickup_date").orderBy(F.desc("trips"), F.asc("pu_location_id"))
    top = counts.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= k)
    return top.join(_zone_names(zones, "pu_location_id", "zone", "borough"), "pu_location_id", "left").select(
        "pickup_date", "pos", "pu_location_id", "zone", "borough", "trips"
    )


def trip_zone_hour_profile(raw: DataFrame) -> DataFrame:
    """Per pickup zone, the share of its trips (with a readable pickup time) in each hour of the day.

    Counts per (zone, hour) come from a map-side combined aggregate; the
    zone total is a window over those at most 24 rows per zone, so the
    shares of a zone add to 1 and a busy zone never lands in one task.
    """
    counts = (
        with_trip_times(raw)
        .filter(F.col("pickup_ts").isNotNull())
        .groupBy("pu_location_id", F.hour("pickup_ts").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    zone_total = F.sum("trips").over(Window.partitionBy("pu_location_id"))
    return counts.withColumn("share", F.col("trips") / zone_total)


def trip_zone_coverage(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone, for every zone of the lookup and every id seen in trips.

    Zones of the lookup without trips show 0 and 0; ids found in trips but
    missing from the lookup show NULL names. Both counts are map-side
    combined aggregates, so the joins run on at most one row per zone.
    """
    pickups = raw.groupBy(F.col("pu_location_id").alias("pu_id")).agg(F.count(F.lit(1)).alias("pickups"))
    dropoffs = raw.groupBy(F.col("do_location_id").alias("do_id")).agg(F.count(F.lit(1)).alias("dropoffs"))
    # A missing id is one group of its own on both sides, hence the null-safe match.
    seen = pickups.join(dropoffs, pickups["pu_id"].eqNullSafe(dropoffs["do_id"]), "full_outer").select(
        F.coalesce("pu_id", "do_id").alias("location_id"), "pickups", "dropoffs"
    )
    named = zones.select("location_id", "zone", "borough").join(seen, "location_id", "full_outer")
    return named.select(
        F.col("location_id").cast("int").alias("location_id"), "zone", "borough",
        F.coalesce("pickups", F.lit(0)).alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).alias("dropoffs"),
    )


# ---------------------------------------------------------------- queries

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_RECORDS_RAW)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_ZONES)


def trip_daily_zone_summary_query(spark, tables_dir):
    return trip_daily_zone_summary(_raw(spark, tables_dir), _zones(spark, tables_dir))


def trip_hourly_demand_query(spark, tables_dir):
    return trip_hourly_demand(_raw(spark, tables_dir))


def trip_od_flows_query(spark, tables_dir):
    return trip_od_flows(_raw(spark, tables_dir))


def trip_borough_flows_query(spark, tables_dir):
    return trip_borough_flows(_raw(spark, tables_dir), _zones(spark, tables_dir))


def trip_vendor_daily_summary_query(spark, tables_dir):
    return trip_vendor_daily_summary(_raw(spark, tables_dir))


def trip_payment_summary_query(spark, tables_dir):
    return trip_payment_summary(_raw(spark, tables_dir))


def trip_passenger_distribution_query(spark, tables_dir):
    return trip_passenger_distribution(_raw(spark, tables_dir))


def trip_distance_histogram_query(spark, tables_dir):
    return trip_distance_histogram(_raw(spark, tables_dir))


def zone_trip_share_query(spark, tables_dir):
    return zone_trip_share(_raw(spark, tables_dir), _zones(spark, tables_dir))


def trip_duration_stats_query(spark, tables_dir):
    return trip_duration_stats(_raw(spark, tables_dir))


def trip_late_arrivals_query(spark, tables_dir):
    return trip_late_arrivals(_raw(spark, tables_dir))


def trip_rolling_7day_counts_query(spark, tables_dir):
    return trip_rolling_7day_counts(_raw(spark, tables_dir))


def zone_daily_fare_median_query(spark, tables_dir):
    return zone_daily_fare_median(_raw(spark, tables_dir))


def trip_fare_outliers_query(spark, tables_dir):
    return trip_fare_outliers(_raw(spark, tables_dir))


def trip_speed_anomalies_query(spark, tables_dir):
    return trip_speed_anomalies(_raw(spark, tables_dir))


def trip_exact_duplicates_query(spark, tables_dir):
    return trip_exact_duplicates(_raw(spark, tables_dir))


def trip_zone_hour_profile_query(spark, tables_dir):
    return trip_zone_hour_profile(_raw(spark, tables_dir))


def trip_zone_coverage_query(spark, tables_dir):
    return trip_zone_coverage(_raw(spark, tables_dir), _zones(spark, tables_dir))


def top_pickup_zones_per_day_query(spark, tables_dir):
    return top_pickup_zones_per_day(_raw(spark, tables_dir), _zones(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

_P = local_ts_sql("lpep_pickup_datetime")
_D = local_ts_sql("lpep_dropoff_datetime")
_TIMED = f"(SELECT *, {_P} AS pickup_ts, {_D} AS dropoff_ts, CAST({_P} AS DATE) AS pickup_date FROM trip_records_raw) t"

# Daily totals per pickup borough.
TRIP_DAILY_ZONE_SUMMARY_SQL = f"""
SELECT pickup_date, z.borough, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
  {cents_sum_sql('fare_amount')} AS total_fare, {cents_sum_sql('total_amount')} AS total_amount
FROM {_TIMED} LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id
WHERE pickup_date IS NOT NULL GROUP BY pickup_date, z.borough
"""

# Hourly demand.
TRIP_HOURLY_DEMAND_SQL = f"""
SELECT pickup_date, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips,
  avg(passenger_count) AS avg_passengers
FROM {_TIMED} WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""

# Zone-pair flows.
TRIP_OD_FLOWS_SQL = f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, avg(trip_distance) AS avg_distance,
  {cents_sum_sql('total_amount')} AS total_amount
FROM trip_records_raw GROUP BY ALL
"""

# Borough-pair flows.
TRIP_BOROUGH_FLOWS_SQL = f"""
SELECT pz.borough AS pu_borough, dz.borough AS do_borough, count(*) AS trips,
  {cents_sum_sql('fare_amount')} AS total_fare
FROM trip_records_raw t
LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
GROUP BY ALL
"""

# Per vendor and day.
TRIP_VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT vendor_id, pickup_date, count(*) AS trips,
  {cents_sum_sql('trip_distance')} AS total_distance, {cents_sum_sql('total_amount')} AS total_amount
FROM {_TIMED} WHERE pickup_date IS NOT NULL GROUP BY ALL
"""

# Per payment type.
TRIP_PAYMENT_SUMMARY_SQL = f"""
SELECT payment_type, count(*) AS trips,
  {cents_sum_sql('fare_amount')} AS total_fare, {cents_sum_sql('tip_amount')} AS total_tip,
  CAST(sum(coalesce(CAST(tip_amount AS DECIMAL(18,2)), 0)) FILTER (WHERE fare_amount > 0) AS DOUBLE)
    / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE fare_amount > 0) AS DOUBLE) AS tip_rate
FROM trip_records_raw GROUP BY ALL
"""

# Passenger count distribution.
TRIP_PASSENGER_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM trip_records_raw GROUP BY ALL
"""

# Distance histogram.
TRIP_DISTANCE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN trip_distance < 0 THEN -1 WHEN trip_distance >= 20 THEN 20
                 ELSE floor(trip_distance) END AS INTEGER) AS bin,
  count(*) AS trips, avg(fare_amount) AS avg_fare
FROM trip_records_raw GROUP BY 1
"""

# Pickup zone shares.
ZONE_TRIP_SHARE_SQL = """
WITH c AS (SELECT pu_location_id, count(*) AS trips FROM trip_records_raw GROUP BY 1)
SELECT c.pu_location_id, z.zone, z.borough, trips, trips / sum(trips) OVER () AS share
FROM c LEFT JOIN taxi_zones z ON c.pu_location_id = z.location_id
"""

# Durations per pickup date.
TRIP_DURATION_STATS_SQL = f"""
WITH d AS (SELECT pickup_date, epoch_us(dropoff_ts - pickup_ts) / 60e6 AS minutes
           FROM {_TIMED} WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL)
SELECT pickup_date, count(*) AS timed_trips, count(*) FILTER (WHERE minutes <= 0) AS nonpositive,
  avg(minutes) FILTER (WHERE minutes > 0) AS avg_minutes, max(minutes) FILTER (WHERE minutes > 0) AS max_minutes
FROM d GROUP BY 1
"""

# Late arrivals per pickup date.
TRIP_LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT pickup_date, epoch_us(received_at - dropoff_ts) / 3600e6 AS delay
           FROM {_TIMED} WHERE dropoff_ts IS NOT NULL)
SELECT pickup_date, count(*) AS reports, count(*) FILTER (WHERE delay > 3) AS late_reports,
  max(delay) AS max_delay_hours
FROM d GROUP BY 1
"""

# Rolling seven-day counts.
TRIP_ROLLING_7DAY_COUNTS_SQL = f"""
WITH d AS (SELECT pickup_date, count(*) AS trips FROM {_TIMED} WHERE pickup_date IS NOT NULL GROUP BY 1)
SELECT pickup_date, trips,
  CAST(sum(trips) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM d
"""

# Exact median fare per zone and day.
ZONE_DAILY_FARE_MEDIAN_SQL = f"""
SELECT pu_location_id, pickup_date, count(*) AS trips, median(fare_amount) AS median_fare
FROM {_TIMED} WHERE pickup_date IS NOT NULL AND fare_amount IS NOT NULL GROUP BY 1, 2
"""

# Fare outliers.
TRIP_FARE_OUTLIERS_SQL = """
SELECT vendor_id, lpep_pickup_datetime, pu_location_id, trip_distance, fare_amount, total_amount, received_at,
  CASE WHEN fare_amount < 0 THEN 'negative' WHEN fare_amount > 1000 THEN 'huge'
       WHEN trip_distance >= 0.1 AND fare_amount / trip_distance > 50 THEN 'per_mile' END AS reason
FROM trip_records_raw
WHERE fare_amount < 0 OR fare_amount > 1000 OR (trip_distance >= 0.1 AND fare_amount / trip_distance > 50)
"""

# Speed anomalies.
TRIP_SPEED_ANOMALIES_SQL = f"""
WITH d AS (SELECT *, epoch_us(dropoff_ts - pickup_ts) / 3600e6 AS hours FROM {_TIMED} WHERE dropoff_ts > pickup_ts)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id, trip_distance,
  hours, trip_distance / hours AS mph
FROM d WHERE hours >= 24 OR trip_distance / hours > 80
"""

# Repeated reports and resent trips per pickup text.
TRIP_EXACT_DUPLICATES_SQL = f"""
WITH r AS (SELECT {', '.join(TRIP_COLUMNS)}, count(*) AS copies FROM trip_records_raw GROUP BY ALL),
t AS (SELECT {', '.join(TRIP_IDENTITY)}, sum(copies) AS n_rows, count(*) AS reports FROM r GROUP BY ALL)
SELECT lpep_pickup_datetime, CAST(sum(n_rows) - sum(reports) AS BIGINT) AS extra_reports,
  CAST(sum(reports) - count(*) AS BIGINT) AS extra_trips
FROM t GROUP BY 1 HAVING sum(n_rows) - sum(reports) > 0 OR sum(reports) - count(*) > 0
"""

# Five busiest pickup zones per day.
TOP_PICKUP_ZONES_PER_DAY_SQL = f"""
WITH c AS (SELECT pickup_date, pu_location_id, count(*) AS trips FROM {_TIMED}
           WHERE pickup_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pu_location_id) AS INTEGER) AS pos FROM c)
SELECT pickup_date, pos, r.pu_location_id, z.zone, z.borough, trips
FROM r LEFT JOIN taxi_zones z ON r.pu_location_id = z.location_id WHERE pos <= 5
"""

# Pickups and dropoffs per zone, zones without trips included.
TRIP_ZONE_COVERAGE_SQL = """
WITH p AS (SELECT pu_location_id AS location_id, count(*) AS pickups FROM trip_records_raw GROUP BY 1),
d AS (SELECT do_location_id AS location_id, count(*) AS dropoffs FROM trip_records_raw GROUP BY 1),
s AS (SELECT coalesce(p.location_id, d.location_id) AS location_id, pickups, dropoffs
      FROM p FULL OUTER JOIN d ON p.location_id IS NOT DISTINCT FROM d.location_id)
SELECT CAST(coalesce(z.location_id, s.location_id) AS INTEGER) AS location_id, z.zone, z.borough,
  coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs
FROM taxi_zones z FULL OUTER JOIN s ON z.location_id = s.location_id
"""

# Hour-of-day shares of each pickup zone's trips.
TRIP_ZONE_HOUR_PROFILE_SQL = f"""
WITH c AS (SELECT pu_location_id, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trips
           FROM {_TIMED} WHERE pickup_ts IS NOT NULL GROUP BY 1, 2)
SELECT pu_location_id, pickup_hour, trips, trips / sum(trips) OVER (PARTITION BY pu_location_id) AS share
FROM c
"""
