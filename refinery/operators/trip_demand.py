"""Demand over time: routes gaining or losing trips, the fleet's peak load, and the trip table analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.parsing import minutes_between
from refinery.operators.trips import TRIP_IDENTITY, TRIPS_TIMED_SQL, filter_positive_passengers, with_trip_times
from refinery.sources.tables import TAXI_ZONES, TRIP_RECORDS_RAW, read_table


def trip_zone_pair_growth(raw: DataFrame) -> DataFrame:
    """Trips per pickup-dropoff pair and week (Monday to Sunday) against the calendar week before.

    A pair has a row in every week in which any pair has a trip, if it has one
    itself in that week or the week before, so a route that lost all its trips
    shows up. ``days_seen`` counts the week's dates with trips, which tells
    partial weeks. Trips are counted once per pair and date, before anything else.
    """
    pair = ("pu_location_id", "do_location_id")
    daily = (
        with_trip_times(raw).where("pickup_date IS NOT NULL")
        .groupBy(*pair, "pickup_date").agg(F.count("*").alias("trips"))
        .withColumn("week_start", F.trunc("pickup_date", "week"))
    )
    weeks = daily.groupBy("week_start").agg(F.count_distinct("pickup_date").alias("days_seen"))
    # Each count stands in its own week and, as the count before, in the next.
    both = F.inline(F.array(
        F.struct(F.col("week_start"), F.col("trips"), F.lit(0).cast("bigint").alias("prev_trips")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("bigint").alias("trips"), F.col("trips").alias("prev_trips")),
    ))
    weekly = daily.select(*pair, both).groupBy(*pair, "week_start").agg(F.sum("trips").alias("trips"), F.sum("prev_trips").alias("prev_trips"))
    change = F.col("trips") - F.col("prev_trips")
    return weekly.join(weeks, "week_start").select(
        *pair, "week_start", "trips", "prev_trips", change.alias("change"),
        F.when(F.col("prev_trips") > 0, change / F.col("prev_trips")).alias("growth"), "days_seen",
    )


def trip_peak_load(raw: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one moment, and the earliest such moment.

    A trip is under way from its pickup, inclusive, to its dropoff, exclusive.
    Trips without both times, or of no or negative length or a day and more,
    don't count; a report sent again changes nothing. Starts and ends are summed
    per second first, so a date's running total has at most 86,400 rows however
    many trips there are.
    """
    trips = with_trip_times(raw.select(*TRIP_IDENTITY).distinct()).where("dropoff_ts > pickup_ts AND dropoff_ts < pickup_ts + INTERVAL 24 HOURS")
    next_date = F.date_add("pickup_date", 1)
    midnight = next_date.cast("timestamp_ntz")

    def step(date, at, change):
        return F.struct(date.alias("service_date"), at.alias("at"), F.lit(change).alias("change"))

    steps = F.array(
        step(F.col("pickup_date"), F.col("pickup_ts"), 1),
        F.when(F.col("dropoff_ts") < midnight, step(F.col("pickup_date"), F.col("dropoff_ts"), -1)),
        F.when(F.col("dropoff_ts") > midnight, step(next_date, midnight, 1)),
        F.when(F.col("dropoff_ts") > midnight, step(next_date, F.col("dropoff_ts"), -1)),
    )
    per_second = (
        trips.select(F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("step")).select("step.*")
        .groupBy("service_date", "at").agg(F.sum("change").alias("change"))
    )
    so_far = F.sum("change").over(Window.partitionBy("service_date").orderBy("at"))
    return per_second.withColumn("under_way", so_far).groupBy("service_date").agg(
        F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at")
    )


def trip_details(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip with passengers once, with real times, duration and the zone and borough names at both ends.

    A resent report differs only in its arrival time; the earliest is kept.
    Unreadable times and unknown zones give nulls, and the trip stays.
    """
    once = filter_positive_passengers(raw).groupBy(*TRIP_IDENTITY).agg(F.min("received_at").alias("received_at"))

    def names(end: str) -> DataFrame:
        return zones.select(F.col("location_id").alias(f"{end}_location_id"), F.col("borough").alias(f"{end}_borough"), F.col("zone").alias(f"{end}_zone"))

    return (
        with_trip_times(once).join(names("pu"), "pu_location_id", "left").join(names("do"), "do_location_id", "left")
        .select(
            "pickup_date", F.col("pickup_ts").alias("pickup_datetime"), F.col("dropoff_ts").alias("dropoff_datetime"),
            minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")).alias("duration_minutes"),
            "pu_location_id", F.col("pu_borough").alias("pickup_borough"), F.col("pu_zone").alias("pickup_zone"),
            "do_location_id", F.col("do_borough").alias("dropoff_borough"), F.col("do_zone").alias("dropoff_zone"),
            "vendor_id", "store_and_fwd_flag", "ratecode_id", "passenger_count", "trip_distance",
            "fare_amount", "tip_amount", "total_amount", "payment_type", "received_at",
        )
    )


def trip_next_fare_wait(raw: DataFrame) -> DataFrame:
    """Per zone and hour of dropoff, how long it takes until the next pickup in that zone.

    Trips need both times, in order; a report sent again changes nothing. Pickups
    and dropoffs are summed per zone and second first, so a zone's date has at most
    86,400 rows, however busy the zone is. They are passed once from the last to the
    first, with the next pickup carried along. After a date's last pickup, the
    first one of a later date follows.
    """
    moment = lambda zone, at, picked, dropped: F.struct(F.col(zone).alias("zone"), F.col(at).alias("at"), F.lit(picked).alias("picked"), F.lit(dropped).alias("dropped"))

    def ends(reports: DataFrame) -> DataFrame:
        """The pickup and the dropoff of each report as a row each."""
        both = F.array(moment("pu_location_id", "pickup_ts", 1, 0), moment("do_location_id", "dropoff_ts", 0, 1))
        return with_trip_times(reports).where("dropoff_ts > pickup_ts").select(F.inline(both))

    date, pickup = F.col("at").cast("date").alias("date"), F.when(F.col("picked") == 1, F.col("at"))
    moments = (
        ends(raw.select(*TRIP_IDENTITY).distinct())
        .groupBy("zone", "at").agg(F.max("picked").alias("picked"), F.sum("dropped").alias("dropped"))
        .withColumns({"date": date, "pickup": pickup})
    )
    after = Window.partitionBy("zone").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    # Reports sent again don't change a date's first pickup.
    later = ends(raw).groupBy("zone", date).agg(F.min(pickup).alias("first")).select("zone", "date", F.min("first").over(after).alias("later"))
    ahead = Window.partitionBy("zone", "date").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waits = (
        moments.withColumn("next", F.min("pickup").over(ahead)).where("dropped > 0").join(later, ["zone", "date"])
        .withColumn("wait", minutes_between(F.col("at"), F.coalesce("next", "later")))
    )
    return waits.groupBy(F.col("zone").alias("do_location_id"), F.hour("at").alias("dropoff_hour")).agg(
        F.sum("dropped").alias("dropoffs"),
        F.sum(F.when(F.col("wait").isNotNull(), F.col("dropped")).otherwise(0)).alias("followed"),
        F.percentile("wait", 0.5, F.col("dropped")).alias("median_wait_minutes"),
    )


def trip_zone_demand_grid(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per zone and hour, hours without trips included, beside those an hour, a day and a week before.

    The grid has all zones of the lookup and all others with a pickup, and every
    hour of the dates on which any trip starts. Demand on a date without any trip
    is unknown, thus null. A report sent again changes nothing.
    """
    trips = with_trip_times(raw.select(*TRIP_IDENTITY).distinct()).where("pickup_ts IS NOT NULL")
    hour_of = lambda date, hour: F.col(date).cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    counts = trips.groupBy(F.col("pu_location_id").alias("location_id"), "pickup_date", F.hour("pickup_ts").alias("hour")).agg(F.count("*").alias("n"))
    counts = counts.select("location_id", hour_of("pickup_date", F.col("hour")).alias("hour_start"), "n", "pickup_date")

    # Each count stands in its own hour and, as earlier demand, in three later ones.
    names = {"trips": 0, "trips_hour_before": 1, "trips_day_before": 24, "trips_week_before": 168}
    stands = F.array(*(F.struct((F.col("hour_start") + F.make_dt_interval(hours=F.lit(h))).alias("hour_start"), F.lit(h).alias("shift"), "n") for h in names.values()))
    demand = counts.select("location_id", F.inline(stands)).groupBy("location_id", "hour_start").agg(
        *(F.sum(F.when(F.col("shift") == h, F.col("n"))).alias(name) for name, h in names.items())
    )

    dates = counts.select(F.col("pickup_date").alias("date")).distinct()
    seen = lambda days, name: dates.select(F.date_add("date", days).alias("date"), F.lit(True).alias(name))
    calendar = (
        dates.join(seen(1, "day_known"), "date", "left").join(seen(7, "week_known"), "date", "left")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(hour_of("date", F.col("hour")).alias("hour_start"), ((F.col("hour") > 0) | F.col("day_known")).alias("hour_known"), "day_known", "week_known")
    )
    places = zones.select("location_id").union(counts.select("location_id")).where("location_id IS NOT NULL").distinct()
    # The result is the product of zones and hours itself; trips only join it once counted.
    grid = places.crossJoin(calendar).join(demand, ["location_id", "hour_start"], "left")
    known = lambda name, flag: F.when(F.col(flag), F.coalesce(name, F.lit(0))).alias(name)
    return grid.select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).alias("trips"),
        known("trips_hour_before", "hour_known"), known("trips_day_before", "day_known"), known("trips_week_before", "week_known"),
    )


def trip_zone_pair_growth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_zone_pair_growth(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def trip_peak_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_peak_load(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def trip_next_fare_wait_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_next_fare_wait(read_table(spark, tables_dir, TRIP_RECORDS_RAW))


def trip_zone_demand_grid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_zone_demand_grid(read_table(spark, tables_dir, TRIP_RECORDS_RAW), read_table(spark, tables_dir, TAXI_ZONES))


# Weekly trips per zone pair against the week before.
TRIP_ZONE_PAIR_GROWTH_SQL = f"""
WITH d AS (
  SELECT pu_location_id AS pu, do_location_id AS dz, pickup_date, CAST(date_trunc('week', pickup_date) AS DATE) AS week_start
  FROM ({TRIPS_TIMED_SQL}) t WHERE pickup_date IS NOT NULL),
w AS (SELECT week_start, count(DISTINCT pickup_date) AS days_seen FROM d GROUP BY week_start),
p AS (SELECT pu, dz, week_start, count(*) AS n FROM d GROUP BY ALL),
k AS (SELECT pu, dz, week_start FROM p UNION SELECT pu, dz, week_start + 7 FROM p),
r AS (
  SELECT k.*, days_seen, coalesce(own.n, 0) AS trips, coalesce(before.n, 0) AS prev_trips
  FROM k JOIN w USING (week_start)
  LEFT JOIN p own ON own.pu = k.pu AND own.dz = k.dz AND own.week_start = k.week_start
  LEFT JOIN p before ON before.pu = k.pu AND before.dz = k.dz AND before.week_start = k.week_start - 7)
SELECT pu AS pu_location_id, dz AS do_location_id, week_start, trips, prev_trips, trips - prev_trips AS change,
  CASE WHEN prev_trips > 0 THEN (trips - prev_trips) / prev_trips END AS growth, days_seen
FROM r
"""

# The fleet's peak load per date.
TRIP_PEAK_LOAD_SQL = f"""
WITH t AS (
  SELECT DISTINCT * EXCLUDE (received_at), CAST(CAST(dropoff_ts AS DATE) AS TIMESTAMP) AS midnight FROM ({TRIPS_TIMED_SQL}) x
  WHERE dropoff_ts > pickup_ts AND dropoff_ts < pickup_ts + INTERVAL 24 HOUR),
e AS (
  SELECT pickup_ts AS moment, 1 AS change FROM t
  UNION ALL SELECT dropoff_ts, -1 FROM t WHERE dropoff_ts > midnight
  UNION ALL SELECT midnight, 1 FROM t WHERE midnight > pickup_ts AND dropoff_ts > midnight),
n AS (SELECT moment, sum(change) AS change FROM e GROUP BY moment),
l AS (SELECT CAST(moment AS DATE) AS service_date, moment, sum(change) OVER (PARTITION BY CAST(moment AS DATE) ORDER BY moment) AS level FROM n)
SELECT service_date, CAST(level AS BIGINT) AS peak_trips, moment AS peak_at
FROM l QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY level DESC, moment) = 1
"""

# Each trip with passengers once, with names at both ends.
TRIP_DETAILS_SQL = f"""
WITH t AS (
  SELECT * EXCLUDE (received_at), min(received_at) AS received_at
  FROM ({TRIPS_TIMED_SQL}) x WHERE passenger_count > 0 GROUP BY ALL)
SELECT pickup_date, pickup_ts AS pickup_datetime, dropoff_ts AS dropoff_datetime,
  epoch_us(dropoff_ts - pickup_ts) / 60e6 AS duration_minutes,
  pu_location_id, p.borough AS pickup_borough, p.zone AS pickup_zone,
  do_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
  vendor_id, store_and_fwd_flag, ratecode_id, passenger_count, trip_distance,
  fare_amount, tip_amount, total_amount, payment_type, received_at
FROM t LEFT JOIN taxi_zones p ON p.location_id = pu_location_id LEFT JOIN taxi_zones d ON d.location_id = do_location_id
"""

# Time from each dropoff to the next pickup in the same zone.
TRIP_NEXT_FARE_WAIT_SQL = f"""
WITH t AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ({TRIPS_TIMED_SQL}) x WHERE dropoff_ts > pickup_ts),
p AS (SELECT DISTINCT pu_location_id AS zone, pickup_ts AS moment FROM t)
SELECT do_location_id, CAST(hour(dropoff_ts) AS INT) AS dropoff_hour, count(*) AS dropoffs, count(moment) AS followed,
  median(epoch_us(moment - dropoff_ts) / 60e6) AS median_wait_minutes
FROM t ASOF LEFT JOIN p ON p.zone = t.do_location_id AND t.dropoff_ts <= p.moment
GROUP BY ALL
"""

# Hourly trips per zone, quiet hours included, beside earlier demand.
TRIP_ZONE_DEMAND_GRID_SQL = f"""
WITH t AS (SELECT DISTINCT * EXCLUDE (received_at) FROM ({TRIPS_TIMED_SQL}) x WHERE pickup_ts IS NOT NULL),
c AS (SELECT pu_location_id AS z, date_trunc('hour', pickup_ts) AS h, count(*) AS n FROM t GROUP BY ALL),
d AS (SELECT DISTINCT pickup_date AS day FROM t),
g AS (
  SELECT z, CAST(day AS TIMESTAMP) + to_hours(i) AS h
  FROM (SELECT location_id AS z FROM taxi_zones UNION SELECT z FROM c) places, d, range(24) hours(i))
SELECT g.z AS location_id, g.h AS hour_start, coalesce(c.n, 0) AS trips,
  CASE WHEN CAST(g.h - INTERVAL 1 HOUR AS DATE) IN (SELECT day FROM d) THEN coalesce(c1.n, 0) END AS trips_hour_before,
  CASE WHEN CAST(g.h - INTERVAL 24 HOUR AS DATE) IN (SELECT day FROM d) THEN coalesce(c2.n, 0) END AS trips_day_before,
  CASE WHEN CAST(g.h - INTERVAL 168 HOUR AS DATE) IN (SELECT day FROM d) THEN coalesce(c3.n, 0) END AS trips_week_before
FROM g LEFT JOIN c ON c.z = g.z AND c.h = g.h
LEFT JOIN c c1 ON c1.z = g.z AND c1.h = g.h - INTERVAL 1 HOUR
LEFT JOIN c c2 ON c2.z = g.z AND c2.h = g.h - INTERVAL 24 HOUR
LEFT JOIN c c3 ON c3.z = g.z AND c3.h = g.h - INTERVAL 168 HOUR
"""
