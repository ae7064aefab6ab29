"""Structured Streaming over trip reports arriving in ``received_at`` order.

Lateness rules are decided per row, from the row alone: a report counts
when it arrives before a deadline derived from its pickup time. They are
therefore plain filters, and the counted and late rows always partition the
input exactly, whatever the micro-batch boundaries.

Aggregations run as Spark streaming aggregates (JVM, partial aggregation in
every task) in update mode. Besides the business key they group on a
window of the arrival time, which carries the watermark: once the watermark
passes an arrival window, Spark evicts that window's state, so state stays
bounded on an endless stream. Each micro-batch's updated rows are written
by ``foreachBatch`` under a folder named by its batch id (the daily summary
also by pickup date); a replayed batch overwrites its own folders, so a
restart never counts a row twice. The final view takes, per key and arrival
window, the row of the latest batch and adds the arrival windows up. The
daily summary's sink also emits each date's final row once, reading only
the previous batch's bookkeeping and the dates it closes, so its per-batch
work does not grow with the age of the stream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.functions.parsing import to_cents
from refinery.operators.trips import TRIP_IDENTITY, pickup_ts
from refinery.sources.published import subfolders

# Trip reports as stored: the schema a file stream of raw reports is read with.
TRIP_RECORD_SCHEMA = (
    "vendor_id int, lpep_pickup_datetime string, lpep_dropoff_datetime string, store_and_fwd_flag string, "
    "ratecode_id int, pu_location_id int, do_location_id int, passenger_count int, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type int, received_at timestamp_ntz"
)


def trip_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of trip reports from Parquet files landing under ``path``, oldest files first.

    By default each micro-batch takes every file that has landed since the
    last one; ``files_per_batch`` caps that (a replay of history in arrival
    order uses 1). Results do not depend on where batches are cut.
    """
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


# ---------------------------------------------------------------- lateness rules

# How long after its pickup day ends a report still counts for that day.
DAILY_LATENESS = dt.timedelta(hours=6)


def daily_deadline(pickup_date) -> F.Column:
    """Midnight ending the pickup date plus six hours, as TIMESTAMP_NTZ."""
    return F.date_add(pickup_date, 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {DAILY_LATENESS.seconds // 3600} HOURS")


def daily_candidates(stream: DataFrame) -> DataFrame:
    """Reports with a readable pickup and passengers, with their pickup date and deadline."""
    ts = pickup_ts()
    return (
        stream.withColumn("_pickup", ts)
        .filter(F.col("_pickup").isNotNull() & (F.col("passenger_count") > 0))
        .withColumn("trip_date", F.col("_pickup").cast("date"))
        .withColumn("_deadline", daily_deadline(F.col("trip_date")))
    )


def on_time_for_daily(stream: DataFrame) -> DataFrame:
    """Reports the daily summary counts: arrived at most six hours after their pickup day ended."""
    return daily_candidates(stream).filter(F.col("received_at") <= F.col("_deadline"))


def late_for_daily(stream: DataFrame) -> DataFrame:
    """Reports past their pickup day's lateness limit, with all fourteen columns unchanged."""
    return daily_candidates(stream).filter(F.col("received_at") > F.col("_deadline")).select(*stream.columns)


def on_time_for_windows(stream: DataFrame, window_minutes: int = 15, lateness_minutes: int = 60) -> DataFrame:
    """Reports whose arrival is at most ``lateness_minutes`` after their pickup window ends."""
    ts = pickup_ts()
    w = F.window(ts, f"{window_minutes} minutes")
    return (
        stream.withColumn("_w", w)
        .filter(F.col("_w").isNotNull())
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "pu_location_id",
            "received_at",
        )
        .filter(F.col("received_at") <= F.col("window_end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    )


# ---------------------------------------------------------------- running queries

@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @property
    def updates(self) -> str:
        return f"{self.output.rstrip('/')}/updates"

    @property
    def clock(self) -> str:
        return f"{self.output.rstrip('/')}/clock"

    @property
    def open(self) -> str:
        return f"{self.output.rstrip('/')}/open"

    @property
    def closed(self) -> str:
        return f"{self.output.rstrip('/')}/closed"

    @property
    def closed_index(self) -> str:
        return f"{self.output.rstrip('/')}/closed_index"


def _read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows earlier micro-batches wrote under ``path`` (nothing before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One batch's folder, or nothing when that batch wrote none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


_UPDATE_SCHEMA = (
    "trips bigint, distance_cents bigint, fare_cents bigint, "
    "deadline timestamp_ntz, last_arrival timestamp_ntz, trip_date date, batch_id int"
)
_CLOCK_SCHEMA = "seen_until timestamp_ntz"
_OPEN_SCHEMA = "trip_date date"
_CLOSED_SCHEMA = (
    "trip_date date, total_trips bigint, total_distance double, total_fare double, batch_id int"
)


def _daily_totals(updates: DataFrame) -> DataFrame:
    """Per date: the sums of all micro-batches."""
    return updates.groupBy("trip_date").agg(
        F.sum("trips").alias("total_trips"),
        (F.sum("distance_cents") / F.lit(100.0)).alias("total_distance"),
        (F.sum("fare_cents") / F.lit(100.0)).alias("total_fare"),
        F.max("deadline").alias("deadline"),
    )


def _write_daily(paths: StreamPaths, disorder_seconds: int):
    """The daily summary's sink: updates, the arrival clock, open dates and dates that just closed.

    Per micro-batch ``n`` it writes, each under its own folder so that a
    replayed batch rewrites exactly the same files:

    * ``updates/trip_date=<d>/batch_id=<n>``: the batch's partial totals,
    * ``clock/batch_id=<n>``: the latest arrival time seen so far,
    * ``open/batch_id=<n>``: dates with counted reports that have not closed,
    * ``closed/batch_id=<n>``: the final row of each date that closed now,
    * ``closed_index/batch_id=<n>``: every date closed so far.

    It reads only batch ``n - 1``'s clock, open and closed lists (a few rows
    per calendar day) and the update folders of the dates it closes, so the
    work per batch does not grow with the stream's volume. A date whose
    reports all arrive after its limit is closed as soon as it is seen.
    """
    def write(reports: DataFrame, batch_id: int) -> None:
        spark = reports.sparkSession
        batch = reports.groupBy("trip_date").agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(to_cents("trip_distance")).alias("distance_cents"),
            F.sum(to_cents("fare_amount")).alias("fare_cents"),
            F.max("_deadline").alias("deadline"),
            F.max("received_at").alias("last_arrival"),
        ).persist()
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("trip_date", "batch_id").parquet(paths.updates)
        )
        touched = [r.trip_date for r in batch.select("trip_date").distinct().collect()]
        seen = batch.agg(F.max("last_arrival")).first()[0]
        batch.unpersist()

        before = _read_folder(spark, f"{paths.clock}/batch_id={batch_id - 1}", _CLOCK_SCHEMA).first()
        clock = max([t for t in (seen, before[0] if before else None) if t is not None], default=None)
        spark.createDataFrame([(clock,)], _CLOCK_SCHEMA).write.mode("overwrite").parquet(f"{paths.clock}/batch_id={batch_id}")

        def closes_before(moment):
            """Dates whose final row is due once arrivals have reached ``moment``."""
            cut = moment - dt.timedelta(seconds=disorder_seconds) - DAILY_LATENESS - dt.timedelta(days=1)
            return lambda d: dt.datetime.combine(d, dt.time()) < cut

        def dates(path):
            return {r.trip_date for r in _read_folder(spark, path, _OPEN_SCHEMA).collect()}

        # Dates closed so far (one row per date, bounded by the calendar):
        # a closed date is never opened again, so its final row is emitted once.
        closed_before = dates(f"{paths.closed_index}/batch_id={batch_id - 1}")
        still_open = dates(f"{paths.open}/batch_id={batch_id - 1}") | (set(touched) - closed_before)
        closing = []
        if clock is not None:
            due = closes_before(clock)
            closing = sorted(d for d in still_open if due(d))
        if closing:
            folders = [f"{paths.updates}/trip_date={d.isoformat()}" for d in closing]
            updates = (
                spark.read.schema(_UPDATE_SCHEMA).option("basePath", paths.updates).parquet(*folders)
                .filter(F.col("batch_id") <= batch_id)
            )
            (
                _daily_totals(updates).drop("deadline")
                .write.mode("overwrite").parquet(f"{paths.closed}/batch_id={batch_id}")
            )

        def write_dates(values, path):
            spark.createDataFrame([(d,) for d in sorted(values)], _OPEN_SCHEMA).write.mode("overwrite").parquet(path)

        write_dates(still_open - set(closing), f"{paths.open}/batch_id={batch_id}")
        write_dates(closed_before | set(closing), f"{paths.closed_index}/batch_id={batch_id}")

    return write


def start_daily_summary(
    stream: DataFrame,
    paths: StreamPaths,
    disorder_seconds: int = 3600,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming daily trip summary (trips, distance and fare per pickup date).

    Whether a report counts depends on its own arrival time alone: each
    micro-batch writes its partial totals and the view adds them up, so reports
    may be read in any order and none is lost. Besides, each date's row is
    written once to ``<output>/closed`` in the micro-batch in which arrivals pass
    its deadline (six hours after the pickup day) by more than
    ``disorder_seconds``; a report read later still is in the view only.
    """
    writer = (
        on_time_for_daily(stream).writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_daily(paths, disorder_seconds))
        .queryName("trip_daily_summary")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_late_quarantine(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append reports that missed their pickup day's lateness limit to their own Parquet dataset."""
    writer = (
        late_for_daily(stream).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).queryName("trip_late_quarantine")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def start_window_counts(
    stream: DataFrame, paths: StreamPaths, window_minutes: int = 15, lateness_minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Start streaming trip counts per pickup zone and pickup window.

    Each micro-batch writes its own counts; the view adds them up. Whether a
    report counts depends on its own arrival time alone, so it may be read in any
    order, and no state is kept.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "window_end", "pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
        counts.write.mode("overwrite").parquet(f"{paths.updates}/batch_id={batch_id}")

    counted = on_time_for_windows(stream, window_minutes, lateness_minutes)
    writer = (
        counted.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint).foreachBatch(write).queryName("trip_window_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_dedup(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct trip once, as it first arrives, to ``<output>/pickup_date=<date>/batch_id=<n>``.

    Two reports are the same trip when all columns but ``received_at`` are
    equal (NULL equal to NULL). Copies within a micro-batch resolve to the
    earliest. What is left is compared with the trips that earlier batches wrote,
    and only with those of the same pickup dates, so the stream keeps no state
    and a batch costs no more after a year. A batch that runs again after a stop
    compares with the same earlier batches and replaces its own files. Trips
    without a readable pickup date share one folder.
    """
    date = F.coalesce(pickup_ts().cast("date").cast("string"), F.lit("none"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        trips = batch.groupBy(*TRIP_IDENTITY).agg(F.min("received_at").alias("received_at")).withColumn("pickup_date", date).persist()
        try:
            dates = {f"pickup_date={row.pickup_date}" for row in trips.select("pickup_date").distinct().collect()}
            folders = [f"{output}/{name}" for name in subfolders(spark, output) if name in dates]
            fresh = trips
            if folders:
                written = spark.read.schema(trips.withColumn("batch_id", F.lit(0)).schema).option("basePath", output).parquet(*folders)
                trip = F.struct(*TRIP_IDENTITY).alias("trip")
                earlier = written.where(F.col("batch_id") < batch_id).select(trip)
                fresh = trips.withColumn("trip", trip).join(earlier, "trip", "left_anti").drop("trip")
            (
                fresh.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "pickup_date")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date", "batch_id").parquet(output)
            )
        finally:
            trips.unpersist()

    output = output.rstrip("/")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).queryName("trip_dedup")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedup_view(spark: SparkSession, output: str) -> DataFrame:
    """The de-duplicated trips written so far: thirteen trip columns and the first arrival."""
    return spark.read.parquet(output).select(*TRIP_IDENTITY, "received_at")


# ---------------------------------------------------------------- final views

def daily_summary_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The daily summary as of the last completed micro-batch, closed or not.

    ``closed`` is true for dates whose final row has been emitted.
    """
    updates = spark.read.schema(_UPDATE_SCHEMA).parquet(paths.updates)
    closed = closed_days(spark, paths).select("trip_date", F.lit(True).alias("closed"))
    return (
        _daily_totals(updates)
        .join(closed, "trip_date", "left")
        .select("trip_date", "total_trips", "total_distance", "total_fare",
                F.coalesce("closed", F.lit(False)).alias("closed"))
    )


def closed_days(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Final rows emitted so far, one per date whose lateness limit has passed."""
    return _read_before(spark, paths.closed, 2**31 - 1, _CLOSED_SCHEMA).drop("batch_id")


def window_counts_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Trip counts per (pickup window, zone) as of the last completed micro-batch."""
    updates = spark.read.parquet(paths.updates)
    return updates.groupBy("window_start", "window_end", "pu_location_id").agg(F.sum("trips").alias("trips"))


# ---------------------------------------------------------------- SQL statements
# The final state of each stream, stated as batch SQL over the whole table.

_PICKUP = (
    "CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) END"
)
_CANDIDATES = f"""
SELECT *, CAST({_PICKUP} AS DATE) AS trip_date,
  CAST(CAST({_PICKUP} AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 6 HOURS AS deadline
FROM trip_records_raw WHERE {_PICKUP} IS NOT NULL AND passenger_count > 0
"""

# Daily summary of reports arriving within six hours after their pickup day.
TRIP_STREAM_DAILY_SUMMARY_SQL = f"""
SELECT trip_date, count(*) AS total_trips,
  CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_distance,
  CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare
FROM ({_CANDIDATES}) c WHERE received_at <= deadline GROUP BY trip_date
"""

# Reports past their pickup day's lateness limit.
TRIP_STREAM_LATE_QUARANTINE_SQL = f"""
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecode_id,
  pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
  total_amount, payment_type, received_at
FROM ({_CANDIDATES}) c WHERE received_at > deadline
"""

# Counts per pickup zone and 15-minute pickup window, reports up to an hour after the window.
TRIP_STREAM_WINDOW_COUNTS_SQL = f"""
WITH w AS (SELECT pu_location_id, received_at, time_bucket(INTERVAL 15 MINUTES, {_PICKUP}) AS window_start
           FROM trip_records_raw WHERE {_PICKUP} IS NOT NULL)
SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, pu_location_id, count(*) AS trips
FROM w WHERE received_at <= window_start + INTERVAL 75 MINUTES
GROUP BY ALL
"""

# Each distinct trip with its earliest arrival.
TRIP_STREAM_DEDUP_SQL = """
SELECT vendor_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecode_id,
  pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
  total_amount, payment_type, min(received_at) AS received_at
FROM trip_records_raw GROUP BY ALL
"""
