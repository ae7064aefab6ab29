"""Streaming jobs replayed over files in arrival order, stopped and restarted midway,
against batch computations of the same rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from refinery.operators.sales_cleaning import clean_sales
from refinery.operators.trips import TRIP_IDENTITY, pickup_ts
from refinery.sources.files import CSV_WRITE_OPTIONS
from refinery.streaming import sales_files as sf
from refinery.streaming import trip_streams as ts
from tests.compare import assert_same_rows


def _chunks_in_order(df, column: str, k: int):
    """Split ``df`` into k frames by equal ranges of ``column`` (micros), in ascending order."""
    micros = F.unix_micros(F.col(column).cast("timestamp"))
    lo, hi = df.agg(F.min(micros), F.max(micros)).first()
    width = max(1, (hi - lo + 1 + k - 1) // k)
    keyed = df.withColumn("_chunk", F.least(F.lit(k - 1), ((micros - F.lit(lo)) / F.lit(width)).cast("int")))
    return [keyed.filter(F.col("_chunk") == i).drop("_chunk") for i in range(k)]


def _land(frames, folder: str, fmt: str = "parquet"):
    """Write each frame as one file into ``folder``, one after another."""
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(frames):
        staging = f"{folder}/../_staging_{os.path.basename(folder)}_{i}"
        writer = frame.coalesce(1).write.mode("overwrite")
        if fmt == "parquet":
            writer.parquet(staging)
        else:
            writer.options(**CSV_WRITE_OPTIONS).csv(staging)
        part = next(p for p in sorted(os.listdir(staging)) if p.startswith("part-"))
        target = f"{folder}/batch-{i:04d}-{part}"
        os.rename(f"{staging}/{part}", target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def odd_trips(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/trip_records_raw.parquet")


def _replay(spark, trips, tmp_path, start, k=8):
    """Land the first half of the chunks, run, then land the rest and run again (a restart)."""
    frames = _chunks_in_order(trips, "received_at", k)
    src = str(tmp_path / "incoming")
    _land(frames[: k // 2], src)
    _run(start(ts.trip_file_stream(spark, src, files_per_batch=1)))
    _land(frames[k // 2:], src)
    _run(start(ts.trip_file_stream(spark, src, files_per_batch=1)))


def test_daily_summary_and_quarantine_partition_the_rows(spark, odd_trips, tmp_path):
    paths = ts.StreamPaths(str(tmp_path / "daily"), str(tmp_path / "ck_daily"))
    late_out, late_ck = str(tmp_path / "late"), str(tmp_path / "ck_late")
    _replay(spark, odd_trips, tmp_path, lambda s: ts.start_daily_summary(s, paths))
    frames = _chunks_in_order(odd_trips, "received_at", 8)
    src2 = str(tmp_path / "incoming2")
    _land(frames, src2)
    _run(ts.start_late_quarantine(ts.trip_file_stream(spark, src2, 2), late_out, late_ck))

    cand = odd_trips.withColumn("p", pickup_ts()).filter(F.col("p").isNotNull() & (F.col("passenger_count") > 0))
    deadline = F.date_add(F.col("p").cast("date"), 1).cast("timestamp_ntz") + F.expr("INTERVAL 6 HOURS")
    on_time = cand.filter(F.col("received_at") <= deadline)
    want = on_time.groupBy(F.col("p").cast("date").alias("trip_date")).agg(
        F.count(F.lit(1)), (F.sum(F.round(F.col("trip_distance") * 100).cast("long")) / 100.0),
        (F.sum(F.round(F.col("fare_amount") * 100).cast("long")) / 100.0),
    )
    got = ts.daily_summary_view(spark, paths).drop("closed")
    assert_same_rows(got.collect(), want.collect())
    # Each date whose deadline passed an hour before the last arrival was emitted once, with its final totals.
    closed = ts.closed_days(spark, paths).collect()
    assert len({r.trip_date for r in closed}) == len(closed)
    last = odd_trips.agg(F.max("received_at")).first()[0]
    due = on_time.select(F.col("p").cast("date").alias("trip_date"), deadline.alias("dl")).distinct().filter(
        F.col("dl") < F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"))
    assert {r.trip_date for r in closed} == {r.trip_date for r in due.collect()}
    final = {r.trip_date: tuple(r)[1:] for r in want.collect()}
    assert all(tuple(r)[1:] == pytest.approx(final[r.trip_date]) for r in closed)
    late = spark.read.parquet(late_out)
    assert late.columns == odd_trips.columns
    assert late.count() + on_time.count() == cand.count()


def test_window_counts_match_batch(spark, odd_trips, tmp_path):
    paths = ts.StreamPaths(str(tmp_path / "win"), str(tmp_path / "ck_win"))
    _replay(spark, odd_trips, tmp_path, lambda s: ts.start_window_counts(s, paths))
    w = F.window(pickup_ts(), "15 minutes")
    want = (
        odd_trips.withColumn("w", w).filter(F.col("w").isNotNull())
        .filter(F.col("received_at") <= F.col("w.end") + F.expr("INTERVAL 60 MINUTES"))
        .groupBy(F.col("w.start"), F.col("w.end"), "pu_location_id").count()
    )
    assert_same_rows(ts.window_counts_view(spark, paths).collect(), want.collect())


def test_dedup_keeps_each_trip_once_at_first_arrival(spark, odd_trips, tmp_path):
    out, ck = str(tmp_path / "dedup"), str(tmp_path / "ck_dedup")
    _replay(spark, odd_trips, tmp_path, lambda s: ts.start_dedup(s, out, ck))
    got = ts.dedup_view(spark, out)
    want = odd_trips.groupBy(*TRIP_IDENTITY).agg(F.min("received_at").alias("received_at")).collect()
    assert_same_rows(got.collect(), want)
    # A stop between writing a batch and noting it down: the last batch runs again, and nothing is written twice.
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ck}/commits/{name}")
    query = ts.start_dedup(ts.trip_file_stream(spark, str(tmp_path / "incoming"), 1), out, ck)
    _run(query)
    assert query.lastProgress["batchId"] == last and not query.lastProgress["stateOperators"]
    assert_same_rows(ts.dedup_view(spark, out).collect(), want)


def test_sales_file_ingest_processes_each_file_once(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/game_sales_raw.parquet")
    parts = raw.randomSplit([1.0] * 6, seed=7)
    src, out, ck = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ck")
    _land(parts[:3], src, fmt="csv")
    _run(sf.start_sales_file_ingest(spark, src, out, ck))
    _run(sf.start_sales_file_ingest(spark, src, out, ck))  # a restart with nothing new
    _land(parts[3:], src, fmt="csv")
    _run(sf.start_sales_file_ingest(spark, src, out, ck))
    assert_same_rows(spark.read.parquet(out).collect(), clean_sales(raw).collect())


def test_a_closed_date_is_never_emitted_twice(spark, tmp_path):
    # Made-up reports: the first file pushes arrivals past 2020-03-01's limit,
    # the second brings a report for that date that arrived long before.
    schema = ts.TRIP_RECORD_SCHEMA
    row = lambda pu, recv: (1, pu, pu, "N", 1, 10, 20, 1, 1.0, 5.0, 0.0, 6.0, 1, dt.datetime.fromisoformat(recv))
    first = spark.createDataFrame([row("2020-03-01 10:00:00", "2020-03-01 10:30:00"),
                                   row("2020-03-02 10:00:00", "2020-03-02 10:00:00")], schema)
    second = spark.createDataFrame([row("2020-03-01 23:00:00", "2020-03-02 05:50:00")], schema)
    src = str(tmp_path / "incoming")
    paths = ts.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _land([first], src)
    _run(ts.start_daily_summary(ts.trip_file_stream(spark, src), paths))
    _land([second], src + "_b")
    os.rename(next(f"{src}_b/{p}" for p in os.listdir(src + "_b") if p.startswith("batch-")), f"{src}/late-arrival.parquet")
    _run(ts.start_daily_summary(ts.trip_file_stream(spark, src), paths))
    closed = [r.trip_date.isoformat() for r in ts.closed_days(spark, paths).collect()]
    assert closed.count("2020-03-01") == 1


def test_results_do_not_depend_on_batch_boundaries(spark, odd_trips, tmp_path):
    frames = _chunks_in_order(odd_trips, "received_at", 6)
    views = []
    for label, per_batch in (("one", 1), ("all", None)):
        src = str(tmp_path / f"in_{label}")
        _land(frames, src)
        paths = ts.StreamPaths(str(tmp_path / f"out_{label}"), str(tmp_path / f"ck_{label}"))
        _run(ts.start_window_counts(ts.trip_file_stream(spark, src, files_per_batch=per_batch), paths))
        views.append(ts.window_counts_view(spark, paths).collect())
    assert_same_rows(views[0], views[1])


def test_a_date_first_seen_after_its_limit_is_closed_once(spark, tmp_path):
    # Made-up reports: arrivals reach 07:30 on 2020-03-03, then the only report
    # for 2020-03-02 arrives, counted (exactly at its 06:00 deadline) but late.
    schema = ts.TRIP_RECORD_SCHEMA
    row = lambda pu, recv: (1, pu, pu, "N", 1, 10, 20, 1, 1.0, 5.0, 0.0, 6.0, 1, dt.datetime.fromisoformat(recv))
    first = spark.createDataFrame([row("2020-03-03 07:00:00", "2020-03-03 07:30:00")], schema)
    second = spark.createDataFrame([row("2020-03-02 12:00:00", "2020-03-03 06:00:00")], schema)
    src = str(tmp_path / "incoming")
    paths = ts.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _land([first], src)
    _run(ts.start_daily_summary(ts.trip_file_stream(spark, src), paths))
    _land([second], src + "_b")
    os.rename(next(f"{src}_b/{p}" for p in os.listdir(src + "_b") if p.startswith("batch-")), f"{src}/late-arrival.parquet")
    _run(ts.start_daily_summary(ts.trip_file_stream(spark, src), paths))
    _run(ts.start_daily_summary(ts.trip_file_stream(spark, src), paths))
    closed = [(r.trip_date.isoformat(), r.total_trips) for r in ts.closed_days(spark, paths).collect()]
    assert closed.count(("2020-03-02", 1)) == 1
    assert [d for d, _ in closed].count("2020-03-02") == 1


def test_reports_read_hours_out_of_order_are_counted(spark, mid_dir, tmp_path):
    report = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet").limit(1)
    for i, arrival in enumerate(["2020-03-01 12:00:00", "2020-03-01 18:00:00", "2020-03-01 13:00:00"]):
        own = report.withColumns({
            "lpep_pickup_datetime": F.lit("2020-03-01 11:50:00"), "passenger_count": F.lit(1), "received_at": F.lit(arrival).cast("timestamp_ntz"),
        })
        own.coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
    stream = spark.readStream.schema(report.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in/*"))
    paths = ts.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    ts.start_daily_summary(stream, paths).awaitTermination()
    assert [r.total_trips for r in ts.daily_summary_view(spark, paths).collect()] == [3]
    paths = ts.StreamPaths(str(tmp_path / "out2"), str(tmp_path / "checkpoint2"))
    ts.start_window_counts(stream, paths, lateness_minutes=600).awaitTermination()
    assert [r.trips for r in ts.window_counts_view(spark, paths).collect()] == [3]
