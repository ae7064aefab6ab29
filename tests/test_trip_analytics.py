"""Trip cleaning, staging, validation and analytics against their SQL statements."""

from __future__ import annotations

import pytest

from refinery.operators import trip_analytics as ta
from refinery.operators import trips as tr
from tests.compare import assert_matches_sql, assert_same_rows

CASES = {
    "trip_staging": (tr.trip_staging_query, tr.TRIP_STAGING_SQL),
    "daily_trip_summary": (tr.daily_trip_summary_query, tr.DAILY_TRIP_SUMMARY_SQL),
    "trip_quality_report": (tr.trip_quality_report_query, tr.TRIP_QUALITY_REPORT_SQL),
    "trip_invalid_records": (tr.trip_invalid_records_query, tr.TRIP_INVALID_RECORDS_SQL),
    "trip_valid_records": (tr.trip_valid_records_query, tr.TRIP_VALID_RECORDS_SQL),
    "trip_daily_zone_summary": (ta.trip_daily_zone_summary_query, ta.TRIP_DAILY_ZONE_SUMMARY_SQL),
    "trip_hourly_demand": (ta.trip_hourly_demand_query, ta.TRIP_HOURLY_DEMAND_SQL),
    "trip_od_flows": (ta.trip_od_flows_query, ta.TRIP_OD_FLOWS_SQL),
    "trip_borough_flows": (ta.trip_borough_flows_query, ta.TRIP_BOROUGH_FLOWS_SQL),
    "trip_vendor_daily_summary": (ta.trip_vendor_daily_summary_query, ta.TRIP_VENDOR_DAILY_SUMMARY_SQL),
    "trip_payment_summary": (ta.trip_payment_summary_query, ta.TRIP_PAYMENT_SUMMARY_SQL),
    "trip_passenger_distribution": (ta.trip_passenger_distribution_query, ta.TRIP_PASSENGER_DISTRIBUTION_SQL),
    "trip_distance_histogram": (ta.trip_distance_histogram_query, ta.TRIP_DISTANCE_HISTOGRAM_SQL),
    "zone_trip_share": (ta.zone_trip_share_query, ta.ZONE_TRIP_SHARE_SQL),
    "trip_duration_stats": (ta.trip_duration_stats_query, ta.TRIP_DURATION_STATS_SQL),
    "trip_late_arrivals": (ta.trip_late_arrivals_query, ta.TRIP_LATE_ARRIVALS_SQL),
    "trip_rolling_7day_counts": (ta.trip_rolling_7day_counts_query, ta.TRIP_ROLLING_7DAY_COUNTS_SQL),
    "zone_daily_fare_median": (ta.zone_daily_fare_median_query, ta.ZONE_DAILY_FARE_MEDIAN_SQL),
    "trip_fare_outliers": (ta.trip_fare_outliers_query, ta.TRIP_FARE_OUTLIERS_SQL),
    "trip_speed_anomalies": (ta.trip_speed_anomalies_query, ta.TRIP_SPEED_ANOMALIES_SQL),
    "trip_exact_duplicates": (ta.trip_exact_duplicates_query, ta.TRIP_EXACT_DUPLICATES_SQL),
    "top_pickup_zones_per_day": (ta.top_pickup_zones_per_day_query, ta.TOP_PICKUP_ZONES_PER_DAY_SQL),
    "trip_zone_coverage": (ta.trip_zone_coverage_query, ta.TRIP_ZONE_COVERAGE_SQL),
    "trip_zone_hour_profile": (ta.trip_zone_hour_profile_query, ta.TRIP_ZONE_HOUR_PROFILE_SQL),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_matches_sql(fn(spark, d), d, sql, rel=1e-9)


def test_time_text_rules(spark):
    # Hand-made time texts covering each accepted and rejected shape.
    texts = [
        ("2020-03-01 08:00:00", "2020-03-01"),
        ("2020-03-01 23:59:59", "2020-03-01"),
        ("2020-03-01", None),
        ("2020-03-01 08:00:00.5", None),
        ("2020-03-01T08:00:00", None),
        ("2020/03/01 08:00:00", None),
        ("junk", None),
        ("N/A", None),
        ("2020-02-30 08:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "lpep_pickup_datetime string")
    got = df.select("lpep_pickup_datetime", tr.pickup_ts().cast("date").alias("d")).collect()
    assert_same_rows(got, texts)


def test_clean_trips_keeps_types_and_passengers(spark):
    # Hand-made trip reports: one kept, one with no passengers, one with unreadable dropoff.
    raw = spark.createDataFrame(
        [
            (1, "2020-03-01 23:50:00", "2020-03-02 00:10:00", 2, 4.0),
            (2, "2020-03-02 09:00:00", "2020-03-02 09:05:00", 0, 0.5),
            (2, "2020-03-02 11:00:00", "junk", 3, 1.0),
            (1, "2020-03-02 10:00:00", "2020-03-02 10:30:00", None, 6.0),
        ],
        "vendor_id int, lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count int, trip_distance double",
    )
    cleaned = tr.clean_trips(raw)
    assert [f.dataType.simpleString() for f in cleaned.schema.fields] == ["int", "date", "date", "int", "double"]
    rows = sorted((r.vendor_id, str(r.lpep_pickup_datetime), str(r.lpep_dropoff_datetime)) for r in cleaned.collect())
    assert rows == [(1, "2020-03-01", "2020-03-02"), (2, "2020-03-02", "None")]


def test_durations_ignore_session_time_zone(spark):
    # A trip across a daylight-saving change lasts its wall-clock length.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame(
            [("2020-03-08 01:30:00", "2020-03-08 03:30:00")], "lpep_pickup_datetime string, lpep_dropoff_datetime string"
        )
        timed = tr.with_trip_times(raw)
        from refinery.functions.parsing import minutes_between
        from pyspark.sql import functions as F

        assert timed.select(minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_valid_and_invalid_partition_the_rows(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/trip_records_raw.parquet")
    zones = spark.read.parquet(f"{odd_dir}/taxi_zones.parquet")
    assert tr.valid_trip_records(raw, zones).count() + tr.invalid_trip_records(raw, zones).count() == raw.count()


def test_zone_coverage_keeps_one_row_for_a_missing_id(spark):
    raw = spark.createDataFrame([(1, 2), (None, 2), (3, None), (None, None)], "pu_location_id int, do_location_id int")
    zones = spark.createDataFrame([(1, "A", "X"), (9, "Z", "Y")], "location_id int, zone string, borough string")
    got = {r.location_id: (r.pickups, r.dropoffs) for r in ta.trip_zone_coverage(raw, zones).collect()}
    assert got == {1: (1, 0), 2: (0, 2), 3: (1, 0), 9: (0, 0), None: (2, 2)}
