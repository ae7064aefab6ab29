"""Demand queries against their SQL statements and rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from refinery.operators import trip_demand as td
from refinery.operators.trips import TRIP_COLUMNS
from refinery.sources.tables import TAXI_ZONES, TRIP_RECORDS_RAW, read_table
from tests.compare import assert_matches_sql, assert_same_rows


def details(spark, tables_dir):
    return td.trip_details(read_table(spark, tables_dir, TRIP_RECORDS_RAW), read_table(spark, tables_dir, TAXI_ZONES))


CASES = {
    "trip_zone_pair_growth": (td.trip_zone_pair_growth_query, td.TRIP_ZONE_PAIR_GROWTH_SQL),
    "trip_peak_load": (td.trip_peak_load_query, td.TRIP_PEAK_LOAD_SQL),
    "trip_next_fare_wait": (td.trip_next_fare_wait_query, td.TRIP_NEXT_FARE_WAIT_SQL),
    "trip_zone_demand_grid": (td.trip_zone_demand_grid_query, td.TRIP_ZONE_DEMAND_GRID_SQL),
    "trip_details": (details, td.TRIP_DETAILS_SQL),
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_matches_sql(query(spark, d), d, sql)


def trips(spark, rows):
    """Made-up reports from (pickup, dropoff, pickup zone, dropoff zone, arrival minute)."""
    schema = (
        "vendor_id int, lpep_pickup_datetime string, lpep_dropoff_datetime string, store_and_fwd_flag string, ratecode_id int, "
        "pu_location_id int, do_location_id int, passenger_count int, trip_distance double, fare_amount double, tip_amount double, "
        "total_amount double, payment_type int, received_at timestamp_ntz"
    )
    made = [(1, up, off, None, 1, a, b, 1, 1.0, 5.0, 0.0, 5.0, 1, dt.datetime(2020, 3, 9, 12, minute)) for up, off, a, b, minute in rows]
    frame = spark.createDataFrame(made, schema)
    assert tuple(frame.columns) == TRIP_COLUMNS
    return frame


def test_peak_load_across_midnight(spark):
    raw = trips(spark, [
        ("2020-03-02 08:00:00", "2020-03-02 09:00:00", 1, 2, 0),
        ("2020-03-02 08:30:00", "2020-03-02 09:30:00", 1, 2, 0),
        ("2020-03-02 08:30:00", "2020-03-02 09:30:00", 1, 2, 5),  # sent again
        ("2020-03-02 09:00:00", "2020-03-02 09:00:00", 1, 2, 0),  # no length
        ("2020-03-02 23:50:00", "2020-03-03 00:10:00", 1, 2, 0),
        ("2020-03-03 00:05:00", "2020-03-04 00:00:00", 1, 2, 0),  # over as the next day starts
        ("2020-03-05 00:00:00", "2020-03-06 00:00:00", 1, 2, 0),  # a whole day
        ("junk", "2020-03-02 08:45:00", 1, 2, 0),
    ])
    assert_same_rows(td.trip_peak_load(raw).collect(), [
        (dt.date(2020, 3, 2), 2, dt.datetime(2020, 3, 2, 8, 30)),
        (dt.date(2020, 3, 3), 2, dt.datetime(2020, 3, 3, 0, 5)),
    ])


def test_pairs_that_lost_all_trips_show_up(spark):
    monday, sunday, next_week = "2020-03-02 08:00:00", "2020-03-08 23:00:00", "2020-03-09 00:00:00"
    raw = trips(spark, [(monday, None, 1, 2, 0), (sunday, None, 1, 2, 0), (next_week, None, 3, 4, 0), ("2020-03-09", None, 1, 2, 0)])
    assert_same_rows(td.trip_zone_pair_growth(raw).collect(), [
        (1, 2, dt.date(2020, 3, 2), 2, 0, 2, None, 2),
        (1, 2, dt.date(2020, 3, 9), 0, 2, -2, -1.0, 1),
        (3, 4, dt.date(2020, 3, 9), 1, 0, 1, None, 1),
    ])


def test_details_keep_trips_to_unknown_zones(spark):
    raw = trips(spark, [("2020-03-02 08:00:00", "2020-03-02 08:30:00", 1, 9, 7), ("2020-03-02 08:00:00", "2020-03-02 08:30:00", 1, 9, 3)])
    zones = spark.createDataFrame([(1, "A", "X")], "location_id int, zone string, borough string")
    (row,) = td.trip_details(raw, zones).collect()
    assert (row.duration_minutes, row.pickup_borough, row.pickup_zone, row.dropoff_zone, row.received_at.minute) == (30.0, "X", "A", None, 3)


def test_waits_reach_into_later_dates(spark):
    raw = trips(spark, [
        ("2020-03-02 08:00:00", "2020-03-02 09:00:00", 1, 2, 0),
        ("2020-03-02 08:00:00", "2020-03-02 09:00:00", 1, 2, 5),  # sent again
        ("2020-03-02 08:10:00", "2020-03-02 09:20:00", 1, 2, 0),
        ("2020-03-02 09:20:00", "2020-03-02 09:50:00", 2, 1, 0),  # as the dropoff before ends
        ("2020-03-02 09:30:00", "2020-03-02 09:30:00", 2, 1, 0),  # no length
        ("2020-03-02 23:00:00", "2020-03-02 23:30:00", 1, 2, 0),
        ("2020-03-05 00:30:00", "2020-03-05 09:10:00", 2, 2, 0),  # nobody follows
    ])
    assert_same_rows(td.trip_next_fare_wait(raw).collect(), [(2, 9, 3, 2, 10.0), (1, 9, 1, 1, 790.0), (2, 23, 1, 1, 2940.0)])


def test_waits_look_ahead_in_one_pass(spark, capsys):
    # A frame that ends with its partition is gone through again for every row.
    td.trip_next_fare_wait(trips(spark, [("2020-03-02 08:00:00", "2020-03-02 09:00:00", 1, 2, 0)])).explain(True)
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_grid_has_quiet_hours_and_unknown_dates(spark):
    raw = trips(spark, [
        ("2020-03-02 23:10:00", None, 1, 2, 0), ("2020-03-02 23:10:00", None, 1, 2, 5), ("2020-03-03 00:10:00", None, 9, 2, 0),
        ("2020-03-09 23:59:59", None, 1, 2, 0), ("2020-03-09", None, 1, 2, 0),
    ])
    rows = td.trip_zone_demand_grid(raw, spark.createDataFrame([(1,), (5,)], "location_id int")).collect()
    found = {(r.location_id, r.hour_start.day, r.hour_start.hour): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) == 3 * 3 * 24 and sum(r.trips for r in rows) == 3
    assert found[1, 2, 23] == (1, 0, None, None) and found[1, 2, 0] == (0, None, None, None)
    assert found[1, 3, 0] == (0, 1, 0, None) and found[9, 3, 0] == (1, 0, 0, None)
    assert found[1, 3, 23] == (0, 0, 1, None) and found[1, 9, 23] == (1, 0, None, 1) and found[5, 9, 0] == (0, None, None, 0)
