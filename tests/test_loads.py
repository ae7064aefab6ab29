"""Deliveries loaded side by side, day by day, in several layouts and past failing checks, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from refinery.plans import checked_sales, sales_history, trip_loads
from refinery.plans.trip_jobs import read_trip_layouts
from refinery.sources.layouts import csv_scan_by_name, files_by_layout
from refinery.sources.published import create_database, read_published
from tests.compare import assert_matches_sql, assert_same_rows

SALES = "rank string, name string, platform string, year string, genre string, publisher string, na_sales string, eu_sales string, jp_sales string, other_sales string, global_sales string"


def sales(spark, *rows):
    """Raw rows of (rank, name, year, global sales)."""
    return spark.createDataFrame([(rank, name, "P", year, "G", None, "1", None, "0", "0", total) for rank, name, year, total in rows], SALES)


def test_each_delivery_keeps_its_own_rows(spark, tmp_path):
    history = str(tmp_path)
    load = lambda number, *rows: sales_history.load_delivery(sales(spark, *rows), history, number)
    load(1, ("1", "A", "2001", "2.0"), ("2", "B", "2001", "1.0"), ("3", "C", "2002", None))
    load(2, ("1", "A", " 2001.0 ", "4.0"), ("1", "A", "2003", "0.5"), ("2", "B", "junk", "9"))
    load(3)
    load(4, ("1", "A", "2001", "8.0"))
    want = {(1, 2001): (2, 3.0, None), (1, 2002): (1, None, None), (2, 2001): (1, 4.0, 3.0), (2, 2003): (1, 0.5, None), (4, 2001): (1, 8.0, None)}
    years = lambda: {(r.delivery, r.year): tuple(r)[2:] for r in sales_history.restated_years(sales_history.delivery_history(spark, history)).collect()}
    assert years() == want
    load(1, ("1", "A", "2001", "5.0"))  # again, with fewer rows
    del want[1, 2002]
    assert years() == want | {(1, 2001): (1, 5.0, None), (2, 2001): (1, 4.0, 5.0)}
    load(2)  # again, with none
    assert years() == {(1, 2001): (1, 5.0, None), (4, 2001): (1, 8.0, None)}


def test_restated_years_match_their_statement(spark, odd_dir, tmp_path):
    for number, table in ((1, "game_sales_prior"), (2, "game_sales_raw")):
        sales_history.load_delivery(spark.read.parquet(f"{odd_dir}/{table}.parquet"), str(tmp_path), number)
    assert_matches_sql(sales_history.restated_years(sales_history.delivery_history(spark, str(tmp_path))), odd_dir, sales_history.RESTATED_YEARS_SQL)


TRIPS = "lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count int, trip_distance double, fare_amount double"


def test_late_reports_revise_the_summary_and_count_once(spark, tmp_path):
    root = str(tmp_path)
    create_database(spark, "loads_test", root)
    first, second, third = (dt.date(2020, 3, day) for day in (1, 2, 4))
    batches = {
        first: [("2020-03-01 08:00:00", None, 1, 1.1, 10.0), ("2020-03-01 09:00:00", None, 0, 5.0, 5.0)],
        second: [("2020-03-01 23:00:00", None, 2, 2.2, -3.0), ("2020-03-02 08:00:00", None, 1, None, None), ("junk", None, 1, 1.0, 1.0), ("2020-03-02", None, 1, 1.0, 1.0)],
        third: [("2020-03-02 09:00:00", None, 1, 0.3, 7.5)],
    }
    load = lambda day: trip_loads.load_batch(spark.createDataFrame(batches[day], TRIPS), day, root, "loads_test")
    load(first)
    assert [tuple(r) for r in spark.table("loads_test.fact_trip_summary").collect()] == [(first, 1, 1.1, 10.0)]
    load(second), load(third), load(second)
    assert_same_rows(spark.table("loads_test.fact_trip_summary").collect(), [(first, 2, 3.3, 7.0), (second, 2, 0.3, 7.5), (None, 2, 2.0, 2.0)])
    assert_same_rows(trip_loads.summary_revisions(trip_loads.stored_loads(spark, root)).collect(), [
        (first, first, 1, 1, 1.1, 10.0), (first, second, 1, 2, 3.3, 7.0), (second, second, 1, 1, None, None), (second, third, 1, 2, 0.3, 7.5), (None, second, 2, 2, 2.0, 2.0),
    ])


def test_files_of_several_layouts_are_one_table(spark, tmp_path):
    early, late = tmp_path / "early", tmp_path / "late"
    early.mkdir(), late.mkdir()
    (early / "b.csv").write_text("passenger_count,lpep_pickup_datetime\n1.0,2020-03-01 08:00:00\n,\n")
    (early / "a.csv").write_text("lpep_pickup_datetime,passenger_count\njunk,2\n")
    (early / "empty.csv").write_text("")
    with gzip.open(late / "c.csv.gz", "wt", encoding="utf-8") as file:
        file.write('﻿Fare_Amount,"Passenger_Count",note,received_at\n7.5,3,x,2020-03-21 10:00:00.25\n')
    assert sorted(map(len, files_by_layout(spark, str(tmp_path)))) == [2, 2, 4]
    trips = read_trip_layouts(spark, str(tmp_path))
    assert len(trips.columns) == 14 and trips.schema["vendor_id"].dataType.simpleString() == "int"
    found = trips.select("passenger_count", "lpep_pickup_datetime", "fare_amount", "received_at", "vendor_id").collect()
    assert_same_rows(found, [
        (1, "2020-03-01 08:00:00", None, None, None), (None,) * 5, (2, "junk", None, None, None), (3, None, 7.5, dt.datetime(2020, 3, 21, 10, 0, 0, 250000), None),
    ])
    (tmp_path / "none").mkdir()
    assert csv_scan_by_name(spark, str(tmp_path / "none"), ["a"]).collect() == []


STAGED = "rank long, name string, platform string, year long, genre string, publisher string, na_sales double, eu_sales double, jp_sales double, other_sales double, global_sales double"


def test_rows_that_fail_a_check_are_set_aside_with_every_reason(spark, tmp_path):
    row = lambda rank, name, year, total: (rank, name, "P", year, None, None, 1.0, None, 0.0, 0.0, total)
    rows = [row(1, "A", 2001, 2.0), row(1, "A", 2001, 2.0), row(2, "B", 2001, 1.0), row(2, "b", 2002, None), row(3, "C", 2002, None), row(None, "D", 2002, None), row(None, "E", 2003, 1.0), row(4, "F", 2002, 0.5)]
    create_database(spark, "checked_test", str(tmp_path))
    staged = spark.createDataFrame(rows, STAGED)
    mart = checked_sales.publish_checked_models(spark, staged.union(staged), str(tmp_path), "checked_test").collect()
    assert [tuple(r)[:4] for r in mart] == [(2001, 1, 2.0, 2.0), (2002, 1, 0.5, 0.5)]
    assert {r.name for r in spark.table("checked_test.stg_game_sales_checked").collect()} == {"A", "F"}
    aside = read_published(spark, str(tmp_path), checked_sales.QUARANTINE)
    assert {r.name: r.reasons for r in aside.collect()} == {
        "B": "shared_rank", "b": "missing_global_sales,shared_rank", "C": "missing_global_sales", "D": "missing_rank,missing_global_sales", "E": "missing_rank",
    }


@pytest.mark.parametrize("order", ["rank", "name"])
def test_checked_mart_matches_its_statement(spark, odd_dir, tmp_path, order):
    from refinery.operators.sales_models import staged_sales

    create_database(spark, f"checked_{order}", str(tmp_path))
    mart = checked_sales.publish_checked_models(spark, staged_sales(spark, odd_dir).orderBy(F.desc(order)), str(tmp_path), f"checked_{order}")
    assert_matches_sql(mart, odd_dir, checked_sales.CHECKED_MART_SQL, ordered=True)
