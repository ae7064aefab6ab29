"""Trip models from times in several notations, on rows worked out by hand and against the SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.plans import repaired_trips
from refinery.sources.published import create_database, read_published
from refinery.sources.tables import TRIP_RECORDS_RAW, read_table
from tests.compare import assert_matches_sql, assert_same_rows


def test_dates_in_every_notation(spark):
    day = dt.date(2020, 3, 4)
    texts = {
        "2020-03-04": day, "2020/03/04": day, "2020-03-04 05:06:07": day, "2020/03/04T05:06:07.5": day, "2020-03-04T23:59:59": day,
        "2020-03/04": None, "2020-02-30": None, "2020-03-04 24:00:00": None, "2020-03-04  05:06:07": None, "2020-03-04 05:06": None,
        "2020-03-04 05:06:07.": None, " 2020-03-04": None, "2020-03-04\n": None, "junk": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", repaired_trips.read_date(F.col("text"))).collect()
    assert {r[0]: r[1] for r in rows} == texts


def test_unusable_reports_are_set_aside_unchanged(spark, tmp_path):
    schema = "lpep_pickup_datetime string, lpep_dropoff_datetime string, passenger_count int, trip_distance double, fare_amount double, total_amount double"
    good, slashes = "2020-03-02 08:00:00", "2020/03/02 09:00:00"
    rows = [(good, good, 1, 1.1, 5.0, 6.0), (good, slashes, 2, 2.2, 5.0, 6.0), (slashes, good, 0, 9.0, 9.0, 9.0), ("2020-03-03", good, 1, 1.0, -2.5, 6.0)]
    aside = [("N/A", good, 1, 1.0, 1.0, 1.0), (good, None, 1, 1.0, 1.0, 1.0), (good, good, 1, None, 1.0, 1.0), (good, good, 1, 1.0, 1.0, None)]
    create_database(spark, "repaired_test", str(tmp_path))
    found = repaired_trips.publish_repaired_models(spark, spark.createDataFrame(rows + aside, schema), str(tmp_path), "repaired_test")
    assert_same_rows(found.collect(), [(dt.date(2020, 3, 2), 2, 1, 3.3, 10.0), (dt.date(2020, 3, 3), 1, 1, 1.0, -2.5)])
    assert_same_rows(read_published(spark, str(tmp_path), repaired_trips.QUARANTINE).collect(), aside)
    assert spark.table("repaired_test.stg_trips_repaired").count() == 3


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_repaired_summary_matches_its_statement(spark, request, tmp_path, which):
    tables_dir = request.getfixturevalue(which)
    create_database(spark, f"repaired_{which}", str(tmp_path))
    raw = read_table(spark, tables_dir, TRIP_RECORDS_RAW)
    assert_matches_sql(repaired_trips.publish_repaired_models(spark, raw, str(tmp_path), f"repaired_{which}"), tables_dir, repaired_trips.REPAIRED_SUMMARY_SQL)
