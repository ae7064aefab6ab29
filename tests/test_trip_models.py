"""Trip models: the fare fit against its SQL statement and numpy, the classifier on held-out rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import trip_models as tm
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fare_model_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(tm.trip_fare_model_query(spark, d), d, tm.TRIP_FARE_MODEL_SQL, rel=1e-9)


def test_fare_model_matches_numpy_lstsq(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/trip_records_raw.parquet")
    rows = tm.plausible_fare_rows(raw).select("trip_distance", "duration_minutes", "fare_amount").collect()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in tm.trip_fare_model(raw).collect()}
    assert [got[t] for t in tm.FARE_TERMS] == pytest.approx(list(want), rel=1e-6)


def test_fare_model_recovers_a_known_line(spark):
    # Made-up trips whose fare is exactly 3 + 2 * miles + 0.5 * minutes.
    rows = []
    for i in range(1, 40):
        miles, minutes = i * 0.7 % 9 + 0.5, (i * 7) % 50 + 3
        rows.append((f"2020-03-01 10:00:00", f"2020-03-01 {10 + minutes // 60:02d}:{minutes % 60:02d}:00",
                     miles, 3 + 2 * miles + 0.5 * minutes))
    raw = spark.createDataFrame(rows, "lpep_pickup_datetime string, lpep_dropoff_datetime string, trip_distance double, fare_amount double")
    got = {r.term: r.coefficient for r in tm.trip_fare_model(raw).collect()}
    assert got == pytest.approx({"intercept": 3.0, "trip_distance": 2.0, "duration_minutes": 0.5}, rel=1e-9)


def test_tip_classifier_beats_chance_on_held_out_trips(spark, mid_dir):
    scored = tm.trip_tip_classifier_query(spark, mid_dir).cache()
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    eligible = tm.tip_training_rows(raw).count()
    held = scored.count()
    assert 0.1 * eligible < held < 0.3 * eligible
    probs = scored.agg(F.min("tip_probability"), F.max("tip_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert tm.holdout_auc(scored) > 0.5


def test_forecast_covers_each_borough_for_a_week(spark, mid_dir):
    fc = tm.daily_trip_forecast_query(spark, mid_dir).collect()
    boroughs = {r.borough for r in fc}
    assert len(fc) == 7 * len(boroughs)
    assert all(r.forecast_trips >= 0 for r in fc)
    assert min(r.forecast_date for r in fc).isoformat() >= "2020-03-31"


def test_forecast_backtest_is_close_to_the_mean_of_flat_demand(spark, mid_dir):
    # Demand in these trips is flat, so the plain mean of the usual days is about the best there is.
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    zones = spark.read.parquet(f"{mid_dir}/taxi_zones.parquet")
    first, cut, last = dt.date(2020, 3, 1), dt.date(2020, 3, 24), dt.date(2020, 3, 31)
    fc = {(r.borough, r.forecast_date): r.forecast_trips for r in tm.daily_trip_forecast(raw, zones, train_until=cut).collect()}
    seen = {(r.borough, r.pickup_date): r.trips for r in tm.observed_borough_days(raw, zones).collect()}
    model = naive = 0.0
    for borough, date in fc:
        assert cut < date <= last
        mean = sum(n for (b, d), n in seen.items() if b == borough and first <= d <= cut) / 24
        model += abs(fc[borough, date] - seen.get((borough, date), 0))
        naive += abs(mean - seen.get((borough, date), 0))
    assert model <= naive * 1.1, (model, naive)


def test_forecast_uses_old_days_and_ignores_a_stray_date(spark):
    # Made-up trips: ten a day over nine weeks, and one whose clock was years ahead.
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(63) for _ in range(10)]
    raw = spark.createDataFrame([(f"{d} 08:00:00", 1) for d in [*days, dt.date(2041, 1, 1)]], "lpep_pickup_datetime string, pu_location_id int")
    raw = raw.selectExpr("*", "lpep_pickup_datetime AS lpep_dropoff_datetime")
    zones = spark.createDataFrame([(1, "X")], "location_id int, borough string")
    found = tm.daily_trip_forecast(raw, zones, begun=0.2).collect()
    assert {r.forecast_date for r in found} == {dt.date(2020, 3, 4) + dt.timedelta(days=i) for i in range(7)}
    assert all(r.forecast_trips == pytest.approx(10) for r in found)
