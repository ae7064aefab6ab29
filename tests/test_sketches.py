"""Sketch answers checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from refinery.operators import sketches as sk
from refinery.operators.sales_models import staged_sales
from refinery.operators.trips import with_trip_times
from tests.compare import assert_matches_sql


def _quantile_ok(values: list[float], q: float, got: float) -> bool:
    """True when ``got`` is a group value whose sorted position lies within q*n +- 0.01*n."""
    v = sorted(values)
    n = len(v)
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    return any(x == got and lo - 1 <= i <= hi for i, x in enumerate(v))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_titles_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    staged = staged_sales(spark, d)
    exact = {r.year: r.n for r in staged.groupBy("year").agg(F.count_distinct("name").alias("n")).collect()}
    got = {r.year: r.est_distinct_titles for r in sk.approx_distinct_titles_per_year_query(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_genre_quantiles_within_one_percent_of_rank(spark, request, which):
    d = request.getfixturevalue(which)
    staged = staged_sales(spark, d).filter(F.col("global_sales").isNotNull())
    groups: dict = {}
    for r in staged.select("genre", "global_sales").collect():
        groups.setdefault(r.genre, []).append(r.global_sales)
    rows = sk.approx_genre_sales_quantiles_query(spark, d).collect()
    assert {r.genre for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.genre]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _quantile_ok(vals, q, got), (r.genre, q, got)


def test_daily_fare_median_within_one_percent_of_rank(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    timed = with_trip_times(raw).filter(F.col("pickup_date").isNotNull() & F.col("fare_amount").isNotNull())
    groups: dict = {}
    for r in timed.select("pickup_date", "fare_amount").collect():
        groups.setdefault(r.pickup_date, []).append(r.fare_amount)
    rows = sk.approx_daily_fare_median_query(spark, mid_dir).collect()
    assert {r.pickup_date for r in rows} == set(groups)
    for r in rows:
        assert r.trips == len(groups[r.pickup_date])
        assert _quantile_ok(groups[r.pickup_date], 0.5, r.median_fare)


def test_distinct_routes_within_five_percent(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    timed = with_trip_times(raw).filter(F.col("pickup_date").isNotNull())
    exact = {r.pickup_date: r.n for r in timed.groupBy("pickup_date").agg(
        F.count_distinct("pu_location_id", "do_location_id").alias("n")).collect()}
    got = {r.pickup_date: r.est_routes for r in sk.approx_distinct_routes_per_day_query(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("method", ["exact", "sketch"])
def test_top_pickup_zones_meet_the_guarantee(spark, mid_dir, method):
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    n = raw.count()
    exact = {r.pu_location_id: r["count"] for r in raw.groupBy("pu_location_id").count().collect()}
    got = {r.pu_location_id: r.est_trips for r in sk.approx_top_pickup_zones(raw, method=method).collect()}
    assert {z for z, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert all(exact[z] >= 0.01 * n for z in got)
    assert all(abs(got[z] - exact[z]) <= math.ceil(0.001 * n) for z in got)


def test_sketch_heavy_hitters_on_a_wide_key(spark):
    # Made-up keys: 3 heavy values among 20,000 rare ones.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 10 == 0, F.lit(-1)).when(F.col("id") % 10 == 1, F.lit(-2))
        .when(F.col("id") % 20 == 2, F.lit(-3)).otherwise(F.col("id") % 20_000).alias("k")
    )
    got = {r.k: r.rows for r in sk.heavy_hitters(df, "k", 0.02, method="sketch").collect()}
    assert got == {-1: 6000, -2: 6000, -3: 3000}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_pickup_zones_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(sk.approx_top_pickup_zones_query(spark, d), d, sk.APPROX_TOP_PICKUP_ZONES_SQL)


def test_sketch_and_exact_agree_with_a_heavy_null(spark):
    # Made-up keys: NULL holds a third of the rows.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("k"))
    exact = sorted(map(tuple, sk.heavy_hitters(df, "k", 0.05, "exact").collect()), key=repr)
    sketch = sorted(map(tuple, sk.heavy_hitters(df, "k", 0.05, "sketch").collect()), key=repr)
    assert exact == sketch and (None, 1000) in exact
    tiny = sk.heavy_hitters(df, "k", 1e-5, "sketch").count()
    assert tiny == 8
