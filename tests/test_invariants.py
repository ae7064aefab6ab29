"""Properties that must hold on any input, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.functions.parsing import parse_float32, parse_integer, parse_year
from refinery.operators import sales_analytics as sa
from refinery.operators import sales_cleaning as sc
from refinery.operators import sales_models as sm
from refinery.operators import trip_analytics as ta
from refinery.operators import trips as tr
from refinery.sources.tables import read_table

# ---------------------------------------------------------------- parsers


def _py_year(s):
    m = None if s is None else re.fullmatch(r"[ \t]*([+-]?[0-9]+)(\.[0-9]*)?[ \t]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _py_int(s):
    m = None if s is None else re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", s)
    if not m:
        return None
    v = int(s.strip())
    return v if -(2**63) <= v < 2**63 else None


def _py_float32(s):
    m = None if s is None else re.fullmatch(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", s)
    return None if not m else float(np.float32(float(s.strip())))


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789.+- eEO\t", max_size=8),
        st.from_regex(r"\A ?[0-9]{1,4}(\.[0-9]{0,2})? ?\Z"),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(values=texts)
def test_parsers_follow_the_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_year("s"), parse_integer("s"), parse_float32("s")).collect()
    for v, (y, i, f) in zip(values, got):
        assert y == _py_year(v), v
        assert i == _py_int(v), v
        want = _py_float32(v)
        assert (f is None and want is None) or (f is not None and want is not None and np.float32(f) == np.float32(want)), v


# ---------------------------------------------------------------- models


def test_cleaning_is_idempotent(spark, odd_dir):
    once = sc.clean_sales(read_table(spark, odd_dir, "game_sales_raw"))
    twice = sc.clean_sales(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_mart_counts_every_staged_row(spark, odd_dir):
    staged = sm.staged_sales(spark, odd_dir)
    mart = sm.yearly_summary(staged)
    assert mart.agg(F.sum("num_games")).first()[0] == staged.count()


def test_genre_and_year_totals_agree(spark, odd_dir):
    genre = sm.genre_sales_query(spark, odd_dir).agg(F.sum("total_global_sales")).first()[0]
    year = sm.yearly_summary_query(spark, odd_dir).agg(F.sum("total_global_sales")).first()[0]
    assert genre == pytest.approx(year, rel=1e-12)


def test_trip_daily_totals_agree_across_summaries(spark, odd_dir):
    by_borough = ta.trip_daily_zone_summary_query(spark, odd_dir).groupBy("pickup_date").agg(F.sum("trips").alias("t"))
    by_day = ta.trip_rolling_7day_counts_query(spark, odd_dir).select("pickup_date", F.col("trips").alias("t"))
    assert sorted(by_borough.collect()) == sorted(by_day.collect())


def test_rank_inversions_match_pairwise_definition(spark):
    # Made-up rows: rank 3 outsells rank 2, rank 5 outsells ranks 3 and 4.
    rows = [(1, 9.0), (2, 5.0), (3, 6.0), (4, 4.0), (5, 7.0), (5, 3.0), (None, 99.0), (6, None)]
    staged = spark.createDataFrame(
        [(r, f"t{i}", "P", 2000, g) for i, (r, g) in enumerate(rows)],
        "rank bigint, name string, platform string, year bigint, global_sales double",
    )
    got = sorted((r.rank, r.global_sales) for r in sa.rank_order_inversions(staged, block=2).collect())
    want = sorted(
        (r, g) for r, g in rows
        if r is not None and g is not None
        and any(r2 is not None and g2 is not None and r2 < r and g2 < g for r2, g2 in rows)
    )
    assert got == want == [(3, 6.0), (5, 7.0)]


# ---------------------------------------------------------------- plans


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_and_staging_do_not_shuffle(spark, small_dir):
    raw = read_table(spark, small_dir, "game_sales_raw")
    for df in (sc.clean_sales(raw), sc.stage_sales_from_raw(raw), tr.clean_trips(read_table(spark, small_dir, "trip_records_raw"))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "PushedFilters: [IsNotNull(" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sm.yearly_summary_query(spark, small_dir))
    read = [c.split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1).split(",")]
    assert sorted(read) == sorted(["name", "platform", "year", "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales"])


def test_no_python_evaluation_in_queries(spark, small_dir):
    for q in (sm.yearly_summary_query, sa.sales_column_profile_query, ta.trip_exact_duplicates_query,
              tr.trip_invalid_records_query, ta.top_pickup_zones_per_day_query):
        plan = _plan(q(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(sa.top_titles_per_year_query(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_zone_lookup_is_broadcast(spark, small_dir):
    plan = _plan(tr.trip_invalid_records_query(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
