"""Cleaning, staging and the published sales models against their SQL statements."""

from __future__ import annotations

import pytest

from refinery.operators import sales_cleaning as sc
from refinery.operators import sales_models as sm
from refinery.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows

DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_staging_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(sm.sales_staging_query(spark, d), d, sc.SALES_STAGING_SQL)


@pytest.mark.parametrize("which", DIRS)
def test_yearly_summary_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(sm.yearly_summary_query(spark, d), d, sm.YEARLY_SUMMARY_SQL, ordered=True)


@pytest.mark.parametrize("which", DIRS)
def test_genre_sales_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(sm.genre_sales_query(spark, d), d, sm.GENRE_SALES_SQL)


@pytest.mark.parametrize("which", DIRS)
def test_yearly_distinct_titles_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(sm.yearly_distinct_titles_query(spark, d), d, sm.YEARLY_DISTINCT_TITLES_SQL)


@pytest.mark.parametrize("which", DIRS)
def test_rejected_rows_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    raw = read_table(spark, d, "game_sales_raw")
    assert_matches_sql(sc.rejected_sales(raw), d, sc.REJECTED_SALES_SQL)


def test_rejected_and_cleaned_add_up(spark, odd_dir):
    raw = read_table(spark, odd_dir, "game_sales_raw")
    assert sc.rejected_sales(raw).count() + sc.clean_sales(raw).count() == raw.count()


def test_parsing_edge_cases(spark):
    # Hand-made delivery rows covering each parsing rule.
    rows = [
        ("1", "A", "P1", "2006", "0.1"),
        (" 2 ", "B", "P1", " 2004 ", "1.5"),
        ("3.0", "C", "P1", "2004.0", "N/A"),
        ("x", "D", "P1", "2006.7", "-"),
        ("5", "E", "P1", "1e3", "1e1"),
        ("6", "F", "P1", "20O6", ""),
        ("7", "G", None, "2001", "2"),
        ("8", "", "P2", "N/A", "1.25"),
        (None, "N/A", "P2", "99999999999", "Infinity"),
    ]
    raw = spark.createDataFrame(rows, "Rank string, Name string, Platform string, Year string, Global_Sales string")
    got = raw.transform(sc.cast_rank).transform(sc.cast_year_int).transform(lambda d: sc.cast_sales_float(d, ["Global_Sales"]))
    assert got.columns == ["Rank", "Name", "Platform", "Year", "Global_Sales"]
    assert_same_rows(
        got.collect(),
        [
            (1, "A", "P1", 2006, 0.10000000149011612),
            (2, "B", "P1", 2004, 1.5),
            (None, "C", "P1", 2004, None),
            (None, "D", "P1", 2006, None),
            (5, "E", "P1", None, 10.0),
            (6, "F", "P1", None, None),
            (7, "G", None, 2001, 2.0),
            (8, "", "P2", None, 1.25),
            (None, "N/A", "P2", None, None),
        ],
    )
    kept = sc.drop_missing_keys(got)
    assert sorted(r.Name for r in kept.collect()) == ["A", "B", "C", "D"]


def test_staging_drops_extra_columns_and_widens(spark):
    raw = spark.createDataFrame(
        [("1", "A", "P", "2001", "G", "Pub", "0.1", "0.2", "0.3", "0.4", "1.0", "extra")],
        "Rank string, Name string, Platform string, Year string, Genre string, Publisher string, "
        "NA_Sales string, EU_Sales string, JP_Sales string, Other_Sales string, Global_Sales string, Note string",
    )
    staged = sc.stage_sales_from_raw(raw)
    assert staged.columns == list(sc.SALES_COLUMNS)
    assert [f.dataType.simpleString() for f in staged.schema.fields] == [
        "bigint", "string", "string", "bigint", "string", "string",
        "double", "double", "double", "double", "double",
    ]
    assert staged.first().na_sales == 0.10000000149011612


def test_yearly_parts_agree_with_the_mart(spark, odd_dir):
    staged = sm.staged_sales(spark, odd_dir)
    mart = {r.year: r for r in sm.yearly_summary(staged).collect()}
    for part, cols in ((sm.yearly_count, ["num_games"]),
                       (sm.yearly_sums, ["total_global_sales", "total_na_sales", "total_eu_sales",
                                         "total_jp_sales", "total_other_sales"]),
                       (sm.yearly_avg, ["avg_global_sales"])):
        for r in part(staged).collect():
            for c in cols:
                assert r[c] == pytest.approx(mart[r.year][c], rel=1e-12) if r[c] is not None else mart[r.year][c] is None
    years = [r.year for r in sm.order_by_year(sm.yearly_count(staged)).collect()]
    assert years == sorted(years)


def test_stage_rename_and_widen(spark):
    df = spark.createDataFrame([(1, 0.5, "x")], "Rank int, Global_Sales float, Note string")
    renamed = sc.stage_rename(df, {"global_sales": "global_sales", "rank": "rank"})
    assert renamed.columns == ["global_sales", "rank"]
    widened = sc.stage_widen_types(renamed, {"rank": "bigint", "global_sales": "double"})
    assert [f.dataType.simpleString() for f in widened.schema.fields] == ["double", "bigint"]
