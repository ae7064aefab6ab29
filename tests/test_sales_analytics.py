"""Sales analytics and checks against their SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest
from refinery.operators import sales_analytics as sa
from refinery.operators import sales_models as sm


def test_rollup_levels_add_up(spark, odd_dir):
    rolled = sa.sales_rollup_genre_platform_query(spark, odd_dir)
    staged_rows = sm.staged_sales(spark, odd_dir).count()
    per_level = {r.level: r.n for r in rolled.groupBy("level").agg({"num_games": "sum"}).withColumnRenamed("sum(num_games)", "n").collect()}
    assert per_level == {"genre_platform": staged_rows, "genre": staged_rows, "all": staged_rows}


def test_cumulative_ends_at_row_count(spark, small_dir):
    rows = sa.cumulative_sales_by_year_query(spark, small_dir).orderBy("year").collect()
    assert rows[-1].cumulative_games == sm.staged_sales(spark, small_dir).count()


def test_genre_platform_matrix_cells_are_totals(spark, small_dir):
    matrix = sa.genre_platform_matrix_query(spark, small_dir)
    staged = sm.staged_sales(spark, small_dir)
    expected = {(r.genre, r.platform): r.t for r in staged.groupBy("genre", "platform").agg({"global_sales": "sum"}).withColumnRenamed("sum(global_sales)", "t").collect()}
    platforms = [c for c in matrix.columns if c != "genre"]
    assert sorted(platforms) == sorted({p for _, p in expected})
    for row in matrix.collect():
        for p in platforms:
            if (row.genre, p) in expected:
                assert row[p] == pytest.approx(expected[(row.genre, p)]) if expected[(row.genre, p)] is not None else row[p] is None
            else:
                assert row[p] is None


def test_genre_spellings_fold_case_and_spaces(spark):
    staged = spark.createDataFrame(
        [("Action", 1.0), ("ACTION", 2.0), ("action ", 3.0), ("Puzzle", 4.0), (None, 5.0)],
        "genre string, global_sales double",
    )
    got = {r.genre: (r.spellings, r.num_games, r.total_global_sales)
           for r in sa.sales_genre_spelling_totals(staged).collect()}
    assert got == {"action": (3, 3, 6.0), "puzzle": (1, 1, 4.0), None: (0, 1, 5.0)}


def test_publisher_shares_add_up_per_year(spark, odd_dir):
    shares = sa.publisher_year_share_query(spark, odd_dir)
    sums = shares.groupBy("year").agg({"share": "sum"}).collect()
    assert all(r[1] is None or abs(r[1] - 1.0) < 1e-9 for r in sums)


def test_title_lifetime_ignores_rows_without_a_year(spark):
    staged = spark.createDataFrame(
        [("T", "P1", 2008, 1.0), ("T", "P2", 2010, 2.0), ("T", "P3", None, 5.0)],
        "name string, platform string, year bigint, global_sales double",
    )
    r = sa.sales_title_lifetime(staged).first()
    assert (r.first_year, r.last_year, r.first_release_sales, r.later_sales) == (2008, 2010, 1.0, 2.0)
