"""Cleaning and staging of game-sales deliveries.

A delivery is a CSV whose fields all arrive as text. Cleaning types the
numeric columns leniently (unreadable text becomes NULL) and drops rows that
lack a title, a platform or a readable year; nothing is trimmed or
de-duplicated. Staging then fixes the published shape: eleven lower-case
columns with 64-bit integers and doubles.

All functions are lazy ``DataFrame -> DataFrame`` transformations with no
shuffle: they compile into the scan's stage, and the key filter is pushed to
the Parquet reader as ``IsNotNull`` predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refinery.functions.parsing import parse_float32, parse_integer, parse_year

# The eleven columns of a sales delivery, in delivery order.
SALES_COLUMNS = (
    "rank", "name", "platform", "year", "genre", "publisher",
    "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales",
)
# The regional and global measures, in millions of units.
MEASURE_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
# A row needs all three to identify a release.
KEY_COLUMNS = ("name", "platform", "year")
# Text columns that staging passes through unchanged.
TEXT_COLUMNS = ("name", "platform", "genre", "publisher")


def resolve(df: DataFrame, name: str) -> str:
    """The column of ``df`` called ``name``, ignoring case (``Year`` or ``year``)."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name!r} not found among {df.columns}")


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def cast_rank(df: DataFrame, column: str = "rank") -> DataFrame:
    """Rank in place to BIGINT: whole-number text, else NULL."""
    c = resolve(df, column)
    parsed = parse_integer(F.col(c)) if _is_text(df, c) else F.col(c).try_cast("bigint")
    return df.withColumn(c, parsed)


def cast_year_int(df: DataFrame, column: str = "year") -> DataFrame:
    """Year in place to INT; a fraction is truncated, unreadable text is NULL."""
    c = resolve(df, column)
    parsed = parse_year(F.col(c)) if _is_text(df, c) else F.col(c).try_cast("int")
    return df.withColumn(c, parsed)


def cast_sales_float(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """The measures in place to 32-bit FLOAT; unreadable text is NULL, the row stays."""
    casts = {}
    for name in columns:
        c = resolve(df, name)
        casts[c] = parse_float32(F.col(c)) if _is_text(df, c) else F.col(c).try_cast("float")
    return df.withColumns(casts)


def keys_present(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """True where every key column is non-null (blank or ``N/A`` text counts as present)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(resolve(df, name)).isNotNull()
    return cond


def drop_missing_keys(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows whose key columns are all non-null."""
    return df.filter(keys_present(df, columns))


def parse_sales(raw: DataFrame) -> DataFrame:
    """Type rank, year and the measures in place, keeping every row."""
    return cast_sales_float(cast_year_int(cast_rank(raw)))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The cleaned delivery: typed columns and only rows with name, platform and year.

    Column names and any extra columns pass through as delivered. Rank is
    BIGINT, year INT and the measures FLOAT.
    """
    return drop_missing_keys(parse_sales(raw))


# Staged name of each delivered column, in published order.
STAGING_NAMES = {c: c for c in SALES_COLUMNS}
# Published type of each staged column: 64-bit integers and doubles.
STAGING_TYPES = {
    "rank": "bigint", "year": "bigint",
    **{m: "double" for m in MEASURE_COLUMNS},
}


def stage_rename(df: DataFrame, mapping: dict[str, str] = STAGING_NAMES) -> DataFrame:
    """Select exactly the mapped columns, in mapping order, under their staged names.

    Source names are matched ignoring case (``Global_Sales`` or
    ``global_sales``); any other column is dropped.
    """
    return df.select(*[F.col(resolve(df, src)).alias(dst) for src, dst in mapping.items()])


def stage_widen_types(df: DataFrame, types: dict[str, str] = STAGING_TYPES) -> DataFrame:
    """Cast columns in place to their published types.

    Widening a FLOAT to DOUBLE keeps its exact value, so 0.1 delivered
    becomes 0.10000000149011612.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def stage_sales(cleaned: DataFrame) -> DataFrame:
    """The staging model: eleven lower-case columns, BIGINT rank and year, DOUBLE measures.

    The key filter is applied again so the model is correct over any table,
    not only over the cleaning job's output; within one plan the optimizer
    merges the two filters.
    """
    return stage_widen_types(stage_rename(drop_missing_keys(cleaned)))


def stage_sales_from_raw(raw: DataFrame) -> DataFrame:
    """Clean then stage a raw delivery in one lazy plan."""
    return stage_sales(clean_sales(raw))


REJECTION_REASONS = ("missing_name", "missing_platform", "missing_year", "bad_year")


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, as delivered, with why each was dropped.

    ``reasons`` joins the applicable codes with ',' in this order:
    missing_name, missing_platform, missing_year (no year text at all) and
    bad_year (year text that does not read as a year). Rejected and cleaned
    row counts add up to the delivered row count.
    """
    name, platform, year = (F.col(resolve(raw, c)) for c in KEY_COLUMNS)
    parsed_year = parse_year(year) if _is_text(raw, resolve(raw, "year")) else year.try_cast("int")
    reasons = F.concat_ws(
        ",",
        F.when(name.isNull(), F.lit("missing_name")),
        F.when(platform.isNull(), F.lit("missing_platform")),
        F.when(year.isNull(), F.lit("missing_year")),
        F.when(year.isNotNull() & parsed_year.isNull(), F.lit("bad_year")),
    )
    rejected = name.isNull() | platform.isNull() | parsed_year.isNull()
    return raw.filter(rejected).withColumn("reasons", reasons)


# DuckDB statement of cleaning and staging over the delivered table, used by
# the tests to check the Spark plan; every analytic query over staged sales
# builds on it.
STAGED_SALES_SQL = r"""
SELECT
  CASE WHEN regexp_full_match("rank", '\s*[+-]?[0-9]+\s*')
       THEN TRY_CAST(trim("rank") AS BIGINT) END AS "rank",
  name, platform,
  CAST(CASE WHEN regexp_full_match("year", '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
            THEN TRY_CAST(regexp_extract("year", '\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS BIGINT) AS "year",
  genre, publisher,
  CAST(CASE WHEN regexp_full_match(na_sales, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(na_sales) AS FLOAT) END AS DOUBLE) AS na_sales,
  CAST(CASE WHEN regexp_full_match(eu_sales, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(eu_sales) AS FLOAT) END AS DOUBLE) AS eu_sales,
  CAST(CASE WHEN regexp_full_match(jp_sales, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(jp_sales) AS FLOAT) END AS DOUBLE) AS jp_sales,
  CAST(CASE WHEN regexp_full_match(other_sales, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(other_sales) AS FLOAT) END AS DOUBLE) AS other_sales,
  CAST(CASE WHEN regexp_full_match(global_sales, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(global_sales) AS FLOAT) END AS DOUBLE) AS global_sales
FROM game_sales_raw
WHERE name IS NOT NULL AND platform IS NOT NULL
  AND CASE WHEN regexp_full_match("year", '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
           THEN TRY_CAST(regexp_extract("year", '\s*([+-]?[0-9]+)', 1) AS INTEGER) END IS NOT NULL
"""

# The staging model as a query over the delivered table.
SALES_STAGING_SQL = STAGED_SALES_SQL

# The cleaning job's output rows: FLOAT measures and INT year.
CLEANED_SALES_SQL = f"""
SELECT "rank", name, platform, CAST("year" AS INTEGER) AS "year", genre, publisher,
  CAST(na_sales AS FLOAT) AS na_sales, CAST(eu_sales AS FLOAT) AS eu_sales,
  CAST(jp_sales AS FLOAT) AS jp_sales, CAST(other_sales AS FLOAT) AS other_sales,
  CAST(global_sales AS FLOAT) AS global_sales
FROM ({STAGED_SALES_SQL}) staged
"""

# Rows that cleaning drops, with the reasons.
REJECTED_SALES_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("year", '\s*[+-]?[0-9]+(\.[0-9]*)?\s*')
         THEN TRY_CAST(regexp_extract("year", '\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS parsed_year
  FROM game_sales_raw
)
SELECT "rank", name, platform, "year", genre, publisher,
  na_sales, eu_sales, jp_sales, other_sales, global_sales,
  concat_ws(',',
    CASE WHEN name IS NULL THEN 'missing_name' END,
    CASE WHEN platform IS NULL THEN 'missing_platform' END,
    CASE WHEN "year" IS NULL THEN 'missing_year' END,
    CASE WHEN "year" IS NOT NULL AND parsed_year IS NULL THEN 'bad_year' END) AS reasons
FROM parsed
WHERE name IS NULL OR platform IS NULL OR parsed_year IS NULL
"""
