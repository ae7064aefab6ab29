"""Reading the delivered tables of a dataset folder, and catalog tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Delivered tables, one Parquet dataset each under a dataset folder.
GAME_SALES_RAW = "game_sales_raw"
GAME_SALES_PRIOR = "game_sales_prior"
TRIP_RECORDS_RAW = "trip_records_raw"
TAXI_ZONES = "taxi_zones"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``.

    Parquet keeps the schema, so nothing is inferred; filters and column
    selections on the result reach the scan.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name (the models read their inputs this way)."""
    return spark.table(name)
