"""The trip jobs: clean raw trip CSV into Parquet, publish the trip models and the
trip refresh that lands gzip deliveries and chains the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.trip_demand import trip_details
from refinery.operators.trips import (
    TRIP_COLUMNS,
    TRIP_STAGING_MODEL,
    TRIP_SUMMARY_MODEL,
    clean_trips,
    daily_trip_summary,
    invalid_trip_records,
    stage_trips,
    trip_quality_report,
    valid_trip_records,
)
from refinery.plans.sales_jobs import RefreshLayout, reject_input_inside_output, store_checks
from refinery.sources.files import csv_scan, gzip_csv_scan, raw_landing
from refinery.sources.layouts import csv_scan_by_name
from refinery.sources.published import create_database, replace_table

# Types of the columns of trip reports; all others are text.
TRIP_CSV_TYPES = (
    dict.fromkeys(("vendor_id", "ratecode_id", "pu_location_id", "do_location_id", "passenger_count", "payment_type"), "int")
    | dict.fromkeys(("trip_distance", "fare_amount", "tip_amount", "total_amount"), "double")
    | {"received_at": "timestamp_ntz"}
)


def typed_trips(text: DataFrame) -> DataFrame:
    """Trip reports read as text with their usual types: ``1.0`` is a whole number, unreadable values are NULL."""

    def typed(name: str) -> Column:
        kind = TRIP_CSV_TYPES.get(name.lower())
        if kind is None:
            return F.col(name)
        return (F.col(name).try_cast("double") if kind == "int" else F.col(name)).try_cast(kind).alias(name)

    return text.select(*(typed(name) for name in text.columns))


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip CSV under ``path``: the columns that its headers name, with their usual types."""
    return typed_trips(csv_scan(spark, path))


def read_trip_gzip(spark: SparkSession, path: str) -> DataFrame:
    """Gzip-compressed trip CSV files (``*.csv.gz``) under ``path``, spread for parallel work."""
    return typed_trips(gzip_csv_scan(spark, path))


def read_trip_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip CSV files under ``path`` from periods with different columns, as one table of all trip columns."""
    return typed_trips(csv_scan_by_name(spark, path, TRIP_COLUMNS))


def clean_trips_job(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Read raw trip CSV, reduce both times to dates, keep trips with passengers, overwrite Parquet at ``output_path``."""
    reject_input_inside_output(input_path, output_path)
    clean_trips(read_trip_csv(spark, input_path)).write.mode("overwrite").parquet(output_path)
    return output_path


def quarantine_trips_job(spark: SparkSession, raw: DataFrame, zones: DataFrame, valid_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write trip reports failing validation (with reasons) to ``quarantine_path`` and the rest, unchanged, to ``valid_path``."""
    invalid_trip_records(raw, zones).write.mode("overwrite").parquet(quarantine_path)
    valid_trip_records(raw, zones).write.mode("overwrite").parquet(valid_path)
    return valid_path, quarantine_path


def build_trip_models(spark: SparkSession, cleaned_path: str, database: str | None = None, location: str | None = None) -> tuple[str, str]:
    """Publish ``stg_trips`` and ``fact_trip_summary`` over the cleaned trips; returns their names.

    They are views of this session or, with a ``database`` and a ``location``
    for their files, tables that later sessions read by name.
    """
    staged = stage_trips(spark.read.parquet(cleaned_path))
    if database is None:
        staged.createOrReplaceTempView(TRIP_STAGING_MODEL)
        daily_trip_summary(spark.table(TRIP_STAGING_MODEL)).createOrReplaceTempView(TRIP_SUMMARY_MODEL)
        return TRIP_STAGING_MODEL, TRIP_SUMMARY_MODEL
    if location is None:
        raise ValueError("tables need a location")
    staging, summary = f"{database}.{TRIP_STAGING_MODEL}", f"{database}.{TRIP_SUMMARY_MODEL}"
    staged = replace_table(staged, staging, f"{location}/{TRIP_STAGING_MODEL}")
    replace_table(daily_trip_summary(staged), summary, f"{location}/{TRIP_SUMMARY_MODEL}")
    return staging, summary


def publish_trip_details(spark: SparkSession, raw: DataFrame, zones: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the catalog table ``table`` with each trip once, named and timed, and return it read by name."""
    return replace_table(trip_details(raw, zones), table, location)


def check_trip_models(spark: SparkSession, staging: str = TRIP_STAGING_MODEL, summary: str = TRIP_SUMMARY_MODEL) -> DataFrame:
    """The seven trip checks over the published trip models."""
    return trip_quality_report(spark.table(staging), spark.table(summary))


def trip_full_refresh(spark: SparkSession, delivery_path: str, root: str, database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land gzip deliveries as decoded CSV, clean, publish the models, check them and store the report.

    Returns (daily summary, check report). With a ``database`` the models are
    tables that outlive the session. Every output under ``root`` is replaced,
    so a rerun gives identical outputs.
    """
    reject_input_inside_output(delivery_path, root)
    layout = RefreshLayout(root)
    base = root.rstrip("/")
    raw_path = f"{base}/raw/trips"
    cleaned_path = f"{base}/processed/trips"
    raw_landing(read_trip_gzip(spark, delivery_path), raw_path)
    clean_trips_job(spark, raw_path, cleaned_path)
    if database is not None:
        create_database(spark, database, layout.warehouse)
    staging, summary = build_trip_models(spark, cleaned_path, database, layout.warehouse)
    report = store_checks(check_trip_models(spark, staging, summary), layout.checks("trips"))
    return spark.table(summary), report
