"""The sales jobs: transform a delivery, load the warehouse table, build the models,
check them, and the daily full refresh that chains them.

Every output is replaced, never appended, so a rerun on the same delivery
-- including a rerun after a run that stopped partway -- ends with exactly
the outputs of one uninterrupted run. Tables, and everything that the full
refresh leaves for readers, are published: until a replacement is complete,
readers find the previous one whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.quality import (
    MART_MODEL,
    STAGING_MODEL,
    quality_gate,
    sales_quality_report,
)
from refinery.operators.sales_cleaning import SALES_COLUMNS, clean_sales, rejected_sales, stage_sales
from refinery.operators.sales_models import genre_sales, yearly_summary
from refinery.sources.files import csv_scan, parquet_overwrite, parquet_scan, raw_landing, zip_csv_scan
from refinery.sources.published import create_database, publish, replace_table

CLEANED = "cleaned"
GENRE_SALES = "genre_sales"
REJECTED = "rejected"
SALES_TABLE = "game_sales"


def _norm(path: str) -> str:
    return path.rstrip("/") or "/"


def _qualified(path: str) -> str:
    """The path with its file system, absolute and without ``.`` or ``..``, as the cluster's storage layer sees it."""
    spark = SparkSession.active()
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return _norm(hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString())


def reject_input_inside_output(input_path: str, output_path: str) -> None:
    """Refuse an input that lies inside the output, which an overwrite would destroy, however either is written."""
    src, dst = _qualified(input_path), _qualified(output_path)
    if src == dst or src.startswith(dst + "/"):
        raise ValueError(f"input {input_path!r} lies inside output {output_path!r}")


@dataclass(frozen=True)
class TransformOutputs:
    cleaned: str
    genre_sales: str
    rejected: str | None


def transform_job(
    spark: SparkSession, input_path: str, output_path: str, quarantine: bool = False, write: Callable[[DataFrame, str, str], str] = parquet_overwrite
) -> TransformOutputs:
    """Clean a raw sales delivery and write ``<output>/cleaned`` and ``<output>/genre_sales``.

    The CSV is parsed once: every column is read as text (names from the
    header), cleaned, and written as Parquet; the genre totals are then
    computed from the Parquet just written, which is columnar and typed, so
    the text is never parsed a second time. With ``quarantine`` the rows
    cleaning drops are also written, with their reasons, to
    ``<output>/rejected`` (a second pass over the CSV). ``write`` replaces one
    output and returns where its files are.
    """
    reject_input_inside_output(input_path, output_path)
    raw = csv_scan(spark, input_path)
    cleaned_path = write(clean_sales(raw), output_path, CLEANED)
    genre_path = write(genre_sales(parquet_scan(spark, cleaned_path)), output_path, GENRE_SALES)
    rejected_path = write(rejected_sales(raw), output_path, REJECTED) if quarantine else None
    return TransformOutputs(cleaned_path, genre_path, rejected_path)


def table_load_truncate(spark: SparkSession, dataset_path: str, table: str, location: str) -> DataFrame:
    """Replace table ``table``'s rows and schema with the Parquet dataset at ``dataset_path``.

    The table is published at an explicit ``location``, so loading again works
    also in a new session whose catalog has never seen the table files.
    """
    return replace_table(parquet_scan(spark, dataset_path), table, location)


def build_models(
    spark: SparkSession,
    source_table: str,
    materialize: str = "view",
    database: str | None = None,
    location: str | None = None,
) -> tuple[str, str]:
    """Publish the staging model and the yearly mart under queryable names.

    ``materialize='view'`` registers session views; ``'table'`` writes both
    models as catalog tables in ``database`` under ``location`` (the mart
    sorted by year in one file, since it has one row per year). Returns the
    two published names.
    """
    staged = stage_sales(spark.table(source_table))
    if materialize == "view":
        staged.createOrReplaceTempView(STAGING_MODEL)
        yearly_summary(spark.table(STAGING_MODEL)).createOrReplaceTempView(MART_MODEL)
        return STAGING_MODEL, MART_MODEL
    if materialize != "table" or database is None or location is None:
        raise ValueError("materialize='table' needs a database and a location")
    stg, mart = f"{database}.{STAGING_MODEL}", f"{database}.{MART_MODEL}"
    staged = replace_table(staged, stg, f"{_norm(location)}/{STAGING_MODEL}")
    replace_table(yearly_summary(staged).coalesce(1), mart, f"{_norm(location)}/{MART_MODEL}")
    return stg, mart


def check_models(spark: SparkSession, staging: str, mart: str, gate: bool = True) -> DataFrame:
    """Run the seven sales checks on the published models; with ``gate``, raise on any failure."""
    report = sales_quality_report(spark.table(staging), spark.table(mart))
    return quality_gate(report) if gate else report


@dataclass(frozen=True)
class RefreshLayout:
    """Where a refresh puts each output under its root folder."""

    root: str

    @property
    def raw(self) -> str:
        return f"{_norm(self.root)}/raw/game_sales"

    @property
    def processed(self) -> str:
        return f"{_norm(self.root)}/processed"

    @property
    def warehouse(self) -> str:
        """The folder of the published tables, one folder each."""
        return f"{_norm(self.root)}/warehouse"

    def checks(self, feed: str) -> str:
        """The check report of a feed's latest refresh."""
        return f"{_norm(self.root)}/checks/{feed}"


def store_checks(report: DataFrame, path: str) -> DataFrame:
    """Write a check report, one row per check in order, and return it read back."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def full_refresh(
    spark: SparkSession,
    delivery_path: str,
    root: str,
    database: str,
    delivery_format: str = "zip",
    gate: bool = True,
) -> DataFrame:
    """The daily reload: land, transform, load, build, check and gate; returns the published mart.

    Stages run in order and the first failure stops the run. The check report
    stays readable under the root. The gate runs after publication and rolls
    nothing back. Each stage replaces its
    output, so running again on the same delivery -- also after a run that
    stopped partway -- gives identical outputs.
    """
    layout = RefreshLayout(root)
    reject_input_inside_output(delivery_path, root)
    if delivery_format == "zip":
        delivery = zip_csv_scan(spark, delivery_path, SALES_COLUMNS)
    elif delivery_format == "csv":
        delivery = csv_scan(spark, delivery_path)
    else:
        raise ValueError(f"unknown delivery format {delivery_format!r}")
    raw_landing(delivery, layout.raw)
    outputs = transform_job(spark, layout.raw, layout.processed, write=publish)
    create_database(spark, database, layout.warehouse)
    table = f"{database}.{SALES_TABLE}"
    table_load_truncate(spark, outputs.cleaned, table, f"{layout.warehouse}/{SALES_TABLE}")
    staging, mart = build_models(spark, table, materialize="table", database=database, location=layout.warehouse)
    report = store_checks(check_models(spark, staging, mart, gate=False), layout.checks("sales"))
    if gate:
        quality_gate(report)
    return spark.table(mart).orderBy("year")
