"""Cleaning sales CSV files as they land in a folder, each file exactly once.

The file source records every file it has taken in the checkpoint, and the
Parquet sink commits each micro-batch's files in its own log, so a stop and
restart -- also mid-batch -- neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.sales_cleaning import SALES_COLUMNS, clean_sales
from refinery.sources.files import CSV_READ_OPTIONS, text_schema


def sales_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, columns=SALES_COLUMNS) -> DataFrame:
    """A stream of delivered sales rows, every column text, from CSV files landing in ``folder``.

    Each micro-batch takes every new file by default; ``files_per_batch``
    caps that.
    """
    reader = spark.readStream.options(**CSV_READ_OPTIONS).schema(text_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def start_sales_file_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the cleaned rows of each new CSV file in ``folder`` to the Parquet dataset ``output``."""
    cleaned = clean_sales(sales_file_stream(spark, folder, files_per_batch))
    writer = (
        cleaned.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).queryName("sales_file_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)
