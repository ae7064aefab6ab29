"""CSV files of one feed whose columns differ in number and order.

Spark reads the files of one call with the columns of one header. So the files are
grouped by their header first, each group is read in one go, and the groups are put
together by column name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.files import csv_scan, list_files, text_schema


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file, in lower case; only the file's start is read, decompressed if need be."""
    java = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    file = java.org.apache.hadoop.fs.Path(path)
    codec = java.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = file.getFileSystem(conf).open(file)
    try:
        text = java.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = java.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return tuple(name.strip().lower() for name in next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def files_by_layout(spark: SparkSession, path: str, at_once: int = 32) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their column names in file order; empty files are left out."""
    layouts = defaultdict(list)
    paths = [row.path for row in list_files(spark, path).where("length > 0").toLocalIterator()]
    with ThreadPool(at_once) as pool:
        for header, file in zip(pool.map(lambda x: read_header(spark, x), paths), paths, strict=True):
            layouts[header].append(file)
    return dict(layouts)


def csv_scan_by_name(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """All CSV files under ``path`` as one table of the text ``columns``, whatever columns each file has.

    A column that a file lacks is NULL in its rows; columns not asked for are
    left out. Names match in any case. Lines whose fields are all empty are rows
    too. The order of the files and of their columns makes no difference.
    """
    columns = list(columns)
    parts = [spark.createDataFrame([], text_schema(columns))]
    for header, files in sorted(files_by_layout(spark, path).items()):
        rows = csv_scan(spark, files, schema=text_schema(header))
        parts.append(rows.select(*(F.col(f"`{c}`") if c.lower() in header else F.lit(None).cast("string").alias(c) for c in columns)))
    return reduce(DataFrame.union, parts[1:] or parts)
