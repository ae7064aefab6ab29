"""Delivered files: CSV folders, gzip and zip deliveries, raw landing and Parquet datasets.

CSV dialect. Fields are quoted with ``"`` and a quote inside a field is
doubled (``escape='"'``), so titles holding commas and quotes survive a
write and a re-read intact. White space is never trimmed, on read or write.
Every file's header must match the first file's header (``enforceSchema``
off); files whose columns come in another order raise instead of being
merged by position. A row with fewer fields than the header is filled up with
NULL, and a line break inside quotes belongs to its field. Files are therefore
read whole by one task each; ``raw_landing`` bounds the rows of those it writes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Reader options shared by every CSV delivery. An empty, unquoted field is
# NULL and a quoted empty field ("") is the empty string: the parser hands
# back NULL-marker text only for unquoted empty fields, so the marker is set
# to a character that never occurs in delivered text.
CSV_READ_OPTIONS = {
    "nullValue": "\u0000",
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Writer options: quotes doubled, nothing trimmed, NULL as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
GZIP_MAGIC = bytes([0x1F, 0x8B])


def text_schema(columns: Iterable[str]) -> StructType:
    """A schema of nullable string columns."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None, infer: bool = False, **options) -> DataFrame:
    """Read one CSV file, a folder, a glob or a list of CSV files with headers as one table.

    Without ``schema`` the column names come from the header and every
    column is text (``infer=True`` asks Spark to infer types instead, which
    costs an extra pass over the input). Empty fields are NULL, headers are
    skipped in every file and repeated rows stay.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Paths and sizes of the files under ``path``, without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def reject_hidden_gzip(spark: SparkSession, path: str) -> None:
    """Raise when a file under ``path`` holds gzip bytes but lacks a ``.gz`` name (lower case).

    Such a file would otherwise be parsed as text and yield garbage rows
    without any error. Only files without a ``.gz`` name are opened, and
    only their first two bytes are read.
    """
    # Only the exact lower-case suffix selects the gzip codec when Spark reads a
    # file, so gzip bytes under ``.GZ`` are rejected here too.
    bad = []
    for row in list_files(spark, path).filter(~F.col("path").endswith(".gz")).toLocalIterator():
        file = spark._jvm.org.apache.hadoop.fs.Path(row.path)
        stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
        try:
            if bytes([stream.read() & 0xFF, stream.read() & 0xFF]) == GZIP_MAGIC:
                bad.append(row.path)
        finally:
            stream.close()
    if bad:
        names = ", ".join(bad[:20])
        raise ValueError(f"gzip data without a .gz file name: {names}")


def gzip_csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    partitions: int | None = None,
    gzip_bytes_per_partition: int = 16 * 2**20,
    **options,
) -> DataFrame:
    """Read gzip-compressed CSV files (``*.gz``) under ``path`` as one table.

    Spark decompresses by file extension, but a gzip stream cannot be
    split, so each file is read by a single task. When the scan has fewer
    than ``partitions``, the rows are spread round-robin over that many so that
    later stages run in parallel; with enough files the scan is already parallel
    and no shuffle is added. By default these are the session's shuffle
    partitions, or more for a large delivery: one for every
    ``gzip_bytes_per_partition`` of its files.
    """
    reject_hidden_gzip(spark, path)
    df = csv_scan(spark, path, schema=schema, pathGlobFilter="*.gz", recursiveFileLookup="true", **options)
    n = partitions
    if not n:
        size = list_files(spark, path).filter(F.col("path").endswith(".gz")).agg(F.sum("length")).first()[0] or 0
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / gzip_bytes_per_partition))
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def _open_archive(source):
    """A zip archive from its bytes, or from its path: then only the parts that are asked for are read."""
    import io
    import zipfile

    from pyarrow import fs

    if not isinstance(source, str):
        return zipfile.ZipFile(io.BytesIO(source))
    local = source.removeprefix("file:")
    store, place = (fs.LocalFileSystem(), f"/{local.lstrip('/')}") if local != source else fs.FileSystem.from_uri(source)
    return zipfile.ZipFile(store.open_input_file(place))


def _csv_members(archive, suffix: str) -> list[str]:
    return [x.filename for x in archive.infolist() if not x.is_dir() and x.filename.lower().endswith(suffix)]


def _member_rows(archive, member: str, columns: list[str], chunk_rows: int):
    """The rows of a CSV member in batches, its columns matched by name."""
    import csv
    import io
    from itertools import islice

    import pandas as pd

    csv.field_size_limit(2**31 - 1)
    with archive.open(member) as stream:
        reader = csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""), quoting=csv.QUOTE_NOTNULL)
        header = next(reader, None)
        if header is None:
            return
        lowered = [(name or "").lower() for name in header]
        try:
            order = [lowered.index(c.lower()) for c in columns]
        except ValueError as err:
            raise ValueError(f"{member}: header {header} lacks {columns}") from err
        records = filter(None, reader)  # a blank line has no fields
        while rows := [[rec[i] if i < len(rec) else None for i in order] for rec in islice(records, chunk_rows)]:
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def zip_csv_scan(
    spark: SparkSession,
    path: str,
    columns: Iterable[str],
    member_suffix: str = ".csv",
    chunk_rows: int = 50_000,
    most_tasks: int = 10_000,
) -> DataFrame:
    """Rows of every CSV member of the zip archives under ``path``, all columns text.

    Spark has no zip codec. The archives' directories are read first, for a table
    of their members; the members are then dealt out to tasks and read as
    streams, so that one large archive keeps many tasks busy and none holds a
    member or an archive in memory. Members not ending in ``member_suffix`` are
    skipped. Each member's header is matched to ``columns`` by name; an empty,
    unquoted field is NULL.

    That takes storage which Python can open too (local or shared folders, and
    object stores known to Arrow). From any other, each archive is loaded by one
    task through Spark, and must stay below 2 GB.
    """
    columns, suffix = list(columns), member_suffix.lower()
    schema = text_schema(columns)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").option("recursiveFileLookup", "true").load(path)

    def list_members(batches):
        import pandas as pd

        for batch in batches:
            for source in batch["path"]:
                with _open_archive(source) as archive:
                    yield pd.DataFrame({"path": source, "member": _csv_members(archive, suffix)}, dtype=object)

    def read_members(batches):
        for batch in batches:
            for source, members in batch.groupby("path")["member"]:
                with _open_archive(source) as archive:
                    for member in members:
                        yield from _member_rows(archive, member, columns, chunk_rows)

    def read_archives(batches):
        for batch in batches:
            for content in batch["content"]:
                with _open_archive(content) as archive:
                    for member in _csv_members(archive, suffix):
                        yield from _member_rows(archive, member, columns, chunk_rows)

    first = archives.select("path").first()
    if first is None or not _opens(first.path):
        return archives.select("content").mapInPandas(read_archives, schema)
    members = archives.select("path").mapInPandas(list_members, text_schema(["path", "member"]))
    tasks = min(max(members.count(), 1), most_tasks)
    return members.repartition(tasks).mapInPandas(read_members, schema)


def _opens(path: str) -> bool:
    """Whether Python can open the archive without Spark."""
    try:
        with _open_archive(path):
            return True
    except (OSError, ValueError, NotImplementedError):  # what Arrow raises for storage that it doesn't know or can't reach
        return False


def raw_landing(df: DataFrame, raw_path: str, partitions: int | None = None, rows_per_file: int = 500_000) -> str:
    """Store a delivery unchanged as CSV with a header at ``raw_path``, replacing what was there.

    Values are written as text exactly as they are: no trimming, quotes
    doubled, NULL as an empty field. The previous delivery is removed by
    the overwrite, even where the new one is smaller. No file gets more than
    ``rows_per_file`` rows, so that later reads run in parallel.
    """
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    if partitions:
        text = text.repartition(partitions)
    text.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**CSV_WRITE_OPTIONS).csv(raw_path)
    return raw_path


def parquet_overwrite(df: DataFrame, root: str, name: str) -> str:
    """Replace ``<root>/<name>`` with ``df`` as Parquet; trailing slashes on ``root`` are ignored."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet parts of a dataset, schema taken from the files."""
    return spark.read.parquet(path)
