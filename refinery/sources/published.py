"""Published datasets: replaced as a whole, readable at any moment, found again by later sessions.

Each replacement is written to a folder of its own beside the earlier ones. Spark
marks a folder as complete when the last of its files is in place, and readers take
the newest complete one. A run that ends midway leaves the dataset as it was, and
queries that already read the replaced version can finish. A catalog table is a
name for the version that was current when the table was last pointed at it.

Earlier versions stay until somebody removes them; nothing here deletes data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX, _MARK = "version-", "_SUCCESS"


def _storage(spark: SparkSession, path: str):
    """The path as the cluster's storage layer knows it, and its file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, in order; none if it doesn't exist."""
    folder, store = _storage(spark, path)
    if not store.exists(folder):
        return []
    return sorted(x.getPath().getName() for x in store.listStatus(folder) if x.isDirectory())


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the newest complete version of ``<root>/<name>``, or None."""
    path = f"{root.rstrip('/')}/{name}"
    for version in reversed(subfolders(spark, path)):
        mark, store = _storage(spark, f"{path}/{version}/{_MARK}")
        if version.startswith(_PREFIX) and store.exists(mark):
            return f"{path}/{version}"
    return None


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the new version of ``<root>/<name>`` and return its folder; readers see all of it or nothing.

    ``df`` may read the version that it replaces.
    """
    path = f"{root.rstrip('/')}/{name}"
    numbers = [int(x.split("-")[1]) for x in subfolders(df.sparkSession, path) if x.startswith(_PREFIX)]
    folder = f"{path}/{_PREFIX}{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return folder


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published dataset."""
    folder = current_version(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"nothing published at {root.rstrip('/')}/{name}")
    return spark.read.parquet(folder)


def read_partitions(spark: SparkSession, root: str, column: str, schema: str | None = None) -> DataFrame:
    """All datasets ``<root>/<column>=<value>`` as one table with ``column``, each in its current version."""
    names = [x for x in subfolders(spark, root) if x.startswith(f"{column}=")]
    folders = [x for x in (current_version(spark, root, name) for name in names) if x]
    if not folders:
        raise FileNotFoundError(f"nothing published at {root}")
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(*folders)


def point_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Make the catalog table ``table`` a name for the Parquet files in ``folder``, and return it read by name.

    The catalog switches an existing table in one step, unless its columns
    change: then it is dropped and made anew. A table that owns its files is
    refused, as they would be dropped with it.
    """
    if not spark.catalog.tableExists(table):
        return spark.catalog.createTable(table, path=folder, source="parquet")
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} owns its files; drop it first")
    if spark.table(table).schema.simpleString() == spark.read.parquet(folder).schema.simpleString():
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
        return spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return spark.catalog.createTable(table, path=folder, source="parquet")


def replace_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Publish ``df`` at ``location``, point the catalog table ``table`` there and return it read by name."""
    root, _, name = location.rstrip("/").rpartition("/")
    return point_table(df.sparkSession, table, publish(df, root, name))


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create ``database`` unless it exists, with its own folder under ``root``."""
    place = f"{root.rstrip('/')}/{database}.db".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{place}'")


def open_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Make every dataset published under ``root`` a table of ``database``; returns their names.

    For sessions whose catalog doesn't know them, because it began empty or
    because another one was in use when they were published.
    """
    create_database(spark, database, root)
    found = {name: current_version(spark, root, name) for name in subfolders(spark, root)}
    for name, folder in found.items():
        if folder:
            point_table(spark, f"{database}.{name}", folder)
    return [f"{database}.{name}" for name, folder in found.items() if folder]
