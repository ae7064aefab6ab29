"""Published datasets and the refresh commands, on small files the tests write."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys
import zipfile

import pytest
from pyspark.sql import functions as F

from refinery.sources.published import current_version, open_tables, publish, read_partitions, read_published, replace_table

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_a_broken_off_replacement_leaves_the_earlier_one_readable(spark, tmp_path):
    root = str(tmp_path / "it's here")
    publish(spark.range(10), root, "numbers")
    before = read_published(spark, root, "numbers")
    broken = spark.range(100, 200, numPartitions=4).withColumn("id", F.when(F.col("id") < 199, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        publish(broken, root, "numbers")
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/numbers/version-00000009-killed")
    assert read_published(spark, root, "numbers").count() == 10
    # A replacement may read what it replaces, and readers of the old version can finish.
    publish(read_published(spark, root, "numbers").where("id < 3"), root, "numbers")
    assert (read_published(spark, root, "numbers").count(), before.count()) == (3, 10)
    assert os.path.basename(current_version(spark, root, "numbers")).split("-")[1] == "00000010"
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "letters")


def test_partitions_are_replaced_one_by_one(spark, tmp_path):
    for day, rows in ((1, 4), (2, 5), (1, 2), (3, 0)):
        publish(spark.range(rows), str(tmp_path), f"day={day}")
    found = read_partitions(spark, str(tmp_path), "day")
    assert {r.day: r["count"] for r in found.groupBy("day").count().collect()} == {1: 2, 2: 5}


def test_tables_switch_versions_and_columns(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS switch_test LOCATION '{tmp_path}/db'")
    location = str(tmp_path / "wh" / "items")
    assert replace_table(spark.range(3), "switch_test.items", location).count() == 3
    assert replace_table(spark.range(5), "switch_test.items", location).count() == 5
    assert replace_table(spark.range(2).selectExpr("id", "id AS more"), "switch_test.items", location).columns == ["id", "more"]
    assert open_tables(spark, str(tmp_path / "wh"), "switch_reader") == ["switch_reader.items"]
    assert spark.table("switch_reader.items").count() == 2
    spark.range(1).write.saveAsTable("switch_test.own")
    with pytest.raises(ValueError, match="owns its files"):
        replace_table(spark.range(3), "switch_test.own", location)


def _command(*arguments: str) -> subprocess.CompletedProcess:
    quiet = {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell", "PYTHONPATH": REPOSITORY}
    return subprocess.run([sys.executable, *arguments], env=os.environ | quiet, capture_output=True, text=True, timeout=300)


def test_models_are_read_by_name_after_both_commands_have_ended(tmp_path):
    sales = "rank,name,platform,year,genre,publisher,na_sales,eu_sales,jp_sales,other_sales,global_sales\n"
    (tmp_path / "sales").mkdir()
    with zipfile.ZipFile(tmp_path / "sales" / "d.zip", "w") as archive:
        archive.writestr("d.csv", sales + "1,A,P,2001,G,X,1,1,1,1,4\n1,B,P,2002,G,X,1,1,1,1,\n2,C,P,N/A,G,X,1,1,1,1,4\n")
    (tmp_path / "trips").mkdir()
    with gzip.open(tmp_path / "trips" / "t.csv.gz", "wt") as file:
        file.write("lpep_pickup_datetime,lpep_dropoff_datetime,passenger_count,trip_distance,fare_amount,total_amount\n2020-03-01 08:00:00,2020-03-01 08:20:00,1,2.5,10.0,12.0\n")
    root = str(tmp_path / "lake")
    done = _command("-m", "refinery.plans.cli", "sales-refresh", str(tmp_path / "sales"), root, "games")
    assert done.returncode == 1 and "rank unique" in done.stderr  # published, then found wanting
    assert _command("-m", "refinery.plans.cli", "trip-refresh", str(tmp_path / "trips"), root, "games").returncode == 0
    shown = _command("-m", "refinery.plans.cli", "models", root, "games")
    rows = {tuple(cell.strip() for cell in line.split("|")[1:4]) for line in shown.stdout.splitlines() if line.count("|") == 4}
    assert rows == {
        ("model", "row_count", "failed_checks"),
        ("stg_game_sales", "2", "2"), ("fact_game_summary", "2", "0"), ("stg_trips", "1", "0"), ("fact_trip_summary", "1", "0"),
    }
