"""File sources, sinks and the sales and trip jobs, on small files the tests write."""

from __future__ import annotations

import gzip
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from refinery.plans import cli
from refinery.plans import sales_jobs as sj
from refinery.plans import trip_jobs as tj
from refinery.sources import files as fs
from refinery.sources.published import current_version, read_published
from tests.compare import assert_same_rows

# A small made-up sales delivery: repeated rank 8, a NULL global total,
# rows missing a name, a platform or a readable year, and a quoted title.
SALES_CSV = """Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales
1,Star Harbor,P1,2001,Action,Acme,4.0,2.0,1.0,0.5,7.5
2,Star Harbor,P2,2001,Action,Acme,2.0,1.0,0.5,0.5,4.0
3,"Run, Fox, Run",P1,2002,Racing,N/A,1.5,1.0,,0.25,3.0
4,Lost Year,P1,N/A,Action,Acme,1.0,1.0,0.0,0.0,2.0
5,,P2,2002,Racing,Bolt,1.0,0.5,0.0,0.0,1.5
6,No Platform,,2002,Puzzle,Bolt,1.0,0.0,0.0,0.0,1.0
7,No Genre,P2,2002,,Bolt,0.5,0.25,0.0,0.0,0.75
8,No Total,P1,2002,Racing,Bolt,0.25,0.25,0.0,0.0,
8,Same Rank,P2,2003,Puzzle,,0.25,0.0,,0.0,0.25
"""
HEADER, *LINES = SALES_CSV.strip("\n").split("\n")

GENRE_TOTALS = [
    (None, 0.5, 0.25, 0.0, 0.0, 0.75),
    ("Action", 6.0, 3.0, 1.5, 1.0, 11.5),
    ("Puzzle", 0.25, 0.0, None, 0.0, 0.25),
    ("Racing", 1.75, 1.25, 0.0, 0.25, 3.0),
]
YEARLY = [
    (2001, 2, 11.5, 5.75, 6.0, 3.0, 1.5, 1.0),
    (2002, 3, 3.75, 1.875, 2.25, 1.5, 0.0, 0.25),
    (2003, 1, 0.25, 0.25, 0.25, 0.0, None, 0.0),
]


def _write(path, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return str(path)


def _zip(path, members: dict[str, str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return str(path)


def _raw_rows(spark, path):
    return [tuple(r) for r in fs.csv_scan(spark, path).collect()]


# ---------------------------------------------------------------- sources


def test_csv_scan_reads_text_and_keeps_rows(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", "\n".join([HEADER, *LINES[:4]]) + "\n")
    _write(tmp_path / "in" / "b.csv", "\n".join([HEADER, *LINES[4:], LINES[0]]) + "\n")
    df = fs.csv_scan(spark, str(tmp_path / "in"))
    assert df.columns == HEADER.split(",")
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    rows = df.collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r.Rank == "1") == 2
    assert any(r.Name == "Run, Fox, Run" for r in rows)
    assert next(r for r in rows if r.Rank == "5").Name is None


def test_csv_scan_rejects_reordered_headers(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", "a,b\n1,2\n")
    _write(tmp_path / "in" / "b.csv", "b,a\n3,4\n")
    with pytest.raises(Exception, match="(?i)header|schema|CSV"):
        fs.csv_scan(spark, str(tmp_path / "in")).collect()


def test_landing_round_trip_keeps_text_intact(spark, tmp_path):
    # Made-up awkward titles: quotes, commas, padding, non-Latin text, NULL and empty.
    rows = [
        ('Say "Hi", Bob', "  padded  ", "東京 ゲーム"),
        ('""', "a,b", None),
        ("", " ", "x"),
    ]
    df = spark.createDataFrame(rows, "name string, platform string, genre string")
    fs.raw_landing(df, str(tmp_path / "raw"))
    assert_same_rows(_raw_rows(spark, str(tmp_path / "raw")), rows)


def test_landing_replaces_the_previous_delivery(spark, tmp_path):
    big = spark.createDataFrame([(str(i),) for i in range(50)], "v string").repartition(5)
    small = spark.createDataFrame([("only",)], "v string")
    fs.raw_landing(big, str(tmp_path / "raw"))
    fs.raw_landing(small, str(tmp_path / "raw"))
    assert _raw_rows(spark, str(tmp_path / "raw")) == [("only",)]


def test_zip_members_give_the_same_rows(spark, tmp_path):
    _zip(tmp_path / "d" / "one.zip", {
        "sales_a.csv": "\n".join([HEADER, *LINES[:5]]) + "\n",
        "README.txt": "made-up readme, not data",
        "cover.png": "\x89PNG not really",
    })
    _zip(tmp_path / "d" / "two.ZIP", {"nested/sales_b.CSV": "\n".join([HEADER, *LINES[5:]]) + "\n"})
    got = fs.zip_csv_scan(spark, str(tmp_path / "d"), HEADER.split(",")).collect()
    _write(tmp_path / "plain" / "s.csv", SALES_CSV)
    assert_same_rows(got, _raw_rows(spark, str(tmp_path / "plain")))


def test_members_of_one_archive_are_read_by_several_tasks(spark, tmp_path):
    members = {f"{i}.csv": f"a,b\n{i},{'x' * 200_000}\n{i},\n" for i in range(12)}
    _zip(tmp_path / "it's one" / "many.zip", members | {"none.csv": "", "notes.txt": "made-up notes"})
    rows = fs.zip_csv_scan(spark, str(tmp_path / "it's one"), ["b", "a"])
    found = rows.select("a", F.length("b").alias("n"), F.spark_partition_id().alias("task")).collect()
    assert sorted((int(r.a), r.n or 0) for r in found) == [(i, n) for i in range(12) for n in (0, 200_000)]
    assert len({r.task for r in found}) > 3


def test_archives_over_two_gigabytes_are_read(spark, tmp_path):
    small = _zip(tmp_path / "small" / "s.zip", {"a.csv": "a\n1\n2\n"})
    (tmp_path / "large").mkdir()
    with open(small, "rb") as archive, open(tmp_path / "large" / "l.zip", "wb") as large:
        large.seek(2_200_000_000)  # an archive may follow any other bytes; these take no room on disk
        large.write(archive.read())
    assert sorted(r.a for r in fs.zip_csv_scan(spark, str(tmp_path / "large"), ["a"]).collect()) == ["1", "2"]


def test_archives_that_only_spark_can_open(spark, tmp_path, monkeypatch):
    _zip(tmp_path / "d" / "one.zip", {"a.csv": "a\n1\n", "b.csv": "A\n2\n"})
    monkeypatch.setattr(fs, "_opens", lambda path: False)
    assert sorted(r.a for r in fs.zip_csv_scan(spark, str(tmp_path / "d"), ["a"]).collect()) == ["1", "2"]
    (tmp_path / "none").mkdir()
    assert fs.zip_csv_scan(spark, str(tmp_path / "none"), ["a"]).collect() == []


def test_zip_member_with_byte_order_mark(spark, tmp_path):
    _zip(tmp_path / "d" / "bom.zip", {"a.csv": "\ufeff" + "\n".join([HEADER, LINES[0]]) + "\n"})
    got = fs.zip_csv_scan(spark, str(tmp_path / "d"), HEADER.split(",")).collect()
    assert [tuple(r) for r in got] == [tuple(LINES[0].split(","))]


def test_header_only_delivery_gives_empty_outputs_and_passes(spark, tmp_path):
    delivery = _zip_delivery(tmp_path, "empty", HEADER + "\n")
    mart = sj.full_refresh(spark, delivery, str(tmp_path / "root"), "empty_refresh_test")
    assert mart.count() == 0
    assert read_published(spark, str(tmp_path / "root" / "processed"), "genre_sales").count() == 0


def test_gzip_files_give_the_same_rows(spark, tmp_path):
    for i, part in enumerate((LINES[:3], LINES[3:])):
        os.makedirs(tmp_path / "gz", exist_ok=True)
        with gzip.open(tmp_path / "gz" / f"part{i}.csv.gz", "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([HEADER, *part]) + "\n")
    got = fs.gzip_csv_scan(spark, str(tmp_path / "gz"), partitions=4)
    assert got.rdd.getNumPartitions() == 4
    _write(tmp_path / "plain" / "s.csv", SALES_CSV)
    assert_same_rows(got.collect(), _raw_rows(spark, str(tmp_path / "plain")))


def test_large_gzip_deliveries_are_spread_over_more_partitions(spark, tmp_path):
    os.makedirs(tmp_path / "gz")
    with gzip.open(tmp_path / "gz" / "a.csv.gz", "wt", encoding="utf-8") as fh:
        fh.write("a\n" + "".join(f"{i}\n" for i in range(1000)))
    size = os.path.getsize(tmp_path / "gz" / "a.csv.gz")
    got = fs.gzip_csv_scan(spark, str(tmp_path / "gz"), gzip_bytes_per_partition=size // 20)
    assert got.rdd.getNumPartitions() >= 20
    assert max(got.rdd.glom().map(len).collect()) <= 60
    assert sorted(int(row.a) for row in got.collect()) == list(range(1000))


@pytest.mark.parametrize("name", ["trips.csv", "trips.CSV.GZ"])
def test_gzip_bytes_under_a_csv_name_are_rejected(spark, tmp_path, name):
    os.makedirs(tmp_path / "gz")
    with open(tmp_path / "gz" / name, "wb") as fh:
        fh.write(gzip.compress(SALES_CSV.encode()))
    with pytest.raises(ValueError, match="gzip data without a .gz"):
        fs.gzip_csv_scan(spark, str(tmp_path / "gz"))


# ---------------------------------------------------------------- sales jobs


def test_transform_job_writes_both_outputs_and_replaces_them(spark, tmp_path):
    src = _write(tmp_path / "in" / "sales.csv", SALES_CSV)
    out = str(tmp_path / "out") + "//"
    result = sj.transform_job(spark, src, out, quarantine=True)
    cleaned = spark.read.parquet(result.cleaned)
    assert [f.dataType.simpleString() for f in cleaned.schema.fields] == [
        "bigint", "string", "string", "int", "string", "string", "float", "float", "float", "float", "float"]
    assert sorted(r.Rank for r in cleaned.collect()) == [1, 2, 3, 7, 8, 8]
    assert_same_rows(spark.read.parquet(result.genre_sales).collect(), GENRE_TOTALS)
    assert sorted(r.reasons for r in spark.read.parquet(result.rejected).collect()) == [
        "bad_year", "missing_name", "missing_platform"]
    _write(tmp_path / "in" / "sales.csv", "\n".join([HEADER, LINES[0]]) + "\n")
    sj.transform_job(spark, src, out)
    assert spark.read.parquet(result.cleaned).count() == 1
    assert spark.read.parquet(result.genre_sales).count() == 1


def test_transform_job_rejects_input_inside_output(spark, tmp_path):
    with pytest.raises(ValueError, match="inside output"):
        sj.transform_job(spark, str(tmp_path / "out" / "raw"), str(tmp_path / "out"))


def test_cli_needs_exactly_two_arguments():
    assert cli.main(["sales-transform", "only-one"]) == -1
    assert cli.main(["trip-clean", "a", "b", "c"]) == -1
    assert cli.main(["sales-refresh", "a", "b"]) == cli.main(["trip-refresh", "a"]) == -1
    assert cli.main([]) == -1


def test_table_load_is_repeatable_over_existing_files(spark, tmp_path):
    src = _write(tmp_path / "in" / "sales.csv", SALES_CSV)
    out = sj.transform_job(spark, src, str(tmp_path / "out"))
    loc = str(tmp_path / "wh" / "game_sales")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS load_test LOCATION '{tmp_path}/wh/load_test.db'")
    first = sj.table_load_truncate(spark, out.cleaned, "load_test.game_sales", loc).collect()
    spark.sql("DROP TABLE load_test.game_sales")  # the catalog forgets; the files stay
    assert os.path.isdir(loc)
    again = sj.table_load_truncate(spark, out.cleaned, "load_test.game_sales", loc).collect()
    assert_same_rows(again, first)
    assert len(again) == 6


def test_models_published_as_views(spark, tmp_path):
    src = _write(tmp_path / "in" / "sales.csv", SALES_CSV)
    out = sj.transform_job(spark, src, str(tmp_path / "out"))
    spark.read.parquet(out.cleaned).createOrReplaceTempView("cleaned_sales_fixture")
    staging, mart = sj.build_models(spark, "cleaned_sales_fixture")
    assert spark.table(staging).count() == 6
    assert_same_rows(spark.sql(f"SELECT * FROM {mart}").collect(), YEARLY, ordered=True)
    report = {(r.model, r.column_name, r.check_name): r.failures
              for r in sj.check_models(spark, staging, mart, gate=False).collect()}
    assert report == {
        ("stg_game_sales", "rank", "not_null"): 0, ("stg_game_sales", "rank", "unique"): 1,
        ("stg_game_sales", "name", "not_null"): 0, ("stg_game_sales", "platform", "not_null"): 0,
        ("stg_game_sales", "year", "not_null"): 0, ("stg_game_sales", "global_sales", "not_null"): 1,
        ("fact_game_summary", "year", "not_null"): 0,
    }


def _zip_delivery(tmp_path, name: str, text: str) -> str:
    folder = tmp_path / name
    _zip(folder / "delivery.zip", {"sales.csv": text, "notes.md": "made-up notes"})
    return str(folder)


def test_refresh_restarts_cleanly_after_a_partial_run(spark, tmp_path):
    clean_lines = [ln for ln in LINES if not ln.startswith("8,")]
    delivery = _zip_delivery(tmp_path, "cur", "\n".join([HEADER, *clean_lines]) + "\n")
    root = str(tmp_path / "root")
    uninterrupted = sj.full_refresh(spark, delivery, root, "restart_test").collect()
    # Simulate a run that stopped after landing and half of the cleaned write.
    cleaned = current_version(spark, f"{root}/processed", "cleaned")
    os.remove(f"{cleaned}/_SUCCESS")
    os.remove(f"{cleaned}/{next(p for p in os.listdir(cleaned) if p.endswith('.parquet'))}")
    assert sj.full_refresh(spark, delivery, root, "restart_test").collect() == uninterrupted


# ---------------------------------------------------------------- trip jobs

TRIPS_CSV = """vendor_id,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,ratecode_id,pu_location_id,do_location_id,passenger_count,trip_distance,fare_amount,tip_amount,total_amount,payment_type,received_at
1,2020-03-01 08:00:00,2020-03-01 08:20:00,N,1,10,20,1,2.5,10.0,1.0,12.0,1,2020-03-01 08:21:00
2,2020-03-01 23:50:00,2020-03-02 00:10:00,N,1,10,30,2,4.0,15.5,0,18.0,2,2020-03-02 00:11:00
1,2020-03-02 09:00:00,2020-03-02 09:05:00,N,1,20,10,0,0.5,4.0,0,4.0,2,2020-03-02 09:06:00
2,2020-03-02 10:00:00,2020-03-02 10:30:00,,,30,10,,6.0,20.0,0,22.0,,2020-03-02 10:31:00.250
2,2020-03-02 11:00:00,junk,Y,1,30,20,3,1.0,6.25,0,7.0,2,2020-03-03 11:00:00
"""


def test_trip_clean_job_and_models(spark, tmp_path):
    src = _write(tmp_path / "in" / "trips.csv", TRIPS_CSV)
    out = sj._norm(str(tmp_path / "out"))
    tj.clean_trips_job(spark, src, out)
    cleaned = spark.read.parquet(out)
    assert [f.dataType.simpleString() for f in cleaned.schema.fields][:3] == ["int", "date", "date"]
    assert cleaned.schema["received_at"].dataType.simpleString() == "timestamp_ntz"
    assert cleaned.count() == 3
    assert cleaned.filter(F.col("lpep_dropoff_datetime").isNull()).count() == 1
    tj.build_trip_models(spark, out)
    summary = spark.table("fact_trip_summary").collect()
    assert_same_rows(summary, [("2020-03-01", 2, 6.5, 25.5), ("2020-03-02", 1, 1.0, 6.25)])
    report = {r.column_name: r.failures for r in tj.check_trip_models(spark).collect()}
    assert report["dropoff_datetime"] == 1 and report["trip_date"] == 0


def test_trip_refresh_from_gzip(spark, tmp_path):
    os.makedirs(tmp_path / "gz")
    lines = TRIPS_CSV.strip("\n").split("\n")
    for i, part in enumerate((lines[1:3], lines[3:])):
        with gzip.open(tmp_path / "gz" / f"trips{i}.csv.gz", "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([lines[0], *part]) + "\n")
    summary, report = tj.trip_full_refresh(spark, str(tmp_path / "gz"), str(tmp_path / "root"))
    assert_same_rows(summary.collect(), [("2020-03-01", 2, 6.5, 25.5), ("2020-03-02", 1, 1.0, 6.25)])
    assert report.count() == 7
    landed = spark.read.text(str(tmp_path / "root" / "raw" / "trips")).collect()
    assert landed[0].value.startswith("vendor_id,")
    again, _ = tj.trip_full_refresh(spark, str(tmp_path / "gz"), str(tmp_path / "root"))
    assert sorted(again.collect()) == sorted(summary.collect())


def test_trip_quarantine_job_splits_rows(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/trip_records_raw.parquet")
    zones = spark.read.parquet(f"{odd_dir}/taxi_zones.parquet")
    valid_path, bad_path = tj.quarantine_trips_job(spark, raw, zones, str(tmp_path / "valid"), str(tmp_path / "bad"))
    valid, bad = spark.read.parquet(valid_path), spark.read.parquet(bad_path)
    assert valid.columns == raw.columns and bad.columns == raw.columns + ["reasons"]
    assert valid.count() + bad.count() == raw.count()
    assert bad.filter(F.col("reasons") == "").count() == 0
    assert_same_rows(valid.unionByName(bad.drop("reasons")).collect(), raw.collect())


def test_cli_process_exits_with_status_minus_one():
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "refinery.plans.cli", "sales-transform", "only-one"],
                          cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 255  # -1 as an unsigned exit status
    assert "Usage" in done.stderr


def test_refresh_rejects_a_delivery_inside_its_root(spark, tmp_path):
    with pytest.raises(ValueError, match="inside output"):
        sj.full_refresh(spark, str(tmp_path / "root" / "incoming"), str(tmp_path / "root"), "inside_test")


@pytest.mark.parametrize("spelling", ["file:{root}/out/in", "{root}/x/../out/in", "file://{root}/out/./in/"])
def test_input_inside_output_is_refused_however_it_is_written(spark, tmp_path, spelling):
    source = tmp_path / "out" / "in"
    source.mkdir(parents=True)
    (source / "trips.csv").write_text("lpep_pickup_datetime,lpep_dropoff_datetime,passenger_count\n")
    with pytest.raises(ValueError, match="inside output"):
        tj.clean_trips_job(spark, spelling.format(root=tmp_path), str(tmp_path / "out"))
    assert (source / "trips.csv").exists()


def test_trip_csv_takes_its_columns_from_the_header(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "lpep_pickup_datetime,lpep_dropoff_datetime,passenger_count\n"
        "2020-03-01 10:00:00,2020-03-01 10:20:00,1.0\n2020-03-01 11:00:00,2020-03-01 11:20:00,2\n2020-03-01 12:00:00,2020-03-01 12:20:00,0\n"
    )
    out = tj.clean_trips_job(spark, str(tmp_path / "trips.csv"), str(tmp_path / "clean"))
    assert sorted(r.passenger_count for r in spark.read.parquet(out).collect()) == [1, 2]


def test_csv_pads_short_rows_and_keeps_line_breaks_in_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,year\n"two\nlines",2001\nshort\n')
    assert sorted(map(tuple, fs.csv_scan(spark, str(tmp_path)).collect())) == [("short", None), ("two\nlines", "2001")]
