"""Landed JSON lines and CSV files give back what was written; all odd texts here are made up for the tests."""

import datetime as dt
import glob
import gzip
import os
import tempfile
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.sources.csv import repair_booleans, scan_csv, write_csv
from paddock.sources.feeds import read_feed
from paddock.sources.jsonl import land_feed, scan_jsonl_gz
from paddock.sources.schemas import LAPS, SCHEMAS
from tests.conftest import data_dir

TEXTS = ["plain", " both ends ", "", None, "a,b", 'say "so"', '"', "\\", '\\"', "two\nlines", "win\r\ndows", "NA", "t", "é 中", "\ttab", "#no comment", "'", '""', "end\\"]


def folder():
    return tempfile.mkdtemp(prefix="sources-", dir="/tmp")


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("feed", ["laps", "rosters", "stints", "race_control"])
def test_landed_feeds_come_back(spark, feed):
    for name in ("sf0.001", "odd"):
        root, raw = folder(), read_feed(spark, data_dir(name), feed)
        land_feed(raw.repartition(7), root, feed)
        assert rows(scan_jsonl_gz(spark, root, feed, SCHEMAS[feed])) == rows(raw)


def test_landed_records_keep_nulls_texts_and_microseconds(spark):
    root, instant = folder(), dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    lap = (1, 4, 2, instant, 90.123, None, None, None, None, None, None, None, [2048, None, 2051], [], None)
    raw = spark.createDataFrame([(*lap, text, k) for k, text in enumerate(TEXTS)], LAPS)
    land_feed(raw, root, "laps")
    assert rows(scan_jsonl_gz(spark, root, "laps", LAPS)) == rows(raw)


def test_telemetry_takes_session_and_car_from_its_folder(spark):
    root, raw = folder(), read_feed(spark, data_dir("sf0.001"), "car_samples")
    land_feed(raw, root, "car_samples")
    landed = scan_jsonl_gz(spark, root, "car_samples", SCHEMAS["car_samples"])
    keys = F.split("src_file", "[/.]")
    want = raw.withColumn("session_key", keys[1].cast("bigint")).withColumn("driver_number", keys[2].cast("smallint")).drop("src_file")
    assert rows(landed) == rows(want.select(landed.columns))
    session = landed.first()["session_key"]
    plan = landed.where(F.col("session_key") == session)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(landed_session" in plan


def test_malformed_lines_fail(spark):
    root = folder()
    land_feed(read_feed(spark, data_dir("sf0.001"), "stints"), root, "stints")
    with gzip.open(glob.glob(f"{root}/stints/*/")[0] + "extra.json.gz", "wt") as file:
        file.write('{"session_key": 1, "driver_num\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_jsonl_gz(spark, root, "stints", SCHEMAS["stints"]).collect()


def test_csv_gives_back_all_texts(spark):
    df = spark.createDataFrame([(k, k % 3 == 0 if k % 4 else None, text, dt.datetime(2026, 3, 1, 0, 0, 0, k)) for k, text in enumerate(TEXTS)],
                               "k int, ok boolean, s string, at timestamp").repartition(4)
    path = f"{folder()}/t"
    write_csv(df, path, ["k"])
    assert len(glob.glob(f"{path}/*.csv")) == 1
    assert scan_csv(spark, path, df.schema).collect() == df.orderBy("k").collect()
    assert [r["s"] for r in scan_csv(spark, path, df.schema, empty_text=False).collect()] == [t or None for t in TEXTS]


def test_csv_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    df = spark.range(20000).select("id", F.concat(F.lit('a "b", '), "id").alias("s"))
    write_csv(df, f"{tmp_path}/one", ["id"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = scan_csv(spark, f"{tmp_path}/one", df.schema, multi_line=False)
        assert back.rdd.getNumPartitions() > 3
        assert back.orderBy("id").collect() == df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_is_written_by_many_tasks(spark, tmp_path):
    df = spark.range(2000).select("id", F.concat(F.lit('a "b",\n'), "id").alias("s")).repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(df, f"{tmp_path}/plain", ["id"])
        write_csv(df, f"{tmp_path}/packed", ["id"], compression="gzip")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (plain,), (packed,) = glob.glob(f"{tmp_path}/plain/*.csv"), glob.glob(f"{tmp_path}/packed/*.csv.gz")
    text = open(plain, "rb").read()
    assert text == b"id,s\n" + b"".join(b'%d,"a ""b"",\n%d"\n' % (k, k) for k in range(2000))
    rest, members = open(packed, "rb").read(), []
    while rest:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(rest))
        rest = member.unused_data
    assert b"".join(members) == text and max(map(len, members)) < len(text) / 2
    assert scan_csv(spark, f"{tmp_path}/packed", df.schema).collect() == df.orderBy("id").collect()
    assert sorted(os.listdir(tmp_path)) == ["packed", "plain"]
    with pytest.raises(FileExistsError):
        write_csv(df, f"{tmp_path}/plain", ["id"])


def test_csv_without_rows_has_a_header(spark, tmp_path):
    df = spark.range(5).where("id > 7").selectExpr("id", "id > 3 as ok")
    write_csv(df, f"{tmp_path}/none", ["id"])
    assert [open(f).read() for f in glob.glob(f"{tmp_path}/none/*.csv")] == ["id,ok\n"]
    assert scan_csv(spark, f"{tmp_path}/none", df.schema).collect() == []


def test_csv_booleans_are_repaired(spark):
    df = spark.createDataFrame([("a", "t", "x"), ("b", "f", None), ("c", None, "t")],
                               "name string, flag string, other string")
    fixed = repair_booleans(df)
    assert dict(fixed.dtypes) == {"name": "string", "flag": "boolean", "other": "string"}
    assert [r["flag"] for r in fixed.orderBy("name").collect()] == [True, False, None]


def test_many_tasks_land_a_small_feed(spark, tmp_path):
    # Made up for the test: one short record for each of 200 sessions.
    records = spark.range(200).select(F.col("id").alias("session_key"), F.lit("x").alias("note"))
    land_feed(records, str(tmp_path), "stints")
    files = [f.name for f in (tmp_path / "stints").rglob("part-*.gz")]
    assert len(files) == 200 and len({name.split("-")[1] for name in files}) > 4
