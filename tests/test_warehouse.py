"""The warehouse loads are full, repeatable rebuilds; the CSV exports read back to their sources."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import jobs, warehouse
from paddock.plans.star import Star
from paddock.sources.csv import scan_csv
from tests.conftest import data_dir


def test_load_twice_gives_the_same_manifest(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    first = {r["table_name"]: r["row_count"] for r in warehouse.load_warehouse(spark, root, out).collect()}
    second = {r["table_name"]: r["row_count"] for r in warehouse.load_warehouse(spark, root, out).collect()}
    star = Star.load(spark, root)
    assert first == second
    assert first == {name: star.table(name).count() for name in Star.TABLES}


def test_landed_files_load_as_the_tables_do(spark):
    root, out = data_dir("odd"), tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    found = {r["table_name"]: r for r in warehouse.load_landed_files(spark, root, out).collect()}
    star = Star.load(spark, root)
    for name in Star.TABLES:
        landed, table = spark.read.parquet(f"{glob.glob(f'{out}/run-*')[0]}/{name}"), star.table(name)
        assert found[name]["row_count"] == table.count()
        if name != "fact_weather":
            typed = landed.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema))  # folder names lose their type
            assert warehouse._digest(typed) == warehouse._digest(table), name
            nulls = sum(F.col(c).isNull().cast("int") for c in table.columns)
            assert found[name]["null_values"] == (table.agg(F.sum(nulls)).first()[0] or 0)


def test_exports_read_back(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    manifest = {r["export_name"]: r for r in warehouse.export_csv_bundle(spark, root, out).collect()}
    star = Star.load(spark, root)
    assert manifest["fact_result"]["row_count"] == star.fact_result.count()
    assert manifest["TOTAL"]["row_count"] == sum(r["row_count"] for k, r in manifest.items() if k != "TOTAL")
    run = [d for d in os.listdir(out) if d.startswith("run-")][0]
    assert manifest["dim_session"]["size_bytes"] == os.path.getsize(glob.glob(f"{out}/{run}/dim_session/*.csv")[0])
    back = scan_csv(spark, f"{out}/{run}/dim_session", star.dim_session.schema)
    assert sorted(back.collect()) == sorted(star.dim_session.collect())


def test_race_export_starts_an_analysis(spark):
    races = jobs.race_analysis(spark, data_dir("sf0.001"))
    # Made up: a place name that CSV has to quote, and one repeated line that sorts behind the first
    odd = races.withColumn("circuit", F.lit(' "Ring",\nNorth '))
    again = odd.where("finish_position = 1").orderBy("year", "round").limit(1).withColumn("finish_position", F.lit(None).cast("smallint"))
    out = tempfile.mkdtemp(prefix="race-export-", dir="/tmp")
    found = warehouse.load_race_export(spark, odd.unionByName(again), out)
    assert sorted(map(repr, found.select(races.columns).collect())) == sorted(map(repr, odd.collect()))
    assert found.dtypes[:len(races.columns)] == races.dtypes
    assert spark.read.parquet(f"{glob.glob(f'{out}/run-*')[0]}/_load_report").first()["repeated_dropped"] == 1
    best = found.groupBy("year", "round").agg(F.min("pace_gap").alias("least"), F.count("pace_gap").alias("n")).where("n > 0")
    assert {r["least"] for r in best.collect()} == {0.0}


def test_tables_report_what_they_leave_out(spark):
    root = data_dir("odd")

    def report(table):
        return spark.read.parquet(f"{os.path.dirname(os.path.dirname(table.inputFiles()[0].removeprefix('file://')))}/_report")

    star = Star.load(spark, root)
    dropped = warehouse.repeated_line_report(star).where("table_name = 'fact_result'").first()["repeated_dropped"]
    assert dropped > 0 and report(jobs.build_fact_result(spark, root)).first()["repeated_dropped"] == dropped
    known = star.dim_circuit.first()["circuit_short_name"]
    circuits = jobs.build_dim_circuit(spark, root, street_names=[known, "Nowhere"])
    assert [r[0] for r in report(circuits).collect()] == ["Nowhere"]
    assert [r[0] for r in circuits.where("is_street").select("circuit_short_name").distinct().collect()] == [known]
