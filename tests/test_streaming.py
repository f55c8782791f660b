"""Incremental loading: a restarted stream loads each landing file once; a second backfill adds nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans.star import Star
from paddock.streaming.ingest import backfill_car_samples, ingest_car_samples
from tests.conftest import data_dir


def test_stream_resumes_without_duplicates(spark):
    root = data_dir("sf0.001")
    star = Star.load(spark, root)
    raw = spark.read.parquet(f"{root}/car_samples.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    parts = raw.withColumn("_part", F.pmod(F.xxhash64("src_file"), F.lit(3)))
    for i in range(2):
        parts.filter(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/chunk={i}-data")
    os.makedirs(landing, exist_ok=True)
    first = ingest_car_samples(spark, landing, star.dim_session, star.entry_bridge, table, ckpt, 1).count()
    parts.filter(F.col("_part") == 2).drop("_part").write.parquet(f"{landing}/chunk=2-data")
    second = ingest_car_samples(spark, landing, star.dim_session, star.entry_bridge, table, ckpt).count()
    third = ingest_car_samples(spark, landing, star.dim_session, star.entry_bridge, table, ckpt).count()
    expected = star.fact_car_data.count()
    assert first < expected
    assert second == expected and third == expected


def test_backfill_is_idempotent(spark):
    star = Star.load(spark, data_dir("odd"))
    table = tempfile.mkdtemp(prefix="backfill-", dir="/tmp") + "/table"
    once = backfill_car_samples(spark, star.fact_car_data, table).count()
    twice = backfill_car_samples(spark, star.fact_car_data, table).count()
    keys = star.fact_car_data.select("session_key", "driver_id", "ts").distinct().count()
    assert once == twice == keys
