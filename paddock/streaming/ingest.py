"""Incremental telemetry loading: a resumable stream and an idempotent top-up.

``ingest_car_samples`` reads landing files as a Structured Streaming file
source, applies the car-data rules with the session and roster tables as
static lookups (stream-static joins) and appends to a Parquet table.  The
checkpoint records which files are done, so a restart loads only new files,
and the file sink commits each batch exactly once.  No watermark is set: late
rows are never dropped for being late.

``backfill_car_samples`` tops up the typed table with samples whose key
(session, person, time) is not yet present; repeated landings of the same
sample collapse to one row, so a second run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import facts
from paddock.sources.schemas import CAR_SAMPLES

SAMPLE_KEY = ["session_key", "driver_id", "ts"]
CAR_CHANNELS = ["speed", "rpm", "n_gear", "throttle", "brake", "drs"]


def ingest_car_samples(spark: SparkSession, landing: str, sessions: DataFrame, bridge: DataFrame, table: str,
                       checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Load every landing file not yet loaded into ``table``, then stop; returns the table."""
    reader = spark.readStream.schema(CAR_SAMPLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file source lists a folder; a single landing file is named by a glob that matches only itself.
    if not _is_dir(spark, landing):
        landing = f"{landing[:-1]}[{landing[-1]}]"
    stream = reader.parquet(landing)
    typed = facts.fact_car_data(stream, sessions, bridge)
    query = (typed.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start(table))
    query.awaitTermination()
    return spark.read.schema(typed.schema).parquet(table)


def collapse_repeats(typed: DataFrame) -> DataFrame:
    """One row per sample key; each channel takes a non-null value from one of the copies if any has one."""
    return (typed.groupBy(*SAMPLE_KEY)
                 .agg(*[F.first(c, ignorenulls=True).alias(c) for c in CAR_CHANNELS])
                 .select(*SAMPLE_KEY, "speed", "rpm", "n_gear", "throttle", "brake", "drs"))


def backfill_car_samples(spark: SparkSession, typed: DataFrame, table: str) -> DataFrame:
    """Append to ``table`` the sample keys of ``typed`` that it does not hold yet; returns the table.

    The new keys are found with a left anti join on the sample key against
    the table as it stands, so rerunning with the same input appends nothing.
    """
    rows = collapse_repeats(typed)
    if _exists(spark, table):
        existing = spark.read.schema(rows.schema).parquet(table)
        rows = rows.join(existing.select(*SAMPLE_KEY), SAMPLE_KEY, "left_anti")
        # Materialise the new keys before appending, since the anti join reads the table being written.
        rows = rows.checkpoint(eager=True)
    rows.write.mode("append").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
