"""The landing zone: every feed as gzipped JSON lines, one object per record with all its columns.

A feed's folder is split by what its records have in common in their landing file: telemetry by the session and car
of that file's name, other feeds by the file itself or, where they name none, by session.  Spark finds these values
in the folder names, so a job that needs few sessions opens only their files.  The order of records is carried in
``line_no``, never in the place of a line, so files can be split, renamed or read in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ISO-8601 with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Session and car in the name of a telemetry landing file: `<feed>/<session>/<car>.jsonl.gz`.
PATH_KEYS_PATTERN = r"(\d+)/(\d+)(?:\.jsonl(?:\.gz)?)?$"

TELEMETRY = ("car_samples", "location_samples")
# Folder keys; no feed has columns of these names.
SESSION, CAR, FILE = "landed_session", "landed_car", "landed_file"


def path_session_key(path: Column) -> Column:
    """Session key from the name of a telemetry landing file."""
    return F.regexp_extract(path, PATH_KEYS_PATTERN, 1).try_cast("bigint")


def path_driver_number(path: Column) -> Column:
    """Car number from the name of a telemetry landing file."""
    return F.regexp_extract(path, PATH_KEYS_PATTERN, 2).try_cast("smallint")


def _folders(feed: str, schema: StructType) -> dict[str, tuple[Column, str]]:
    """Folder keys of a feed, each with its value for a record and its type."""
    if feed in TELEMETRY:
        return {SESSION: (path_session_key(F.col("src_file")), "long"), CAR: (path_driver_number(F.col("src_file")), "short")}
    if "src_file" in schema.names:
        return {FILE: (F.col("src_file"), "string")}
    return {SESSION: (F.col("session_key"), "long")}


def land_feed(records: DataFrame, folder: str, feed: str) -> None:
    """Writes a feed to ``<folder>/<feed>``, one file for each landing file or session, however the records are spread.

    Nulls are written out, so that every object has all columns."""
    keys = _folders(feed, records.schema)
    # A given number of partitions stays: opening files takes longer than filling them, so small feeds need many tasks too.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.withColumns({k: value for k, (value, _) in keys.items()}).repartition(tasks, *keys)
     .write.mode("errorifexists").partitionBy(*keys).option("compression", "gzip").option("ignoreNullFields", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).json(f"{folder}/{feed}"))


def scan_jsonl_gz(spark: SparkSession, folder: str, feed: str, schema: StructType) -> DataFrame:
    """A landed feed with its declared schema.  A line that isn't a valid record fails the job that reads it.

    Telemetry takes its session and car from the folders, as the records' own can be missing or wrong, and has no src_file."""
    keys = _folders(feed, schema)
    full = StructType(list(schema.fields))
    for key, (_, kind) in keys.items():
        full = full.add(key, kind)
    found = (spark.read.schema(full).option("mode", "FAILFAST").option("timestampFormat", TIMESTAMP_FORMAT)
             .json(f"{folder}/{feed}"))
    if feed in TELEMETRY:
        own = {"session_key": F.col(SESSION), "driver_number": F.col(CAR)}
        return found.select(*(own.get(c, F.col(c)).alias(c) for c in schema.names if c != "src_file"))
    return found.drop(*keys)
