"""Whole-archive jobs that write tables: the warehouse loads and the CSV exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.operators import facts, season
from paddock.plans.star import Star
from paddock.plans.storage import folder_bytes, mark_complete, new_run_dir, shared_dir
from paddock.sources.csv import scan_csv, write_csv
from paddock.sources.feeds import RAW_FEEDS, read_feed
from paddock.sources.jsonl import land_feed

# Telemetry tables are laid out by session so that a job reading one session
# prunes all the others; within a session rows are sorted by person and time.
PARTITIONED_BY_SESSION = {"fact_car_data", "fact_location"}
SORT_KEYS = {"fact_car_data": ["driver_id", "ts"], "fact_location": ["driver_id", "ts"]}
# Telemetry is spread over tasks in blocks of this many seconds of one car.
TIME_BLOCK_S = 600


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one warehouse table; telemetry is laid out by session and sorted by person and time.

    Telemetry is hash-partitioned on (session, person, ten-minute block of
    time), so a session or car holding a large share of all rows is split
    across tasks by time instead of landing in one task; each task sorts its
    rows by session, person and time before writing.
    """
    if name in PARTITIONED_BY_SESSION:
        keys = ["session_key", *SORT_KEYS[name]]
        block = F.floor(F.unix_seconds("ts") / F.lit(TIME_BLOCK_S))
        (df.repartition("session_key", "driver_id", block).sortWithinPartitions(*keys)
           .write.mode("errorifexists").partitionBy("session_key").parquet(path))
    else:
        df.write.mode("errorifexists").parquet(path)


def repeated_line_report(star: Star) -> DataFrame:
    """Resolved lines dropped by the first-line rules, per table."""
    raw = star.raw
    sessions, bridge = star.dim_session, star.entry_bridge
    parts = {
        "fact_result": (facts.resolved_results(raw["session_results"], sessions, bridge), ["session_key", "driver_id"]),
        "fact_lap": (facts.resolve_person(facts.known_sessions(raw["laps"], sessions), bridge),
                     ["session_key", "driver_id", "lap_number"]),
        "fact_weather": (facts.known_sessions(raw["weather_samples"], sessions), ["session_key", "date"]),
    }
    return reduce(DataFrame.unionByName, [
        facts.repeated_lines(df, keys).select(F.lit(name).alias("table_name"), "lines", "kept", "repeated_dropped")
        for name, (df, keys) in parts.items()])


def load_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build all sixteen star tables from the raw feeds and write them as a fresh run.

    Returns the manifest (table_name, row_count) read back from the written
    tables.  Rerunning writes an identical new run that replaces the old one
    for readers.
    """
    run = new_run_dir(out_dir or f"{shared_dir(spark)}/warehouse")
    write_star(Star.load(spark, root), run)
    return warehouse_manifest(spark, run)


def write_star(star: Star, run: str, parallelism: int = 4) -> None:
    """Writes the sixteen tables, some at a time, once the dimensions that they share are there."""
    star.prepare()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda name: write_table(star.table(name), f"{run}/{name}", name), Star.TABLES))
    repeated_line_report(star).write.mode("errorifexists").parquet(f"{run}/_load_report")
    mark_complete(star.spark, run)


def land_feeds(spark: SparkSession, root: str, folder: str, parallelism: int = 4) -> None:
    """Lands all raw feeds as gzipped JSON lines, some at a time."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda feed: land_feed(read_feed(spark, root, feed), folder, feed), RAW_FEEDS))


def load_landed_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw feeds as gzipped JSON lines, then load the sixteen star tables from these files alone.

    Returns (table_name, row_count, null_values), the nulls counted over all columns; fact_weather has none given, as
    repeated samples of one instant may differ.  A malformed line fails the load before it counts as complete, and each
    load is a fresh run that replaces the one before for readers.
    """
    run = new_run_dir(out_dir or f"{shared_dir(spark)}/landed")
    land_feeds(spark, root, f"{run}/landing")
    write_star(Star.load_landed(spark, f"{run}/landing"), run)

    def counted(name: str) -> DataFrame:
        table = spark.read.parquet(f"{run}/{name}")
        nulls = sum((F.col(c).isNull().cast("bigint") for c in table.columns), F.lit(0))
        total = F.lit(None) if name == "fact_weather" else F.coalesce(F.sum(nulls), F.lit(0))
        return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), total.cast("bigint").alias("null_values"))

    return reduce(DataFrame.unionByName, map(counted, Star.TABLES))


def warehouse_manifest(spark: SparkSession, run: str) -> DataFrame:
    parts = [spark.read.parquet(f"{run}/{name}").agg(F.lit(name[:]).alias("table_name"),
                                                     F.count(F.lit(1)).alias("row_count"))
             for name in Star.TABLES]
    return reduce(DataFrame.unionByName, parts)


def read_warehouse(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{run}/{name}") for name in Star.TABLES}


# CSV exports larger than this are also written gzip-compressed.
GZIP_OVER_BYTES = 45 * 1024 * 1024

EXPORT_KEYS = {
    "dim_circuit": ["circuit_key"], "dim_meeting": ["meeting_key"], "dim_session": ["session_key"],
    "dim_driver": ["driver_id"], "dim_team": ["team_id"], "entry_bridge": ["session_key", "driver_number"],
    "fact_result": ["session_key", "driver_id"], "fact_lap": ["session_key", "driver_id", "lap_number"],
    "fact_lap_segment": ["session_key", "driver_id", "lap_number", "sector", "segment_index"],
    "fact_stint": ["session_key", "driver_id", "stint_number"], "fact_pit": ["session_key", "driver_id", "pit_time"],
    "fact_race_control": ["session_key", "ts"], "fact_weather": ["session_key", "ts"],
    "fact_overtake": ["session_key", "ts"], "race_analysis": ["year", "round", "finish_position", "driver"],
    "starter_weather": ["year", "round", "position", "driver"],
}


def _digest(df: DataFrame) -> tuple:
    """Number of rows, a sum over their contents that doesn't depend on their order, and whether any text has line breaks."""
    breaks = [F.coalesce(F.col(f.name).rlike(r"[\r\n]"), F.lit(False)) for f in df.schema if isinstance(f.dataType, StringType)]
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")),
                        F.coalesce(F.bool_or(reduce(Column.__or__, breaks, F.lit(False))), F.lit(False))).first())


def export_csv_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ordered CSV exports of the star tables, the enriched laps and the flat tables.

    Returns (export_name, row_count, size_bytes, gzipped) with a TOTAL row.
    Each export is read back and its contents are checked against its source.
    """
    from paddock.operators import laps as lap_ops
    from paddock.operators import marts

    base = out_dir or f"{shared_dir(spark)}/exports"
    run = new_run_dir(base)
    star = Star.load(spark, root)
    exports: dict[str, DataFrame] = {n: star.table(n) for n in Star.TABLES if n not in ("fact_car_data", "fact_location")}
    exports["fact_lap"] = lap_ops.clean_laps(star)
    exports["race_analysis"] = marts.race_analysis(star)
    exports["starter_weather"] = marts.starter_weather(star)
    keys = dict(EXPORT_KEYS, fact_lap=["session_key", "driver_id", "lap_number"])
    rows = []
    for name, df in exports.items():
        path = f"{run}/{name}"
        order = [F.col(c).asc_nulls_last() for c in keys[name]]
        write_csv(df, path, order)
        source = _digest(df)
        written = _digest(scan_csv(spark, path, df.schema, multi_line=source[2]))
        if written != source:
            raise RuntimeError(f"export {name} does not read back as its source")
        size = folder_bytes(spark, path)
        if size > GZIP_OVER_BYTES:
            write_csv(df, f"{path}.gz", order, compression="gzip")
        rows.append((name, written[0], size, size > GZIP_OVER_BYTES))
    mark_complete(spark, run)
    man = spark.createDataFrame(rows, "export_name string, row_count bigint, size_bytes bigint, gzipped boolean")
    total = man.agg(F.lit("TOTAL").alias("export_name"), F.sum("row_count").cast("bigint").alias("row_count"),
                    F.sum("size_bytes").cast("bigint").alias("size_bytes"), F.lit(False).alias("gzipped"))
    return man.unionByName(total)


def load_race_export(spark: SparkSession, races: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the driver-by-race table to a CSV file and start an analysis from that file alone.

    Types and booleans come back; empty text is null.  Of repeated (year, round, driver) the first line stays, and the
    number dropped is written beside the result (``_load_report``).  Adds the pace gap to each race's fastest median lap.
    """
    run = new_run_dir(out_dir or f"{shared_dir(spark)}/race_export")
    write_csv(races, f"{run}/race_analysis", [F.col(c).asc_nulls_last() for c in EXPORT_KEYS["race_analysis"]])
    # One file with records over several lines is read by one task, so these ids follow the file's order.
    lines = scan_csv(spark, f"{run}/race_analysis", races.schema, empty_text=False).withColumn("line_no", F.monotonically_increasing_id())
    dropped = Observation()
    kept = facts.first_line(lines, ["year", "round", "driver"], dropped=dropped).select(*races.columns)
    season.with_pace_gap(kept).write.parquet(f"{run}/races")
    spark.createDataFrame([("race_analysis", dropped.get["repeated_dropped"])], "table_name string, repeated_dropped bigint").write.parquet(f"{run}/_load_report")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/races")
