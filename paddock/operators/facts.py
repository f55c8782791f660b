"""Fact tables of the star schema.

Every fact keeps only rows of known sessions (a left-semi join against the
session dimension) and resolves ``(session_key, driver_number)`` to a person
through the entry bridge.  Both lookup sides hold one row per session or per
session and car, so the planner broadcasts them when their measured size is
under its threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paddock.functions.parsing import duration_columns, gap_columns
from paddock.operators.dimensions import DIMENSION_TABLES_SQL
from paddock.sources.jsonl import path_driver_number, path_session_key


def known_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    return df.join(sessions.select("session_key"), "session_key", "left_semi")


def resolve_person(df: DataFrame, bridge: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``driver_id`` for ``(session_key, driver_number)``; unresolved rows drop unless ``how='left'``."""
    b = bridge.select("session_key", "driver_number", "driver_id")
    return df.join(b, ["session_key", "driver_number"], how)


def first_line(df: DataFrame, keys: list[str], order: str = "line_no", dropped: Observation | None = None) -> DataFrame:
    """Keep the row with the smallest ``order`` value per key.

    A grouped ``min_by`` rather than a ranking window, so the reduction is
    partially done map-side before the shuffle.  ``dropped`` learns the number
    of rows left out (repeated_dropped) while the result is written.
    """
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_r"), F.count(F.lit(1)).alias("_n"))
    if dropped is not None:
        kept = kept.observe(dropped, F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_dropped"))
    return kept.select(*keys, "_r.*")


def repeated_lines(before: DataFrame, keys: list[str]) -> DataFrame:
    """One-row report of how many resolved lines a first-line rule on ``keys`` drops."""
    per_key = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("kept")) \
        .withColumn("repeated_dropped", F.col("lines") - F.col("kept"))


def _dec(c: str, p: int, s: int = 3):
    return F.col(c).cast(f"decimal({p},{s})").alias(c)


def resolved_results(results: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    return resolve_person(known_sessions(results, sessions), bridge)


def fact_result(results: DataFrame, sessions: DataFrame, bridge: DataFrame, dropped: Observation | None = None) -> DataFrame:
    """Typed results: first line per session and person, polymorphic fields split."""
    r = first_line(resolved_results(results, sessions, bridge), ["session_key", "driver_id"], dropped=dropped)
    dur = duration_columns(F.col("duration"))
    gap = gap_columns(F.col("gap_to_leader"))
    return r.select(
        "session_key", "driver_id", "driver_number", "position",
        F.coalesce(F.col("points"), F.lit(0.0)).cast("decimal(5,2)").alias("points"),
        "number_of_laps",
        F.coalesce(F.col("dnf"), F.lit(False)).alias("dnf"),
        F.coalesce(F.col("dns"), F.lit(False)).alias("dns"),
        F.coalesce(F.col("dsq"), F.lit(False)).alias("dsq"),
        dur["duration_s"].alias("duration_s"),
        gap["gap_to_leader_s"].alias("gap_to_leader_s"),
        gap["laps_down"].alias("laps_down"),
        dur["q1_s"].alias("q1_s"), dur["q2_s"].alias("q2_s"), dur["q3_s"].alias("q3_s"),
        gap["gap_raw"].alias("gap_raw"),
    )


def kept_lap_lines(laps: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Resolved lap lines, the first line per (session, person, lap)."""
    r = resolve_person(known_sessions(laps, sessions), bridge)
    return first_line(r, ["session_key", "driver_id", "lap_number"])


def fact_lap(laps: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    l = kept_lap_lines(laps, sessions, bridge)
    return l.select(
        "session_key", "driver_id", "driver_number", "lap_number", "date_start",
        _dec("lap_duration", 9), _dec("duration_sector_1", 8), _dec("duration_sector_2", 8),
        _dec("duration_sector_3", 8), "i1_speed", "i2_speed", "st_speed",
        F.coalesce(F.col("is_pit_out_lap"), F.lit(False)).alias("is_pit_out_lap"),
    )


def fact_lap_segment(laps: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per mini-sector status code; null elements stay, null arrays give nothing."""
    l = kept_lap_lines(laps, sessions, bridge)
    sectors = F.array(*[
        F.struct(F.lit(i).cast("smallint").alias("sector"), F.col(f"segments_sector_{i}").alias("codes"))
        for i in (1, 2, 3)
    ])
    s = l.select("session_key", "driver_id", "lap_number", F.explode(sectors).alias("s"))
    return s.select(
        "session_key", "driver_id", "lap_number", F.col("s.sector").alias("sector"),
        F.posexplode(F.col("s.codes")).alias("segment_index", "status_code"),
    ).withColumn("segment_index", F.col("segment_index").cast("smallint"))


def fact_stint(stints: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    s = resolve_person(known_sessions(stints, sessions), bridge)
    return s.select("session_key", "driver_id", "stint_number", "lap_start", "lap_end", "compound",
                    "tyre_age_at_start")


def fact_pit(pits: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    p = resolve_person(known_sessions(pits, sessions), bridge)
    return p.select("session_key", "driver_id", "lap_number", F.col("date").alias("pit_time"),
                    _dec("pit_duration", 9), _dec("lane_duration", 9), _dec("stop_duration", 9))


def fact_race_control(control: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Messages of known sessions; a car that does not resolve leaves the person null."""
    c = resolve_person(known_sessions(control, sessions), bridge, how="left")
    return c.select("session_key", F.col("date").alias("ts"), "category", "flag", "scope", "sector",
                    "lap_number", "driver_id", "message")


WEATHER_VALUES = ["air_temperature", "track_temperature", "humidity", "pressure", "rainfall", "wind_speed",
                  "wind_direction"]


def fact_weather(weather: DataFrame, sessions: DataFrame) -> DataFrame:
    """One sample per session and time.

    Repeated samples are normally identical; when copies differ, the copy
    with the greatest values (compared in column order, nulls lowest) is
    kept, so the choice is deterministic.
    """
    w = (known_sessions(weather, sessions).groupBy("session_key", "date")
         .agg(F.max(F.struct(*WEATHER_VALUES)).alias("_w")).select("session_key", "date", "_w.*"))
    return w.select("session_key", F.col("date").alias("ts"), _dec("air_temperature", 5, 2),
                    _dec("track_temperature", 5, 2), _dec("humidity", 5, 2), _dec("pressure", 7, 2),
                    "rainfall", _dec("wind_speed", 5, 2), "wind_direction")


def fact_overtake(overtakes: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Passes whose passing and passed cars both resolve to persons."""
    b = bridge.select("session_key", "driver_number", "driver_id")
    o = known_sessions(overtakes, sessions)
    o = (o.join(b.withColumnRenamed("driver_number", "overtaking_driver_number")
                 .withColumnRenamed("driver_id", "overtaking_driver_id"),
                ["session_key", "overtaking_driver_number"])
          .join(b.withColumnRenamed("driver_number", "overtaken_driver_number")
                 .withColumnRenamed("driver_id", "overtaken_driver_id"),
                ["session_key", "overtaken_driver_number"]))
    return o.select("session_key", F.col("date").alias("ts"), "overtaking_driver_id", "overtaken_driver_id",
                    "position")


def path_keyed(samples: DataFrame) -> DataFrame:
    """Replace payload session and car with those of the landing path, unless the reader has done so (then there is no src_file)."""
    if "src_file" not in samples.columns:
        return samples
    return (samples.drop("session_key", "driver_number")
                   .withColumn("session_key", path_session_key(F.col("src_file")))
                   .withColumn("driver_number", path_driver_number(F.col("src_file"))))


def landing_files(names: DataFrame, sessions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Session and person of every telemetry landing file (``src_file``) whose name tells both."""
    return resolve_person(known_sessions(path_keyed(names), sessions), bridge).select("src_file", "session_key", "driver_id")


def resolve_samples(samples: DataFrame, sessions: DataFrame, bridge: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Telemetry samples with their session and person, looked up by landing file where ``landing_files`` are given."""
    if files is not None:
        return samples.drop("session_key").join(files, "src_file")
    return resolve_person(known_sessions(path_keyed(samples), sessions), bridge)


def fact_car_data(car: DataFrame, sessions: DataFrame, bridge: DataFrame, files: DataFrame | None = None) -> DataFrame:
    c = resolve_samples(car, sessions, bridge, files)
    return c.select("session_key", "driver_id", F.col("date").alias("ts"), "speed", "rpm", "n_gear",
                    "throttle", "brake", "drs")


def fact_location(location: DataFrame, sessions: DataFrame, bridge: DataFrame, files: DataFrame | None = None) -> DataFrame:
    c = resolve_samples(location, sessions, bridge, files)
    return c.select("session_key", "driver_id", F.col("date").alias("ts"), "x", "y", "z")


# Reference SQL (DuckDB) for the fact tables, built on the dimension expressions.

FACT_TABLES_SQL = DIMENSION_TABLES_SQL + r""",
result_lines AS (
  SELECT r.*, b.driver_id FROM session_results r
  JOIN entry_bridge b USING (session_key, driver_number)
  WHERE r.session_key IN (SELECT session_key FROM dim_session)
  QUALIFY row_number() OVER (PARTITION BY r.session_key, b.driver_id ORDER BY r.line_no) = 1),
result_parsed AS (
  SELECT *, json_type(duration::JSON) AS dkind, json_type(gap_to_leader::JSON) AS gkind,
         CASE WHEN json_type(gap_to_leader::JSON) = 'VARCHAR' THEN trim(gap_to_leader::JSON ->> '$') END AS gtext
  FROM result_lines),
fact_result AS (
  SELECT session_key, driver_id, driver_number, position,
         CAST(coalesce(points, 0) AS DECIMAL(5,2)) AS points, number_of_laps,
         coalesce(dnf, false) AS dnf, coalesce(dns, false) AS dns, coalesce(dsq, false) AS dsq,
         CAST(CASE WHEN dkind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN duration::DOUBLE
                   WHEN dkind = 'VARCHAR' THEN try_cast(trim(duration::JSON ->> '$') AS DOUBLE) END
              AS DECIMAL(10,3)) AS duration_s,
         CAST(CASE WHEN gkind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN gap_to_leader::DOUBLE
                   WHEN gkind = 'VARCHAR' AND NOT regexp_matches(gtext, '^\+?(\d+)\s*LAPS?$', 'i')
                   THEN try_cast(gtext AS DOUBLE) END AS DECIMAL(10,3)) AS gap_to_leader_s,
         CAST(CASE WHEN gkind = 'VARCHAR' AND regexp_matches(gtext, '^\+?(\d+)\s*LAPS?$', 'i')
                   THEN regexp_extract(gtext, '^\+?(\d+)', 1) END AS SMALLINT) AS laps_down,
         CAST(CASE WHEN dkind = 'ARRAY' THEN try_cast(duration::JSON ->> '$[0]' AS DOUBLE) END AS DECIMAL(8,3)) AS q1_s,
         CAST(CASE WHEN dkind = 'ARRAY' THEN try_cast(duration::JSON ->> '$[1]' AS DOUBLE) END AS DECIMAL(8,3)) AS q2_s,
         CAST(CASE WHEN dkind = 'ARRAY' THEN try_cast(duration::JSON ->> '$[2]' AS DOUBLE) END AS DECIMAL(8,3)) AS q3_s,
         CASE WHEN gkind = 'VARCHAR' THEN gtext WHEN gkind IS NOT NULL AND gkind <> 'NULL' THEN trim(gap_to_leader)
         END AS gap_raw
  FROM result_parsed),
lap_lines AS (
  SELECT l.*, b.driver_id FROM laps l
  JOIN entry_bridge b USING (session_key, driver_number)
  WHERE l.session_key IN (SELECT session_key FROM dim_session)
  QUALIFY row_number() OVER (PARTITION BY l.session_key, b.driver_id, l.lap_number ORDER BY l.line_no) = 1),
fact_lap AS (
  SELECT session_key, driver_id, driver_number, lap_number, date_start,
         CAST(lap_duration AS DECIMAL(9,3)) AS lap_duration,
         CAST(duration_sector_1 AS DECIMAL(8,3)) AS duration_sector_1,
         CAST(duration_sector_2 AS DECIMAL(8,3)) AS duration_sector_2,
         CAST(duration_sector_3 AS DECIMAL(8,3)) AS duration_sector_3,
         i1_speed, i2_speed, st_speed, coalesce(is_pit_out_lap, false) AS is_pit_out_lap
  FROM lap_lines),
fact_stint AS (
  SELECT s.session_key, b.driver_id, s.stint_number, s.lap_start, s.lap_end, s.compound, s.tyre_age_at_start
  FROM stints s JOIN entry_bridge b USING (session_key, driver_number)
  WHERE s.session_key IN (SELECT session_key FROM dim_session)),
fact_pit AS (
  SELECT p.session_key, b.driver_id, p.lap_number, p.date AS pit_time,
         CAST(p.pit_duration AS DECIMAL(9,3)) AS pit_duration, CAST(p.lane_duration AS DECIMAL(9,3)) AS lane_duration,
         CAST(p.stop_duration AS DECIMAL(9,3)) AS stop_duration
  FROM pit_stops p JOIN entry_bridge b USING (session_key, driver_number)
  WHERE p.session_key IN (SELECT session_key FROM dim_session)),
fact_race_control AS (
  SELECT c.session_key, c.date AS ts, c.category, c.flag, c.scope, c.sector, c.lap_number, b.driver_id, c.message
  FROM race_control c LEFT JOIN entry_bridge b ON b.session_key = c.session_key AND b.driver_number = c.driver_number
  WHERE c.session_key IN (SELECT session_key FROM dim_session)),
fact_weather AS (
  SELECT session_key, date AS ts, CAST(air_temperature AS DECIMAL(5,2)) AS air_temperature,
         CAST(track_temperature AS DECIMAL(5,2)) AS track_temperature, CAST(humidity AS DECIMAL(5,2)) AS humidity,
         CAST(pressure AS DECIMAL(7,2)) AS pressure, rainfall, CAST(wind_speed AS DECIMAL(5,2)) AS wind_speed,
         wind_direction
  FROM weather_samples WHERE session_key IN (SELECT session_key FROM dim_session)
  QUALIFY row_number() OVER (PARTITION BY session_key, date ORDER BY air_temperature DESC NULLS LAST,
      track_temperature DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
      rainfall DESC NULLS LAST, wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST) = 1),
fact_overtake AS (
  SELECT o.session_key, o.date AS ts, a.driver_id AS overtaking_driver_id, p.driver_id AS overtaken_driver_id,
         o.position
  FROM overtakes o
  JOIN entry_bridge a ON a.session_key = o.session_key AND a.driver_number = o.overtaking_driver_number
  JOIN entry_bridge p ON p.session_key = o.session_key AND p.driver_number = o.overtaken_driver_number
  WHERE o.session_key IN (SELECT session_key FROM dim_session))
"""

FACT_RESULT_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_result"
FACT_LAP_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_lap"
FACT_STINT_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_stint"
FACT_PIT_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_pit"
FACT_RACE_CONTROL_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_race_control"
FACT_WEATHER_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_weather"
FACT_OVERTAKE_SQL = "WITH " + FACT_TABLES_SQL + " SELECT * FROM fact_overtake"
FACT_LAP_SEGMENT_SQL = "WITH " + FACT_TABLES_SQL + r""",
seg AS (
  SELECT session_key, driver_id, lap_number, 1 AS sector, segments_sector_1 AS codes FROM lap_lines
  UNION ALL SELECT session_key, driver_id, lap_number, 2, segments_sector_2 FROM lap_lines
  UNION ALL SELECT session_key, driver_id, lap_number, 3, segments_sector_3 FROM lap_lines)
SELECT session_key, driver_id, lap_number, CAST(sector AS SMALLINT) AS sector,
       CAST(i - 1 AS SMALLINT) AS segment_index, CAST(codes[i] AS SMALLINT) AS status_code
FROM (SELECT *, unnest(generate_series(1, len(codes))) AS i FROM seg WHERE len(codes) > 0)
"""


# Telemetry facts: session and car come from the landing path folder and file name.
TELEMETRY_FACTS_CTE_SQL = r""",
car_keyed AS (
  SELECT CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 1) AS BIGINT) AS session_key,
         CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 2) AS SMALLINT) AS driver_number,
         date AS ts, speed, rpm, n_gear, throttle, brake, drs FROM car_samples),
fact_car_data AS (
  SELECT c.session_key, b.driver_id, c.ts, c.speed, c.rpm, c.n_gear, c.throttle, c.brake, c.drs
  FROM car_keyed c JOIN entry_bridge b USING (session_key, driver_number)
  WHERE c.session_key IN (SELECT session_key FROM dim_session)),
location_keyed AS (
  SELECT CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 1) AS BIGINT) AS session_key,
         CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 2) AS SMALLINT) AS driver_number,
         date AS ts, x, y, z FROM location_samples),
fact_location AS (
  SELECT c.session_key, b.driver_id, c.ts, c.x, c.y, c.z
  FROM location_keyed c JOIN entry_bridge b USING (session_key, driver_number)
  WHERE c.session_key IN (SELECT session_key FROM dim_session))
"""

FACT_CAR_DATA_SQL = "WITH " + FACT_TABLES_SQL + TELEMETRY_FACTS_CTE_SQL + " SELECT * FROM fact_car_data"
FACT_LOCATION_SQL = "WITH " + FACT_TABLES_SQL + TELEMETRY_FACTS_CTE_SQL + " SELECT * FROM fact_location"
