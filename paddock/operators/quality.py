"""Data-quality audits of the landing feeds and the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.facts import TELEMETRY_FACTS_CTE_SQL
from paddock.operators.marts import MARTS_CTE_SQL
from paddock.operators.season import for_season
from paddock.sources.jsonl import path_driver_number, path_session_key

# Feeds without which a held session cannot be analysed.
CRITICAL_FEEDS = ("rosters", "session_results", "laps", "stints", "race_control", "weather_samples")
# Harvester log markers of lost requests, rate limiting, network and HTTP errors.
LOG_ERROR_MARKERS = {"failed": "FAILED", "rate_limited": " ! 429", "network": " ! network", "http": " ! HTTP"}


def landing_inventory(raw: dict[str, DataFrame], names) -> DataFrame:
    """Rows and distinct landing files per raw feed, plus a TOTAL row; exact counts."""
    parts = []
    for name in names:
        df = raw[name]
        files = F.count_distinct("src_file") if "src_file" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.agg(F.lit(name).alias("feed"), files.alias("files"), F.count(F.lit(1)).alias("rows")))
    per_feed = reduce(DataFrame.unionByName, parts)
    total = per_feed.agg(F.lit("TOTAL").alias("feed"), F.sum("files").cast("bigint").alias("files"),
                         F.sum("rows").cast("bigint").alias("rows"))
    return per_feed.unionByName(total)


def frozen_channel_runs(samples: DataFrame) -> DataFrame:
    """Longest stretches of a car's sample times at which throttle or brake show the filler of a frozen channel."""
    car = Window.partitionBy("session_key", "driver_id")
    times = samples.groupBy("session_key", "driver_id", "ts").agg(
        F.max(F.coalesce(F.greatest("throttle", "brake") > 100, F.lit(False))).alias("frozen"))
    return (times.withColumn("times", F.count("*").over(car))
            .withColumn("run", F.count_if(~F.col("frozen")).over(car.orderBy("ts")))
            .where("frozen").groupBy("session_key", "driver_id", "run")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("frozen_times"),
                 (F.count("*") / F.first("times")).alias("share")).drop("run"))


def log_error_counts(lines: DataFrame) -> DataFrame:
    """Counts of harvester log lines (a ``line`` text column) per error marker."""
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     *[F.count_if(F.col("line").contains(m)).alias(k) for k, m in LOG_ERROR_MARKERS.items()])


def latest_lap_start(laps: DataFrame):
    """The latest lap start in the laps feed, as a scalar subquery."""
    return laps.agg(F.max("date_start")).scalar()


def _as_of(star, as_of):
    if as_of is None:
        return latest_lap_start(star.raw["laps"])
    return F.lit(as_of).cast("timestamp")


def feed_coverage(star, as_of=None, feeds=CRITICAL_FEEDS) -> DataFrame:
    """(session, feed) pairs of past uncancelled sessions where the feed has no row for the session."""
    s = star.dim_session.filter(~F.col("is_cancelled") & (F.col("date_start") < _as_of(star, as_of)))
    expected = s.select("session_key", "session_name",
                        F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    present = reduce(DataFrame.unionByName, [
        star.raw[f].select("session_key").distinct().withColumn("feed", F.lit(f)) for f in feeds])
    return (expected.join(present, ["session_key", "feed"], "left_anti")
                    .select("session_key", "session_name", "feed", F.lit("missing").alias("status")))


def _count_by_session(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("session_key").agg(F.count(F.lit(1)).alias(name))


def _cars_by_path(df: DataFrame, name: str) -> DataFrame:
    files = df.select(F.col("src_file")).distinct()
    return (files.select(path_session_key(F.col("src_file")).alias("session_key"),
                         path_driver_number(F.col("src_file")).alias("_car"))
                 .groupBy("session_key").agg(F.count_distinct("_car").alias(name)))


def race_completeness(star, min_cars: int = 15) -> DataFrame:
    """Per held race: raw row counts, cars with telemetry and a problem flag."""
    s = (star.dim_session.filter((F.col("session_name") == "Race") & ~F.col("is_cancelled")
                                 & (F.col("date_start") <= latest_lap_start(star.raw["laps"])))
             .select("session_key"))
    raw = star.raw
    out = (s.join(_count_by_session(raw["laps"], "laps"), "session_key", "left")
            .join(_count_by_session(raw["stints"], "stints"), "session_key", "left")
            .join(_count_by_session(raw["pit_stops"], "pits"), "session_key", "left")
            .join(_count_by_session(raw["session_results"], "results"), "session_key", "left")
            .join(_cars_by_path(raw["car_samples"], "car_data_cars"), "session_key", "left")
            .join(_cars_by_path(raw["location_samples"], "location_cars"), "session_key", "left"))
    cols = ["laps", "stints", "pits", "results", "car_data_cars", "location_cars"]
    out = out.select("session_key", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("problem", (F.col("laps") == 0) | (F.col("results") == 0)
                          | (F.col("car_data_cars") < min_cars))


def telemetry_integrity(car_samples: DataFrame) -> DataFrame:
    """Per telemetry landing file: rows, time span, speed range, payload sessions, repeated stamps."""
    # Samples of one car and instant first, so that repeats are counted without multiplying the rows
    instants = car_samples.groupBy("src_file", "date", "driver_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("speed").alias("low"), F.max("speed").alias("high"), F.collect_set("session_key").alias("sessions"))
    return (instants.groupBy("src_file")
            .agg(F.sum("n").alias("rows"), F.min("date").alias("first_ts"), F.max("date").alias("last_ts"),
                 F.min("low").alias("min_speed"), F.max("high").alias("max_speed"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("sessions")))).cast("bigint").alias("payload_sessions"),
                 (F.sum("n") - F.count(F.lit(1))).alias("duplicate_stamps")))


def season_coverage(star) -> DataFrame:
    """Per year: uncancelled sessions with at least one laps line, out of all uncancelled sessions."""
    with_laps = star.raw["laps"].select("session_key").distinct().withColumn("_laps", F.lit(1))
    s = star.dim_session.filter(~F.col("is_cancelled")).join(with_laps, "session_key", "left")
    return (s.groupBy("year").agg(F.count(F.lit(1)).alias("sessions"), F.count("_laps").alias("with_laps"))
             .withColumn("share", F.col("with_laps") / F.col("sessions")))


def number_reuse(star, number: int = 1) -> DataFrame:
    """Sessions per year, person and team in which a car number was used."""
    b = star.entry_bridge.filter(F.col("driver_number") == number)
    b = (b.join(star.dim_session.select("session_key", "year"), "session_key")
          .join(star.dim_driver.select("driver_id", F.col("full_name").alias("driver")), "driver_id")
          .join(star.dim_team.select("team_id", F.col("team_name").alias("team")), "team_id"))
    return b.groupBy("year", "driver", "team").agg(F.count(F.lit(1)).alias("sessions"))


def race_seasons(star) -> DataFrame:
    """Years of Race sessions that have results; the latest is the default season."""
    return (star.dim_session.filter(F.col("session_name") == "Race")
                .join(star.fact_result.select("session_key").distinct(), "session_key", "left_semi")
                .select("year"))


def cancelled_audit(star, year: int | None = None) -> DataFrame:
    """Each Race session of a season with its result count, zeros included."""
    s = for_season(star.dim_session.filter(F.col("session_name") == "Race"), year, race_seasons(star))
    counts = star.fact_result.groupBy("session_key").agg(F.count(F.lit(1)).alias("results"))
    m = star.dim_meeting.select("meeting_key", "round", "meeting_name")
    return (s.join(m, "meeting_key", "left").join(counts, "session_key", "left")
             .select("session_key", "round", "meeting_name", "is_cancelled",
                     F.coalesce(F.col("results"), F.lit(0)).cast("bigint").alias("results")))


def field_population(star, year: int | None = None) -> DataFrame:
    """Per session name: results and how many carry each parsed polymorphic field."""
    s = for_season(star.dim_session.select("session_key", "year", "session_name"), year, race_seasons(star))
    r = star.fact_result.join(s, "session_key")
    return r.groupBy("session_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("duration_s").alias("with_duration"),
        F.count("q1_s").alias("with_q1"), F.count("gap_to_leader_s").alias("with_gap"),
        F.count("laps_down").alias("with_laps_down"))


def telemetry_audit(star, session_key: int | None = None, top: int = 5) -> DataFrame:
    """Per race session and driver: samples, top speed, top rpm and DRS readings; the fastest few."""
    s = star.dim_session.filter(F.col("session_name") == "Race").select("session_key")
    if session_key is not None:
        s = s.filter(F.col("session_key") == session_key)
    c = star.fact_car_data.join(s, "session_key", "left_semi")
    agg = (c.groupBy("session_key", "driver_id")
            .agg(F.count(F.lit(1)).alias("samples"), F.max("speed").alias("top_speed"),
                 F.max("rpm").alias("top_rpm"), F.count("drs").alias("drs_readings"))
            .join(star.dim_driver.select("driver_id", F.col("full_name").alias("driver")), "driver_id"))
    w = Window.partitionBy("session_key").orderBy(F.col("top_speed").desc_nulls_last(), "driver")
    return (agg.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= top)
               .select("session_key", "driver", "samples", "top_speed", "top_rpm", "drs_readings"))


def table_profile(df: DataFrame, key=("year", "round", "driver")) -> DataFrame:
    """Nulls per column plus table-level duplicate, round and driver counts, in one aggregation."""
    cols = df.columns
    one = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.count(F.lit(1)).alias("_raw_rows"),
        F.count_distinct(F.struct(*key)).alias("_clean_rows"),
        F.count_distinct(F.struct("year", "round")).alias("_rounds"),
        F.count_distinct("driver").alias("_drivers"),
    )
    long = one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("p"),
        "_raw_rows", "_clean_rows", "_rounds", "_drivers")
    return long.select("p.column_name", "p.null_count", F.col("_raw_rows").alias("raw_rows"),
                       (F.col("_raw_rows") - F.col("_clean_rows")).alias("duplicate_keys"),
                       F.col("_clean_rows").alias("clean_rows"), F.col("_rounds").alias("rounds"),
                       F.col("_drivers").alias("drivers"))


def truncated_sessions(star, year: int | None = None, tolerance_s: float = 60.0) -> DataFrame:
    """Uncancelled sessions whose last timed lap ends over the tolerance after the last car sample."""
    from paddock.operators.laps import lap_end
    s = star.dim_session.filter(~F.col("is_cancelled"))
    if year is not None:
        s = s.filter(F.col("year") == year)
    laps = (star.fact_lap.filter(F.col("date_start").isNotNull() & F.col("lap_duration").isNotNull())
                .groupBy("session_key").agg(F.max(lap_end(F.col("date_start"), F.col("lap_duration"))).alias("last_lap_end")))
    tel = star.fact_car_data.groupBy("session_key").agg(F.max("ts").alias("tel_end"))
    m = star.dim_meeting.select("meeting_key", "meeting_name")
    j = s.join(laps, "session_key").join(tel, "session_key").join(m, "meeting_key", "left")
    short = (F.unix_micros("last_lap_end") - F.unix_micros("tel_end")) / 1e6
    return (j.withColumn("shortfall_s", short).filter(F.col("shortfall_s") > tolerance_s)
             .select("session_key", "meeting_name", "session_name", "tel_end", "last_lap_end", "shortfall_s")
             .orderBy(F.col("shortfall_s").desc()))


def coverage_windows(sessions: DataFrame, pad_min: int = 45, open_end_h: int = 2, cap_h: int = 10,
                     width_min: int = 20) -> DataFrame:
    """Cut each session's padded time range into fixed download windows anchored at its start."""
    minute = 60_000_000
    start = F.unix_micros("date_start") - pad_min * minute
    end = F.coalesce(F.unix_micros("date_end") + pad_min * minute, start + open_end_h * 60 * minute)
    end = F.when((end <= start) | (end - start > cap_h * 60 * minute), start + cap_h * 60 * minute).otherwise(end)
    s = sessions.filter(F.col("date_start").isNotNull()).select("session_key", start.alias("_s"), end.alias("_e"))
    width = width_min * minute
    n = F.ceil((F.col("_e") - F.col("_s")) / F.lit(width)).cast("int")
    w = s.select("session_key", "_s", "_e", F.explode(F.sequence(F.lit(0), n - 1)).alias("index"))
    ws = F.col("_s") + F.col("index").cast("bigint") * width
    return w.select("session_key", F.col("index").cast("int").alias("index"),
                    F.timestamp_micros(ws).alias("window_start"),
                    F.timestamp_micros(F.least(ws + width, F.col("_e"))).alias("window_end"))


# Reference SQL (DuckDB) of the audits, over the raw feeds and the star expressions.
_RACE_SEASON = """(SELECT max(s.year) FROM dim_session s WHERE s.session_name = 'Race'
                   AND s.session_key IN (SELECT session_key FROM fact_result))"""
_LATEST_LAP = "(SELECT max(date_start) FROM laps)"

LANDING_INVENTORY_SQL = r"""
WITH per_feed AS (
  SELECT 'meetings' AS feed, CAST(count(DISTINCT src_file) AS BIGINT) AS files, count(*) AS rows FROM meetings
  UNION ALL SELECT 'sessions', count(DISTINCT src_file), count(*) FROM sessions
  UNION ALL SELECT 'rosters', count(DISTINCT src_file), count(*) FROM rosters
  UNION ALL SELECT 'session_results', count(DISTINCT src_file), count(*) FROM session_results
  UNION ALL SELECT 'laps', count(DISTINCT src_file), count(*) FROM laps
  UNION ALL SELECT 'stints', CAST(NULL AS BIGINT), count(*) FROM stints
  UNION ALL SELECT 'pit_stops', NULL, count(*) FROM pit_stops
  UNION ALL SELECT 'race_control', NULL, count(*) FROM race_control
  UNION ALL SELECT 'weather_samples', NULL, count(*) FROM weather_samples
  UNION ALL SELECT 'overtakes', NULL, count(*) FROM overtakes
  UNION ALL SELECT 'car_samples', count(DISTINCT src_file), count(*) FROM car_samples
  UNION ALL SELECT 'location_samples', count(DISTINCT src_file), count(*) FROM location_samples)
SELECT * FROM per_feed
UNION ALL SELECT 'TOTAL', CAST(sum(files) AS BIGINT), CAST(sum(rows) AS BIGINT) FROM per_feed
"""

TELEMETRY_INTEGRITY_SQL = r"""
SELECT src_file, count(*) AS rows, min(date) AS first_ts, max(date) AS last_ts, min(speed) AS min_speed,
       max(speed) AS max_speed, count(DISTINCT session_key) AS payload_sessions,
       count(*) - count(DISTINCT (date, driver_number)) AS duplicate_stamps
FROM car_samples GROUP BY src_file
"""

SEASON_COVERAGE_SQL = "WITH " + MARTS_CTE_SQL + r"""
SELECT year, count(*) AS sessions,
       count(*) FILTER (WHERE session_key IN (SELECT session_key FROM laps)) AS with_laps,
       count(*) FILTER (WHERE session_key IN (SELECT session_key FROM laps)) / count(*) AS share
FROM dim_session WHERE NOT is_cancelled GROUP BY year
"""

NUMBER_REUSE_SQL = "WITH " + MARTS_CTE_SQL + r"""
SELECT s.year, d.full_name AS driver, t.team_name AS team, count(*) AS sessions
FROM entry_bridge b JOIN dim_session s USING (session_key) JOIN dim_driver d USING (driver_id)
JOIN dim_team t USING (team_id)
WHERE b.driver_number = 1 GROUP BY ALL
"""

CANCELLED_AUDIT_SQL = "WITH " + MARTS_CTE_SQL + r"""
SELECT s.session_key, m.round, m.meeting_name, s.is_cancelled,
       (SELECT count(*) FROM fact_result r WHERE r.session_key = s.session_key) AS results
FROM dim_session s LEFT JOIN dim_meeting m USING (meeting_key)
WHERE s.session_name = 'Race' AND s.year = """ + _RACE_SEASON

FIELD_POPULATION_SQL = "WITH " + MARTS_CTE_SQL + r"""
SELECT s.session_name, count(*) AS rows, count(duration_s) AS with_duration, count(q1_s) AS with_q1,
       count(gap_to_leader_s) AS with_gap, count(laps_down) AS with_laps_down
FROM fact_result r JOIN dim_session s USING (session_key)
WHERE s.year = """ + _RACE_SEASON + " GROUP BY s.session_name"

FEED_COVERAGE_SQL = "WITH " + MARTS_CTE_SQL + r""",
held AS (SELECT session_key, session_name FROM dim_session
         WHERE NOT is_cancelled AND date_start < """ + _LATEST_LAP + r"""),
present AS (
  SELECT DISTINCT session_key, 'rosters' AS feed FROM rosters
  UNION ALL SELECT DISTINCT session_key, 'session_results' FROM session_results
  UNION ALL SELECT DISTINCT session_key, 'laps' FROM laps
  UNION ALL SELECT DISTINCT session_key, 'stints' FROM stints
  UNION ALL SELECT DISTINCT session_key, 'race_control' FROM race_control
  UNION ALL SELECT DISTINCT session_key, 'weather_samples' FROM weather_samples)
SELECT h.session_key, h.session_name, f.feed, 'missing' AS status
FROM held h, (VALUES ('rosters'), ('session_results'), ('laps'), ('stints'), ('race_control'),
                     ('weather_samples')) f(feed)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.session_key = h.session_key AND p.feed = f.feed)
"""

RACE_COMPLETENESS_SQL = "WITH " + MARTS_CTE_SQL + r""",
cars AS (
  SELECT 'car' AS feed, CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 1) AS BIGINT) AS session_key,
         regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 2) AS car FROM (SELECT DISTINCT src_file FROM car_samples)
  UNION ALL
  SELECT 'location', CAST(regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 1) AS BIGINT),
         regexp_extract(src_file, '(\d+)/(\d+)[^/]*$', 2) FROM (SELECT DISTINCT src_file FROM location_samples))
SELECT session_key, n_laps AS laps, stints, pits, results, car_data_cars, location_cars,
       n_laps = 0 OR results = 0 OR car_data_cars < 15 AS problem FROM (
SELECT s.session_key,
       (SELECT count(*) FROM laps x WHERE x.session_key = s.session_key) AS n_laps,
       (SELECT count(*) FROM stints x WHERE x.session_key = s.session_key) AS stints,
       (SELECT count(*) FROM pit_stops x WHERE x.session_key = s.session_key) AS pits,
       (SELECT count(*) FROM session_results x WHERE x.session_key = s.session_key) AS results,
       (SELECT count(DISTINCT car) FROM cars c WHERE c.feed = 'car' AND c.session_key = s.session_key)
         AS car_data_cars,
       (SELECT count(DISTINCT car) FROM cars c WHERE c.feed = 'location' AND c.session_key = s.session_key)
         AS location_cars
FROM dim_session s
WHERE s.session_name = 'Race' AND NOT s.is_cancelled AND s.date_start <= """ + _LATEST_LAP + """)
"""

COVERAGE_WINDOWS_SQL = "WITH " + MARTS_CTE_SQL + r""",
ranges AS (
  SELECT session_key, date_start - INTERVAL 45 MINUTE AS rs,
         coalesce(date_end + INTERVAL 45 MINUTE, date_start - INTERVAL 45 MINUTE + INTERVAL 2 HOUR) AS re0
  FROM dim_session WHERE date_start IS NOT NULL),
bounded AS (
  SELECT session_key, rs, CASE WHEN re0 <= rs OR re0 - rs > INTERVAL 10 HOUR THEN rs + INTERVAL 10 HOUR ELSE re0 END
         AS re FROM ranges)
SELECT session_key, CAST(i AS INTEGER) AS index, rs + i * INTERVAL 20 MINUTE AS window_start,
       least(rs + (i + 1) * INTERVAL 20 MINUTE, re) AS window_end
FROM bounded, range(0, 1000) t(i)
WHERE rs + i * INTERVAL 20 MINUTE < re
"""

TRUNCATED_SESSIONS_SQL = "WITH " + MARTS_CTE_SQL + TELEMETRY_FACTS_CTE_SQL + r""",
lap_end AS (
  SELECT session_key, max(date_start + to_microseconds(CAST(lap_duration * 1000000 AS BIGINT))) AS last_lap_end
  FROM fact_lap WHERE date_start IS NOT NULL AND lap_duration IS NOT NULL GROUP BY session_key),
tel AS (SELECT session_key, max(ts) AS tel_end FROM fact_car_data GROUP BY session_key)
SELECT s.session_key, m.meeting_name, s.session_name, t.tel_end, l.last_lap_end,
       (epoch_us(l.last_lap_end) - epoch_us(t.tel_end)) / 1e6 AS shortfall_s
FROM dim_session s JOIN lap_end l USING (session_key) JOIN tel t USING (session_key)
LEFT JOIN dim_meeting m USING (meeting_key)
WHERE NOT s.is_cancelled AND (epoch_us(l.last_lap_end) - epoch_us(t.tel_end)) / 1e6 > 60
"""

TELEMETRY_AUDIT_SQL = "WITH " + MARTS_CTE_SQL + TELEMETRY_FACTS_CTE_SQL + r"""
SELECT session_key, driver, samples, top_speed, top_rpm, drs_readings FROM (
  SELECT c.session_key, d.full_name AS driver, count(*) AS samples, max(c.speed) AS top_speed, max(c.rpm) AS top_rpm,
         count(c.drs) AS drs_readings
  FROM fact_car_data c JOIN dim_session s ON s.session_key = c.session_key AND s.session_name = 'Race'
  JOIN dim_driver d ON d.driver_id = c.driver_id
  GROUP BY c.session_key, c.driver_id, d.full_name)
QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY top_speed DESC NULLS LAST, driver) <= 5
"""

TABLE_PROFILE_SQL = "WITH " + MARTS_CTE_SQL + r""",
figures AS (
  SELECT count(*) AS raw_rows, count(DISTINCT (year, round, driver)) AS clean_rows,
         count(DISTINCT (year, round)) AS rounds, count(DISTINCT driver) AS drivers FROM race_analysis),
nulls AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM race_analysis"
    for c in ("year", "round", "meeting_name", "circuit", "is_street", "driver", "driver_code", "team",
              "driver_number", "quali_position", "finish_position", "points", "dnf", "dsq", "number_of_laps",
              "total_laps", "clean_laps", "median_clean_lap_s", "best_lap_s", "gap_to_leader_s", "laps_down",
              "pit_stops", "compounds_used", "overtakes_made", "track_temp_avg", "track_temp_max", "air_temp_avg",
              "humidity_avg", "rainfall_max")) + r""")
SELECT n.column_name, n.null_count, f.raw_rows, f.raw_rows - f.clean_rows AS duplicate_keys, f.clean_rows, f.rounds,
       f.drivers
FROM nulls n, figures f
"""

REMAINING_EVENTS_SQL = "WITH " + MARTS_CTE_SQL + r"""
SELECT k.kind, count(s.session_key) AS events
FROM (VALUES ('Race'), ('Sprint')) k(kind)
LEFT JOIN dim_session s ON s.session_name = k.kind AND NOT s.is_cancelled
  AND s.year = (SELECT max(year) FROM race_analysis) AND s.date_start > """ + _LATEST_LAP + r"""
GROUP BY k.kind
"""
