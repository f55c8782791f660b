"""Dimension tables and the entry bridge of the star schema.

Each builder reduces its raw lines with one grouped aggregation keyed by the
natural key (``max_by``/``min_by`` on ``line_no``), so map-side partial
aggregation shrinks the data before the shuffle.  Surrogate ids are numbered
on the reduced table only, which holds one row per person or team.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], cols: list[str], order: str = "line_no", last: bool = True) -> DataFrame:
    """One row per key, the columns taken from the line with the largest (or smallest) order value."""
    pick = F.max_by if last else F.min_by
    rec = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(pick(rec, F.col(order)).alias("_r"), F.min(order).alias("_first"))
              .select(*keys, "_r.*", "_first"))


def parse_instant(text):
    """ISO-8601 text with its own offset as a UTC instant; unparseable text gives null."""
    return F.try_to_timestamp(text)


def dim_session(sessions: DataFrame) -> DataFrame:
    """Typed sessions: last line per key wins, times as instants, flags never null."""
    cols = ["meeting_key", "session_name", "session_type", "date_start", "date_end", "year", "is_cancelled"]
    s = _pick(sessions, ["session_key"], cols)
    return s.select(
        "session_key", "meeting_key", "session_name", "session_type",
        parse_instant(F.col("date_start")).alias("date_start"),
        parse_instant(F.col("date_end")).alias("date_end"),
        "year",
        F.coalesce(F.col("is_cancelled"), F.lit(False)).alias("is_cancelled"),
        F.coalesce(F.col("session_name").isin("Race", "Sprint"), F.lit(False)).alias("is_points_session"),
    )


def dim_meeting(meetings: DataFrame) -> DataFrame:
    """Typed meetings with a testing flag and per-season round numbers.

    Rounds number the non-testing meetings of a year by start time; cancelled
    and future meetings keep their numbers, tests get none.
    """
    cols = ["year", "meeting_name", "meeting_official_name", "circuit_key", "date_start", "gmt_offset"]
    m = _pick(meetings, ["meeting_key"], cols)
    m = (m.withColumn("date_start", parse_instant(F.col("date_start")))
          .withColumn("is_testing", F.coalesce(F.col("meeting_name").contains("Testing"), F.lit(False))))
    w = Window.partitionBy("year", "is_testing").orderBy(F.col("date_start").asc_nulls_last(), "meeting_key")
    return m.select(
        "meeting_key", "year", "meeting_name",
        F.col("meeting_official_name").alias("official_name"),
        "circuit_key", "date_start", "gmt_offset", "is_testing",
        F.when(~F.col("is_testing"), F.row_number().over(w)).cast("smallint").alias("round"),
    )


def default_street_names(meetings: DataFrame) -> DataFrame:
    """Short names of every circuit typed as a temporary street circuit on some meeting line."""
    return (meetings.filter(F.col("circuit_type") == "Temporary - Street")
                    .select("circuit_short_name").distinct())


def _street_frame(meetings: DataFrame, street_names: Iterable[str] | None) -> DataFrame:
    if street_names is None:
        return default_street_names(meetings)
    spark = meetings.sparkSession
    return spark.createDataFrame([(n,) for n in street_names], "circuit_short_name string").distinct()


def dim_circuit(meetings: DataFrame, street_names: Iterable[str] | None = None) -> DataFrame:
    """One row per circuit from its last meeting line; ``is_street`` by exact short-name match."""
    cols = ["circuit_short_name", "location", "country_name", "country_code", "circuit_type"]
    c = _pick(meetings, ["circuit_key"], cols).drop("_first")
    names = _street_frame(meetings, street_names).withColumn("_street", F.lit(True))
    return (c.join(names, "circuit_short_name", "left")
             .select("circuit_key", "circuit_short_name", "location", "country_name", "country_code",
                     "circuit_type", F.coalesce(F.col("_street"), F.lit(False)).alias("is_street")))


def unmatched_street_names(circuits: DataFrame, meetings: DataFrame, street_names: Iterable[str] | None = None) -> DataFrame:
    """Street-list entries that match no circuit of ``dim_circuit``."""
    return _street_frame(meetings, street_names).join(circuits, "circuit_short_name", "left_anti")


def _numbered(df: DataFrame, id_col: str) -> DataFrame:
    # Global numbering runs on the reduced table: one row per person or team.
    w = Window.orderBy("_first")
    return df.withColumn(id_col, F.row_number().over(w).cast("int"))


def dim_driver(rosters: DataFrame) -> DataFrame:
    """One surrogate id per full name, in first-seen order; attributes from the first line."""
    cols = ["name_acronym", "first_name", "last_name", "headshot_url"]
    d = _pick(rosters, ["full_name"], cols, last=False)
    return _numbered(d, "driver_id").select("driver_id", "full_name", *cols)


def dim_team(rosters: DataFrame) -> DataFrame:
    """One surrogate id per team name, in first-seen order; colour from the first line."""
    t = _pick(rosters, ["team_name"], ["team_colour"], last=False)
    return _numbered(t, "team_id").select("team_id", "team_name", "team_colour")


def entry_bridge(rosters: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Map each (session, car number) to the person and team of its last roster line."""
    e = _pick(rosters, ["session_key", "driver_number"], ["full_name", "team_name"]).drop("_first")
    return (e.join(drivers.select("driver_id", "full_name"), "full_name")
             .join(teams.select("team_id", "team_name"), "team_name")
             .select("session_key", "driver_number", "driver_id", "team_id"))


# Reference SQL (DuckDB, over the raw feeds registered as views under their names) for the
# dimension tables and the entry bridge, as common table expressions other reference queries build on.
DIMENSION_TABLES_SQL = r"""
dim_session AS (
  SELECT session_key, meeting_key, session_name, session_type,
         try_cast(date_start AS TIMESTAMPTZ) AS date_start, try_cast(date_end AS TIMESTAMPTZ) AS date_end,
         year, coalesce(is_cancelled, false) AS is_cancelled,
         coalesce(session_name IN ('Race', 'Sprint'), false) AS is_points_session
  FROM sessions QUALIFY row_number() OVER (PARTITION BY session_key ORDER BY line_no DESC) = 1),
meeting_last AS (
  SELECT *, coalesce(contains(meeting_name, 'Testing'), false) AS is_testing,
         try_cast(date_start AS TIMESTAMPTZ) AS start_ts
  FROM meetings QUALIFY row_number() OVER (PARTITION BY meeting_key ORDER BY line_no DESC) = 1),
dim_meeting AS (
  SELECT meeting_key, year, meeting_name, meeting_official_name AS official_name, circuit_key,
         start_ts AS date_start, gmt_offset, is_testing,
         CAST(CASE WHEN NOT is_testing THEN row_number() OVER (
              PARTITION BY year, is_testing ORDER BY start_ts NULLS LAST, meeting_key) END AS SMALLINT) AS round
  FROM meeting_last),
street_names AS (
  SELECT DISTINCT circuit_short_name FROM meetings WHERE circuit_type = 'Temporary - Street'),
dim_circuit AS (
  SELECT c.circuit_key, c.circuit_short_name, c.location, c.country_name, c.country_code, c.circuit_type,
         c.circuit_short_name IN (SELECT circuit_short_name FROM street_names) AS is_street
  FROM (SELECT * FROM meetings QUALIFY row_number() OVER (PARTITION BY circuit_key ORDER BY line_no DESC) = 1) c),
driver_first AS (
  SELECT * FROM rosters QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY line_no) = 1),
dim_driver AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS driver_id, full_name, name_acronym,
         first_name, last_name, headshot_url
  FROM driver_first),
team_first AS (
  SELECT * FROM rosters QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY line_no) = 1),
dim_team AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS team_id, team_name, team_colour FROM team_first),
entry_bridge AS (
  SELECT e.session_key, e.driver_number, d.driver_id, t.team_id
  FROM (SELECT * FROM rosters
        QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY line_no DESC) = 1) e
  JOIN dim_driver d ON d.full_name = e.full_name
  JOIN dim_team t ON t.team_name = e.team_name)
"""

DIM_SESSION_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM dim_session"
DIM_MEETING_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM dim_meeting"
DIM_CIRCUIT_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM dim_circuit"
DIM_DRIVER_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM dim_driver"
DIM_TEAM_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM dim_team"
ENTRY_BRIDGE_SQL = "WITH " + DIMENSION_TABLES_SQL + " SELECT * FROM entry_bridge"
