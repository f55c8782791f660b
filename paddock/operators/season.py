"""Season analytics over the driver-by-race table: standings, pace and form.

Seasons are always part of the grouping key.  Jobs that analyse one season
take ``year``; when it is omitted they use the latest season that has race
results, selected by a scalar subquery so the plan stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import exact_median_ms, median, round_half_up

# Points awarded by finishing place, best first.
RACE_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_POINTS = (8, 7, 6, 5, 4, 3, 2, 1)


def for_season(df: DataFrame, year: int | None, seasons: DataFrame | None = None) -> DataFrame:
    """Rows of one season; with no year, those of the latest season in ``seasons`` (default ``df``)."""
    if year is not None:
        return df.filter(F.col("year") == year)
    src = df if seasons is None else seasons
    return df.filter(F.col("year") == src.agg(F.max("year")).scalar())


def points_by_round(star) -> DataFrame:
    """Race plus sprint points per season, round and person, uncancelled sessions only."""
    s = star.dim_session.filter(F.col("session_name").isin("Race", "Sprint") & ~F.col("is_cancelled")) \
        .select("session_key", "meeting_key")
    m = star.dim_meeting.select("meeting_key", "year", "round")
    d = star.dim_driver.select("driver_id", F.col("full_name").alias("driver"), F.col("name_acronym").alias("driver_code"))
    r = star.fact_result.join(s, "session_key").join(m, "meeting_key")
    agg = r.groupBy("year", "round", "driver_id").agg(F.sum("points").cast("decimal(7,2)").alias("points"))
    return agg.join(d, "driver_id").select("year", "round", "driver", "driver_code", "points")


def driver_standings(star, year: int | None = None) -> DataFrame:
    """Season standings per (person, team) from points sessions, ranked by points."""
    s = star.dim_session.filter(~F.col("is_cancelled") & F.col("is_points_session")) \
        .select("session_key", "year", "session_name")
    s = for_season(s, year, star.dim_session.join(star.fact_result.select("session_key").distinct(), "session_key")
                   .filter(F.col("session_name") == "Race"))
    teams = star.entry_bridge.join(star.dim_team, "team_id").select("session_key", "driver_number", F.col("team_name").alias("team"))
    d = star.dim_driver.select("driver_id", F.col("full_name").alias("driver"))
    r = star.fact_result.join(s, "session_key").join(teams, ["session_key", "driver_number"]).join(d, "driver_id")
    agg = (r.groupBy("driver", "team")
             .agg(F.sum("points").cast("decimal(7,2)").alias("points"),
                  F.count_if(F.col("position") == 1).alias("wins"),
                  F.count_if((F.col("position") == 1) & (F.col("session_name") == "Race")).alias("race_wins"),
                  F.count_if(F.col("dnf")).alias("dnfs"))
             .filter(F.col("points") > 0))
    w = Window.orderBy(F.col("points").desc(), "driver", "team")
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "driver", "team", "points", "wins",
                      "race_wins", "dnfs")


def team_standings(race_table: DataFrame, year: int | None = None) -> DataFrame:
    """Team points from Grand Prix races only, ranked; teams on zero stay."""
    r = for_season(race_table, year)
    agg = r.groupBy("team").agg(F.sum("points").cast("decimal(7,2)").alias("points"))
    w = Window.orderBy(F.col("points").desc(), "team")
    return agg.select(F.row_number().over(w).cast("int").alias("rank"), "team", "points")


def cumulative_points(points: DataFrame, year: int | None = None) -> DataFrame:
    """Running season points on the full grid of observed rounds by drivers, gaps filled with 0.

    The season's round list is one small array per year, joined to each
    driver on the year and exploded, so the grid is built without a
    cartesian product.
    """
    p = for_season(points, year)
    rounds = p.groupBy("year").agg(F.array_sort(F.collect_set("round")).alias("_rounds"))
    drivers = p.select("year", "driver", "driver_code").distinct()
    grid = drivers.join(rounds, "year").select("year", "driver", "driver_code", F.explode("_rounds").alias("round"))
    g = grid.join(p.select("year", "round", "driver", F.col("points").alias("_p")), ["year", "round", "driver"], "left")
    g = g.withColumn("points", F.coalesce(F.col("_p"), F.lit(0)).cast("decimal(7,2)"))
    w = Window.partitionBy("year", "driver").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select("year", "round", "driver_code", "driver", "points",
                    F.sum("points").over(w).cast("decimal(9,2)").alias("cumulative_points"))


def with_pace_gap(race_table: DataFrame, min_laps: int = 20) -> DataFrame:
    """Race rows with the deficit of their median clean lap to the race's fastest median."""
    w = Window.partitionBy("year", "round")
    best = F.min("median_clean_lap_s").over(w).cast("double")
    med = F.col("median_clean_lap_s").cast("double")
    return (race_table.withColumn("pace_gap", med - best)
                      .withColumn("pace_gap_pct", (med - best) / best * 100)
                      .withColumn("pace_reliable", F.coalesce(F.col("clean_laps") >= min_laps, F.lit(False))))


PACE_GAP_COLUMNS = ["year", "round", "driver", "driver_code", "team", "clean_laps", "median_clean_lap_s",
                    "pace_gap", "pace_gap_pct", "pace_reliable"]


def pace_gap(race_table: DataFrame, min_laps: int = 20) -> DataFrame:
    return with_pace_gap(race_table, min_laps).select(*PACE_GAP_COLUMNS)


def qualifying_gap(results: DataFrame) -> DataFrame:
    """Best of Q1-Q3 per qualifying entry as a percentage above the round's best."""
    q = results.filter(F.col("session_name") == "Qualifying") \
        .withColumn("best_q_s", F.least("q1_s", "q2_s", "q3_s")).filter(F.col("best_q_s").isNotNull())
    m = F.min("best_q_s").over(Window.partitionBy("year", "round")).cast("double")
    return q.select("year", "round", "driver", "driver_code", "team", "best_q_s",
                    ((F.col("best_q_s").cast("double") - m) / m * 100).alias("q_gap_pct"))


def team_pace(pace: DataFrame, quali: DataFrame) -> DataFrame:
    """Per team and season: median reliable race gap % beside median qualifying gap %."""
    race = (pace.filter(F.col("pace_reliable") & F.col("pace_gap_pct").isNotNull())
                .groupBy("year", "team").agg(median(F.col("pace_gap_pct")).alias("race_gap_pct")))
    q = quali.groupBy("year", "team").agg(median(F.col("q_gap_pct")).alias("quali_gap_pct"))
    return (race.join(q, ["year", "team"], "full_outer")
                .select("year", "team",
                        round_half_up(F.col("race_gap_pct"), 2).cast("double").alias("race_gap_pct"),
                        round_half_up(F.col("quali_gap_pct"), 2).cast("double").alias("quali_gap_pct")))


def pace_within_cutoff(star, year: int | None = None, factor: float = 1.07, team: str | None = None) -> DataFrame:
    """Per driver over a season's races: laps strictly under factor x the session best, and their median."""
    s = star.dim_session.filter(F.col("session_name") == "Race").select("session_key", "year")
    s = for_season(s, year, s.join(star.fact_result.select("session_key").distinct(), "session_key"))
    laps = (star.fact_lap.join(s, "session_key")
                .filter(F.col("lap_duration").isNotNull() & ~F.col("is_pit_out_lap")))
    best = laps.groupBy("session_key").agg(F.min("lap_duration").alias("_best"))
    kept = laps.join(best, "session_key").filter(F.col("lap_duration") < F.col("_best") * F.lit(factor))
    if team is not None:
        teams = (star.entry_bridge.join(star.dim_team, "team_id").filter(F.col("team_name") == team)
                     .select("session_key", "driver_number"))
        kept = kept.join(teams, ["session_key", "driver_number"], "left_semi")
    d = star.dim_driver.select("driver_id", F.col("full_name").alias("driver"))
    return (kept.join(d, "driver_id").groupBy("driver")
                .agg(F.count(F.lit(1)).alias("laps"),
                     F.round(exact_median_ms(F.col("lap_duration")), 3).cast("decimal(10,3)").alias("median_lap_s")))


def dnf_rate(race_table: DataFrame, year: int | None = None, by: str = "team") -> DataFrame:
    """Starts, retirements and retirement percentage per team (non-starters count as starts)."""
    r = for_season(race_table, year)
    agg = r.groupBy(by).agg(F.count(F.lit(1)).alias("starts"), F.count_if(F.col("dnf")).alias("dnfs"))
    return agg.withColumn("dnf_pct", round_half_up(F.col("dnfs") / F.col("starts") * 100, 1).cast("double"))


def teammate_pairs(pace: DataFrame, year: int | None = None, value: str = "pace_gap") -> DataFrame:
    """Round-by-round difference between the two measured drivers of each two-driver team."""
    p = for_season(pace, year).filter(F.col("pace_reliable") & F.col(value).isNotNull())
    v = p.groupBy("team", "round", "driver_code").agg(F.avg(value).alias("value"))
    teams = (v.groupBy("team").agg(F.countDistinct("driver_code").alias("_n"),
                                   F.min("driver_code").alias("driver_a"), F.max("driver_code").alias("driver_b"))
              .filter(F.col("_n") == 2).drop("_n"))
    a = v.select("team", "round", F.col("driver_code").alias("driver_a"), F.col("value").alias("value_a"))
    b = v.select("team", "round", F.col("driver_code").alias("driver_b"), F.col("value").alias("value_b"))
    j = teams.join(a, ["team", "driver_a"]).join(b, ["team", "round", "driver_b"])
    return j.select("team", "round", "driver_a", "driver_b", "value_a", "value_b",
                    (F.col("value_a") - F.col("value_b")).alias("diff"))


def duel_summary(pairs: DataFrame) -> DataFrame:
    """Per teammate pair: mean, median, extremes of the difference and rounds the first was ahead."""
    def r3(c):
        return round_half_up(c, 3).cast("double")
    return (pairs.groupBy("team", "driver_a", "driver_b")
                 .agg(r3(F.avg("diff")).alias("mean_diff"), r3(median(F.col("diff"))).alias("median_diff"),
                      r3(F.max("diff")).alias("max_diff"), r3(F.min("diff")).alias("min_diff"),
                      F.count_if(F.col("diff") < 0).alias("wins_a"), F.count(F.lit(1)).alias("comparisons"))
                 .select("team", F.concat_ws(" - ", "driver_a", "driver_b").alias("pair"), "mean_diff",
                         "median_diff", "max_diff", "min_diff", "wins_a", "comparisons"))


def variance_components(pace: DataFrame, year: int | None = None) -> DataFrame:
    """Split the season's reliable pace spread into a team part and a driver part."""
    p = for_season(pace, year).filter(F.col("pace_reliable") & F.col("pace_gap").isNotNull())
    base = p.groupBy("team").agg(median(F.col("pace_gap")).alias("_base"))
    tr = p.groupBy("team", "round").agg(median(F.col("pace_gap")).alias("_tr"))
    team_res = tr.join(base, "team").select(F.lit("team").alias("part"), (F.col("_tr") - F.col("_base")).alias("res"))
    drv_res = p.join(tr, ["team", "round"]).select(F.lit("driver").alias("part"), (F.col("pace_gap") - F.col("_tr")).alias("res"))
    parts = team_res.unionByName(drv_res)
    j = parts.agg(
        F.stddev_samp(F.when(F.col("part") == "team", F.col("res"))).alias("sigma_team"),
        F.stddev_samp(F.when(F.col("part") == "driver", F.col("res"))).alias("sigma_driver"),
        F.count_if(F.col("part") == "team").alias("team_rounds"),
        F.count_if(F.col("part") == "driver").alias("rows"),
    )
    st2 = F.col("sigma_team") * F.col("sigma_team")
    sd2 = F.col("sigma_driver") * F.col("sigma_driver")
    return j.select("sigma_team", "sigma_driver", F.try_divide(st2, st2 + sd2).alias("car_share"), "team_rounds", "rows")


def overtakes_per_race(race_table: DataFrame, year: int | None = None) -> DataFrame:
    """Mean passes per race on street and non-street circuits."""
    r = for_season(race_table, year).filter(F.col("quali_position").isNotNull() & F.col("finish_position").isNotNull())
    per = r.groupBy("is_street", "year", "round").agg(F.sum(F.coalesce("overtakes_made", F.lit(0))).alias("_total"),
                                                       F.count(F.lit(1)).alias("_rows"))
    return (per.groupBy("is_street")
               .agg(F.count(F.lit(1)).alias("races"), F.sum("_rows").cast("bigint").alias("rows"),
                    round_half_up(F.avg("_total"), 1).cast("double").alias("mean_overtakes")))


def driver_form(race_table: DataFrame, year: int | None = None) -> DataFrame:
    """Each race entry with the driver's mean points over strictly earlier rounds."""
    r = for_season(race_table, year)
    w = Window.partitionBy("year", "driver").orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    return r.select("round", "driver", "points", F.avg(F.col("points").cast("double")).over(w).alias("driver_form"))


def team_form(pace_full: DataFrame, year: int | None = None) -> DataFrame:
    """Per team and round: earlier-round means of round pace gap and retirement rate."""
    p = for_season(pace_full, year)
    per = p.groupBy("year", "team", "round").agg(median(F.col("pace_gap_pct")).alias("round_pace"),
                                                 F.avg(F.col("dnf").cast("int").cast("double")).alias("round_dnf"))
    w = Window.partitionBy("year", "team").orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    return per.select("team", "round", "round_pace", "round_dnf",
                      F.avg("round_pace").over(w).alias("team_pace_prev"),
                      F.avg("round_dnf").over(w).alias("team_dnf_prev"))


def feature_consistency(features: DataFrame, pace: DataFrame, year: int | None = None) -> DataFrame:
    """Per team: mean telemetry deficits beside the team's median race pace gap %."""
    f = for_season(features, year, pace)
    tel = f.groupBy("team").agg(F.bround(F.avg("corner_deficit"), 2).alias("corner_deficit"),
                                F.bround(F.avg("straight_deficit"), 2).alias("straight_deficit"))
    p = (for_season(pace, year).filter(F.col("pace_gap_pct").isNotNull())
         .groupBy("team").agg(F.bround(median(F.col("pace_gap_pct")), 2).alias("pace_gap_pct")))
    return tel.join(p, "team", "left").select("team", "corner_deficit", "straight_deficit", "pace_gap_pct")


def standings_history(driver_points: DataFrame, results: DataFrame) -> DataFrame:
    """Drivers' and teams' standings of every season after each of its rounds.

    Takes drivers' points by round and the results with their attributes; teams score in Grand Prix races only.
    Everyone of a season has a row for each of its rounds.
    """
    teams = results.where("session_name = 'Race' and not is_testing").groupBy("year", "round", F.col("team").alias("name")).agg(F.sum("points").alias("points"))
    drivers = driver_points.groupBy("year", "round", F.col("driver").alias("name")).agg(F.sum("points").alias("points"))
    scored = (drivers.withColumn("standing", F.lit("driver")).unionByName(teams.withColumn("standing", F.lit("team")))
              .where("round is not null"))
    rounds = scored.groupBy("year", "standing").agg(F.collect_set("round").alias("rounds"))
    everyone = scored.select("year", "standing", "name").distinct().join(rounds, ["year", "standing"])
    grid = everyone.select("year", "standing", "name", F.explode("rounds").alias("round"))
    so_far = Window.partitionBy("year", "standing", "name").orderBy("round")
    ranked = Window.partitionBy("year", "standing", "round").orderBy(F.col("points").desc(), "name")
    return (grid.join(scored, ["year", "standing", "name", "round"], "left")
            .withColumn("points", F.coalesce(F.sum("points").over(so_far), F.lit(0)).cast("decimal(9,2)"))
            .select("year", "round", "standing", "name", "points", F.row_number().over(ranked).cast("int").alias("rank")))


# Reference SQL (DuckDB) of the season tables; with no year they take the latest season of the race table.
def _season_sql(body: str) -> str:
    from paddock.operators.marts import MARTS_CTE_SQL
    return "WITH " + MARTS_CTE_SQL + """,
season AS (SELECT max(year) AS year FROM race_analysis),
pace AS (
  SELECT *, CAST(median_clean_lap_s AS DOUBLE) - min(CAST(median_clean_lap_s AS DOUBLE)) OVER (PARTITION BY year, round)
              AS pace_gap,
         (CAST(median_clean_lap_s AS DOUBLE) - min(CAST(median_clean_lap_s AS DOUBLE)) OVER (PARTITION BY year, round))
           / min(CAST(median_clean_lap_s AS DOUBLE)) OVER (PARTITION BY year, round) * 100 AS pace_gap_pct,
         coalesce(clean_laps >= 20, false) AS pace_reliable
  FROM race_analysis)
""" + body


TEAM_STANDINGS_SQL = _season_sql(r"""
SELECT CAST(row_number() OVER (ORDER BY sum(points) DESC, team) AS INTEGER) AS rank, team,
       CAST(sum(points) AS DECIMAL(7,2)) AS points
FROM race_analysis WHERE year = (SELECT year FROM season) GROUP BY team
""")

DNF_RATE_SQL = _season_sql(r"""
SELECT team, count(*) AS starts, count(*) FILTER (WHERE dnf) AS dnfs,
       CAST(round(CAST(count(*) FILTER (WHERE dnf) * 100.0 / count(*) AS DECIMAL(38,9)), 1) AS DOUBLE) AS dnf_pct
FROM race_analysis WHERE year = (SELECT year FROM season) GROUP BY team
""")

PACE_GAP_SQL = _season_sql(r"""
SELECT year, round, driver, driver_code, team, clean_laps, median_clean_lap_s, pace_gap, pace_gap_pct, pace_reliable
FROM pace
""")

QUALIFYING_GAP_SQL = _season_sql(r"""
SELECT year, round, driver, driver_code, team, least(q1_s, q2_s, q3_s) AS best_q_s,
       (CAST(least(q1_s, q2_s, q3_s) AS DOUBLE) - min(CAST(least(q1_s, q2_s, q3_s) AS DOUBLE)) OVER (PARTITION BY year, round))
         / min(CAST(least(q1_s, q2_s, q3_s) AS DOUBLE)) OVER (PARTITION BY year, round) * 100 AS q_gap_pct
FROM result_star WHERE session_name = 'Qualifying' AND least(q1_s, q2_s, q3_s) IS NOT NULL
""")

DRIVER_FORM_SQL = _season_sql(r"""
SELECT round, driver, points,
       avg(CAST(points AS DOUBLE)) OVER (PARTITION BY year, driver ORDER BY round
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS driver_form
FROM race_analysis WHERE year = (SELECT year FROM season)
""")

DRIVER_STANDINGS_SQL = _season_sql(r"""
SELECT CAST(row_number() OVER (ORDER BY points DESC, driver, team) AS INTEGER) AS rank, * FROM (
  SELECT d.full_name AS driver, t.team_name AS team, CAST(sum(r.points) AS DECIMAL(7,2)) AS points,
         count(*) FILTER (WHERE r.position = 1) AS wins,
         count(*) FILTER (WHERE r.position = 1 AND s.session_name = 'Race') AS race_wins,
         count(*) FILTER (WHERE r.dnf) AS dnfs
  FROM fact_result r JOIN dim_session s USING (session_key)
  JOIN entry_bridge b ON b.session_key = r.session_key AND b.driver_number = r.driver_number
  JOIN dim_team t ON t.team_id = b.team_id JOIN dim_driver d ON d.driver_id = r.driver_id
  WHERE NOT s.is_cancelled AND s.is_points_session
    AND s.year = (SELECT max(s2.year) FROM dim_session s2 WHERE s2.session_name = 'Race'
                  AND s2.session_key IN (SELECT session_key FROM fact_result))
  GROUP BY ALL HAVING sum(r.points) > 0)
""")


CUMULATIVE_POINTS_SQL = _season_sql(r"""
SELECT * FROM (
  WITH pbr AS (
    SELECT m.year, m.round, d.full_name AS driver, d.name_acronym AS driver_code, sum(r.points) AS points
    FROM fact_result r JOIN dim_session s ON s.session_key = r.session_key
      AND s.session_name IN ('Race', 'Sprint') AND NOT s.is_cancelled
    JOIN dim_meeting m ON m.meeting_key = s.meeting_key JOIN dim_driver d ON d.driver_id = r.driver_id GROUP BY ALL),
  ps AS (SELECT * FROM pbr WHERE year = (SELECT max(year) FROM pbr)),
  grid AS (SELECT DISTINCT d.year, r.round, d.driver, d.driver_code
           FROM ps d JOIN (SELECT DISTINCT year, round FROM ps) r USING (year))
  SELECT g.year, g.round, g.driver_code, g.driver, CAST(coalesce(p.points, 0) AS DECIMAL(7,2)) AS points,
         CAST(sum(coalesce(p.points, 0)) OVER (PARTITION BY g.year, g.driver ORDER BY g.round) AS DECIMAL(9,2))
           AS cumulative_points
  FROM grid g LEFT JOIN ps p USING (year, round, driver))
""")

_PAIRS = r"""
, v AS (SELECT team, round, driver_code, avg(pace_gap) AS value FROM pace
        WHERE year = (SELECT year FROM season) AND pace_reliable AND pace_gap IS NOT NULL GROUP BY ALL),
  duo AS (SELECT team, min(driver_code) AS driver_a, max(driver_code) AS driver_b FROM v GROUP BY team
          HAVING count(DISTINCT driver_code) = 2),
  pairs AS (
  SELECT d.team, a.round, d.driver_a, d.driver_b, a.value AS value_a, b.value AS value_b, a.value - b.value AS diff
  FROM duo d JOIN v a ON a.team = d.team AND a.driver_code = d.driver_a
  JOIN v b ON b.team = d.team AND b.driver_code = d.driver_b AND b.round = a.round)
"""

TEAMMATE_PAIRS_SQL = _season_sql("SELECT * FROM (WITH x AS (SELECT 1)" + _PAIRS + " SELECT * FROM pairs)")

DUEL_SUMMARY_SQL = _season_sql("SELECT * FROM (WITH x AS (SELECT 1)" + _PAIRS + r"""
SELECT team, driver_a || ' - ' || driver_b AS pair,
       CAST(round(CAST(avg(diff) AS DECIMAL(38,9)), 3) AS DOUBLE) AS mean_diff,
       CAST(round(CAST(median(diff) AS DECIMAL(38,9)), 3) AS DOUBLE) AS median_diff,
       CAST(round(CAST(max(diff) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_diff,
       CAST(round(CAST(min(diff) AS DECIMAL(38,9)), 3) AS DOUBLE) AS min_diff,
       count(*) FILTER (WHERE diff < 0) AS wins_a, count(*) AS comparisons
FROM pairs GROUP BY team, driver_a, driver_b)
""")

TEAM_PACE_SQL = _season_sql(r"""
SELECT year, team, CAST(round(CAST(r.g AS DECIMAL(38,9)), 2) AS DOUBLE) AS race_gap_pct,
       CAST(round(CAST(q.g AS DECIMAL(38,9)), 2) AS DOUBLE) AS quali_gap_pct
FROM (SELECT year, team, median(pace_gap_pct) AS g FROM pace WHERE pace_reliable AND pace_gap_pct IS NOT NULL
      GROUP BY ALL) r
FULL OUTER JOIN (
  SELECT year, team, median(q_gap_pct) AS g FROM (
    SELECT year, team, (CAST(least(q1_s, q2_s, q3_s) AS DOUBLE)
             - min(CAST(least(q1_s, q2_s, q3_s) AS DOUBLE)) OVER (PARTITION BY year, round))
           / min(CAST(least(q1_s, q2_s, q3_s) AS DOUBLE)) OVER (PARTITION BY year, round) * 100 AS q_gap_pct
    FROM result_star WHERE session_name = 'Qualifying' AND least(q1_s, q2_s, q3_s) IS NOT NULL)
  GROUP BY ALL) q USING (year, team)
""")

OVERTAKES_PER_RACE_SQL = _season_sql(r"""
SELECT is_street, count(*) AS races, CAST(sum(n) AS BIGINT) AS rows,
       CAST(round(CAST(avg(total) AS DECIMAL(38,9)), 1) AS DOUBLE) AS mean_overtakes
FROM (SELECT is_street, year, round, sum(coalesce(overtakes_made, 0)) AS total, count(*) AS n FROM race_analysis
      WHERE year = (SELECT year FROM season) AND quali_position IS NOT NULL AND finish_position IS NOT NULL
      GROUP BY ALL)
GROUP BY is_street
""")

PACE_WITHIN_CUTOFF_SQL = _season_sql(r"""
SELECT driver, count(*) AS laps,
       CAST(round(CAST(median(CAST(lap_duration * 1000 AS DOUBLE)) AS DECIMAL(18,1)) * 0.001, 3) AS DECIMAL(10,3))
         AS median_lap_s
FROM (
  SELECT d.full_name AS driver, l.lap_duration, min(l.lap_duration) OVER (PARTITION BY l.session_key) AS best
  FROM fact_lap l JOIN dim_session s ON s.session_key = l.session_key AND s.session_name = 'Race'
  JOIN dim_driver d ON d.driver_id = l.driver_id
  WHERE l.lap_duration IS NOT NULL AND NOT l.is_pit_out_lap
    AND s.year = (SELECT max(s2.year) FROM dim_session s2 WHERE s2.session_name = 'Race'
                  AND s2.session_key IN (SELECT session_key FROM fact_result)))
WHERE lap_duration < best * 1.07
GROUP BY driver
""")

VARIANCE_COMPONENTS_SQL = _season_sql(r"""
, p AS (SELECT * FROM pace WHERE year = (SELECT year FROM season) AND pace_reliable AND pace_gap IS NOT NULL),
base AS (SELECT team, median(pace_gap) AS base FROM p GROUP BY team),
tr AS (SELECT team, round, median(pace_gap) AS tr FROM p GROUP BY team, round),
parts AS (
  SELECT (SELECT stddev_samp(tr - base) FROM tr JOIN base USING (team)) AS sigma_team,
         (SELECT stddev_samp(p.pace_gap - tr.tr) FROM p JOIN tr USING (team, round)) AS sigma_driver,
         (SELECT count(*) FROM tr JOIN base USING (team)) AS team_rounds,
         (SELECT count(*) FROM p JOIN tr USING (team, round)) AS rows)
SELECT sigma_team, sigma_driver,
       sigma_team * sigma_team / nullif(sigma_team * sigma_team + sigma_driver * sigma_driver, 0) AS car_share,
       team_rounds, rows
FROM parts
""")

TEAM_FORM_SQL = _season_sql(r"""
SELECT team, round, round_pace, round_dnf,
       avg(round_pace) OVER (PARTITION BY year, team ORDER BY round
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS team_pace_prev,
       avg(round_dnf) OVER (PARTITION BY year, team ORDER BY round
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS team_dnf_prev
FROM (SELECT year, team, round, median(pace_gap_pct) AS round_pace, avg(CAST(CAST(dnf AS INTEGER) AS DOUBLE))
        AS round_dnf
      FROM pace WHERE year = (SELECT year FROM season) GROUP BY ALL)
""")

# Reference SQL (DuckDB) of the standings after every round.
STANDINGS_HISTORY_SQL = _season_sql(r"""
, scored AS (
  SELECT m.year, m.round, 'driver' AS standing, d.full_name AS name, r.points
  FROM fact_result r JOIN dim_session s USING (session_key) JOIN dim_meeting m ON m.meeting_key = s.meeting_key
  JOIN dim_driver d ON d.driver_id = r.driver_id
  WHERE s.session_name IN ('Race', 'Sprint') AND NOT s.is_cancelled AND m.round IS NOT NULL
  UNION ALL
  SELECT year, round, 'team', team, points FROM result_star
  WHERE session_name = 'Race' AND NOT is_testing AND round IS NOT NULL),
summed AS (
  SELECT a.year, a.round, a.standing, b.name,
         CAST(coalesce((SELECT sum(c.points) FROM scored c WHERE c.year = a.year AND c.standing = a.standing
                        AND c.name = b.name AND c.round <= a.round), 0) AS DECIMAL(9,2)) AS points
  FROM (SELECT DISTINCT year, round, standing FROM scored) a
  JOIN (SELECT DISTINCT year, standing, name FROM scored) b ON a.year = b.year AND a.standing = b.standing)
SELECT *, CAST(row_number() OVER (PARTITION BY year, round, standing ORDER BY points DESC, name) AS INTEGER) AS rank FROM summed
""")
