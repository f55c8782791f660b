"""Season forecast as table operations: ratings, simulated events, title odds and a backtest.

A simulation is a table of (trial, event, driver) rows.  Random draws are
keyed hashes of (seed, purpose, trial, event, key), so every row's draw is
fixed by its own keys: results do not depend on partitioning, teammates share
their team shock because they share its key, and scenarios share all draws
because the scenario is not part of any key.  Ranking inside a trial and event
is a window over one event's drivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import median
from paddock.operators.season import RACE_POINTS, SPRINT_POINTS, for_season

# 2^53: uniforms take the low 53 bits of a 64-bit hash.
_MANTISSA = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw on (0, 1) fixed by the seed, a purpose label and the row's keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / F.lit(_MANTISSA)


def normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + ":1", *keys)
    u2 = uniform(seed, purpose + ":2", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def driver_ratings(pace: DataFrame, points: DataFrame, year: int | None = None, k: float = 5.0) -> DataFrame:
    """Per driver: median reliable pace gap, team, points so far and shrunk retirement risk."""
    r = for_season(pace, year)
    strength = (r.filter(F.col("pace_reliable") & F.col("pace_gap").isNotNull())
                 .groupBy("driver_code").agg(median(F.col("pace_gap")).alias("strength")))
    field_rate = r.agg(F.count_if(F.col("dnf")) / F.count(F.lit(1))).scalar()
    risk = (r.groupBy("driver_code")
             .agg(F.min_by("team", F.struct("round", "driver")).alias("team"), F.count(F.lit(1)).alias("starts"),
                  F.count_if(F.col("dnf")).alias("dnfs"))
             .withColumn("risk", (F.col("dnfs") + F.lit(k) * field_rate) / (F.col("starts") + F.lit(k))))
    pts = (for_season(points, year, r).groupBy("driver_code")
           .agg(F.sum("points").cast("double").alias("points")))
    return (strength.join(risk, "driver_code").join(pts, "driver_code")
                    .select("driver_code", "team", "strength", "starts", "dnfs", "risk", "points"))


def remaining_events(sessions: DataFrame, year: int, as_of: Column) -> DataFrame:
    """Uncancelled races and sprints of a season that start after ``as_of``; both kinds always listed."""
    s = sessions.filter((F.col("year") == year) & ~F.col("is_cancelled") & (F.col("date_start") > as_of))
    counts = s.groupBy("session_name").agg(F.count(F.lit(1)).alias("events"))
    kinds = sessions.sparkSession.createDataFrame([("Race",), ("Sprint",)], "kind string")
    return (kinds.join(counts, kinds["kind"] == counts["session_name"], "left")
                 .select("kind", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")))


def _event_rows(events: DataFrame) -> DataFrame:
    """One row per remaining event: its index and kind."""
    e = events.filter(F.col("events") > 0).select(
        "kind", F.explode(F.sequence(F.lit(1), F.col("events").cast("int"))).alias("_i"))
    return e.select(F.concat_ws("-", "kind", F.col("_i").cast("string")).alias("event"), "kind")


def simulate_points(ratings: DataFrame, events: DataFrame, sigma_team: Column, sigma_driver: Column,
                    trials: int, seed: int, scenarios=None) -> DataFrame:
    """Points gained per (scenario, trial, driver) over the simulated remaining events.

    Rows are trials x events x drivers: the trial range is exploded onto the
    event list and the season's field (one entry per driver) onto each trial
    and event, then each (scenario, trial, event) is ranked among its drivers.
    """
    ev = _event_rows(events)
    te = ev.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
    # The season's field, one small array (one entry per driver), exploded onto every trial and event.
    field = ratings.agg(F.collect_list(F.struct("driver_code", "team", "strength", "risk"))).scalar()
    rows = te.select("event", "kind", "trial", F.explode(field).alias("_d")).select("event", "kind", "trial", "_d.*")
    rows = rows.select("*", F.explode(_scenario_array(scenarios)).alias("_s")).select("*", "_s.*").drop("_s")
    z_team = normal(seed, "team", F.col("trial"), F.col("event"), F.col("team"))
    z_drv = normal(seed, "driver", F.col("trial"), F.col("event"), F.col("driver_code"))
    u_out = uniform(seed, "retire", F.col("trial"), F.col("event"), F.col("driver_code"))
    score = (F.col("strength") + F.col("spread") * sigma_team * z_team + F.col("spread") * sigma_driver * z_drv)
    risk = F.least(F.col("risk") * F.col("risk_factor"), F.col("risk_cap"))
    rows = rows.withColumn("_score", score).withColumn("_out", u_out < risk)
    w = Window.partitionBy("scenario", "trial", "event").orderBy(F.col("_out"), F.col("_score"), F.col("driver_code"))
    rows = rows.withColumn("_place", F.row_number().over(w))
    table = F.when(F.col("kind") == "Sprint", F.array(*[F.lit(float(p)) for p in SPRINT_POINTS])) \
        .otherwise(F.array(*[F.lit(float(p)) for p in RACE_POINTS]))
    gained = F.when(~F.col("_out"), F.coalesce(F.try_element_at(table, F.col("_place")), F.lit(0.0))) \
        .otherwise(F.lit(0.0))
    return (rows.withColumn("_gain", gained)
                .groupBy("scenario", "trial", "driver_code").agg(F.sum("_gain").alias("gained")))


def _scenario_array(scenarios) -> Column:
    """Scenarios as a literal array of (scenario, spread, risk_factor, risk_cap); none means the base case."""
    rows = scenarios if scenarios is not None else (("base", 1.0, 1.0, 1.0),)
    return F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(sp)).alias("spread"),
                              F.lit(float(rf)).alias("risk_factor"), F.lit(float(cap)).alias("risk_cap"))
                     for n, sp, rf, cap in rows])


def projected_totals(ratings: DataFrame, events: DataFrame, sigma_team: Column, sigma_driver: Column,
                     trials: int = 20_000, seed: int = 42) -> DataFrame:
    """Final points per trial and driver: points so far plus the simulated remaining events."""
    g = simulate_points(ratings, events, sigma_team, sigma_driver, trials, seed)
    base = ratings.select("driver_code", "points")
    all_trials = base.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))))
    j = all_trials.join(g.drop("scenario"), ["trial", "driver_code"], "left")
    return j.select(F.col("trial").cast("int").alias("trial"), "driver_code",
                    (F.col("points") + F.coalesce(F.col("gained"), F.lit(0.0))).alias("total"))


def title_odds(totals: DataFrame, drivers: DataFrame, trials: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Share of trials each driver leads; ties to the alphabetically first code; zero when never first."""
    champ = (totals.groupBy(*by, "trial")
                   .agg(F.min_by("driver_code", F.struct(-F.col("total"), F.col("driver_code"))).alias("driver_code")))
    wins = champ.groupBy(*by, "driver_code").agg(F.count(F.lit(1)).alias("_wins"))
    keys = totals.select(*by, "driver_code").distinct().join(drivers.select("driver_code"), "driver_code",
                                                             "left_semi")
    j = keys.join(wins, [*by, "driver_code"], "left")
    return j.select(*by, "driver_code",
                    (F.coalesce(F.col("_wins"), F.lit(0)) / F.lit(float(trials)) * 100).alias("title_pct"))


def points_outlook(totals: DataFrame, ratings: DataFrame, odds: DataFrame) -> DataFrame:
    """Per driver: current and mean final points, 5th and 95th percentiles, title odds."""
    s = totals.groupBy("driver_code").agg(
        F.avg("total").alias("mean_total"),
        F.percentile("total", F.array(F.lit(0.05), F.lit(0.95))).alias("_p"))
    j = ratings.select("driver_code", F.col("points").alias("current")).join(s, "driver_code").join(
        odds, "driver_code", "left")
    return j.select("driver_code", "current", "mean_total", F.col("_p")[0].alias("p5"), F.col("_p")[1].alias("p95"),
                    F.coalesce(F.col("title_pct"), F.lit(0.0)).alias("title_pct"))


# What-if scenarios: name, factor on both spreads, factor on retirement risk.
SCENARIOS = (("base", 1.0, 1.0), ("spread_x1.5", 1.5, 1.0), ("risk_x1.5", 1.0, 1.5), ("both_x1.5", 1.5, 1.5),
             ("spread_x2", 2.0, 1.0))
# Scaled retirement risks are capped here.
RISK_CAP = 0.6


def scenario_odds(ratings: DataFrame, events: DataFrame, sigma_team: Column, sigma_driver: Column,
                  trials: int = 10_000, seed: int = 7, scenarios=SCENARIOS, risk_cap: float = RISK_CAP) -> DataFrame:
    """Title odds under each scenario, every scenario using the same underlying draws."""
    sc = tuple((n, s, r, risk_cap) for n, s, r in scenarios)
    g = simulate_points(ratings, events, sigma_team, sigma_driver, trials, seed, sc)
    names = F.array(*[F.lit(n) for n, *_ in sc])
    base = (ratings.select("driver_code", "points", F.explode(names).alias("scenario"))
                   .withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials - 1)))))
    totals = base.join(g, ["scenario", "trial", "driver_code"], "left").select(
        "scenario", "trial", "driver_code", (F.col("points") + F.coalesce(F.col("gained"), F.lit(0.0))).alias("total"))
    return title_odds(totals, ratings, trials, by=("scenario",)).select("scenario", "driver_code", "title_pct")


def forecast_backtest(picks: DataFrame, standings: DataFrame) -> DataFrame:
    """Published championship picks beside who holds each place now, and where each pick stands.

    ``standings`` has the seasons' standings after every round; the last round counts.  A pick without a place (a
    surprise team) has no holder, and one that never started has no rank."""
    last = standings.groupBy("year", "standing").agg(F.max("round").alias("round"))
    now = standings.join(last, ["year", "standing", "round"])
    holders = now.select("year", "standing", F.col("rank").alias("place"), F.col("name").alias("actual"))
    ranks = now.select("year", "standing", F.col("name").alias("pick"), F.col("rank").alias("pick_actual_rank"))
    return (picks.withColumn("standing", F.when(F.col("title") == "driver", "driver").otherwise("team"))
            .join(holders, ["year", "standing", "place"], "left").join(ranks, ["year", "standing", "pick"], "left")
            .select("pick_id", "year", "made_at", "source", "title", "place", "pick", "chance_pct", "actual", "pick_actual_rank"))


def _driver_ratings_sql() -> str:
    from paddock.operators.season import _season_sql
    return _season_sql(r"""
, r AS (SELECT * FROM pace WHERE year = (SELECT year FROM season)),
strength AS (SELECT driver_code, median(pace_gap) AS strength FROM r WHERE pace_reliable AND pace_gap IS NOT NULL
             GROUP BY driver_code),
risk AS (
  SELECT driver_code, arg_min(team, (round, driver)) AS team, count(*) AS starts, count(*) FILTER (WHERE dnf) AS dnfs,
         (count(*) FILTER (WHERE dnf) + 5 * (SELECT count(*) FILTER (WHERE dnf) / count(*) FROM r))
           / (count(*) + 5) AS risk
  FROM r GROUP BY driver_code),
pts AS (
  SELECT d.name_acronym AS driver_code, CAST(sum(x.points) AS DOUBLE) AS points
  FROM fact_result x JOIN dim_session s ON s.session_key = x.session_key
    AND s.session_name IN ('Race', 'Sprint') AND NOT s.is_cancelled
  JOIN dim_meeting m ON m.meeting_key = s.meeting_key JOIN dim_driver d ON d.driver_id = x.driver_id
  WHERE m.year = (SELECT year FROM season) GROUP BY d.name_acronym)
SELECT driver_code, team, strength, starts, dnfs, risk, points
FROM strength JOIN risk USING (driver_code) JOIN pts USING (driver_code)
""")


# Reference SQL (DuckDB) of the drivers' ratings for the latest season.
DRIVER_RATINGS_SQL = _driver_ratings_sql()
