"""Season forecast laws: odds sum to 100, totals never fall, results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import forecast


@pytest.fixture(scope="module")
def inputs(spark):
    # Made up for the test: five drivers of three teams and three races plus a sprint to run.
    ratings = spark.createDataFrame(
        [("AAA", "T1", 0.0, 0.05, 100.0), ("BBB", "T1", 0.2, 0.05, 90.0), ("CCC", "T2", 0.4, 0.1, 60.0),
         ("DDD", "T2", 0.5, 0.1, 50.0), ("EEE", "T3", 1.0, 0.2, 10.0)],
        "driver_code string, team string, strength double, risk double, points double")
    events = spark.createDataFrame([("Race", 3), ("Sprint", 1)], "kind string, events long")
    return ratings, events


def test_title_odds_laws(spark, inputs):
    ratings, events = inputs
    totals = forecast.projected_totals(ratings, events, F.lit(0.3), F.lit(0.2), trials=2000, seed=42)
    t = totals.join(ratings.select("driver_code", "points"), "driver_code")
    assert t.filter(F.col("total") < F.col("points")).count() == 0
    gains = totals.join(ratings, "driver_code").groupBy("trial").agg(F.sum(F.col("total") - F.col("points")))
    assert max(r[1] for r in gains.collect()) <= 3 * 101 + 36
    odds = forecast.title_odds(totals, ratings, 2000)
    assert odds.agg(F.sum("title_pct")).first()[0] == pytest.approx(100.0)
    again = forecast.title_odds(forecast.projected_totals(ratings.repartition(3), events, F.lit(0.3), F.lit(0.2),
                                                          trials=2000, seed=42), ratings, 2000)
    assert sorted(odds.collect()) == sorted(again.collect())


def test_zero_spread_and_risk_follow_pace(spark, inputs):
    ratings, events = inputs
    calm = ratings.withColumn("risk", F.lit(0.0))
    totals = forecast.projected_totals(calm, events, F.lit(0.0), F.lit(0.0), trials=50, seed=1)
    odds = {r["driver_code"]: r["title_pct"] for r in forecast.title_odds(totals, calm, 50).collect()}
    assert odds["AAA"] == 100.0


def test_scenarios_share_draws(spark, inputs):
    ratings, events = inputs
    s = forecast.scenario_odds(ratings, events, F.lit(0.3), F.lit(0.2), trials=500, seed=7)
    per = s.groupBy("scenario").agg(F.sum("title_pct").alias("t")).collect()
    assert len(per) == 5 and all(r["t"] == pytest.approx(100.0) for r in per)
    base = forecast.title_odds(forecast.projected_totals(ratings, events, F.lit(0.3), F.lit(0.2), 500, 7),
                               ratings, 500)
    got = {r["driver_code"]: r["title_pct"] for r in s.filter("scenario = 'base'").collect()}
    assert got == {r["driver_code"]: r["title_pct"] for r in base.collect()}
