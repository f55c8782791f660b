"""Lap charts, frozen channels, log counts and published picks on small hand-worked tables."""

from datetime import datetime, timedelta
from decimal import Decimal

from paddock.operators import forecast, quality

START = datetime(2026, 3, 1, 12)


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_frozen_runs_end_only_at_live_times(spark):
    rows = [(0, 50, 0), (1, 104, 0), (1, 50, None), (9, None, 104), (10, 60, 0), (11, 104, 104), (11, 104, 104)]
    samples = spark.createDataFrame([(1, 7, at(t), a, b) for t, a, b in rows],
                                    "session_key long, driver_id int, ts timestamp, throttle int, brake int")
    found = quality.frozen_channel_runs(samples).orderBy("started_at").collect()
    assert [tuple(r)[2:] for r in found] == [(at(1), at(9), 2, 0.4), (at(11), at(11), 1, 0.2)]


def test_log_error_counts(spark):
    # Log lines made up for this test.
    lines = ["[01:00:00]   ! 429", "[01:00:01]   FAILED laps after ! HTTP 500", "auth failed", None, ""]
    found = quality.log_error_counts(spark.createDataFrame([(x,) for x in lines], "line string")).first()
    assert tuple(found) == (5, 1, 1, 0, 1)


def test_picks_beside_the_last_standings(spark):
    standings = spark.createDataFrame(
        [(2026, 1, "driver", "A", 1), (2026, 1, "driver", "B", 2), (2026, 2, "driver", "B", 1), (2026, 2, "driver", "A", 2),
         (2026, 2, "team", "T", 1)], "year short, round short, standing string, name string, rank int")
    # Picks made up for this test.
    picks = spark.createDataFrame(
        [(1, 2026, START, "x", "driver", 1, "A", 50.0), (2, 2026, START, "x", "driver", 2, "Z", None), (3, 2026, START, "x", "surprise", None, "T", None)],
        "pick_id long, year short, made_at timestamp, source string, title string, place short, pick string, chance_pct double")
    found = forecast.forecast_backtest(picks, standings).orderBy("pick_id").collect()
    assert [(r.actual, r.pick_actual_rank) for r in found] == [("B", 2), ("A", None), (None, 1)]
