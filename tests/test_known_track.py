"""Telemetry outputs against numbers worked out by hand, on a made-up track and made-up drivers.

The track has two straights of 800 m and two left half-circles of 100 m radius; a lap starts in the middle of a straight.
Car 1 drives 200 km/h on straights and 100 km/h in corners, car 2 goes 190 and 88 km/h.
"""

import datetime as dt
import math

import numpy as np
import pytest

from paddock.plans.star import Star
from paddock.plans.telemetry import TelemetryPlan
from paddock.sources.jsonl import land_feed, scan_jsonl_gz
from paddock.sources.schemas import SCHEMAS

STRAIGHT, RADIUS = 800.0, 100.0
CORNER = math.pi * RADIUS
LENGTH = 2 * (STRAIGHT + CORNER)
SPEEDS = {1: (200, 100), 2: (190, 88)}
START = dt.datetime(2026, 5, 1, 14, 0)


def place(s):
    """Metres east and north of the start after ``s`` metres, and whether that is in a corner."""
    s = s % LENGTH
    if s < STRAIGHT / 2:
        return s, 0.0, False
    s -= STRAIGHT / 2
    if s < CORNER:
        return STRAIGHT / 2 + RADIUS * math.sin(s / RADIUS), RADIUS - RADIUS * math.cos(s / RADIUS), True
    s -= CORNER
    if s < STRAIGHT:
        return STRAIGHT / 2 - s, 2 * RADIUS, False
    s -= STRAIGHT
    if s < CORNER:
        return -STRAIGHT / 2 - RADIUS * math.sin(s / RADIUS), RADIUS + RADIUS * math.cos(s / RADIUS), True
    return s - CORNER - STRAIGHT / 2, 0.0, False


def drive(car):
    """Position samples, channel samples and duration of a lap."""
    points, channels, s, t = [], [], 0.0, 0
    while s < LENGTH:  # in milliseconds
        x, y, corner = place(s)
        at, speed = START + dt.timedelta(milliseconds=t), SPEEDS[car][corner]
        if t % 240 == 0:
            points.append((at, round(x * 10), round(y * 10), 0))
        if t % 280 == 0:
            channels.append((at, speed, 9000, 5, 20 if corner else 100, 0, None))
        s, t = s + speed / 3600, t + 1
    return points, channels, t / 1000


@pytest.fixture(scope="module")
def star(spark):
    feeds = {name: [] for name in SCHEMAS}
    for year, session in ((2025, 8001), (2026, 9001)):
        meeting = session + 50
        feeds["meetings"].append((meeting, year, "Made-up Grand Prix", "Made-up", 7, "Oval", "Nowhere", "Nowhere", "NOW", "Permanent",
                                  f"{year}-05-01T10:00:00+00:00", "00:00:00", f"meetings/{year}.jsonl.gz", session))
        feeds["sessions"].append((session, meeting, "Qualifying", "Qualifying", f"{year}-05-01T14:00:00+00:00", f"{year}-05-01T15:00:00+00:00", year, None,
                                  "Oval", 7, f"sessions/{year}.jsonl.gz", session))
        for car in SPEEDS:
            feeds["rosters"].append((session, meeting, car, f"Person {car}", "Person", str(car), f"PE{car}", f"Team {car}", None, None, "r", session * 10 + car))
            points, channels, duration = drive(car)
            feeds["laps"].append((session, car, 2, START, duration, *[None] * 6, False, *[None] * 3, "l", session * 10 + car))
            feeds["location_samples"] += [(session, car, *p, f"location/{session}/{car}.jsonl.gz") for p in points]
            feeds["car_samples"] += [(session, car, *c, f"car_data/{session}/{car}.jsonl.gz") for c in channels]
    return Star({name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in feeds.items()})


@pytest.fixture(scope="module")
def plan(star):
    return TelemetryPlan(star, year=2026)


def test_track(plan):
    track = plan.track_summary.collect()
    assert [(r["session_key"], r["corners"], r["left"], r["right"], r["circuit_short_name"]) for r in track] == [(9001, 2, 2, 0, "Oval")]
    assert abs(track[0]["length_m"] - LENGTH) < 25
    for corner, middle in zip(plan.corners.orderBy("corner").collect(), (STRAIGHT / 2 + CORNER / 2, STRAIGHT * 1.5 + CORNER * 1.5)):
        assert abs(corner["angle_deg"] - 180) < 15 and abs(corner["radius_m"] - RADIUS) < 12
        assert abs((corner["start_m"] + corner["end_m"]) / 2 - middle) < 20
        assert abs(corner["end_m"] - corner["start_m"] - CORNER) < 60
    longest = plan.longest_straight.first()
    assert abs(longest["end_m"] - longest["start_m"] - STRAIGHT) < 60


def test_speeds_and_deficits(plan):
    corners = {(r["driver_code"], r["corner"]): r["min_speed"] for r in plan.corner_metrics.collect()}
    assert corners == {(f"PE{car}", k): SPEEDS[car][1] for car in SPEEDS for k in (1, 2)}
    assert {r["driver_code"]: r["max_speed"] for r in plan.straight_metrics.collect()} == {"PE1": 200, "PE2": 190}
    found = {(r["driver_code"], r["kind"]): r["deficit"] for r in plan.speed_deficits.collect()}
    assert found == {("PE1", "corner"): 0, ("PE2", "corner"): 12, ("PE1", "straight"): 0, ("PE2", "straight"): 10}
    assert {r["team"]: (r["corner_loss"], r["straight_loss"]) for r in plan.team_loss_profile.collect()} == {"Team 1": (0, 0), "Team 2": (12, 10)}
    apex = plan.apex_plausibility.collect()
    assert {(r["apex_min"], r["apex_max"], r["apex_mean"], r["drivers"]) for r in apex} == {(88, 100, 94, 2)}


def test_features_of_one_season(plan):
    rows = {r["driver_code"]: r for r in plan.features(2026).collect()}
    assert {r["session_key"] for r in rows.values()} == {9001}
    assert [rows["PE2"][c] for c in ("corner_deficit", "corner_deficit_max", "corners_measured", "straight_deficit", "straight_top_speed")] == [12, 12, 2, 10, 190]
    assert np.isclose(rows["PE1"]["corner_deficit"], 0)
    assert {r["session_key"] for r in plan.aligned.select("session_key").distinct().collect()} == {9001}


def test_one_season_skips_the_files_of_others(spark, star, tmp_path):
    for feed in ("sessions", "meetings", "rosters", "laps", "location_samples", "car_samples"):
        land_feed(star.raw[feed], str(tmp_path), feed)
    landed = Star({feed: scan_jsonl_gz(spark, str(tmp_path), feed, SCHEMAS[feed]) for feed in
                   ("sessions", "meetings", "rosters", "laps", "location_samples", "car_samples")})
    # Plans shorten long filters, and how long they are depends on the numbers given to columns.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    points, channels = TelemetryPlan(landed, year=2026).samples
    for samples in (points, channels):
        scans = [line for line in samples._jdf.queryExecution().executedPlan().toString().splitlines() if "landed_session" in line and "PartitionFilters" in line]
        assert scans and all(">= 9001" in line and "<= 9001" in line for line in scans)
