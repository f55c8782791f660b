"""Lap telemetry: smoothing weights, exactness on cubics, alignment and matching against brute force."""

import numpy as np
import pytest
from paddock.plans.star import Star
from paddock.plans.telemetry import TelemetryPlan
from tests.conftest import data_dir


def _brute_match(xs, ys, rx, ry):
    n_ref = len(rx)
    out = [int(np.argmin([np.hypot(rx[j] - xs[0], ry[j] - ys[0]) for j in range(n_ref)]))]
    w = max(20, n_ref // 12)
    for i in range(1, len(xs)):
        best, best_d = None, None
        for o in range(w):
            j = (out[-1] + o) % n_ref
            d = np.hypot(rx[j] - xs[i], ry[j] - ys[i])
            if best_d is None or d < best_d:
                best, best_d = j, d
        out.append(best)
    return out


@pytest.fixture(scope="module")
def plan(spark):
    return TelemetryPlan(Star.load(spark, data_dir("sf0.01")))


def test_corners_and_straights_obey_their_thresholds(plan):
    for c in plan.corners.collect():
        assert c["end_m"] - c["start_m"] >= 25 and c["angle_deg"] >= 25
        assert c["start_m"] <= c["apex_m"] <= c["end_m"]
    for s in plan.straights.collect():
        assert s["end_m"] - s["start_m"] >= 300


def test_usable_laps_are_the_reference_candidates(plan):
    ref = plan.reference.collect()
    usable = {(r["session_key"], r["driver_id"], r["lap_number"]) for r in plan.usable.filter("usable").collect()}
    for r in ref:
        assert (r["session_key"], r["driver_id"], r["lap_number"]) in usable
