"""Telemetry looks its session and person up by landing file, and shares one grid between all its steps."""

from pyspark.sql import functions as F

from paddock.operators import facts
from paddock.plans.star import Star
from paddock.plans.telemetry import TelemetryPlan


def test_names_are_read_once_a_file(spark, small_dir):
    star = Star.load(spark, small_dir)
    for name, feed, build in (("fact_car_data", "car_samples", facts.fact_car_data), ("fact_location", "location_samples", facts.fact_location)):
        table = star.table(name)
        assert "regexp_extract" not in table._jdf.queryExecution().optimizedPlan().toString()
        by_sample = build(star.raw[feed], star.dim_session, star.entry_bridge)
        assert table.count() == by_sample.count() > 0
        assert table.exceptAll(by_sample).isEmpty()


def test_grid_is_shaped_once(spark, small_dir):
    plan = TelemetryPlan(Star.load(spark, small_dir))
    stage = plan._grid_stage
    assert stage.inputFiles() and not any("Window" in line or "InPandas" in line for line in stage._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert stage.filter(F.col("curvature").isNotNull()).count() == plan.shaped.filter(F.col("curvature").isNotNull()).count()
