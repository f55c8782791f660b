"""The telemetry job: qualifying laps to corner catalogues, matched laps and speed deficits.

``TelemetryPlan`` wires the lap operators of ``paddock.operators.trajectory``
into one lineage.  Stages that many outputs reuse are written as tables in the
cluster's shared folder: the per-lap path (which decides usability and feeds the
grid), the grid with its curvature, and the same with its reference matches.
Everything after them reads a few thousand rows per session.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import trajectory as tr
from paddock.operators.marts import meetings_with_session
from paddock.plans.storage import new_run_dir, shared_dir, write_small

LAP = tr.LAP


class TelemetryPlan:
    """All telemetry stages of the drivers' fastest laps in sessions of one name, of one season if ``year`` is given."""

    def __init__(self, star, session_name: str = "Qualifying", limit: int | None = None, min_samples: int = 50,
                 min_valid: float = tr.MIN_VALID_FRACTION, step: float = tr.GRID_STEP_M, year: int | None = None):
        self.year = year
        self.star = star
        self.session_name = session_name
        self.limit = limit
        self.min_samples = min_samples
        self.min_valid = min_valid
        self.step = step
        self._folder: str | None = None

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage once, so that later outputs read back the columns they need."""
        if self._folder is None:
            self._folder = new_run_dir(f"{shared_dir(df.sparkSession)}/telemetry-stages")
        return write_small(df, self._folder, name)

    @cached_property
    def fastest(self) -> DataFrame:
        """The chosen laps (at most ``limit`` per session, if given), written once so joins see their true size."""
        laps = tr.fastest_laps(self.star, self.session_name, self.limit)
        if self.year is not None:
            meetings = meetings_with_session(self.star, self.year, self.session_name)
            laps = laps.join(self.star.dim_session.join(meetings, "meeting_key", "left_semi"), "session_key", "left_semi")
        spark = laps.sparkSession
        return write_small(laps, new_run_dir(f"{shared_dir(spark)}/telemetry-laps"), "fastest_laps")

    @cached_property
    def samples(self) -> tuple[DataFrame, DataFrame]:
        """Positions and car channels.  For one season they are limited to the range of its session keys, which grow with
        time, so that files laid out by session are skipped."""
        both = self.star.fact_location, self.star.fact_car_data
        if self.year is None:
            return both
        first, last = self.fastest.agg(F.min("session_key"), F.max("session_key")).first()
        return tuple(df.where(F.col("session_key").between(first, last)) for df in both)

    @cached_property
    def sliced(self) -> DataFrame:
        return tr.slice_laps(self.fastest, *self.samples, self.min_samples)

    @cached_property
    def aligned(self) -> DataFrame:
        return tr.align_channels(self.fastest, *self.samples, self.min_samples)

    @cached_property
    def path(self) -> DataFrame:
        return self._kept(tr.path_distance(self.aligned), "paths")

    @cached_property
    def usable(self) -> DataFrame:
        return tr.usable_laps(self.path, self.min_valid)

    @cached_property
    def reference(self) -> DataFrame:
        return tr.reference_lap(self.fastest, self.usable)

    @cached_property
    def grid(self) -> DataFrame:
        return tr.resample_distance(self.path, self.step)

    @cached_property
    def shaped(self) -> DataFrame:
        """Grid and curvature of every lap, written once: the reference laps and the matching read them too."""
        keep = tuple(c for c in self.grid.columns if c not in (*LAP, "idx"))
        return self._kept(tr.smoothed_curvature(self.grid, self.step, keep), "shaped_grid")

    @cached_property
    def _grid_stage(self) -> DataFrame:
        """Grid, curvature and reference match of every lap, cut from its lineage."""
        ref = tr.reference_grid(self.shaped, self.reference)
        m = tr.match_to_reference(self.shaped, self.fastest, ref)
        return self._kept(self.shaped.join(m, [*LAP, "idx"], "left"), "matched_grid")

    @cached_property
    def ref_grid(self) -> DataFrame:
        ref = self.reference.select(*LAP)
        return (self._grid_stage.join(ref, LAP, "left_semi")
                    .select("session_key", "idx", "distance", "speed", "curvature", "x_s", "y_s"))

    @cached_property
    def corners(self) -> DataFrame:
        return self._kept(tr.detect_corners(self.ref_grid), "corners")

    @cached_property
    def straights(self) -> DataFrame:
        return self._kept(tr.detect_straights(self.ref_grid), "straights")

    @cached_property
    def longest_straight(self) -> DataFrame:
        return self.straights.filter(F.col("longest_rank") == 1)

    @cached_property
    def matched(self) -> DataFrame:
        """Grid points of usable laps located on their session's reference lap."""
        ok = self.usable.filter(F.col("usable")).select(*LAP)
        return (self._grid_stage.filter(F.col("ref_index").isNotNull()).join(ok, LAP, "left_semi")
                    .select(*LAP, "idx", "ref_index", "ref_distance"))

    def _measured_points(self, usable_only: bool) -> DataFrame:
        g = self._grid_stage.filter(F.col("ref_index").isNotNull())
        if usable_only:
            g = g.join(self.usable.filter(F.col("usable")).select(*LAP), LAP, "left_semi")
        return g.select(*LAP, "idx", "ref_distance", "speed", "throttle", "brake", "valid")

    def _lap_labels(self) -> DataFrame:
        return self.fastest.select(*LAP, "driver_code", "team", F.col("lap_duration").alias("lap_time"))

    @cached_property
    def corner_metrics(self) -> DataFrame:
        """Speeds of each person in each corner; the id tells people with the same driver code apart."""
        m = tr.section_metrics(self._measured_points(True), self.corners, "corner", "corner")
        return self._kept(m.join(self._lap_labels(), LAP).select(
            "session_key", "driver_id", "driver_code", "team", "corner", "min_speed", "max_speed", "mean_speed",
            "mean_throttle", "n_points", "exit_speed", "lap_time"), "corner_metrics")

    @cached_property
    def straight_metrics(self) -> DataFrame:
        m = tr.section_metrics(self._measured_points(True), self.longest_straight, "straight", "straight")
        return self._kept(m.join(self._lap_labels(), LAP).select(
            "session_key", "driver_id", "driver_code", "team", "straight", "min_speed", "max_speed", "mean_speed",
            "mean_throttle", "n_points", "entry_speed", "end_speed"), "straight_metrics")

    @cached_property
    def straight_profile(self) -> DataFrame:
        p = tr.straight_profile(self._measured_points(False), self.longest_straight)
        return p.join(self._lap_labels(), LAP).select(
            "session_key", "driver_id", "driver_code", "team", "entry_speed", "max_speed", "last_on_power_speed", "gain",
            "max_at_pct")

    @cached_property
    def track_summary(self) -> DataFrame:
        length = self.ref_grid.groupBy("session_key").agg(
            F.bround(F.max_by("distance", "idx"), 0).cast("int").alias("length_m"))
        c = self.corners.groupBy("session_key").agg(
            F.count(F.lit(1)).alias("corners"), F.count_if(F.col("direction") == "left").alias("left"),
            F.count_if(F.col("direction") == "right").alias("right"),
            F.min("radius_m").alias("tightest_radius_m"))
        s = self.straights.groupBy("session_key").agg(F.count(F.lit(1)).alias("straights"))
        circuit = (self.star.dim_session.select("session_key", "meeting_key")
                       .join(self.star.dim_meeting.select("meeting_key", "circuit_key"), "meeting_key")
                       .join(self.star.dim_circuit.select("circuit_key", "circuit_short_name"), "circuit_key")
                       .select("session_key", "circuit_short_name"))
        out = (self.reference.select("session_key").join(length, "session_key", "left")
                   .join(c, "session_key", "left").join(s, "session_key", "left")
                   .join(circuit, "session_key", "left"))
        return out.select(
            "session_key", "circuit_short_name", "length_m",
            *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("corners", "left", "right")],
            "tightest_radius_m", F.coalesce(F.col("straights"), F.lit(0)).cast("bigint").alias("straights"))

    @cached_property
    def speed_deficits(self) -> DataFrame:
        c = self.corner_metrics
        corner = c.select(
            "session_key", "driver_id", "driver_code", "team", F.lit("corner").alias("kind"),
            F.col("corner").alias("section"),
            (F.max("min_speed").over(Window.partitionBy("session_key", "corner")) - F.col("min_speed"))
            .cast("int").alias("deficit"))
        s = self.straight_metrics
        straight = s.select(
            "session_key", "driver_id", "driver_code", "team", F.lit("straight").alias("kind"),
            F.col("straight").alias("section"),
            (F.max("max_speed").over(Window.partitionBy("session_key")) - F.col("max_speed"))
            .cast("int").alias("deficit"))
        return corner.unionByName(straight)

    @cached_property
    def team_loss_profile(self) -> DataFrame:
        corner = (self.speed_deficits.filter(F.col("kind") == "corner")
                      .groupBy("session_key", "team").agg(F.bround(F.avg("deficit"), 1).alias("corner_loss")))
        p = self.straight_profile
        loss = F.max("max_speed").over(Window.partitionBy("session_key")) - F.col("max_speed")
        straight = (p.select("session_key", "team", loss.alias("_loss"))
                     .groupBy("session_key", "team").agg(F.bround(F.avg("_loss"), 1).alias("straight_loss")))
        j = corner.join(straight, ["session_key", "team"], "full_outer")
        ratio = F.when(F.col("straight_loss") != 0, F.bround(F.col("corner_loss") / F.col("straight_loss"), 1))
        return j.select("session_key", "team", "corner_loss", "straight_loss", ratio.alias("ratio"))

    @cached_property
    def apex_plausibility(self) -> DataFrame:
        w = Window.partitionBy("session_key").orderBy("radius_m", "corner")
        tight = (self.corners.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3)
                     .select("session_key", "corner", "radius_m", "angle_deg"))
        m = self.corner_metrics.groupBy("session_key", "corner").agg(
            F.min("min_speed").alias("apex_min"), F.max("min_speed").alias("apex_max"),
            F.bround(F.avg("min_speed"), 0).alias("apex_mean"), F.count(F.lit(1)).alias("drivers"))
        j = tight.join(m, ["session_key", "corner"], "left")
        return j.select("session_key", "corner", "radius_m", "angle_deg", "apex_min", "apex_max", "apex_mean",
                        F.coalesce(F.col("drivers"), F.lit(0)).cast("bigint").alias("drivers"))

    def features(self, year: int | None = None) -> DataFrame:
        """Per qualifying session and driver: corner and straight speed deficits."""
        meets = meetings_with_session(self.star, year, self.session_name)
        sessions = (self.star.dim_session.filter((F.col("session_name") == self.session_name))
                        .select("session_key", "meeting_key")
                        .join(meets.select("meeting_key", "year", "round", "meeting_name"), "meeting_key"))
        d = self.speed_deficits
        corner = (d.filter(F.col("kind") == "corner")
                   .groupBy("session_key", "driver_id", "driver_code", "team")
                   .agg(F.bround(F.avg("deficit"), 2).alias("corner_deficit"),
                        F.max("deficit").cast("int").alias("corner_deficit_max"),
                        F.count(F.lit(1)).alias("corners_measured")))
        # Codes can be shared by two people, so rows are matched on the person.
        straight_def = d.filter(F.col("kind") == "straight").select(
            "session_key", "driver_id", F.bround(F.col("deficit").cast("double"), 2).alias("straight_deficit"))
        top = self.straight_metrics.select("session_key", "driver_id",
                                                     F.col("max_speed").alias("straight_top_speed"))
        keys = ["session_key", "driver_id"]
        out = (corner.join(sessions, "session_key")
                     .join(straight_def, keys, "left")
                     .join(top, keys, "left"))
        return out.select("year", "round", "meeting_name", "session_key", "driver_id", "driver_code", "team", "corner_deficit",
                          "corner_deficit_max", "corners_measured", "straight_deficit", "straight_top_speed")


def write_telemetry_run(spark, plan: TelemetryPlan, year: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the whole telemetry job and write its tables as a fresh run folder.

    Writes the corner catalogue, the straights, driver corner and straight
    metrics, the matched grid and the feature table, then returns the feature
    table read back from storage.
    """
    from paddock.plans.storage import mark_complete, new_run_dir, shared_dir

    base = out_dir or f"{shared_dir(spark)}/telemetry"
    run = new_run_dir(base)
    outputs = {
        "matched_grid": plan._grid_stage,
        "corner_catalogue": plan.corners,
        "straight_catalogue": plan.straights,
        "corner_metrics": plan.corner_metrics,
        "straight_metrics": plan.straight_metrics,
        "features": plan.features(year),
    }
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/features")
