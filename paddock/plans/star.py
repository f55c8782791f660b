"""The star schema derived from the raw feeds.

``Star`` holds the raw feed DataFrames and builds each warehouse table on
first use.  Every table is a lazy DataFrame, so a job that needs three tables
plans only those three, and Catalyst prunes the columns it never reads down to
the Parquet scan.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import dimensions as dims
from paddock.operators import facts
from paddock.plans.storage import new_run_dir, shared_dir, write_small
from paddock.sources.feeds import read_feed
from paddock.sources.jsonl import scan_jsonl_gz
from paddock.sources.schemas import SCHEMAS


class Star:
    """Raw feeds of one archive and the typed tables built from them.

    The dimensions and the entry bridge hold one row per session, meeting,
    circuit, person, team or (session, car): they are small and read by
    every fact, so with ``materialize`` they are computed once and written
    as Parquet tables in the shared folder, which cuts their lineage and
    gives the planner their size.  Facts stay lazy, so each job reads only
    the feeds and columns it needs.
    """

    def __init__(self, raw: dict[str, DataFrame], street_names=None, materialize: bool = True):
        self.raw = raw
        self.street_names = street_names
        self.materialize = materialize
        self._folder: str | None = None
        self._lock = threading.Lock()

    def _small(self, df: DataFrame, name: str) -> DataFrame:
        """Write a small table once to this star's folder and read it back.

        A Parquet table, unlike a checkpointed RDD, carries its size, so the
        planner broadcasts it to the facts instead of shuffling the facts.
        """
        if not self.materialize:
            return df
        with self._lock:
            if self._folder is None:
                self._folder = new_run_dir(f"{shared_dir(df.sparkSession)}/star")
        return write_small(df, self._folder, name)

    @classmethod
    def load(cls, spark: SparkSession, root: str, street_names=None) -> "Star":
        return cls(_LazyFeeds(spark, root), street_names)

    @classmethod
    def load_landed(cls, spark: SparkSession, folder: str, street_names=None) -> "Star":
        """A star over feeds landed as gzipped JSON lines."""
        return cls({feed: scan_jsonl_gz(spark, folder, feed, schema) for feed, schema in SCHEMAS.items()}, street_names)

    def prepare(self, parallelism: int = 5) -> "Star":
        """Materialise the dimensions as concurrent Spark jobs, then the bridge that reads two of them."""
        names = ("dim_session", "dim_meeting", "dim_circuit", "dim_driver", "dim_team")
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(self.table, names))
        self.table("entry_bridge")
        return self

    @property
    def spark(self) -> SparkSession:
        return self.raw["sessions"].sparkSession

    # dimensions
    @cached_property
    def dim_session(self) -> DataFrame:
        return self._small(dims.dim_session(self.raw["sessions"]), "dim_session")

    @cached_property
    def dim_meeting(self) -> DataFrame:
        return self._small(dims.dim_meeting(self.raw["meetings"]), "dim_meeting")

    @cached_property
    def dim_circuit(self) -> DataFrame:
        return self._small(dims.dim_circuit(self.raw["meetings"], self.street_names), "dim_circuit")

    @cached_property
    def dim_driver(self) -> DataFrame:
        return self._small(dims.dim_driver(self.raw["rosters"]), "dim_driver")

    @cached_property
    def dim_team(self) -> DataFrame:
        return self._small(dims.dim_team(self.raw["rosters"]), "dim_team")

    @cached_property
    def entry_bridge(self) -> DataFrame:
        return self._small(dims.entry_bridge(self.raw["rosters"], self.dim_driver, self.dim_team), "entry_bridge")

    # facts
    @cached_property
    def fact_result(self) -> DataFrame:
        return facts.fact_result(self.raw["session_results"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_lap(self) -> DataFrame:
        return facts.fact_lap(self.raw["laps"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_lap_segment(self) -> DataFrame:
        return facts.fact_lap_segment(self.raw["laps"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_stint(self) -> DataFrame:
        return facts.fact_stint(self.raw["stints"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_pit(self) -> DataFrame:
        return facts.fact_pit(self.raw["pit_stops"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_race_control(self) -> DataFrame:
        return facts.fact_race_control(self.raw["race_control"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_weather(self) -> DataFrame:
        return facts.fact_weather(self.raw["weather_samples"], self.dim_session)

    @cached_property
    def fact_overtake(self) -> DataFrame:
        return facts.fact_overtake(self.raw["overtakes"], self.dim_session, self.entry_bridge)

    @cached_property
    def fact_car_data(self) -> DataFrame:
        return facts.fact_car_data(self.raw["car_samples"], self.dim_session, self.entry_bridge, self._landing_files("car_samples"))

    @cached_property
    def fact_location(self) -> DataFrame:
        return facts.fact_location(self.raw["location_samples"], self.dim_session, self.entry_bridge, self._landing_files("location_samples"))

    def _landing_files(self, feed: str) -> DataFrame | None:
        """The feed's landing files, whose names are read once each instead of once a sample; none if the reader did so."""
        samples = self.raw[feed]
        if not self.materialize or "src_file" not in samples.columns:
            return None
        # Written before they are parsed, as the planner would else move the parsing back to every sample.
        names = self._small(samples.select("src_file").distinct(), f"{feed}_names")
        return self._small(facts.landing_files(names, self.dim_session, self.entry_bridge), f"{feed}_files")

    TABLES = (
        "dim_circuit", "dim_meeting", "dim_session", "dim_driver", "dim_team", "entry_bridge",
        "fact_result", "fact_lap", "fact_lap_segment", "fact_stint", "fact_pit", "fact_race_control",
        "fact_weather", "fact_overtake", "fact_car_data", "fact_location",
    )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class _LazyFeeds(dict):
    """Reads a raw feed the first time a job asks for it."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self._spark = spark
        self._root = root

    def __missing__(self, name: str) -> DataFrame:
        df = read_feed(self._spark, self._root, name)
        self[name] = df
        return df
