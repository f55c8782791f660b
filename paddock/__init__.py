"""Motorsport timing and telemetry analytics on Spark.

The package turns raw timing feeds into a typed star schema, finds the laps
unaffected by pit stops and cautions, and derives standings, pace, telemetry
features, hypothesis tests, point models and championship odds, all as
DataFrame jobs that scale across sessions and seasons.
"""

__version__ = "0.1.0"
