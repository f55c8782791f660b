"""Numeric expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value, as SQL ``round`` does.

    Doubles are first fixed to 9 decimals so that values such as 2.675,
    stored as 2.67499999..., round the way their printed form reads.
    """
    return F.round(col.cast("decimal(38,9)"), scale)


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Banker's rounding, the rule of Python's ``round``."""
    return F.bround(col.cast("double"), scale)


def exact_median_ms(seconds: Column) -> Column:
    """Exact median of a decimal seconds column, computed on whole milliseconds.

    Medians of an even count land on half milliseconds; working in integer
    milliseconds keeps them exact before the final rounding.
    """
    ms = F.round(seconds * 1000).cast("bigint")
    return F.percentile(ms, 0.5).cast("decimal(20,1)") / F.lit(1000)


def median(col: Column) -> Column:
    """Exact median, the mean of the two middle values for an even count."""
    return F.percentile(col.cast("double"), 0.5)
