"""Clamping and sanitizing of numeric columns. Unlike `greatest` and `least`, these expressions propagate nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 1e-9


def clamp_min(value: Column, floor: float | Column) -> Column:
    return F.when(value < floor, floor).otherwise(value)


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def distance(one: Column, other: Column) -> Column:
    """Return the absolute difference. Equal infinities give 0 rather than NaN."""
    return F.when(one == other, 0.0).otherwise(F.abs(one - other))


def snap_to_zero(value: Column) -> Column:
    """Round values within `FLOAT_TOLERANCE` of zero to zero, to remove floating-point error from a difference."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def percentile_estimates(
    column: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> Column:
    """Aggregate to an array of (pct, estimate) from a single sketch, with relative rank error at most 1/accuracy."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), estimates.alias("estimate")
    )
