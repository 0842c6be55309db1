"""Season helpers. A season is a year, so the distinct values are safe to collect regardless of table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_seasons(df: DataFrame) -> list[int]:
    return sorted(row.season for row in df.select("season").distinct().collect())


def get_latest_season(df: DataFrame) -> int | None:
    return df.agg(F.max("season")).first()[0]
