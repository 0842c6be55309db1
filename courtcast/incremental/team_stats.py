"""Team statistics and form, stored as running totals and updated incrementally with new games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.incremental.increments import IncrementalTable
from courtcast.operators.form import sliding_form, assign_results_to_windows
from courtcast.operators.team_stats import (
    STAT_COLUMNS,
    merge_totals,
    aggregate_season_totals,
    stats_from_totals,
)
from courtcast.sources.stored import Delivery, resolve_delivery
from courtcast.sources.tables import TEAM_SEASON_KEY

_LEAGUE_TEAM_KEY = ("league", "team_id")

# The table versions in which a row was inserted and last updated.
_VERSION_COLUMNS = ("first_version", "last_version")


def team_stats_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return a table that stores sums and counts and derives team-season statistics on read."""
    return IncrementalTable(
        spark,
        path,
        _LEAGUE_TEAM_KEY,
        _combined,
        lambda totals: stats_from_totals(totals, *_VERSION_COLUMNS),
    )


def merge_team_stats(
    table: IncrementalTable, games: DataFrame, delivery: Delivery | str
) -> None:
    """Merge a delivery of games into a `team_stats_table` without reprocessing earlier games."""
    version = F.lit(table.log.version() + 1)
    table.append(
        aggregate_season_totals(games).withColumns(
            dict.fromkeys(_VERSION_COLUMNS, version)
        ),
        resolve_delivery(delivery, games),
    )


def _combined(totals: DataFrame) -> DataFrame:
    first_version, last_version = _VERSION_COLUMNS
    return merge_totals(
        totals,
        F.min(first_version).alias(first_version),
        F.max(last_version).alias(last_version),
    )


def read_team_stats(table: IncrementalTable) -> DataFrame:
    """Read the statistics with each row's `merge_action` from the latest delivery: inserted, updated or unchanged."""
    is_inserted, is_updated = (
        F.col(name) == table.log.version() for name in _VERSION_COLUMNS
    )
    action = (
        F.when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *TEAM_SEASON_KEY, *STAT_COLUMNS, action.alias("merge_action")
    )


def sliding_form_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return a table of each team's record per four-week sliding window."""
    return IncrementalTable(spark, path, _LEAGUE_TEAM_KEY, sliding_form)


def merge_sliding_form(
    table: IncrementalTable, games: DataFrame, delivery: Delivery | str
) -> None:
    """Merge a delivery of games into a `sliding_form_table`."""
    table.append(assign_results_to_windows(games), resolve_delivery(delivery, games))
