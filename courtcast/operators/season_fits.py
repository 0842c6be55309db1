"""Dividing an iterative fit of one season's teams among tasks.

Teams that never meet are separate problems. Iterating over such a group inside a task takes one shuffle in all,
where iterating by joins takes one per pass. So groups are whole league-seasons while all of these are small, and
pools otherwise; only a pool that is too large for a task is fitted by joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import checkpoint, stage
from courtcast.operators.pools import rating_pools
from courtcast.sources.tables import LEAGUE_SEASON_KEY


@dataclass(frozen=True)
class FitLimits:
    """The most results, each a distinct winner and loser, that a task holds for a league-season and for a pool."""

    season_results: int = 500_000
    pool_results: int = 5_000_000


class ResultGroup:
    """One group's results as arrays. Teams are numbered from 0; `winner` and `loser` hold those numbers."""

    def __init__(self, results: pa.Table):
        self.results = results
        ids = np.concatenate([self.values("w_team_id"), self.values("l_team_id")])
        self.team_ids, numbers = np.unique(ids, return_inverse=True)
        self.winner, self.loser = numbers.reshape(2, -1)
        self.times = self.values("times")
        self.games = self.per_team(self.times, self.times)

    def values(self, column: str) -> np.ndarray:
        return self.results[column].to_numpy()

    def per_team(self, for_winner: np.ndarray, for_loser: np.ndarray) -> np.ndarray:
        """Each team's sum of what its results give to their winner and to their loser."""
        size = len(self.team_ids)
        return np.bincount(self.winner, for_winner, size) + np.bincount(
            self.loser, for_loser, size
        )


def fit_seasons(
    games: DataFrame,
    in_task: Callable[[ResultGroup], dict[str, np.ndarray]],
    by_joins: Callable[[DataFrame], DataFrame],
    columns: str,
    limits: FitLimits,
    *measures: Column,
) -> DataFrame:
    """league, season, team_id, games and the fitted `columns`.

    Both ways of fitting get results: one row per winner and loser, with how many `times` it occurred and any further
    aggregated `measures`. `in_task` returns the `columns` as arrays by team; `by_joins` returns whole rows.
    """

    def fit(results: pa.Table) -> pa.Table:
        group = ResultGroup(results)
        keys = {
            name: pa.repeat(results[name][0], len(group.team_ids))
            for name in LEAGUE_SEASON_KEY
        }
        return pa.table(
            {
                **keys,
                "team_id": group.team_ids,
                "games": group.games.astype(np.int64),
                **in_task(group),
            }
        )

    schema = f"league string, season bigint, team_id bigint, games bigint, {columns}"
    outcomes = games.groupBy(*LEAGUE_SEASON_KEY, "w_team_id", "l_team_id")
    results = checkpoint(outcomes.agg(F.count("*").alias("times"), *measures))
    if (
        results.groupBy(*LEAGUE_SEASON_KEY)
        .count()
        .where(F.col("count") > limits.season_results)
        .isEmpty()
    ):
        return results.groupBy(*LEAGUE_SEASON_KEY).applyInArrow(fit, schema)
    pools = rating_pools(results, LEAGUE_SEASON_KEY).withColumnRenamed(
        "team_id", "w_team_id"
    )
    pooled = lookup(results, pools, [*LEAGUE_SEASON_KEY, "w_team_id"], "inner")
    oversized = F.col("pool_games") > limits.pool_results
    fitted = (
        pooled.where(~oversized)
        .groupBy(*LEAGUE_SEASON_KEY, "pool_id")
        .applyInArrow(fit, schema)
    )
    if pools.where(oversized).isEmpty():
        return fitted
    return fitted.unionByName(
        by_joins(stage(pooled.where(oversized).select(*results.columns)))
    )
