"""Pools: connected components of the game graph. Ratings are comparable within a pool and independent across pools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.components import find_connected_components
from courtcast.core.joins import lookup
from courtcast.core.workspace import checkpoint
from courtcast.operators.games import explode_game_sides


def rating_pools(games: DataFrame, scope: Sequence[str] = ("league",)) -> DataFrame:
    """Return pool_id (the pool's lowest team id) and the pool's team and game counts for each `scope` and team."""
    components = find_connected_components(
        games, scope, "w_team_id", "l_team_id"
    ).withColumnRenamed("node", "team_id")
    teams = (
        explode_game_sides(games)
        .groupBy(*scope, "team_id")
        .agg(F.count_if("won").alias("wins"))
    )
    teams_with_roots = teams.join(components, [*scope, "team_id"], "left")
    members = checkpoint(
        teams_with_roots.select(
            *scope, "team_id", "wins", F.coalesce("root", "team_id").alias("pool_id")
        )
    )
    pool_key = [*scope, "pool_id"]
    pool_sizes = members.groupBy(*pool_key).agg(
        F.count("*").alias("pool_teams"), F.sum("wins").alias("pool_games")
    )
    return lookup(members, pool_sizes, pool_key, "inner").select(
        *scope, "team_id", "pool_id", "pool_teams", "pool_games"
    )
