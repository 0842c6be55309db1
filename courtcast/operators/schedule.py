"""Strength of schedule and opponent-adjusted ratings."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, with_prefix
from courtcast.core.workspace import checkpoint, stage
from courtcast.functions.numeric import snap_to_zero
from courtcast.operators.games import explode_game_sides, explode_scored_sides
from courtcast.operators.season_fits import FitLimits, ResultGroup, fit_seasons
from courtcast.operators.team_stats import filter_measurable_games
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY

_OPPONENT_KEY = [*LEAGUE_SEASON_KEY, "opp_team_id"]


def strength_of_schedule(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Average opponent rating and opponent win rate (excluding head-to-head games) over each team-season's games."""
    by_opponent = explode_scored_sides(games).groupBy(*TEAM_SEASON_KEY, "opp_team_id")
    head_to_head = checkpoint(
        by_opponent.agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )
    records = head_to_head.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
    opponents = with_prefix(
        records.join(ratings, TEAM_SEASON_KEY), "opp_", LEAGUE_SEASON_KEY
    )
    game_count, wins = F.col("games"), F.col("wins")
    opp_win_rate = F.try_divide(
        F.col("opp_wins") - (game_count - wins), F.col("opp_games") - game_count
    )
    total_weight = F.sum(F.when(opp_win_rate.isNotNull(), game_count))
    teams = lookup(head_to_head, opponents, _OPPONENT_KEY, "inner").groupBy(
        *TEAM_SEASON_KEY
    )
    return teams.agg(
        F.sum(game_count).alias("games"),
        (F.sum(wins) / F.sum(game_count)).alias("win_rate"),
        (F.sum(game_count * F.col("opp_elo")) / F.sum(game_count)).alias("opp_avg_elo"),
        (F.sum(game_count * opp_win_rate) / total_weight).alias("opp_win_rate"),
    )


def adjusted_net_rating(
    games: DataFrame, passes: int = 10, limits: FitLimits = FitLimits()
) -> DataFrame:
    """Compute each team's opponent-adjusted efficiency margin using a fixed number of Jacobi iterations.

    Ratings start at 0. Each iteration sums the team's margin plus the opponent's previous rating over its games,
    then divides by the game count plus one, which shrinks teams with few games toward 0.
    """
    solvers = partial(_adjust_group, passes=passes), partial(
        _adjust_by_joins, passes=passes
    )
    net = F.sum(F.col("w_oe") - F.col("l_oe")).alias("net")
    teams = fit_seasons(
        filter_measurable_games(games),
        *solvers,
        "raw_net double, adjusted_net double",
        limits,
        net,
    )
    return teams.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("raw_net", "adjusted_net")}
    )


def _adjust_group(group: ResultGroup, passes: int) -> dict[str, np.ndarray]:
    net_sum = group.per_team(group.values("net"), -group.values("net"))
    ratings = np.zeros_like(net_sum)
    for _ in range(passes):
        opp_rating_sum = group.per_team(
            group.times * ratings[group.loser], group.times * ratings[group.winner]
        )
        ratings = (net_sum + opp_rating_sum) / (group.games + 1)
    return {"raw_net": net_sum / group.games, "adjusted_net": ratings}


def _adjust_by_joins(results: DataFrame, passes: int) -> DataFrame:
    sides = explode_game_sides(results)
    game_count = F.sum("times")
    net_sum = F.sum(F.when(F.col("won"), F.col("net")).otherwise(-F.col("net")))
    base_aggregates = game_count.alias("games"), (net_sum / game_count).alias("raw_net")
    adjusted_net = (net_sum + F.sum(F.col("times") * F.col("opp_adjusted_net"))) / (
        game_count + 1
    )
    teams = sides.groupBy(*TEAM_SEASON_KEY).agg(
        *base_aggregates, F.lit(0.0).alias("adjusted_net")
    )
    for _ in range(passes):
        joined = sides.join(
            with_prefix(stage(teams), "opp_", LEAGUE_SEASON_KEY), _OPPONENT_KEY
        )
        teams = joined.groupBy(*TEAM_SEASON_KEY).agg(
            *base_aggregates, adjusted_net.alias("adjusted_net")
        )
    return teams
