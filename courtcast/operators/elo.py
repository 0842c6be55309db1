"""Margin-weighted Elo ratings and the reports built on them.

Leagues are rated separately. Each game transfers `k * ln(1 + margin) / 2 * (1 - expected)` points from loser to winner;
home advantage affects only the expected score. Before each season that a league plays, all its ratings regress toward
the initial rating. Game records with a missing score or the same team on both sides are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.ordering import add_row_numbers
from courtcast.core.workspace import checkpoint
from courtcast.functions.probability import expected_score
from courtcast.operators.elo_fold import EloSettings
from courtcast.operators.elo_replay import EloReplay, ReplayLimits
from courtcast.operators.games import has_two_teams, is_scored
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY


def elo_ratings(
    games: DataFrame,
    settings: EloSettings = EloSettings(),
    opening: DataFrame | None = None,
    limits: ReplayLimits = ReplayLimits(),
) -> DataFrame:
    """Return every team's rating at the end of each season of its league, including inactive teams.

    `opening` (league, team_id, elo) provides ratings at the start of each league's first season in `games`.
    """
    if opening is not None:
        opening = opening.select("league", F.lit(0).alias("variant"), "team_id", "elo")
    return (
        EloReplay(games, [settings], opening, limits)
        .season_ratings()
        .select(*TEAM_SEASON_KEY, "elo")
    )


def get_skipped_games(games: DataFrame) -> DataFrame:
    """Return the game records excluded from the ratings, with a `reason` column."""
    reason = F.when(has_two_teams(), "missing_score").otherwise("same_team")
    return games.where(~is_scored()).withColumn("reason", reason)


def _winner_expected_score(home_advantage: Column | float) -> Column:
    return expected_score(
        F.col("w_elo_before") - F.col("l_elo_before") + F.col("venue") * home_advantage
    )


def elo_game_log(
    games: DataFrame,
    settings: EloSettings = EloSettings(),
    limits: ReplayLimits = ReplayLimits(),
) -> DataFrame:
    """Return every rated game with both pre-game ratings, the winner's expected score and the points transferred."""
    expected = _winner_expected_score(settings.home_advantage)
    weight = settings.k * F.col("margin_factor")
    game_log = EloReplay(games, [settings], limits=limits).game_log()
    derived_cols = {
        "expected": expected,
        "margin_weight": weight,
        "points_moved": weight * (1 - expected),
    }
    return game_log.withColumns(derived_cols).drop("venue", "margin_factor", "variant")


def elo_parameter_sweep(
    games: DataFrame,
    k_values: Sequence[int] = (10, 20, 40, 80),
    home_advantages: Sequence[int] = (0, 50, 100),
    settings: EloSettings = EloSettings(),
    limits: ReplayLimits = ReplayLimits(),
) -> DataFrame:
    """Evaluate every combination of K-factor and home advantage per league, in a single pass over the sorted games."""
    grid = list(product(k_values, home_advantages))
    variants = [
        replace(settings, k=k, home_advantage=advantage) for k, advantage in grid
    ]
    k, home_adv = (F.get(F.lit(list(values)), "variant") for values in zip(*grid))
    expected = _winner_expected_score(home_adv)
    game_log = EloReplay(games, variants, limits=limits).game_log()
    scores = game_log.groupBy("league", k.alias("k"), home_adv.alias("home_adv")).agg(
        F.count("*").alias("games"),
        F.avg(F.pow(1 - expected, 2)).alias("brier"),
        F.avg(-F.log(expected)).alias("log_loss"),
    )
    rank_window = Window.partitionBy("league").orderBy(
        F.round("brier", 9), "k", "home_adv"
    )
    return scores.withColumn("is_best", F.row_number().over(rank_window) == 1)


def elo_leaderboard(ratings: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the top teams per league and season, with their rank in the league's previous season, even beyond `top_n`."""
    standings = add_row_numbers(
        checkpoint(ratings),
        LEAGUE_SEASON_KEY,
        [F.round("elo", 6).desc(), "team_id"],
        "place",
    )
    leaders = standings.where(F.col("place") <= top_n)
    prior_seasons_window = (
        Window.partitionBy("league")
        .orderBy("season")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    leaders = checkpoint(
        leaders.withColumn(
            "previous_season", F.max("season").over(prior_seasons_window)
        )
    )
    join_keys = ["league", "previous_season", "team_id"]
    prev_standings = standings.selectExpr(
        "league", "season as previous_season", "team_id", "place as previous_place"
    )
    prev_ranks = lookup(
        prev_standings, leaders.select(*join_keys), join_keys, "left_semi"
    )
    return leaders.join(prev_ranks, join_keys, "left").select(
        *LEAGUE_SEASON_KEY, "place", "team_id", "elo", "previous_place"
    )
