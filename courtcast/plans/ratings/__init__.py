"""Queries that compute team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.operators import elo, pools, schedule, win_strength
from courtcast.sources.tables import read_table


def elo_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both teams' pregame Elo ratings, the expected result and the rating change for each game."""
    return elo.elo_game_log(read_table(spark, tables_dir, "regular_games"))


def elo_parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate how well twelve combinations of K-factor and home advantage predict each league's games."""
    return elo.elo_parameter_sweep(read_table(spark, tables_dir, "regular_games"))


def elo_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 25 teams by Elo rating per league and season, with their previous-season rank."""
    return elo.elo_leaderboard(
        elo.elo_ratings(read_table(spark, tables_dir, "regular_games"))
    )


def rating_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of teams linked by games, within which ratings are comparable."""
    return pools.rating_pools(read_table(spark, tables_dir, "regular_games"))


def adjusted_net_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each team's efficiency margin, adjusted for opponent strength."""
    return schedule.adjusted_net_rating(read_table(spark, tables_dir, "regular_games"))


def strength_of_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each team's strength of schedule from its opponents' ratings and records."""
    games = read_table(spark, tables_dir, "regular_games")
    return schedule.strength_of_schedule(games, elo.elo_ratings(games))


def win_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit team strengths to each season's wins and losses, independent of game order."""
    return win_strength.win_strength_ratings(
        read_table(spark, tables_dir, "regular_games")
    )
