"""Queries on game results and box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import form, games, team_stats
from courtcast.sources.tables import read_table


def game_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute margin, possessions, efficiency, true shooting and rebound rate for both teams in each game."""
    metric_columns = [
        f"{side}_{metric}"
        for metric in ("poss", "oe", "ts", "reb_rate")
        for side in "wl"
    ]
    return games.with_game_metrics(
        read_table(spark, tables_dir, "regular_games")
    ).select(
        "game_seq",
        "league",
        "season",
        "w_team_id",
        "l_team_id",
        "point_diff",
        "total_points",
        *metric_columns,
    )


def team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each team-season's statistics in wins and in losses, with its record and combined rates."""
    return team_stats.team_season_stats(read_table(spark, tables_dir, "regular_games"))


def all_games_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute season scoring, defence and pace over all games, complementing the wins-only statistics."""
    return team_stats.all_games_efficiency(
        read_table(spark, tables_dir, "regular_games")
    )


def late_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each team's record after day 100 of each season."""
    return form.late_form(read_table(spark, tables_dir, "regular_games"))


def pregame_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both teams' point-in-time form before each game, without leakage from later results."""
    return form.pregame_form(read_table(spark, tables_dir, "regular_games"))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure home advantage per league and season, for comparison with the constant used in the ratings."""
    return games.home_advantage(read_table(spark, tables_dir, "regular_games"))


def approx_efficiency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate percentiles of per-game offensive efficiency by league and season."""
    return games.efficiency_quantiles(read_table(spark, tables_dir, "regular_games"))
