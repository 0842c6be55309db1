"""Queries on requested matchups that need no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.jobs.intake import quarantine_requests
from courtcast.operators import matchups
from courtcast.operators.elo import elo_ratings
from courtcast.sources.tables import read_table, read_tables


def matchup_id_parse(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse season and teams from each matchup ID. Malformed requests are quarantined, then raise if `strict`."""
    requests = read_table(spark, tables_dir, "matchup_requests")
    quarantine_requests(requests, resolve_output_folder(spark, output_dir))
    return matchups.parse_matchup_ids(requests.select("row_seq", "matchup_id"), strict)


def elo_request_forecast(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each requested matchup using only Elo ratings. Malformed requests are quarantined."""
    requests, games = read_tables(
        spark, tables_dir, "matchup_requests", "regular_games"
    )
    quarantine_requests(requests, resolve_output_folder(spark, output_dir))
    valid_requests = matchups.filter_valid_matchups(
        requests.select("row_seq", "matchup_id")
    )
    return matchups.elo_forecast(valid_requests, games, elo_ratings(games)).drop(
        "season", "team1_id", "team2_id"
    )


def head_to_head_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the prior head-to-head record for each requested matchup."""
    requests, *games = read_tables(
        spark, tables_dir, "matchup_requests", "regular_games", "tourney_games"
    )
    return matchups.head_to_head_history(
        matchups.filter_valid_matchups(requests), *games
    )
