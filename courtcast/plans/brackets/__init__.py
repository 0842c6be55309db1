"""Tournament bracket queries. Each quarantines invalid brackets, and most count the matchups missing a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.jobs.brackets import (
    attach_win_probabilities,
    run_title_forecast,
    get_valid_entrants,
)
from courtcast.operators import brackets
from courtcast.operators.live_odds import live_odds
from courtcast.sources.tables import FeatureInputs, read_table, read_tables


def _load_win_probabilities(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> DataFrame:
    slots, lines, forecasts = read_tables(
        spark, tables_dir, "bracket_slots", "bracket_lines", "bracket_forecasts"
    )
    output_folder = resolve_output_folder(spark, output_dir)
    return attach_win_probabilities(
        get_valid_entrants(slots, lines, output_folder), forecasts, output_folder
    )


def bracket_advancement_odds(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each team's exact probability of reaching and winning every slot on its path to the title."""
    return brackets.advancement_odds(
        _load_win_probabilities(spark, tables_dir, output_dir)
    )


def bracket_best_picks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the consistent set of winners that maximises expected points for each bracket."""
    return brackets.best_picks(_load_win_probabilities(spark, tables_dir, output_dir))


def bracket_result_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match played games to bracket slots and score the predicted odds against each slot's actual winner."""
    games = read_table(spark, tables_dir, "tourney_games")
    return brackets.score_bracket_results(
        _load_win_probabilities(spark, tables_dir, output_dir), games
    )


def live_bracket_odds(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each team's odds before its tournament and after each game day, conditioned on the decided slots."""
    table_names = "bracket_slots", "bracket_lines", "bracket_forecasts", "tourney_games"
    slots, lines, forecasts, games = read_tables(spark, tables_dir, *table_names)
    entrants = get_valid_entrants(
        slots, lines, resolve_output_folder(spark, output_dir)
    )
    return live_odds(
        entrants, brackets.build_bracket_matchups(entrants, forecasts), games
    )
