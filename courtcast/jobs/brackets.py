"""Jobs that compute each team's advancement probabilities from reported draws and pairwise forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.files import require_replaceable
from courtcast.core.seasons import get_latest_season
from courtcast.core.workspace import run_concurrently, stage
from courtcast.functions.identifiers import matchup_id
from courtcast.jobs.features import build_feature_table
from courtcast.jobs.intake import set_aside
from courtcast.models.ensemble import Ensemble, ForecastSettings
from courtcast.operators import brackets
from courtcast.operators.draws import BRACKET_KEY, possible_matchups, resolve_brackets
from courtcast.operators.pairs import (
    mirror_pairs,
    with_pair_features,
    build_team_profiles,
    training_pairs,
)
from courtcast.sources.prediction_files import read_predictions, write_predictions
from courtcast.sources.stored import store
from courtcast.sources.tables import FeatureInputs

_log = logging.getLogger(__name__)


def get_valid_entrants(
    slots: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Return the entrants of valid brackets and quarantine the invalid brackets."""
    entrants, invalid_brackets = resolve_brackets(slots, lines)
    set_aside(invalid_brackets, f"{output_dir}/unsound_brackets", "unsound brackets")
    return entrants


def attach_win_probabilities(
    entrants: DataFrame, forecasts: DataFrame, output_dir: str
) -> DataFrame:
    """Apply `with_win_probabilities`, write forecast coverage per bracket, and log the number of missing forecasts."""
    matchups = brackets.build_bracket_matchups(entrants, forecasts)
    path = f"{output_dir}/forecast_coverage"

    def report_coverage() -> None:
        coverage = store(brackets.forecast_coverage(entrants, matchups), path)
        if missing_count := coverage.agg(F.sum("pairs_without_forecast")).first()[0]:
            _log.warning(
                "%d pairs of teams have no usable forecast and get even odds; see %s",
                missing_count,
                path,
            )

    return run_concurrently(
        entrants.sparkSession,
        [lambda: brackets.with_win_probabilities(entrants, matchups), report_coverage],
    )[0]


def run_title_forecast(
    inputs: FeatureInputs,
    tourney_games: DataFrame,
    slots: DataFrame,
    lines: DataFrame,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train both models, forecast every possible matchup in the latest draws, and write each team's title probability.

    Probabilities are computed from the forecasts read back from `<output_dir>/pairwise_forecasts`.
    """
    spark = slots.sparkSession
    forecasts_path = f"{output_dir}/pairwise_forecasts"
    require_replaceable(spark, forecasts_path)
    is_latest_season = F.col("season") == get_latest_season(slots)
    entrants = get_valid_entrants(
        slots.where(is_latest_season), lines.where(is_latest_season), output_dir
    )
    profiles = build_team_profiles(build_feature_table(inputs, output_dir))
    ensemble = Ensemble.fit(
        mirror_pairs(training_pairs(tourney_games, profiles)), settings
    )
    scored = ensemble.score(with_pair_features(possible_matchups(entrants), profiles))
    team_columns = ["team1_id", "team2_id"]
    forecasts = stage(
        scored.select(
            *team_columns,
            matchup_id("season", *team_columns).alias("matchup_id"),
            "pred",
        )
    )
    write_predictions(forecasts, forecasts_path, team_columns)
    saved_forecasts = read_predictions(spark, forecasts_path).rows.withColumnRenamed(
        "row_no", "row_seq"
    )
    title_probabilities = attach_win_probabilities(
        entrants, saved_forecasts, output_dir
    ).selectExpr(
        *BRACKET_KEY,
        "team_id",
        "size(way) as wins_needed",
        "chances[1] as p_final",
        "chances[0] as p_title",
    )
    return store(title_probabilities, f"{output_dir}/title_chances")
