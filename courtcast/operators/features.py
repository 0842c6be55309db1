"""The team-season feature table for all leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import merge_columns
from courtcast.core.workspace import checkpoint, run_concurrently
from courtcast.operators.conferences import (
    get_conference_members,
    with_conference_rating,
)
from courtcast.operators.elo import elo_ratings
from courtcast.operators.form import late_record_aggregates
from courtcast.operators.games import is_scored
from courtcast.operators.rankings import DEFAULT_RANK, ranking_consensus
from courtcast.operators.seeds import DEFAULT_SEED, seed_numbers
from courtcast.operators.team_stats import (
    STAT_COLUMNS,
    aggregate_season_totals,
    stats_from_totals,
)
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY, FeatureInputs

# Default rating for a team that has games, but none that could be rated.
DEFAULT_ELO = 1400.0

# Lookup features and their defaults, used when a team is missing from the source table.
FEATURE_DEFAULTS = {
    "seed": DEFAULT_SEED,
    "elo": DEFAULT_ELO,
    "conf_avg_elo": 0.0,
    "late_win_rate": 0.0,
    "ordinal_rank_mean": DEFAULT_RANK,
    "ordinal_rank_min": DEFAULT_RANK,
    "ordinal_rank_std": 0.0,
}


def team_features(
    inputs: FeatureInputs,
    ratings: DataFrame | None = None,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Return statistics and lookup features, without nulls, for each team-season with a regular-season game.

    late_win_rate is treated as a conference feature, so a team missing from the conference table gets the default.
    `ratings` and `ranks` may supply stored Elo ratings and a stored ranking consensus; otherwise they are computed.
    """
    inputs.check_columns()
    games = inputs.regular_games
    # These jobs are independent, so run them concurrently to keep the cluster busy during the multi-step Elo replay.
    jobs = [
        lambda: checkpoint(elo_ratings(games)) if ratings is None else ratings,
        lambda: checkpoint(
            stats_from_totals(
                aggregate_season_totals(games, *late_record_aggregates()),
                "late_win_rate",
            )
        ),
        lambda: (
            checkpoint(ranking_consensus(inputs.ordinal_rankings))
            if ranks is None
            else ranks
        ),
        lambda: checkpoint(get_conference_members(inputs.team_conferences)),
        lambda: checkpoint(seed_numbers(inputs.bracket_entries).drop("line_code")),
    ]
    team_ratings, stats, consensus, members, seeds = run_concurrently(
        games.sparkSession, jobs
    )
    conference_features = (
        with_conference_rating(members, team_ratings)
        .drop("conf_abbrev")
        .withColumn("listed", F.lit(True))
    )
    lookup_features = merge_columns(
        [seeds, team_ratings, conference_features, consensus.drop("rank_count")],
        TEAM_SEASON_KEY,
    )
    features = stats.join(lookup_features, TEAM_SEASON_KEY, "left")
    features = features.withColumn(
        "late_win_rate", F.when(F.col("listed"), F.col("late_win_rate"))
    )
    return features.select(*TEAM_SEASON_KEY, *STAT_COLUMNS, *FEATURE_DEFAULTS).fillna(
        FEATURE_DEFAULTS
    )


def feature_default_coverage(inputs: FeatureInputs) -> DataFrame:
    """Count the teams per league and season that are missing from each source and fall back to a default.

    No ratings are computed: a team is rated if it has a scored game to date and its league has one that season.
    """
    totals = aggregate_season_totals(
        inputs.regular_games,
        *late_record_aggregates(),
        F.bool_or(is_scored()).alias("scored"),
    )
    cumulative_window = Window.partitionBy("league", "team_id").orderBy("season")
    teams = stats_from_totals(
        totals,
        "late_win_rate",
        "scored",
        F.bool_or("scored").over(cumulative_window).alias("known"),
    )
    conference_teams = inputs.team_conferences.select(
        *TEAM_SEASON_KEY, F.lit(True).alias("listed")
    ).distinct()
    for source in (
        seed_numbers(inputs.bracket_entries),
        conference_teams,
        ranking_consensus(inputs.ordinal_rankings),
    ):
        teams = teams.join(source, TEAM_SEASON_KEY, "left")
    return teams.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.count("*").alias("teams"),
        F.count_if(F.isnull("seed")).alias("no_seed"),
        F.when(F.bool_or("scored"), F.count_if(~F.col("known")))
        .otherwise(F.count("*"))
        .alias("no_rating"),
        F.count_if(F.isnull("listed")).alias("no_conference"),
        F.count_if(F.isnull("late_win_rate")).alias("no_late_game"),
        F.count_if(F.isnull("rank_count")).alias("no_ranking"),
        F.count_if(F.col("wins") == 0).alias("no_wins"),
        F.count_if(F.col("losses") == 0).alias("no_losses"),
    )
