"""Queries for team features, their inputs, and the training and inference rows derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import (
    resolve_output_folder,
    passing_scratch,
    shuffle_file_cleanup,
)
from courtcast.jobs.intake import quarantine_requests
from courtcast.operators import conferences, diagnostics, features, pairs, seeds
from courtcast.operators.elo import elo_ratings
from courtcast.operators.form import late_form
from courtcast.sources.stored import store
from courtcast.sources.tables import FeatureInputs, read_table, read_tables


def seed_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one numeric tournament seed per team-season, parsed from its latest bracket code."""
    return seeds.seed_numbers(read_table(spark, tables_dir, "bracket_entries"))


def seed_matchup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the upset rate for each pair of seeds."""
    return seeds.seed_matchup_history(
        read_table(spark, tables_dir, "tourney_games"), seed_numbers(spark, tables_dir)
    )


def _load_games_and_members(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    games, memberships = read_tables(
        spark, tables_dir, "regular_games", "team_conferences"
    )
    return games, conferences.get_conference_members(memberships)


def conference_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each conference's mean Elo rating per season."""
    games, members = _load_games_and_members(spark, tables_dir)
    return conferences.conference_strength(members, elo_ratings(games))


def season_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return conference strength and late-season form for every team in the conference table."""
    games, members = _load_games_and_members(spark, tables_dir)
    return conferences.season_context(members, elo_ratings(games), late_form(games))


def interconference_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute head-to-head records between conferences and the difference in their mean ratings."""
    games, members = _load_games_and_members(spark, tables_dir)
    return conferences.interconference_records(games, members, elo_ratings(games))


def team_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a lookup table of the team features used by the models, keyed by season and team id."""
    return pairs.build_team_profiles(
        features.team_features(FeatureInputs.read(spark, tables_dir))
    )


def _load_training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.training_pairs(
        read_table(spark, tables_dir, "tourney_games"), team_profiles(spark, tables_dir)
    )


def training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the 22 winner-minus-loser features for every tournament game."""
    return _load_training_pairs(spark, tables_dir).drop("league")


def mirrored_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a balanced training set that includes every tournament game from both teams' perspectives."""
    return pairs.mirror_pairs(_load_training_pairs(spark, tables_dir))


def request_features(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 22 model features for every requested matchup. Malformed requests are quarantined."""
    requests = read_table(spark, tables_dir, "matchup_requests")
    quarantine_requests(requests, resolve_output_folder(spark, output_dir))
    return pairs.request_features(
        requests.select("row_seq", "matchup_id"), team_profiles(spark, tables_dir)
    )


def baseline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how accurately single features predict tournament game winners, as a baseline for the models."""
    return diagnostics.baseline_backtest(_load_training_pairs(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model features and the label."""
    return diagnostics.feature_correlations(mirrored_training_set(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift between each league's latest features and the training features."""
    return diagnostics.feature_drift(
        features.team_features(FeatureInputs.read(spark, tables_dir))
    )
