"""Queries that train models.

Each boosting round runs as one Spark job shared by all models in a query. On small datasets, one job runs 100 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.jobs.intake import quarantine_requests
from courtcast.models import linear
from courtcast.operators import pairs
from courtcast.plans.features import (
    mirrored_training_set,
    team_profiles,
    training_pairs,
)
from courtcast.sources.stored import store
from courtcast.sources.tables import FeatureInputs, read_table, read_tables

_REQUEST_COLUMNS = ["row_seq", "matchup_id"]


def _load_model_inputs(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training set and request features, computing the team features only once."""
    games, requests = read_tables(
        spark, tables_dir, "tourney_games", "matchup_requests"
    )
    profiles = team_profiles(spark, tables_dir)
    training_set = pairs.mirror_pairs(pairs.training_pairs(games, profiles))
    return training_set, pairs.request_features(
        requests.select(*_REQUEST_COLUMNS), profiles
    )


def logistic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the latest tournament using a logistic regression trained on earlier tournaments."""
    return linear.logistic_baseline(training_pairs(spark, tables_dir))
