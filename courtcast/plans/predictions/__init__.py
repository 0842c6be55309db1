"""Queries on stored prediction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.models.recalibration import (
    apply_calibration,
    build_calibration_steps,
    recalibrate,
)
from courtcast.operators import bootstrap, runs
from courtcast.sources.stored import store
from courtcast.sources.tables import read_table, read_tables


def _load_runs_and_predictions(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, "prediction_runs", "stored_predictions")


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the row count, mean and spread of each run's predictions."""
    return runs.prediction_summary(*_load_runs_and_predictions(spark, tables_dir))


def blend_and_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend two models' stored probabilities with fixed weights and clip the result."""
    return runs.blend_and_clip(*_load_runs_and_predictions(spark, tables_dir))


def prediction_changes_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the matchups where a run differs from its baseline, ignoring row order."""
    return runs.prediction_changes(*_load_runs_and_predictions(spark, tables_dir))


def approx_prediction_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles of the prediction differences between each run and its baseline."""
    return runs.prediction_gap_quantiles(*_load_runs_and_predictions(spark, tables_dir))


def prediction_symmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each matchup's deviation from P(A beats B) + P(B beats A) = 1, and its symmetrized probability."""
    return runs.prediction_symmetry(read_table(spark, tables_dir, "stored_predictions"))
