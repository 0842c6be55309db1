"""Data quality queries on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.core.workspace import resolve_output_folder
from courtcast.jobs.intake import validate_games
from courtcast.operators import features
from courtcast.sources.tables import FeatureInputs, read_table, read_tables


def feature_default_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the teams whose features fall back to default values, per league and season."""
    return features.feature_default_coverage(FeatureInputs.read(spark, tables_dir))
