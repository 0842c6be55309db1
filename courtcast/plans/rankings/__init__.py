"""Queries on published rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import ranking_systems, rankings
from courtcast.sources.tables import read_table, read_tables


def recent_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rankings published in the last 31 days of each league's season."""
    return rankings.recent_rankings(read_table(spark, tables_dir, "ordinal_rankings"))


def ranking_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean, best and spread of each team's end-of-season ranks."""
    return rankings.ranking_consensus(read_table(spark, tables_dir, "ordinal_rankings"))


def system_balanced_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute an end-of-season consensus that weights systems equally, regardless of publication frequency."""
    return rankings.system_balanced_consensus(
        read_table(spark, tables_dir, "ordinal_rankings")
    )


def pregame_ranking_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both teams' point-in-time consensus ranks before each game."""
    return rankings.pregame_ranking_consensus(
        *read_tables(spark, tables_dir, "regular_games", "ordinal_rankings")
    )


def ranking_system_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how accurately each system's final ranks predict the winners of tournament games."""
    return ranking_systems.ranking_system_accuracy(
        *read_tables(spark, tables_dir, "ordinal_rankings", "tourney_games")
    )


def ranking_system_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure pairwise agreement between ranking systems to identify redundant inputs to the consensus."""
    return ranking_systems.ranking_system_agreement(
        read_table(spark, tables_dir, "ordinal_rankings")
    )


def approx_ranking_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct teams each system ranked, per season and cumulatively."""
    return ranking_systems.ranking_coverage(
        read_table(spark, tables_dir, "ordinal_rankings")
    )
