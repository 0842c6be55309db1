"""Queries that process input rows in arrival order and incrementally update a stored result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.seasons import get_latest_season
from courtcast.core.workspace import resolve_output_folder
from courtcast.incremental.features import FeatureStore
from courtcast.incremental.games import LEAGUE_DAY, split_into_deliveries, upsert_games
from courtcast.incremental.ratings import (
    rate_new_season,
    recompute_ratings,
    split_latest_season,
)
from courtcast.incremental.team_stats import (
    merge_team_stats,
    read_team_stats,
    team_stats_table,
)
from courtcast.operators.elo import elo_ratings
from courtcast.operators.form import LATE_SEASON_AFTER_DAY
from courtcast.operators.games import GAME_KEY, explode_scored_sides, with_late_flag
from courtcast.sources.stored import StoredTable, resolve_delivery
from courtcast.sources.tables import TEAM_SEASON_KEY, FeatureInputs, read_table


def _open_stored_table(
    spark: SparkSession, output_dir: str | None, name: str, bucket_by: Sequence[str]
) -> StoredTable:
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}", bucket_by=bucket_by
    )


def game_corrections_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert game reports into a stored table in three deliveries and return the latest version of each game."""
    table = _open_stored_table(spark, output_dir, "current_games", LEAGUE_DAY)
    upsert_games(
        table, split_into_deliveries(read_table(spark, tables_dir, "regular_games"), 3)
    )
    return table.read().select(
        *GAME_KEY,
        "game_seq",
        "first_game_seq",
        "w_team_id",
        "w_score",
        "l_score",
        "w_loc",
    )


def team_stats_incremental(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store team statistics through day 100, then update them incrementally from only the later games."""
    table = team_stats_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/team_season_stats"
    )
    games = read_table(spark, tables_dir, "regular_games")
    is_late_season = F.col("day_num") > LATE_SEASON_AFTER_DAY
    merge_team_stats(table, games.where(~is_late_season), "early-season")
    merge_team_stats(table, games.where(is_late_season), "late-season")
    return read_team_stats(table)


def elo_season_resume(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute Elo ratings for each league's latest season, resuming from the stored ratings of earlier seasons."""
    table = _open_stored_table(spark, output_dir, "elo_ratings", ["league"])
    history, latest_season_games = split_latest_season(
        read_table(spark, tables_dir, "regular_games")
    )
    table.replace(
        elo_ratings(history), delivery=resolve_delivery("earlier-seasons", history)
    )
    return rate_new_season(table, latest_season_games)


def elo_late_result_replay(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare Elo ratings before and after replaying late-arriving games, with each team's count of those games."""
    table = _open_stored_table(spark, output_dir, "elo_ratings", ["league"])
    games = read_table(spark, tables_dir, "regular_games")
    flagged_games = with_late_flag(games)
    table.replace(elo_ratings(flagged_games.where(~F.col("is_late"))))
    provisional = table.read().withColumnRenamed("elo", "provisional_elo")
    late_games = flagged_games.where("is_late")
    recompute_ratings(table, games, late_games)
    late_counts = (
        explode_scored_sides(late_games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("late_games"))
    )
    changes = (
        table.read()
        .join(provisional, TEAM_SEASON_KEY, "left")
        .join(late_counts, TEAM_SEASON_KEY, "left")
    )
    return changes.select(
        *TEAM_SEASON_KEY, "provisional_elo", "late_games", "elo"
    ).fillna({"late_games": 0})


def team_features_season_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the latest season's main features before and after a refresh with late-season and bracket data."""
    inputs = FeatureInputs.read(spark, tables_dir)
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir))
    season = get_latest_season(inputs.regular_games)
    store.build(inputs.as_of(season, LATE_SEASON_AFTER_DAY))
    snapshot = store.features.read([season])
    store.refresh_season(inputs, season)
    feature_columns = ("elo", "win_rate", "seed", "ordinal_rank_mean")
    old_features = snapshot.select(
        *TEAM_SEASON_KEY,
        *(F.col(name).alias(f"old_{name}") for name in feature_columns),
    )
    changes = store.features.read([season]).join(old_features, TEAM_SEASON_KEY, "left")
    return changes.select(
        *TEAM_SEASON_KEY,
        *(prefix + name for name in feature_columns for prefix in ("old_", "")),
    )
