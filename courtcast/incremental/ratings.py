"""Incrementally maintained Elo ratings. Later seasons can be replayed from any season's final ratings."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table
from courtcast.core.workspace import checkpoint
from courtcast.operators.elo import EloSettings, elo_ratings
from courtcast.operators.games import is_scored, explode_scored_sides
from courtcast.sources.stored import Delivery, StoredTable, resolve_delivery
from courtcast.sources.tables import COLUMN_TYPES, LEAGUE_SEASON_KEY, TEAM_SEASON_KEY


def get_first_seasons(games: DataFrame) -> DataFrame:
    """Return a lookup table of each league's `first_season` with a scored game."""
    return prepare_lookup_table(
        games.where(is_scored())
        .groupBy("league")
        .agg(F.min("season").alias("first_season"))
    )


def split_latest_season(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each league's scored games into earlier seasons and the latest season."""
    scored = games.where(is_scored())
    latest = prepare_lookup_table(
        scored.groupBy("league").agg(F.max("season").alias("season"))
    )
    return scored.join(latest, LEAGUE_SEASON_KEY, "left_anti"), scored.join(
        latest, LEAGUE_SEASON_KEY, "left_semi"
    )


def get_initial_ratings(
    ratings: DataFrame, first_seasons: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Return each league's initial ratings for its `first_season`, carried over from its most recent prior season."""
    prior_ratings = ratings.join(first_seasons, "league").where(
        F.col("season") < F.col("first_season")
    )
    last_seasons = prior_ratings.groupBy("league").agg(F.max("season").alias("season"))
    final_ratings = lookup(ratings, last_seasons, LEAGUE_SEASON_KEY, "left_semi")
    return final_ratings.select(
        "league", "team_id", settings.carried(F.col("elo")).alias("elo")
    )


def recompute_ratings(
    table: StoredTable,
    games: DataFrame | StoredTable,
    new_games: DataFrame,
    settings: EloSettings = EloSettings(),
    delivery: Delivery | None = None,
) -> None:
    """Recompute ratings for every league in `new_games`, from the earliest season of its new games onward.

    `games` must contain all games of those seasons, including `new_games`. Earlier games and other leagues' buckets
    are not read, and all other stored ratings are unchanged. The replay is idempotent because it starts from seasons
    that it does not modify.
    """
    if table.has_merged(delivery):
        return
    if not table.exists():
        table.replace(
            elo_ratings(_prune_to_leagues(games), settings), delivery=delivery
        )
        return
    first_seasons = get_first_seasons(new_games)
    first_partitions = table.parts_of(
        first_seasons.withColumnRenamed("first_season", "season")
    )
    if not first_partitions:
        return
    is_affected = F.col("season") >= F.col("first_season")
    min_season = min(first_partitions)[0]
    replay_games = (
        _prune_to_leagues(games, first_seasons)
        .where(F.col("season") >= min_season)
        .join(first_seasons, "league")
        .where(is_affected)
    )
    initial_ratings = checkpoint(
        get_initial_ratings(
            _prune_to_leagues(table, first_seasons), first_seasons, settings
        )
    )
    partitions = {
        (season, bucket)
        for season in table.seasons()
        for first, bucket in first_partitions
        if season >= first
    }
    unchanged = (
        table.read(partitions)
        .join(first_seasons, "league", "left")
        .where(F.isnull("first_season") | ~is_affected)
    )
    table.replace(
        elo_ratings(replay_games, settings, initial_ratings).unionByName(
            unchanged.drop("first_season")
        ),
        partitions,
        delivery,
    )


def _prune_to_leagues(
    source: DataFrame | StoredTable, first_seasons: DataFrame | None = None
) -> DataFrame:
    """Read the buckets of the leagues in `first_seasons` (default: all). The result may include other leagues."""
    if isinstance(source, DataFrame):
        return source
    if first_seasons is None:
        return source.read()
    buckets = {
        bucket
        for _, bucket in source.parts_of(
            first_seasons.withColumnRenamed("first_season", "season")
        )
    }
    return source.read(set(product(source.seasons(), buckets)))


def rate_new_season(
    table: StoredTable, games: DataFrame, settings: EloSettings = EloSettings()
) -> DataFrame:
    """Add one new season per league to the stored ratings, using only that season's games.

    Returns the season's rows with each team's `start_elo`, rated game count and final `elo`.
    """
    recompute_ratings(table, games, games, settings)
    first_seasons = get_first_seasons(games)
    ratings = table.read()
    initial_ratings = get_initial_ratings(
        ratings, first_seasons, settings
    ).withColumnRenamed("elo", "start_elo")
    game_counts = (
        explode_scored_sides(games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("games"))
    )
    return (
        ratings.join(first_seasons, "league")
        .where(F.col("season") == F.col("first_season"))
        .join(game_counts, TEAM_SEASON_KEY, "left")
        .join(initial_ratings, ["league", "team_id"], "left")
        .fillna({"start_elo": settings.initial, "games": 0})
        .select(*TEAM_SEASON_KEY, "start_elo", "games", "elo")
    )


def merge_results(
    history: StoredTable,
    ratings: StoredTable,
    games: DataFrame,
    delivery: Delivery | str,
    settings: EloSettings = EloSettings(),
) -> None:
    """Append a delivery to `history` and recompute the affected ratings. Both tables should be bucketed by league."""
    delivery = resolve_delivery(delivery, games)
    results = games.where(is_scored()).select(*COLUMN_TYPES["tourney_games"], "w_loc")
    history.append(results, delivery)
    recompute_ratings(ratings, history, results, settings, delivery)
