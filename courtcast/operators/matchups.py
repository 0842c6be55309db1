"""Matchup requests: id parsing, pair generation, baseline Elo forecasts and head-to-head history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table, with_prefix
from courtcast.core.seasons import get_latest_season
from courtcast.core.workspace import checkpoint, estimate_partition_count
from courtcast.functions.identifiers import (
    is_matchup_id,
    matchup_id,
    parse_matchup_id,
    unordered_pair,
)
from courtcast.functions.probability import BlendSettings, expected_score
from courtcast.operators.features import DEFAULT_ELO
from courtcast.operators.games import explode_game_sides, explode_scored_sides
from courtcast.operators.pools import rating_pools
from courtcast.sources.tables import TEAM_SEASON_KEY

EVEN_ODDS = 0.5
# A pool's self-join is split into square tiles with about this many teams per side.
TEAMS_PER_TILE = 1_000


class MalformedIdError(ValueError):
    """Raised when a matchup id is not three integers joined by underscores."""


def malformed_requests(requests: DataFrame) -> DataFrame:
    return requests.where(~is_matchup_id(F.col("matchup_id")))


def filter_valid_matchups(requests: DataFrame) -> DataFrame:
    """Keep rows with a well-formed matchup_id and add the parsed season, team1_id and team2_id."""
    id_col = F.col("matchup_id")
    return requests.where(is_matchup_id(id_col)).withColumns(parse_matchup_id(id_col))


def parse_matchup_ids(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Add is_valid to every row and parse valid ids into their three parts. With `strict`, raise on a malformed id."""
    if strict and (
        examples := malformed_requests(requests).select("matchup_id").take(5)
    ):
        raise MalformedIdError(
            f"Malformed matchup ids, such as {[row.matchup_id for row in examples]}"
        )
    validated = requests.withColumn("is_valid", is_matchup_id(F.col("matchup_id")))
    return validated.withColumns(
        parse_matchup_id(F.when(F.col("is_valid"), F.col("matchup_id")))
    )


def build_team_lookup(teams: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of `value_columns` keyed by season and team_id.

    Matchup ids do not include a league, so a team id used by several leagues in one season is treated as unknown.
    """
    grouped = teams.groupBy("season", "team_id")
    aggregated = grouped.agg(
        F.count("*").alias("leagues"),
        *(F.max(name).alias(name) for name in value_columns),
    )
    return prepare_lookup_table(aggregated.where(F.col("leagues") == 1).drop("leagues"))


def join_team_lookup(matchups: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Add both teams' `build_team_lookup` columns, prefixed `team1_` and `team2_`; null for an unknown team."""
    table = team_lookup.withColumnRenamed("team_id", "id")
    for side in ("team1_", "team2_"):
        matchups = matchups.join(
            with_prefix(table, side, ["season"]), ["season", f"{side}id"], "left"
        )
    return matchups


def elo_forecast(
    matchups: DataFrame,
    games: DataFrame,
    ratings: DataFrame,
    bounds: BlendSettings = BlendSettings(),
) -> DataFrame:
    """Add elo1, elo2 and pred, team 1's win probability at a neutral venue; even odds if either team is unknown."""
    active_teams = explode_game_sides(games).select(*TEAM_SEASON_KEY).distinct()
    team_ratings = active_teams.join(ratings, TEAM_SEASON_KEY, "left").fillna(
        {"elo": DEFAULT_ELO}
    )
    elo1 = F.col("team1_elo")
    elo2 = F.col("team2_elo")
    pred = F.coalesce(bounds.clip(expected_score(elo1 - elo2)), F.lit(EVEN_ODDS))
    joined = join_team_lookup(matchups, build_team_lookup(team_ratings, ["elo"]))
    return joined.select(
        *matchups.columns, elo1.alias("elo1"), elo2.alias("elo2"), pred.alias("pred")
    )


def head_to_head_history(
    matchups: DataFrame, regular_games: DataFrame, tourney_games: DataFrame
) -> DataFrame:
    """Return each request's head-to-head record from games before the requested season's tournament."""
    columns = ["season", "w_team_id", "w_score", "l_team_id", "l_score"]
    regular = regular_games.select(*columns, F.col("season").alias("counts_from"))
    tourney = tourney_games.select(*columns, (F.col("season") + 1).alias("counts_from"))
    low_id_sides = explode_scored_sides(regular.unionByName(tourney)).where(
        "team_id < opp_team_id"
    )
    history = low_id_sides.groupBy("team_id", "opp_team_id", "counts_from").agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("wins"),
        F.sum("margin").alias("margin"),
        F.max("season").alias("met_in"),
    )
    low_id, high_id = unordered_pair("team1_id", "team2_id").values()
    join_condition = (
        (low_id == F.col("team_id"))
        & (high_id == F.col("opp_team_id"))
        & (F.col("counts_from") <= F.col("season"))
    )
    team1_is_low = F.col("team1_id") == low_id
    wins = F.when(team1_is_low, F.col("wins")).otherwise(F.col("games") - F.col("wins"))
    margin = F.when(team1_is_low, F.col("margin")).otherwise(-F.col("margin"))
    by_request = matchups.join(history, join_condition, "left").groupBy("row_seq")
    return by_request.agg(
        F.coalesce(F.sum("games"), F.lit(0)).alias("meetings"),
        F.coalesce(F.sum(wins), F.lit(0)).alias("team1_wins"),
        (F.sum(margin) / F.sum("games")).alias("avg_margin"),
        F.max("met_in").alias("last_season"),
    )


def matchup_template(
    games: DataFrame, teams_per_tile: int = TEAMS_PER_TILE
) -> DataFrame:
    """Generate all matchups within each pool for the latest season, with the lower id first and even odds.

    The output is inherently quadratic. A large pool is hashed into blocks and each pair of blocks forms one tile, so
    the self-join runs as many tasks of bounded size. Duplicates can only occur when both teams play in multiple
    leagues, so only those pairs are shuffled for deduplication.
    """
    season = get_latest_season(games)
    pool_key = ["league", "pool_id"]
    active_teams = (
        explode_game_sides(games.where(F.col("season") == season))
        .select("league", "team_id")
        .distinct()
    )
    teams = checkpoint(
        active_teams.join(rating_pools(games), ["league", "team_id"]).select(
            *pool_key, "team_id"
        )
    )
    pool_sizes = teams.groupBy(*pool_key).agg(F.count("*").alias("teams"))
    pair_count = pool_sizes.agg(F.sum(F.pow("teams", 2) / 2)).first()[0] or 0
    num_partitions = estimate_partition_count(
        games.sparkSession, pair_count, TEAMS_PER_TILE**2
    )
    num_blocks = F.ceil(F.col("teams") / teams_per_tile)
    block = F.pmod(F.xxhash64("team_id"), num_blocks)
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    multi_league_flags = teams.groupBy("team_id").agg(
        (F.count("*") > 1).alias("roams1")
    )
    enriched_teams = checkpoint(
        lookup(lookup(teams, pool_sizes, pool_key), multi_league_flags, ["team_id"])
    )
    tile_key = [*pool_key, "block1", "block2"]
    team1_id = F.col("team_id").alias("team1_id")
    left = enriched_teams.select(
        *pool_key,
        team1_id,
        "roams1",
        block.alias("block1"),
        other_block.alias("block2"),
    )
    right = left.toDF(*pool_key, "team2_id", "roams2", "block2", "block1")
    candidate_pairs = (
        left.repartition(num_partitions, *tile_key)
        .join(right.repartition(num_partitions, *tile_key), tile_key)
        .where("team1_id < team2_id")
    )
    needs_dedup = F.col("roams1") & F.col("roams2")
    pair_key = ["team1_id", "team2_id"]
    pairs = (
        candidate_pairs.where(~needs_dedup)
        .select(*pair_key)
        .union(candidate_pairs.where(needs_dedup).select(*pair_key).distinct())
    )
    season_col = F.lit(season).cast("long")
    return pairs.select(
        matchup_id(season_col, "team1_id", "team2_id").alias("matchup_id"),
        *(season_col.alias("season"), "team1_id", "team2_id"),
        F.lit(EVEN_ODDS).alias("pred"),
    )
