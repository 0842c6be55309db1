"""Pairwise model features, derived from the features of the two teams in a matchup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numeric import clamp_min, snap_to_zero
from courtcast.operators.matchups import (
    build_team_lookup,
    filter_valid_matchups,
    join_team_lookup,
)

# Team features passed to the models as differences (team 1 minus team 2), in model input order.
DIFF_FEATURES = (
    *(
        "avg_score",
        "avg_diff",
        "fgm",
        "fgm3",
        "fta",
        "turnovers",
        "avg_score_allowed",
        "win_rate",
        "seed",
    ),
    *("avg_oe", "avg_de", "net_rating", "avg_ts_combined", "avg_reb_rate_combined"),
    *(
        "elo",
        "conf_avg_elo",
        "late_win_rate",
        "ordinal_rank_mean",
        "ordinal_rank_min",
        "ordinal_rank_std",
    ),
)
MODEL_FEATURES = (*DIFF_FEATURES, "elo_ratio", "seed_product")

MIN_ELO_RATIO = 0.01


def build_team_profiles(team_features: DataFrame) -> DataFrame:
    """Build the team feature lookup table for the functions below. Build it once and reuse it across calls."""
    return build_team_lookup(team_features, DIFF_FEATURES)


def with_pair_features(matchups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the `MODEL_FEATURES` for season, team1_id and team2_id. All are 0 if either team is unknown."""
    features = {
        name: snap_to_zero(F.col(f"team1_{name}") - F.col(f"team2_{name}"))
        for name in DIFF_FEATURES
    }
    features["elo_ratio"] = F.col("team1_elo") / clamp_min(F.col("team2_elo"), 1.0)
    features["seed_product"] = F.col("team1_seed") * F.col("team2_seed")
    filled_features = (
        F.coalesce(expr, F.lit(0.0)).alias(name) for name, expr in features.items()
    )
    return join_team_lookup(matchups, profiles).select(
        *matchups.columns, *filled_features
    )


def request_features(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep requests with a well-formed id and add their `MODEL_FEATURES`."""
    return with_pair_features(filter_valid_matchups(requests), profiles).select(
        *requests.columns, *MODEL_FEATURES
    )


def training_pairs(tourney_games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one training row per tournament game, with the winner as team 1 and label 1."""
    games = tourney_games.selectExpr(
        "game_seq", "league", "season", "w_team_id as team1_id", "l_team_id as team2_id"
    )
    return with_pair_features(games, profiles).withColumn("label", F.lit(1))


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Balance the `training_pairs` by adding a copy of each row from the loser's perspective, with label 0."""
    mirrored_features = {name: 0.0 - F.col(name) for name in DIFF_FEATURES}
    mirrored_features["elo_ratio"] = 1 / clamp_min(F.col("elo_ratio"), MIN_ELO_RATIO)
    is_mirrored = F.col("label") == 0
    features = (
        F.when(is_mirrored, expr).otherwise(F.col(name)).alias(name)
        for name, expr in mirrored_features.items()
    )
    labeled_pairs = pairs.withColumn("label", F.explode(F.lit([1, 0])))
    return labeled_pairs.select(
        "game_seq", "label", "season", *features, "seed_product"
    )
