"""Tournament seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.ordering import latest
from courtcast.functions.identifiers import parse_seed_number
from courtcast.operators.games import winning_margin, join_both_teams
from courtcast.sources.tables import TEAM_SEASON_KEY

# Fallback seed for unseeded teams, worse than any real seed.
DEFAULT_SEED = 20.0


def seed_numbers(bracket_entries: DataFrame) -> DataFrame:
    """Return each team-season's latest bracket code and its parsed seed, which is null if the code has no digits."""
    latest_entries = latest(bracket_entries, TEAM_SEASON_KEY, "row_seq", ["line_code"])
    return latest_entries.withColumn("seed", parse_seed_number(F.col("line_code")))


def seed_matchup_history(tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Aggregate games, upsets and the better seed's mean margin per league and pair of unequal seeds."""
    seeded = join_both_teams(
        tourney_games, seeds.select(*TEAM_SEASON_KEY, "seed"), "left"
    )
    seeded = seeded.fillna(DEFAULT_SEED, ["w_seed", "l_seed"]).where(
        F.col("w_seed") != F.col("l_seed")
    )
    is_upset = F.col("w_seed") > F.col("l_seed")
    seed_pair = F.least("w_seed", "l_seed").alias("better_seed"), F.greatest(
        "w_seed", "l_seed"
    ).alias("worse_seed")
    return seeded.groupBy("league", *seed_pair).agg(
        F.count("*").alias("games"),
        F.count_if(is_upset).alias("upsets"),
        (F.count_if(is_upset) / F.count("*")).alias("upset_rate"),
        F.avg(F.when(is_upset, -winning_margin()).otherwise(winning_margin())).alias(
            "avg_margin"
        ),
    )
