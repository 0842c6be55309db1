"""Reports on the accuracy, agreement and coverage of ranking systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.numeric import snap_to_zero
from courtcast.operators.games import explode_game_sides
from courtcast.operators.rankings import get_final_ranks
from courtcast.sources.tables import TEAM_SEASON_KEY

# A HyperLogLog sketch with 2**14 buckets has a standard error of about 0.8%.
SKETCH_BITS = 14


def ranking_system_accuracy(rankings: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Compute how often the better final rank won a tournament game, per system and season. A tie counts as half."""
    ranked_sides = explode_game_sides(tourney_games).join(
        get_final_ranks(rankings), TEAM_SEASON_KEY
    )
    winner_rank, loser_rank = (
        F.max(F.when(F.col("won") == won, F.col("final_rank"))) for won in (True, False)
    )
    picks = (
        ranked_sides.groupBy("system_name", "season", "game_seq")
        .agg((loser_rank - winner_rank).alias("lead"))
        .dropna()
    )
    game_count = F.count("*")
    correct_count = F.count_if(F.col("lead") > 0)
    tie_count = F.count_if(F.col("lead") == 0)
    return picks.groupBy("system_name", "season").agg(
        game_count.alias("games"),
        correct_count.alias("right_picks"),
        tie_count.alias("ties"),
        ((correct_count + tie_count / 2) / game_count).alias("accuracy"),
    )


def ranking_system_agreement(rankings: DataFrame) -> DataFrame:
    """Compute the mean absolute difference and correlation of shared teams' final ranks, per season and system pair.

    The result has one row per pair of systems, so the cost per team is quadratic in the systems that rank it,
    regardless of the number of teams or lists. The joined rows are aggregated map-side and never shuffled.
    """
    ranks = get_final_ranks(rankings)
    ranks_a = ranks.withColumnsRenamed({"system_name": "system_a", "final_rank": "a"})
    ranks_b = ranks.withColumnsRenamed({"system_name": "system_b", "final_rank": "b"})
    rank_pairs = ranks_a.join(ranks_b, TEAM_SEASON_KEY).where(
        F.col("system_a") < F.col("system_b")
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    return rank_pairs.groupBy("season", "system_a", "system_b").agg(
        F.count("*").alias("teams"),
        F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_gap"),
        F.when(both_have_variance, snap_to_zero(correlation)).alias("correlation"),
    )


def ranking_coverage(rankings: DataFrame) -> DataFrame:
    """Estimate the distinct teams ranked by each system, per season and cumulatively, by merging HLL sketches."""
    by_system_season = rankings.where(F.col("ordinal_rank").isNotNull()).groupBy(
        "system_name", "season"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("league", "team_id"), SKETCH_BITS)
    cumulative_window = Window.partitionBy("system_name").orderBy("season")
    return by_system_season.agg(
        F.count("*").alias("rank_rows"), sketch.alias("sketch")
    ).select(
        *("system_name", "season", "rank_rows"),
        F.hll_sketch_estimate("sketch").alias("teams"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "teams_to_date"
        ),
    )
