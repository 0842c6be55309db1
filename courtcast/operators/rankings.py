"""Team ranking features derived from published ranking systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.ordering import rank_rows
from courtcast.core.workspace import checkpoint
from courtcast.operators.games import explode_game_sides
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY

# Lookback of the closing window, in days from a season's last ranking day. Both bounds are inclusive.
CLOSING_WINDOW_DAYS = 30
# Fallback rank for unranked teams.
DEFAULT_RANK = 175.0

_TEAM_DAY_KEY = [*TEAM_SEASON_KEY, "ranking_day_num"]


def recent_rankings(rankings: DataFrame, days: int = CLOSING_WINDOW_DAYS) -> DataFrame:
    """Filter rankings to each league-season's closing window and add its last_day."""
    last_days = rankings.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max("ranking_day_num").alias("last_day")
    )
    joined = lookup(rankings, last_days, LEAGUE_SEASON_KEY, "inner")
    return joined.where(F.col("ranking_day_num") >= F.col("last_day") - days).select(
        *rankings.columns, "last_day"
    )


def _consensus_columns(
    count: Column, mean: Column, min_rank: Column, stddev: Column
) -> list[Column]:
    stats = {
        "ordinal_rank_mean": mean,
        "ordinal_rank_min": min_rank,
        "ordinal_rank_std": stddev,
    }
    filled = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in stats.items()
    ]
    return [count.alias("rank_count"), *filled]


def ranking_consensus(
    rankings: DataFrame, days: int = CLOSING_WINDOW_DAYS
) -> DataFrame:
    """Compute the count, mean, minimum and sample standard deviation of each team's ranks in the closing window.

    Undefined statistics default to 0. Rows are weighted equally, so systems that publish more often carry more weight.
    """
    rank = F.col("ordinal_rank")
    aggregates = _consensus_columns(
        F.count(rank), F.avg(rank), F.min(rank), F.stddev_samp(rank)
    )
    return recent_rankings(rankings, days).groupBy(*TEAM_SEASON_KEY).agg(*aggregates)


def compute_rank_terms(rankings: DataFrame) -> DataFrame:
    """Compute each row's contribution to the exact totals used to derive a consensus over any range of days."""
    rank = F.col("ordinal_rank")
    decimal_rank = rank.cast("decimal(19, 0)")
    return rankings.select(
        *_TEAM_DAY_KEY,
        rank.isNotNull().cast("long").alias("ranks"),
        rank.alias("rank_sum"),
        (decimal_rank * decimal_rank).alias("square_sum"),
        rank.alias("best_rank"),
    )


def aggregate_daily_ranks(terms: DataFrame) -> DataFrame:
    """Aggregate `compute_rank_terms` output, optionally unioned with earlier totals, per team and day."""
    sums = (F.sum(name).alias(name) for name in ("ranks", "rank_sum", "square_sum"))
    return terms.groupBy(*_TEAM_DAY_KEY).agg(
        *sums, F.min("best_rank").alias("best_rank")
    )


def consensus_from_totals(
    totals: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEY, *extra: Column
) -> DataFrame:
    """Roll up all days of `aggregate_daily_ranks` output into `ranking_consensus` columns, plus `extra` aggregates."""
    count = F.sum("ranks")
    rank_sum = F.sum("rank_sum")
    decimal_sum = rank_sum.cast("decimal(19, 0)")
    variance_numerator = (count * F.sum("square_sum") - decimal_sum * decimal_sum).cast(
        "double"
    )
    stddev = F.sqrt(F.try_divide(variance_numerator, count * (count - 1.0)))
    aggregates = _consensus_columns(
        count, F.try_divide(rank_sum, count), F.min("best_rank"), stddev
    )
    return totals.groupBy(*keys).agg(*aggregates, *extra)


def pregame_ranking_consensus(
    games: DataFrame, rankings: DataFrame, days: int = CLOSING_WINDOW_DAYS
) -> DataFrame:
    """Compute the count, mean and minimum of both teams' ranks over the window ending the day before each game.

    Ranks are pre-aggregated to one row per team and day, which bounds the join fan-out regardless of the number of
    ranking systems.
    """
    sides = explode_game_sides(games)
    daily_ranks = aggregate_daily_ranks(compute_rank_terms(rankings))
    age_days = F.col("day_num") - F.col("ranking_day_num")
    join_condition = [
        *(sides[key] == daily_ranks[key] for key in TEAM_SEASON_KEY),
        age_days.between(1, days + 1),
    ]
    aggregates = []
    for side, is_side in (("w", F.col("won")), ("l", ~F.col("won"))):
        count, rank_sum, min_rank = (
            F.when(is_side, F.col(name)) for name in ("ranks", "rank_sum", "best_rank")
        )
        aggregates += [
            F.coalesce(F.sum(count), F.lit(0)).alias(f"{side}_rank_count"),
            F.coalesce(
                F.try_divide(F.sum(rank_sum), F.sum(count)), F.lit(DEFAULT_RANK)
            ).alias(f"{side}_rank_mean"),
            F.coalesce(F.min(min_rank), F.lit(DEFAULT_RANK)).alias(f"{side}_rank_min"),
        ]
    return (
        sides.join(daily_ranks, join_condition, "left")
        .groupBy("game_seq")
        .agg(*aggregates)
    )


def get_final_ranks(rankings: DataFrame) -> DataFrame:
    """Return each system's latest rank per team-season, breaking same-day ties by the best rank."""
    sort_key = F.struct(-F.col("ranking_day_num"), "ordinal_rank")
    by_system = rankings.where(F.col("ordinal_rank").isNotNull()).groupBy(
        *TEAM_SEASON_KEY, "system_name"
    )
    return by_system.agg(F.min(sort_key)["ordinal_rank"].alias("final_rank"))


def system_balanced_consensus(
    rankings: DataFrame, days: int = CLOSING_WINDOW_DAYS
) -> DataFrame:
    """Compute a closing-window consensus that weights systems equally, and rank teams by median final rank."""
    # A team has one row per system and a median cannot be pre-aggregated, so repartition by team-season up front.
    teams = (
        get_final_ranks(recent_rankings(rankings, days))
        .repartition(*TEAM_SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
    )
    count = F.count("*")
    sorted_ranks = F.sort_array(F.collect_list(F.col("final_rank").cast("double")))
    lower, upper = (
        F.get(sorted_ranks, (position / 2).cast("int"))
        for position in (count - 1, count)
    )
    consensus = teams.agg(
        count.alias("systems"),
        F.avg("final_rank").alias("mean_rank"),
        ((lower + upper) / 2).alias("median_rank"),
    )
    return rank_rows(checkpoint(consensus), LEAGUE_SEASON_KEY, "median_rank", "place")
