"""Team-season statistics.

Statistics are computed in two steps, additive totals and then ratios, so that batch, incremental and streaming jobs
share one definition. In every mode, games are scanned once and only partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numeric import clamp_min, snap_to_zero
from courtcast.operators.games import (
    explode_game_sides,
    is_scored,
    opponent_measure,
    own,
    with_game_metrics,
)
from courtcast.sources.tables import TEAM_SEASON_KEY

# Map each statistic to the game column it averages. WIN_MEANS covers only a team's wins. LOSS_MEANS covers only
# its losses and, despite the column names, holds the team's own values rather than the opponent's.
WIN_MEANS = {
    "avg_score": "w_score",
    "avg_diff": "point_diff",
    "fgm": "w_fgm",
    "fgm3": "w_fgm3",
    "fta": "w_fta",
    "turnovers": "w_to",
    "avg_oe": "w_oe",
    "avg_ts": "w_ts",
    "avg_reb_rate": "w_reb_rate",
    "avg_de": "l_oe",
}
LOSS_MEANS = {
    "avg_score_allowed": "l_score",
    "fgm_allowed": "l_fgm",
    "fgm3_allowed": "l_fgm3",
    "fta_allowed": "l_fta",
    "to_forced": "l_to",
    "avg_ts_loss": "l_ts",
    "avg_reb_rate_loss": "l_reb_rate",
}
STAT_COLUMNS = (
    *("avg_score", "avg_diff", "fgm", "fgm3", "fta", "turnovers", "wins"),
    *("avg_oe", "avg_ts", "avg_reb_rate", "avg_de"),
    *(
        "avg_score_allowed",
        "fgm_allowed",
        "fgm3_allowed",
        "fta_allowed",
        "to_forced",
        "losses",
    ),
    *("avg_ts_loss", "avg_reb_rate_loss"),
    *("games", "win_rate", "net_rating", "avg_ts_combined", "avg_reb_rate_combined"),
)
TOTAL_COLUMNS = tuple(
    f"{name}_{suffix}"
    for name in (*WIN_MEANS, *LOSS_MEANS)
    for suffix in ("sum", "count")
)


def aggregate_season_totals(
    games: DataFrame, *extra: Column, keys: Sequence[str] = TEAM_SEASON_KEY
) -> DataFrame:
    """Compute each mean's sum and count per team-season or finer `keys`, plus `extra` aggregates over game sides."""
    return aggregate_side_totals(
        explode_game_sides(with_game_metrics(games)), *extra, keys=keys
    )


def side_measures() -> dict[str, Column]:
    """Map each averaged column to an expression over game sides with metrics, null where the side does not apply."""
    groups = ((WIN_MEANS, F.col("won")), (LOSS_MEANS, ~F.col("won")))
    return {
        source: F.when(is_side, F.col(source))
        for means, is_side in groups
        for source in means.values()
    }


def aggregate_side_totals(
    sides: DataFrame, *extra: Column, keys: Sequence[str] = TEAM_SEASON_KEY
) -> DataFrame:
    """Compute season totals from rows with `won` and the `side_measures` columns.

    Rows where `won` is null do not contribute to the totals.
    """
    totals, measures = [], side_measures()
    for name, source in {**WIN_MEANS, **LOSS_MEANS}.items():
        value = measures[source].cast("double")
        totals += [
            F.sum(value).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_count"),
        ]
    return sides.groupBy(*keys).agg(*totals, *extra)


def merge_totals(totals: DataFrame, *extra: Column) -> DataFrame:
    """Merge a union of `aggregate_season_totals` outputs computed from disjoint sets of games."""
    return totals.groupBy(*TEAM_SEASON_KEY).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS), *extra
    )


def stats_from_totals(totals: DataFrame, *extra: Column | str) -> DataFrame:
    """Derive `STAT_COLUMNS` from totals.

    Means with no values default to 0. A game counts as played only if the team's score is non-null.
    """
    stats = {
        name: F.coalesce(F.try_divide(f"{name}_sum", f"{name}_count"), F.lit(0.0))
        for name in (*WIN_MEANS, *LOSS_MEANS)
    }
    wins = F.col("avg_score_count")
    losses = F.col("avg_score_allowed_count")
    divisor = clamp_min(wins + losses, 1)
    stats.update(wins=wins, losses=losses, games=wins + losses, win_rate=wins / divisor)
    stats["net_rating"] = stats["avg_oe"] - stats["avg_de"]
    for rate in ("avg_ts", "avg_reb_rate"):
        stats[f"{rate}_combined"] = (
            stats[rate] * wins + stats[f"{rate}_loss"] * losses
        ) / divisor
    return totals.select(
        *TEAM_SEASON_KEY, *(stats[name].alias(name) for name in STAT_COLUMNS), *extra
    )


def team_season_stats(games: DataFrame) -> DataFrame:
    """Compute each team-season's averages in wins and in losses, win-loss record, net rating and combined rates."""
    return stats_from_totals(aggregate_season_totals(games))


def filter_measurable_games(games: DataFrame) -> DataFrame:
    """Add game metrics and keep scored games in which both sides had at least one possession."""
    return with_game_metrics(games).where(
        is_scored() & (F.col("w_poss") >= 1) & (F.col("l_poss") >= 1)
    )


def all_games_efficiency(games: DataFrame) -> DataFrame:
    """Compute scoring, defence and pace across both wins and losses. Ratings are ratios of season totals."""
    off_rating = 100.0 * F.sum(own("score")) / F.sum(own("poss"))
    def_rating = (
        100.0 * F.sum(opponent_measure("score")) / F.sum(opponent_measure("poss"))
    )
    teams = explode_game_sides(filter_measurable_games(games)).groupBy(*TEAM_SEASON_KEY)
    return teams.agg(
        F.count("*").alias("games"),
        F.avg(own("score")).alias("points_for"),
        F.avg(opponent_measure("score")).alias("points_against"),
        F.avg(own("poss")).alias("pace"),
        off_rating.alias("off_rating"),
        def_rating.alias("def_rating"),
        snap_to_zero(off_rating - def_rating).alias("net_efficiency"),
    )
