"""Advancement odds for a tournament in progress, after each day of play.

Once some slots are settled, the rest form a smaller bracket in which their winners have shorter paths. The odds of
these reduced brackets are computed for all days at once, in the same way as for any other bracket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.operators.brackets import (
    advancement_odds,
    get_decided_slots,
    with_win_probabilities,
)
from courtcast.operators.draws import BRACKET_KEY


def settled_slots(entrants: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Return `get_decided_slots` with `settled_on`: the latest day of the slot's game and all games leading to it."""
    winners = entrants.withColumnRenamed("team_id", "winner_id")
    dated_slots = get_decided_slots(entrants, tourney_games).join(
        tourney_games.select("game_seq", "day_num"), "game_seq"
    )
    decided_slots = stage(dated_slots.join(winners, [*BRACKET_KEY, "winner_id"]))
    downstream_slots = decided_slots.select(
        *BRACKET_KEY,
        F.explode(F.slice("way", 1, F.col("stage"))).alias("slot"),
        "day_num",
    )
    settled_days = downstream_slots.groupBy(*BRACKET_KEY, "slot").agg(
        F.max("day_num").alias("settled_on")
    )
    return decided_slots.drop("way", "day_num").join(
        settled_days, [*BRACKET_KEY, "slot"]
    )


def live_odds(
    entrants: DataFrame, matchups: DataFrame, tourney_games: DataFrame
) -> DataFrame:
    """Compute p_reach and p_win for each bracket state, remaining team and unsettled slot on that team's path.

    A bracket has an initial state, with a null as_of_day, and one state after each day that settles a slot.
    settled_slots is the cumulative count of settled slots. Their winners advance regardless of their predicted win
    probability. A finished bracket has no rows.
    """
    settled = stage(settled_slots(entrants, tourney_games))
    return advancement_odds(
        with_win_probabilities(
            stage(_get_remaining_entrants(entrants, settled)),
            matchups,
            ["settled_slots"],
        )
    )


def _build_bracket_states(entrants: DataFrame, settled: DataFrame) -> DataFrame:
    daily_counts = settled.groupBy(
        *BRACKET_KEY, F.col("settled_on").alias("as_of_day")
    ).count()
    cumulative_count = (
        F.sum("count")
        .over(Window.partitionBy(*BRACKET_KEY).orderBy("as_of_day"))
        .cast("int")
    )
    daily_states = daily_counts.select(
        *BRACKET_KEY, cumulative_count.alias("settled_slots"), "as_of_day"
    )
    return daily_states.union(
        entrants.select(*BRACKET_KEY, F.lit(0), F.lit(None)).distinct()
    )


def _get_remaining_entrants(entrants: DataFrame, settled: DataFrame) -> DataFrame:
    """Return the teams per state that have neither lost nor won the title, with their remaining path in `way`."""
    team_key = [*BRACKET_KEY, "team_id"]
    as_of_day = F.col("as_of_day")
    wins = settled.groupBy(*BRACKET_KEY, F.col("winner_id").alias("team_id")).agg(
        F.collect_list("settled_on").alias("won")
    )
    losses = settled.selectExpr(
        *BRACKET_KEY, "loser_id as team_id", "settled_on as lost"
    )
    team_states = (
        entrants.join(wins, team_key, "left")
        .join(losses, team_key, "left")
        .join(_build_bracket_states(entrants, settled), BRACKET_KEY)
    )
    games_left = F.size("way") - F.coalesce(
        F.array_size(F.filter("won", lambda day: day <= as_of_day)), F.lit(0)
    )
    is_eliminated = (F.col("lost") <= as_of_day).eqNullSafe(True)
    remaining_path = F.slice("way", 1, games_left).alias("way")
    return team_states.where(~is_eliminated & (games_left > 0)).select(
        *BRACKET_KEY, "settled_slots", as_of_day, "team_id", remaining_path
    )
