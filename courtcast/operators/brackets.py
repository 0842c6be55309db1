"""Derive exact bracket probabilities and optimal picks from pairwise forecasts, and score the odds against results.

All brackets are processed together, one tournament stage at a time, without simulation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.ordering import latest
from courtcast.core.workspace import stage
from courtcast.functions.identifiers import unordered_pair
from courtcast.functions.numeric import snap_to_zero
from courtcast.functions.probability import log_loss, squared_error
from courtcast.operators.draws import (
    BRACKET_KEY,
    assign_pairs_to_brackets,
    stages_in_playing_order,
)
from courtcast.operators.matchups import EVEN_ODDS
from courtcast.operators.runs import MATCHUP_KEY, filter_valid_predictions

_TEAM = [*BRACKET_KEY, "team_id"]
_SLOT = [*BRACKET_KEY, "slot"]
# Floating-point tolerance for probabilities that should sum to 1.
_ROUNDING_TOLERANCE = 1e-14
_STAGES_PER_PLAN = 8


def build_bracket_matchups(entrants: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return bracket matchups that have a forecast, with their stage and `p_low`, the lower team ID's win probability.

    Uses the latest valid forecast for each pair, regardless of team order.
    """
    latest_forecasts = latest(
        filter_valid_predictions(forecasts),
        MATCHUP_KEY,
        "row_seq",
        ["team1_id", "pred"],
    )
    p_low = F.when(F.col("team1_id") == F.col("low_team_id"), F.col("pred")).otherwise(
        1 - F.col("pred")
    )
    return stage(
        assign_pairs_to_brackets(
            latest_forecasts.select(*MATCHUP_KEY, p_low.alias("p_low")), entrants
        )
    )


def forecast_coverage(entrants: DataFrame, matchups: DataFrame) -> DataFrame:
    """Count each bracket's team pairs and how many of them have no valid forecast."""
    pair_counts = entrants.groupBy(*BRACKET_KEY).agg(
        F.expr("count(*) * (count(*) - 1) div 2").alias("pairs")
    )
    coverage = pair_counts.join(
        matchups.groupBy(*BRACKET_KEY).count(), BRACKET_KEY, "left"
    ).fillna({"count": 0})
    return coverage.select(
        *BRACKET_KEY,
        "pairs",
        (F.col("pairs") - F.col("count")).alias("pairs_without_forecast"),
    )


def with_win_probabilities(
    entrants: DataFrame, matchups: DataFrame, state_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `chances`: the team's probability of winning each slot on its path, followed by 1 for its starting line.

    Pairs without a forecast default to even odds. They are never materialized: they take the probability mass left
    after the opponents that have a forecast, so the cost scales with the number of forecasts. The optional
    `state_cols` distinguish multiple states of the same bracket.
    """
    directed_matchups = matchups.select(
        *(*BRACKET_KEY, "stage"),
        F.expr(
            "stack(2, low_team_id, high_team_id, p_low, high_team_id, low_team_id, 1 - p_low) as (own, team_id, p)"
        ),
    )
    teams = entrants.withColumn("chances", F.array(F.lit(1.0)))
    p_reach = F.col("chances")[0]
    for stage_num in stages_in_playing_order(entrants):
        opponents = _with_opponent_reach(
            directed_matchups.where(F.col("stage") == stage_num),
            teams.withColumn("reach", p_reach),
            state_cols,
        )
        agg_exprs = F.sum("reach").alias("known"), F.sum(
            F.col("reach") * F.col("p")
        ).alias("beaten")
        totals = opponents.groupBy(
            *BRACKET_KEY, *state_cols, F.col("own").alias("team_id")
        ).agg(*agg_exprs)
        with_totals = teams.join(totals, [*_TEAM, *state_cols], "left")
        p_no_forecast = F.when(
            F.col("known") < 1 - _ROUNDING_TOLERANCE, 1 - F.col("known")
        ).otherwise(0.0)
        extended_probs = F.array_prepend(
            "chances", p_reach * (F.col("beaten") + EVEN_ODDS * p_no_forecast)
        )
        win_probs = F.when(F.size("way") >= stage_num, extended_probs).otherwise(
            F.col("chances")
        )
        teams = stage(
            with_totals.fillna(0.0, ["known", "beaten"]).select(
                *entrants.columns, win_probs.alias("chances")
            )
        )
    return teams


def _with_opponent_reach(
    matchups: DataFrame, teams: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per matchup and opponent state, with the opponent's `reach` probability.

    Matchups and states are shuffled as two arrays per opponent. Their cross product is expanded only after
    repartitioning by bracket, in the partition that aggregates it.
    """
    if not state_cols:
        return matchups.join(teams, _TEAM)
    matchup_arrays = matchups.groupBy(*_TEAM).agg(
        F.collect_list(F.struct("own", "p")).alias("duels")
    )
    state_arrays = teams.groupBy(*_TEAM).agg(
        F.collect_list(F.struct(*state_cols, "reach")).alias("states")
    )
    joined = matchup_arrays.join(state_arrays, _TEAM).repartition(*BRACKET_KEY)
    return joined.select("*", F.inline("states")).select(
        *BRACKET_KEY, *state_cols, "reach", F.inline("duels")
    )


def advancement_odds(win_probs: DataFrame) -> DataFrame:
    """Explode `with_win_probabilities` output to one row per team and slot on its path, with `p_reach` and `p_win`."""
    exploded = win_probs.select("*", F.posexplode("way").alias("index", "slot"))
    index = F.col("index")
    prob_cols = F.get("chances", index + 1).alias("p_reach"), F.get(
        "chances", index
    ).alias("p_win")
    return exploded.select(
        *win_probs.drop("way", "chances").columns,
        "slot",
        (index + 1).alias("stage"),
        *prob_cols,
    )


def best_picks(win_probs: DataFrame) -> DataFrame:
    """Return the consistent picks that maximize expected points: 1 for the final, halved for each earlier stage.

    The bottom-up pass computes `lag`, the expected points a slot's optimal subtree loses if that team must win the
    slot; the team with zero lag is the slot's leader. The top-down pass assigns each slot to its leader, unless a team
    picked for a later stage must advance through it.
    """
    teams = win_probs.withColumns({"lag": F.lit(0.0), "leads": F.array()})
    stages = stages_in_playing_order(win_probs)
    for stage_num in stages:
        slot_window = Window.partitionBy(*BRACKET_KEY, F.get("way", stage_num - 1))
        in_stage = F.size("way") >= stage_num
        pick_value = F.col("lag") + F.when(
            in_stage, F.get("chances", stage_num - 1) * 0.5 ** (stage_num - 1)
        ).otherwise(0.0)
        rank_window = slot_window.orderBy(pick_value.desc(), "team_id")
        leader_flags = F.array_prepend(
            "leads", in_stage & (F.row_number().over(rank_window) == 1)
        )
        teams = _truncate_lineage_periodically(
            teams.withColumns(
                {
                    "lag": pick_value - F.first(pick_value).over(rank_window),
                    "leads": leader_flags,
                }
            ),
            stage_num,
        )
    teams = teams.withColumn("furthest", F.lit(None).cast("int"))
    furthest_stage = F.col("furthest")
    for stage_num in reversed(stages):
        is_unassigned = (
            F.count(furthest_stage).over(
                Window.partitionBy(*BRACKET_KEY, F.get("way", stage_num - 1))
            )
            == 0
        )
        picked_stage = F.when(
            is_unassigned & F.get("leads", stage_num - 1), stage_num
        ).otherwise(furthest_stage)
        teams = _truncate_lineage_periodically(
            teams.withColumn("furthest", picked_stage), stage_num
        )
    picks = advancement_odds(teams).where(F.col("stage") >= furthest_stage)
    expected_points = F.sum(F.col("p_win") * F.pow(0.5, F.col("stage") - 1)).over(
        Window.partitionBy(*BRACKET_KEY)
    )
    return picks.select(
        *_SLOT, "stage", "team_id", "p_win", expected_points.alias("expected_points")
    )


def _truncate_lineage_periodically(teams: DataFrame, stage_num: int) -> DataFrame:
    return teams if stage_num % _STAGES_PER_PLAN else stage(teams)


def get_decided_slots(entrants: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Return the slots whose two teams are known and have played each other, using the latest record of that game."""
    games = tourney_games.withColumns(unordered_pair("w_team_id", "l_team_id"))
    latest_games = latest(
        games,
        ["league", *MATCHUP_KEY],
        "game_seq",
        ["game_seq", "w_team_id", "l_team_id"],
    )
    bracket_games = stage(assign_pairs_to_brackets(latest_games, entrants))
    decided = []
    winners = entrants.limit(0)
    for stage_num in stages_in_playing_order(entrants):
        active_teams = winners.unionByName(entrants.where(F.size("way") == stage_num))
        stage_games = (
            bracket_games.where(F.col("stage") == stage_num)
            .join(
                active_teams.withColumnRenamed("team_id", "l_team_id"),
                [*BRACKET_KEY, "l_team_id"],
                "left_semi",
            )
            .join(
                active_teams.withColumnRenamed("team_id", "w_team_id"),
                [*BRACKET_KEY, "w_team_id"],
            )
        )
        decided.append(stage(stage_games))
        winners = (
            decided[-1]
            .withColumnRenamed("w_team_id", "team_id")
            .select(*entrants.columns)
        )
    return reduce(DataFrame.unionByName, decided).selectExpr(
        *BRACKET_KEY,
        "way[stage - 1] as slot",
        "stage",
        "game_seq",
        "w_team_id as winner_id",
        "l_team_id as loser_id",
    )


def score_bracket_results(win_probs: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Return each decided slot with its winner's predicted probability, Brier score and log loss."""
    decided = get_decided_slots(win_probs.drop("chances"), tourney_games)
    is_winner = F.col("team_id") == F.col("winner_id")
    p_winner = F.max(F.when(is_winner, F.col("p_win")))
    scores = {
        "p_winner": p_winner,
        "brier": F.sum(squared_error(F.col("p_win"), is_winner.cast("int"))),
        "log_loss": log_loss(p_winner, F.lit(1)),
    }
    odds_by_slot = decided.join(advancement_odds(win_probs), [*_SLOT, "stage"]).groupBy(
        *decided.columns
    )
    return odds_by_slot.agg(
        *(snap_to_zero(score).alias(name) for name, score in scores.items())
    )
