"""Tournament draws: validate that each bracket is a single tree and resolve each team's path to the final.

Each slot in a bracket is one game. The final is stage 1, the slots that feed it are stage 2, and so on.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import with_prefix
from courtcast.core.ordering import latest
from courtcast.core.workspace import checkpoint, stage

BRACKET_KEY = ["league", "season", "bracket_id"]


class ResolvedBrackets(NamedTuple):
    """The `entrants` of valid brackets, and the invalid brackets (`unsound`) with their validation error in `problem`.

    Each entrant has a `team_id` and a path (`way`): the slots it must win, ordered from the final backwards.
    """

    entrants: DataFrame
    unsound: DataFrame


def resolve_brackets(slots: DataFrame, lines: DataFrame) -> ResolvedBrackets:
    """Build and validate brackets from the latest record for each slot and line.

    A bracket is valid if its slots form a single tree whose leaves are lines with distinct teams. A feed resolves to
    the slot of that name if one exists, otherwise to a line. Lines that feed no slot are ignored.
    """
    feeds = stage(_build_slot_inputs(slots, lines))
    count_checks = checkpoint(_validate_bracket_counts(feeds))
    candidate_feeds = feeds.join(
        count_checks.where(F.isnull("problem")), BRACKET_KEY, "left_semi"
    )
    reachable_teams = _traverse_brackets(stage(candidate_feeds))
    team_counts = reachable_teams.groupBy(*BRACKET_KEY).agg(F.count("*").alias("teams"))
    cycle_error = F.when(
        ~F.col("teams").eqNullSafe(F.col("slots") + 1), "slots_feed_each_other"
    )
    validated = count_checks.join(team_counts, BRACKET_KEY, "left").select(
        *BRACKET_KEY, F.coalesce("problem", cycle_error).alias("problem")
    )
    invalid_brackets = stage(validated.dropna())
    return ResolvedBrackets(
        stage(reachable_teams.join(invalid_brackets, BRACKET_KEY, "left_anti")),
        invalid_brackets,
    )


def _build_slot_inputs(slots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return two rows per slot, one per `feed`, with an `is_slot` flag and the `team_id` if the feed is a line."""
    latest_slots = latest(slots, [*BRACKET_KEY, "slot"], "row_seq", ["feed1", "feed2"])
    teams = latest(
        lines, [*BRACKET_KEY, "line_code"], "row_seq", ["team_id"]
    ).withColumnRenamed("line_code", "feed")
    slot_names = latest_slots.select(
        *BRACKET_KEY, F.col("slot").alias("feed"), F.lit(True).alias("is_slot")
    )
    feeds = latest_slots.select(
        *BRACKET_KEY, "slot", F.explode(F.array("feed1", "feed2")).alias("feed")
    )
    resolved = feeds.join(slot_names, [*BRACKET_KEY, "feed"], "left").join(
        teams, [*BRACKET_KEY, "feed"], "left"
    )
    return resolved.fillna({"is_slot": False}).withColumn(
        "team_id", F.when(~F.col("is_slot"), F.col("team_id"))
    )


def _validate_bracket_counts(feeds: DataFrame) -> DataFrame:
    """Return each bracket's slot count and first failed count check. These checks catch every error except cycles."""
    slot_count = F.count("*") / 2
    error = (
        F.when(F.bool_or(~F.col("is_slot") & F.isnull("team_id")), "feed_without_team")
        .when(F.count_distinct("feed") < F.count("*"), "feed_used_twice")
        .when(F.count_distinct("team_id") < F.count("team_id"), "team_on_two_lines")
        .when(F.count_if("is_slot") != slot_count - 1, "not_one_final")
    )
    return feeds.groupBy(*BRACKET_KEY).agg(
        slot_count.alias("slots"), error.alias("problem")
    )


def _traverse_brackets(feeds: DataFrame) -> DataFrame:
    """Find each team's path by breadth-first traversal from the final. Feeds must be unique to avoid entering a cycle."""
    child_slots = feeds.where("is_slot").select(
        *BRACKET_KEY, F.col("feed").alias("slot")
    )
    levels = [
        stage(
            feeds.join(child_slots, [*BRACKET_KEY, "slot"], "left_anti").withColumn(
                "way", F.array("slot")
            )
        )
    ]
    while not (frontier := levels[-1].where("is_slot")).isEmpty():
        next_level = frontier.select(
            *BRACKET_KEY, F.col("feed").alias("slot"), "way"
        ).join(feeds, [*BRACKET_KEY, "slot"])
        levels.append(
            stage(next_level.withColumn("way", F.array_append("way", F.col("slot"))))
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .where(~F.col("is_slot"))
        .select(*BRACKET_KEY, "team_id", "way")
    )


def stages_in_playing_order(entrants: DataFrame) -> range:
    return range(entrants.agg(F.max(F.size("way"))).first()[0] or 1, 0, -1)


def assign_pairs_to_brackets(pairs: DataFrame, entrants: DataFrame) -> DataFrame:
    """Join each pair to every bracket containing both teams, adding the only `stage` at which they can meet.

    `pairs` must have `season`, `low_team_id` and `high_team_id` columns; `league` is optional.
    """
    low, high = (
        with_prefix(entrants, prefix, BRACKET_KEY) for prefix in ("low_", "high_")
    )
    join_keys = [name for name in BRACKET_KEY if name in pairs.columns]
    joined = pairs.join(low, [*join_keys, "low_team_id"]).join(
        high, [*BRACKET_KEY, "high_team_id"]
    )
    matchups = joined.withColumn(
        "stage", F.size(F.array_intersect("low_way", "high_way"))
    )
    return matchups.where("low_team_id < high_team_id").drop("low_way", "high_way")


def possible_matchups(entrants: DataFrame) -> DataFrame:
    """Return distinct (season, team1_id, team2_id) rows for all team pairs that share a bracket, lower ID first."""
    left, right = (
        entrants.select(*BRACKET_KEY, F.col("team_id").alias(name))
        for name in ("team1_id", "team2_id")
    )
    return (
        left.join(right, BRACKET_KEY)
        .where("team1_id < team2_id")
        .select("season", "team1_id", "team2_id")
        .distinct()
    )
