"""Conference membership, strength ratings and interconference records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.ordering import latest
from courtcast.functions.numeric import snap_to_zero
from courtcast.operators.games import (
    opponent_measure,
    own,
    explode_scored_sides,
    join_both_teams,
)
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY

CONFERENCE_KEY = [*LEAGUE_SEASON_KEY, "conf_abbrev"]


def get_conference_members(team_conferences: DataFrame) -> DataFrame:
    """Return the latest conference for each team-season, converting empty names to null."""
    members = latest(team_conferences, TEAM_SEASON_KEY, "row_seq", ["conf_abbrev"])
    return members.withColumn("conf_abbrev", F.nullif("conf_abbrev", F.lit("")))


def conference_strength(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the member count, rated member count and mean Elo rating per conference and season."""
    member_ratings = members.where(F.col("conf_abbrev").isNotNull()).join(
        ratings, TEAM_SEASON_KEY, "left"
    )
    return member_ratings.groupBy(*CONFERENCE_KEY).agg(
        F.count("*").alias("members"),
        F.count("elo").alias("rated_members"),
        F.avg("elo").alias("conf_avg_elo"),
    )


def with_conference_rating(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `conf_avg_elo`, the mean rating of the team's conference, including the team itself."""
    strength = conference_strength(members, ratings).select(
        *CONFERENCE_KEY, "conf_avg_elo"
    )
    return lookup(members, strength, CONFERENCE_KEY)


def season_context(
    members: DataFrame, ratings: DataFrame, late_form: DataFrame
) -> DataFrame:
    """Return conference strength and late-season form for exactly the teams in `members`, filling nulls with 0."""
    context = with_conference_rating(members, ratings).join(
        late_form, TEAM_SEASON_KEY, "left"
    )
    return context.select(*TEAM_SEASON_KEY, "conf_avg_elo", "late_win_rate").fillna(
        0.0, ["conf_avg_elo", "late_win_rate"]
    )


def interconference_records(
    games: DataFrame, members: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each conference's record against every other conference it played, with the difference in mean rating."""
    enriched_games = join_both_teams(
        games, with_conference_rating(members, ratings), "inner"
    )
    sides = explode_scored_sides(
        enriched_games.where(F.col("w_conf_abbrev") != F.col("l_conf_abbrev"))
    )
    conference_pair = own("conf_abbrev").alias("conf_abbrev"), opponent_measure(
        "conf_abbrev"
    ).alias("opp_conf_abbrev")
    return sides.groupBy(*LEAGUE_SEASON_KEY, *conference_pair).agg(
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.avg("margin").alias("avg_margin"),
        snap_to_zero(
            F.max(own("conf_avg_elo") - opponent_measure("conf_avg_elo"))
        ).alias("elo_gap"),
    )
