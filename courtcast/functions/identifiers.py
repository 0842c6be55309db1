"""Expressions for seed codes, matchup ids and team pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a 64-bit integer.
_INTEGER_PATTERN = " *[+-]?[0-9]{1,18} *"
_MATCHUP_ID_PATTERN = rf"\A{_INTEGER_PATTERN}_{_INTEGER_PATTERN}_{_INTEGER_PATTERN}\z"


def parse_seed_number(seed_code: Column) -> Column:
    """Extract the first number from a seed code: `W16a` gives 16, `TBD` gives null."""
    return F.regexp_extract(seed_code, "[0-9]+", 0).try_cast("double")


def is_matchup_id(text: Column) -> Column:
    """Check that `text` is `season_team1_team2`, three optionally signed or padded integers. Never returns null."""
    return text.isNotNull() & text.rlike(_MATCHUP_ID_PATTERN)


def parse_matchup_id(text: Column) -> dict[str, Column]:
    """Parse a well-formed matchup id into its season and both team ids, keyed by column name."""
    parts = F.split(text, "_")
    names = ("season", "team1_id", "team2_id")
    return {
        name: F.get(parts, index).try_cast("long") for index, name in enumerate(names)
    }


def matchup_id(
    season: Column | str, team1_id: Column | str, team2_id: Column | str
) -> Column:
    return F.concat_ws("_", season, team1_id, team2_id)


def unordered_pair(team1_col: str, team2_col: str) -> dict[str, Column]:
    """Normalize two team ids to `low_team_id` and `high_team_id`, regardless of their order."""
    return {
        "low_team_id": F.least(team1_col, team2_col),
        "high_team_id": F.greatest(team1_col, team2_col),
    }
