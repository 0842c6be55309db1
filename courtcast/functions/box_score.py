"""Efficiency metrics for one team in a game."""

from __future__ import annotations

from pyspark.sql import Column

from courtcast.functions.numeric import clamp_min

# Standard estimate of the fraction of free throw attempts that end a possession.
FREE_THROW_WEIGHT = 0.44


def possessions(
    field_goal_attempts: Column,
    offensive_rebounds: Column,
    turnovers: Column,
    free_throw_attempts: Column,
) -> Column:
    return (
        field_goal_attempts
        - offensive_rebounds
        + turnovers
        + FREE_THROW_WEIGHT * free_throw_attempts
    )


def offensive_efficiency(points: Column, possession_count: Column) -> Column:
    """Return points per 100 possessions."""
    return 100.0 * points / clamp_min(possession_count, 1.0)


def true_shooting(
    points: Column, field_goal_attempts: Column, free_throw_attempts: Column
) -> Column:
    """Return true shooting percentage as a fraction: points divided by twice the shooting attempts."""
    return points / clamp_min(
        2 * (field_goal_attempts + FREE_THROW_WEIGHT * free_throw_attempts), 1.0
    )


def rebound_share(team_rebounds: Column, opponent_rebounds: Column) -> Column:
    """Return a team's share of total rebounds, or 0 if the game has none."""
    return team_rebounds / clamp_min(team_rebounds + opponent_rebounds, 1)
