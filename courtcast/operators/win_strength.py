"""Bradley-Terry strengths: ratings fitted to wins and losses, independent of game order.

A team of strength s beats one of strength o with probability s / (s + o). As a prior, each team gets one win and one
loss against strength 1, which keeps unbeaten teams' strengths finite and makes the optimum unique. The fit optimises
log strengths and converges when every team's gradient (`surplus`, actual minus expected wins) is within tolerance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.functions.probability import logistic
from courtcast.operators.games import (
    explode_game_sides,
    has_two_teams,
    opponent_measure,
    own,
    join_both_teams,
)
from courtcast.operators.season_fits import FitLimits, ResultGroup, fit_seasons
from courtcast.sources.tables import TEAM_SEASON_KEY

# Convergence tolerance for the gradient. The per-game term allows for rounding error in the sum over a team's games.
TOLERANCE, TOLERANCE_PER_GAME = 1e-9, 1e-13
MAX_STEPS = 2_000


def win_strength_ratings(
    games: DataFrame, limits: FitLimits = FitLimits()
) -> DataFrame:
    """Compute games, wins and strength per team-season from all game records with two teams, scored or not."""
    return fit_seasons(
        games.where(has_two_teams()),
        _fit_group,
        _fit_by_joins,
        "wins bigint, strength double",
        limits,
    )


def _fit_group(group: ResultGroup) -> dict[str, np.ndarray]:
    """Fit strengths to one group's sparse results using the damped Newton method."""
    log_strength = np.zeros_like(group.games)
    for _ in range(MAX_STEPS):
        loss_prob = (
            1 - np.tanh((log_strength[group.winner] - log_strength[group.loser]) / 2)
        ) / 2
        residual = group.times * loss_prob
        penalty_gradient = np.tanh(log_strength / 2)
        gradient = group.per_team(residual, -residual) - penalty_gradient
        if np.all(np.abs(gradient) <= TOLERANCE + TOLERANCE_PER_GAME * group.games):
            wins = np.bincount(group.winner, group.times, len(log_strength))
            return {"wins": wins.astype(np.int64), "strength": np.exp(log_strength)}
        step = _newton_step(
            group, residual * (1 - loss_prob), (1 - penalty_gradient**2) / 2, gradient
        )
        change_bound = 2 * np.abs(step).max()
        log_strength += step * np.log1p(change_bound) / change_bound
    raise ArithmeticError(f"Win strengths did not settle in {MAX_STEPS} steps")


def _newton_step(
    group: ResultGroup, variance: np.ndarray, prior: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients with a diagonal preconditioner."""
    diagonal = group.per_team(variance, variance) + prior
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(len(gradient)):
        weighted_diff = variance * (direction[group.winner] - direction[group.loser])
        hessian_product = (
            group.per_team(weighted_diff, -weighted_diff) + prior * direction
        )
        step_size = error / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-8 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return step


def _fit_by_joins(results: DataFrame) -> DataFrame:
    """Fit strengths by gradient ascent. Each iteration scans the results once and collects only a few aggregates.

    Each team's gradient is divided by its curvature. The shared step size is the Barzilai-Borwein step, bounded as
    in Burdakov, Dai and Huang, "Stabilized Barzilai-Borwein Method" (2019).
    """
    weight = F.col("times")
    log_strength = F.col("level")
    gradient = F.col("surplus")
    by_team = explode_game_sides(results).groupBy(*TEAM_SEASON_KEY)
    teams = by_team.agg(
        F.sum(weight).alias("games"),
        F.sum(weight * F.col("won").cast("long")).alias("wins"),
    )
    teams = teams.withColumns(
        dict.fromkeys(("level", "last_step", "last_surplus"), F.lit(0.0))
    )
    win_prob = logistic(own("level") - opponent_measure("level"))
    penalty_gradient = F.tanh(log_strength / 2)
    for _ in range(MAX_STEPS):
        sides = explode_game_sides(
            join_both_teams(
                results, teams.select(*TEAM_SEASON_KEY, log_strength), "inner"
            )
        )
        moments = sides.groupBy(*TEAM_SEASON_KEY).agg(
            F.sum(weight * win_prob).alias("expected"),
            F.sum(weight * win_prob * (1 - win_prob)).alias("variance"),
        )
        teams = stage(
            teams.join(moments, TEAM_SEASON_KEY).select(
                *teams.columns,
                (F.col("wins") - F.col("expected") - penalty_gradient).alias("surplus"),
                (
                    F.col("variance") + (1 - penalty_gradient * penalty_gradient) / 2
                ).alias("curvature"),
            )
        )
        direction = gradient / F.col("curvature")
        converged, max_norm, bb_numerator, bb_denominator = teams.agg(
            F.bool_and(
                F.abs(gradient) <= TOLERANCE + TOLERANCE_PER_GAME * F.col("games")
            ),
            F.max(F.abs(direction)),
            F.sum(F.col("curvature") * F.pow("last_step", 2)),
            F.sum(F.col("last_step") * (F.col("last_surplus") - gradient)),
        ).first()
        if converged:
            return teams.select(
                *TEAM_SEASON_KEY, "games", "wins", F.exp(log_strength).alias("strength")
            )
        step = direction * min(
            bb_numerator / bb_denominator if bb_denominator > 0 else 1.0, 1.0 / max_norm
        )
        teams = teams.select(
            *(*TEAM_SEASON_KEY, "games", "wins"),
            (log_strength + step).alias("level"),
            step.alias("last_step"),
            gradient.alias("last_surplus"),
        )
    raise ArithmeticError(f"Win strengths did not settle in {MAX_STEPS} steps")
