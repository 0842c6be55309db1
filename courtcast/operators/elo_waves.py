"""Vectorized Elo updates that give the same result as processing ordered games sequentially.

A game depends only on the previous game of each of its teams. A wave is one topological level of this dependency
graph. Its games share no team, so a few array operations process all of them for all variants at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from courtcast.functions.probability import ELO_SCALE

# A wave costs about as much as this many rating updates in a plain loop.
WAVE_COST = 40


def waves(team_pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the game indices of each wave. `team_pairs` holds two distinct team indices below 2^31 per game."""
    num_sides = team_pairs.size
    teams, side_indices = np.divmod(
        np.sort(team_pairs.ravel().astype(np.int64) << 32 | np.arange(num_sides)),
        1 << 32,
    )
    same_team = teams[1:] == teams[:-1]
    # A team's last game points to a sentinel game, whose other side never becomes ready.
    next_side = np.full(num_sides, num_sides)
    ready_at = np.zeros(num_sides + 2, np.int64)
    next_side[side_indices[:-1][same_team]] = side_indices[1:][same_team]
    ready_at[next_side] = ready_at[-1] = num_sides + 1
    ready_games = np.flatnonzero((ready_at[0::2] | ready_at[1::2]) == 0)
    wave_index = 0
    while len(ready_games):
        yield ready_games
        wave_index += 1
        ready_sides = next_side.reshape(-1, 2).take(ready_games, axis=0).ravel()
        ready_at[ready_sides] = wave_index
        # If both sides become ready in the same wave, only the second schedules the game, to avoid duplicates.
        ready_games = (
            ready_sides[ready_at.take(ready_sides ^ 1) < wave_index + (ready_sides & 1)]
            >> 1
        )


def update_ratings(
    ratings: np.ndarray,
    team_pairs: np.ndarray,
    bonuses: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Update `ratings[team, variant]` in place in game order, and return pregame ratings by [game, side, variant].

    `team_pairs` holds each game's winner and loser. `bonuses` (the winner's venue advantage) and `weights` are indexed
    by [game, variant]. Falls back to a sequential loop once waves are too small to offset their overhead, such as
    when one team's many games form a long dependency chain.
    """
    num_variants = ratings.shape[1]
    pregame_ratings = np.empty((len(team_pairs), 2, num_variants))
    is_pending = np.ones(len(team_pairs), bool)
    cost_savings = 0
    for game_indices in waves(team_pairs):
        if (
            cost_savings := cost_savings + len(game_indices) * num_variants - WAVE_COST
        ) < 0:
            break
        teams = team_pairs.take(game_indices, axis=0)
        pregame_ratings[game_indices] = pair_ratings = ratings.take(teams, axis=0)
        delta = _rating_delta(
            pair_ratings[:, 0]
            - pair_ratings[:, 1]
            + bonuses.take(game_indices, axis=0),
            weights.take(game_indices, axis=0),
        )
        pair_ratings[:, 0] += delta
        pair_ratings[:, 1] -= delta
        ratings[teams], is_pending[game_indices] = pair_ratings, False
    remaining = np.flatnonzero(is_pending)
    for variant in range(num_variants if len(remaining) else 0):
        variant_args = bonuses[remaining, variant], weights[remaining, variant]
        pregame_ratings[remaining, :, variant] = _update_sequentially(
            ratings[:, variant], team_pairs[remaining], *variant_args
        )
    return pregame_ratings


def _rating_delta(rating_diff, weight):
    """Return the rating points transferred from loser to winner. Accepts scalars or arrays."""
    return weight / (1.0 + 10.0 ** (rating_diff / ELO_SCALE))


def _update_sequentially(
    ratings: np.ndarray,
    team_pairs: np.ndarray,
    bonuses: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    current_ratings = ratings.tolist()
    pregame_ratings = []
    for winner, loser, bonus, weight in zip(
        *team_pairs.T.tolist(), bonuses.tolist(), weights.tolist()
    ):
        winner_elo = current_ratings[winner]
        loser_elo = current_ratings[loser]
        delta = _rating_delta(winner_elo - loser_elo + bonus, weight)
        current_ratings[winner], current_ratings[loser] = (
            winner_elo + delta,
            loser_elo - delta,
        )
        pregame_ratings += winner_elo, loser_elo
    ratings[:] = current_ratings
    return np.reshape(pregame_ratings, (-1, 2))
