"""Sequential rating updates, the only part of Elo that cannot be expressed in SQL.

Spark sorts the events of independent team groups, and each task streams its partition in chunks. All groups in a chunk
are processed together, season by season. Only the last group's ratings, never its games, carry over to the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courtcast.core.chunks import iter_chunks
from courtcast.operators.elo_waves import update_ratings

# Event types, in their sort order within a season: an opening rating from earlier games, a game, the
# end of a season, and the end of a group's last season.
OPENING, GAME, SEASON_END, GROUP_END = range(4)

EVENT_COLUMNS = (
    "kind",
    "w_team_id",
    "l_team_id",
    "venue",
    "margin_factor",
    "variant",
    "elo",
)

RATINGS_SCHEMA = "league string, season bigint, variant int, team_id bigint, elo double"
LOGGED_COLUMNS = (
    "game_seq",
    "league",
    "season",
    "day_num",
    "w_team_id",
    "l_team_id",
    "venue",
    "margin_factor",
)
LOG_SCHEMA = (
    "game_seq bigint, league string, season bigint, day_num bigint, w_team_id bigint, l_team_id bigint, "
    "venue int, margin_factor double, variant int, w_elo_before double, l_elo_before double"
)

# For groups with more teams than this, chunks grow to one event per team to amortize the cost of carrying state over.
_EVENTS_PER_CHUNK = 100_000


@dataclass(frozen=True)
class EloSettings:
    """Elo parameters. `carry_over` is the fraction of a rating's deviation from `initial` retained between seasons."""

    k: float = 20.0
    home_advantage: float = 100.0
    initial: float = 1500.0
    carry_over: float = 0.75

    def carried(self, rating):
        """Regress a rating (a number or a column) toward `initial` for the start of a new season."""
        return self.initial + self.carry_over * (rating - self.initial)


class _SeasonEndRatings(NamedTuple):
    """Season-end ratings indexed by [row, variant], with each row's team ID and season-end event index."""

    events: np.ndarray
    teams: np.ndarray
    ratings: np.ndarray


class _RatingState:
    """Running ratings for all settings variants that are replayed together."""

    def __init__(self, variants: Sequence[EloSettings]):
        self.settings = EloSettings(
            *np.array(list(map(astuple, variants)), np.float64).T
        )
        self.teams = np.empty(0, np.int64)
        self.ratings = np.empty((0, len(variants)))

    def advance(self, events: pa.RecordBatch) -> tuple[np.ndarray, _SeasonEndRatings]:
        """Apply `events` and return the pre-game ratings indexed by [game, side, variant] and all season-end ratings."""
        kind, team, opponent, venue, margin_factor, variant, elo = (
            events[c].fill_null(0).to_numpy() for c in EVENT_COLUMNS
        )
        settings, (group, season) = self.settings, _index_groups_and_seasons(kind)
        openings, games, season_ends = map(
            np.flatnonzero, (kind == OPENING, kind == GAME, kind >= SEASON_END)
        )
        # List every team occurrence and its event index. Teams from the previous chunk are assigned to the first event.
        team_ids = np.concatenate(
            [
                self.teams,
                team[openings],
                np.column_stack([team[games], opponent[games]]).ravel(),
            ]
        )
        event_idx = np.concatenate(
            [np.zeros(len(self.teams), np.intp), openings, games.repeat(2)]
        )
        rows = _factorize(group[event_idx] * len(team_ids) + _factorize(team_ids))
        first_seen = np.flatnonzero(np.diff(np.maximum.accumulate(rows), prepend=-1))
        teams = team_ids[first_seen]
        team_group = group[event_idx[first_seen]]
        first_season = season[event_idx[first_seen]]
        carried_rows, opening_rows, game_rows = np.split(
            rows, [len(self.teams), len(self.teams) + len(openings)]
        )
        ratings = np.tile(settings.initial, (len(teams), 1))
        ratings[carried_rows] = self.ratings
        ratings[opening_rows, variant[openings]] = elo[openings]
        update_args = (
            game_rows.reshape(-1, 2),
            venue[games, None] * settings.home_advantage,
            settings.k * margin_factor[games, None],
        )
        pregame_ratings = np.empty((len(games), 2, ratings.shape[1]))
        snapshots = []
        for season_idx in range(season.max() + 1):
            season_games, end_events = (
                np.flatnonzero(season[games] == season_idx),
                season_ends[season[season_ends] == season_idx],
            )
            pregame_ratings[season_games] = update_ratings(
                ratings, *(arg.take(season_games, axis=0) for arg in update_args)
            )
            rated_rows = np.flatnonzero(
                np.isin(team_group, group[end_events]) & (first_season <= season_idx)
            )
            snapshots.append(
                (
                    end_events[
                        np.searchsorted(group[end_events], team_group[rated_rows])
                    ],
                    teams[rated_rows],
                    ratings[rated_rows],
                )
            )
            ratings[rated_rows] = settings.carried(ratings[rated_rows])
        in_unfinished_group = team_group == np.count_nonzero(kind == GROUP_END)
        self.teams, self.ratings = (
            teams[in_unfinished_group],
            ratings[in_unfinished_group],
        )
        return pregame_ratings, _SeasonEndRatings(*map(np.concatenate, zip(*snapshots)))


def _index_groups_and_seasons(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's group index and season index within that group, both zero-based within the chunk."""
    is_group_end = kind == GROUP_END
    is_season_end = kind >= SEASON_END
    group = np.cumsum(is_group_end) - is_group_end
    seasons_ended = np.cumsum(is_season_end)
    return (
        group,
        seasons_ended
        - is_season_end
        - np.append(0, seasons_ended[is_group_end])[group],
    )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as consecutive integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.intp)


def _process_event_chunks(
    batches: Iterator[pa.RecordBatch], variants: Sequence[EloSettings]
) -> Iterator[tuple]:
    state = _RatingState(variants)
    for chunk in iter_chunks(batches, lambda: max(_EVENTS_PER_CHUNK, len(state.teams))):
        for events in chunk.combine_chunks().to_batches():
            yield events, *state.advance(events)


def _append_columns(
    batch: pa.RecordBatch, variant: int, **columns: np.ndarray
) -> pa.RecordBatch:
    for name, values in {
        "variant": np.full(len(batch), variant, np.int32),
        **columns,
    }.items():
        batch = batch.append_column(name, pa.array(values))
    return batch


def fold_ratings(
    batches: Iterator[pa.RecordBatch], variants: Sequence[EloSettings]
) -> Iterator[pa.RecordBatch]:
    """Consume sorted events and yield every known team's rating at the end of each season."""
    for events, _, snapshots in _process_event_chunks(batches, variants):
        keys = events.select(["league", "season"]).take(snapshots.events)
        for variant, ratings in enumerate(snapshots.ratings.T):
            yield _append_columns(keys, variant, team_id=snapshots.teams, elo=ratings)


def fold_log(
    batches: Iterator[pa.RecordBatch], variants: Sequence[EloSettings]
) -> Iterator[pa.RecordBatch]:
    """Consume sorted events and yield every game with both teams' pre-game ratings."""
    for events, pregame_ratings, _ in _process_event_chunks(batches, variants):
        games = events.select(LOGGED_COLUMNS).filter(events["kind"].to_numpy() == GAME)
        for variant, (winner_ratings, loser_ratings) in enumerate(pregame_ratings.T):
            yield _append_columns(
                games, variant, w_elo_before=winner_ratings, l_elo_before=loser_ratings
            )
