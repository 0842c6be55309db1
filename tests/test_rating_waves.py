"""Check that Elo updates applied in waves (batches of independent games) match sequential updates."""

from dataclasses import asdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtcast.operators import elo, elo_fold, elo_waves
from courtcast.operators.elo_fold import GAME, GROUP_END, SEASON_END, EloSettings
from tests.support.by_hand import reference_elo
from tests.support.frames import assert_same_rows, make_df, rows_to_dicts

VARIANTS = [
    EloSettings(),
    EloSettings(k=40, home_advantage=30, initial=1000, carry_over=0.5),
]


def make_season_games(
    seed: int, leagues: str, teams: int, count: int, busy_share: float = 0.0
) -> list[tuple]:
    """Generate games in chronological order per league. Team 0 wins each game with probability `busy_share`."""
    rng, games = np.random.default_rng(seed), []
    for league, season, day in product(leagues, (2020, 2021, 2023), range(count)):
        winner, loser = (1 + rng.choice(teams, 2, replace=False)).tolist()
        result = (
            winner * (rng.random() >= busy_share),
            int(rng.integers(60, 90)),
            loser,
            60,
            "HAN"[day % 3],
        )
        games.append((len(games), league, season, day, *result))
    return games


def games_to_events(games: list[tuple]) -> pa.Table:
    events = []
    for game, next_game in zip(games, [*games[1:], (None,) * 3]):
        _, league, season, _, winner, winner_score, loser, loser_score, venue = game
        common_fields = {
            "league": league,
            "season": season,
            "w_team_id": winner,
            "l_team_id": loser,
            "variant": 0,
            "elo": 0.0,
        }
        game_fields = {
            "venue": "ANH".index(venue) - 1,
            "margin_factor": np.log1p(winner_score - loser_score) / 2,
        }
        events.append({**common_fields, **game_fields, "kind": GAME})
        if next_game[1:3] != (league, season):
            events.append(
                {
                    **common_fields,
                    "kind": SEASON_END if next_game[1] == league else GROUP_END,
                }
            )
    return pa.Table.from_pylist(events)


@given(st.lists(st.permutations(range(7)).map(lambda teams: teams[:2]), max_size=40))
def test_game_is_scheduled_in_first_wave_after_both_teams_previous_games(games):
    expected, next_wave_by_team = [], {}
    for teams in games:
        expected.append(max(next_wave_by_team.get(team, 0) for team in teams))
        next_wave_by_team |= dict.fromkeys(teams, expected[-1] + 1)
    waves = elo_waves.waves(np.array(games, np.intp).reshape(-1, 2))
    assert sorted(
        (game, wave_index) for wave_index, wave in enumerate(waves) for game in wave
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    "wave_cost", [0, 10, 10**9], ids=["waves", "waves, then a loop", "a loop"]
)
@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_ratings_are_independent_of_batch_size_and_wave_cost(
    monkeypatch, wave_cost, batch_rows
):
    monkeypatch.setattr(elo_waves, "WAVE_COST", wave_cost)
    games = make_season_games(1, "ABC", teams=90, count=49, busy_share=0.3)
    rating_batches = elo_fold.fold_ratings(
        iter(games_to_events(games).to_batches(batch_rows)), VARIANTS
    )
    expected = [
        (league, season, variant, team, rating)
        for variant, elo_settings in enumerate(VARIANTS)
        for league, season, team, rating in reference_elo(
            rows_to_dicts("regular_games", games), **asdict(elo_settings)
        ).rows()
    ]
    assert_same_rows(
        [row.values() for batch in rating_batches for row in batch.to_pylist()],
        expected,
    )


def test_large_team_pool_needs_few_waves(spark):
    games = make_season_games(2, "A", teams=4000, count=10_000)
    assert (
        len(list(elo_waves.waves(np.array([game[4:7:2] for game in games]))))
        < len(games) / 300
    )
    expected = reference_elo(rows_to_dicts("regular_games", games)).rows()
    assert_same_rows(elo.elo_ratings(make_df(spark, "regular_games", games)), expected)
