import math
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from courtcast.core.workspace import passing_scratch, shuffle_file_cleanup
from courtcast.operators import elo, elo_replay
from courtcast.operators.elo import EloSettings, ReplayLimits
from courtcast.operators.schedule import adjusted_net_rating
from courtcast.operators.season_fits import FitLimits
from courtcast.operators.win_strength import win_strength_ratings
from courtcast.plans import ratings
from courtcast.plans.definitions import read_definition
from courtcast.sources.tables import read_table
from tests.support.by_hand import reference_elo
from tests.support.frames import (
    assert_same_rows,
    make_df,
    rows_to_dicts,
    settings,
    read_table_rows,
)

PER_POOL_LIMITS = ReplayLimits(league_games=0)

# League A has games in 2021, but its pool of teams 1 to 5 does not. League B has no games that year.
UNEVEN_POOL_GAMES = [
    (1, "A", 2020, 1, 1, 70, 2, 60, "H"),
    (2, "A", 2020, 1, 3, 75, 4, 60, "A"),
    (3, "A", 2020, 1, 2, 61, 1, 60, "N"),
    (4, "A", 2020, 2, 2, 90, 3, 60, "H"),
    (5, "A", 2021, 1, 8, 66, 9, 60, "H"),
    (6, "A", 2022, 1, 5, 62, 1, 60, "A"),
    *(
        (10 + n, "B", season, 1, 1 + n % 2, 64 + n, 2 - n % 2, 60)
        for n, season in enumerate([2020] * 3 + [2022] * 2)
    ),
]

game_lists = st.lists(
    st.tuples(
        st.sampled_from("AB"),
        st.sampled_from([2019, 2020, 2023]),
        st.integers(0, 2),
        *[st.integers(1, 5), st.none() | st.integers(0, 99)] * 2,
        st.sampled_from(["H", "A", "N", "h", None]),
    ),
    max_size=30,
).map(lambda games: [(game_seq, *game) for game_seq, game in enumerate(games)])


@examples(max_examples=8, deadline=None, derandomize=True, database=None)
@given(games=game_lists)
def test_elo_ratings_match_reference_on_generated_games(spark, games):
    expected = reference_elo(rows_to_dicts("regular_games", games)).rows()
    assert_same_rows(elo.elo_ratings(make_df(spark, "regular_games", games)), expected)


def test_oversized_pools_are_replayed_in_chunks(spark):
    games_df = make_df(spark, "regular_games", UNEVEN_POOL_GAMES)
    limits = ReplayLimits(league_games=0, pool_games=4)
    assert_same_rows(
        elo.elo_ratings(games_df, limits=limits),
        reference_elo(rows_to_dicts("regular_games", UNEVEN_POOL_GAMES)).rows(),
    )
    param_grid = (10, 40), (50,)
    assert_same_rows(
        elo.elo_parameter_sweep(games_df, *param_grid, limits=limits),
        elo.elo_parameter_sweep(games_df, *param_grid),
    )


@pytest.mark.parametrize(
    "limits", [ReplayLimits(), PER_POOL_LIMITS, ReplayLimits(0, 0)]
)
def test_resuming_from_opening_ratings_matches_full_replay(spark, limits):
    all_ratings = reference_elo(
        rows_to_dicts("regular_games", UNEVEN_POOL_GAMES)
    ).rows()
    carryover_ratings = [
        ("A", team, EloSettings().carried(rating))
        for *key, team, rating in all_ratings
        if key == ["A", 2021]
    ]
    opening_df = spark.createDataFrame(
        carryover_ratings, "league string, team_id bigint, elo double"
    )
    latest_season_df = make_df(spark, "regular_games", UNEVEN_POOL_GAMES).where(
        "league = 'A' and season = 2022"
    )
    expected = [row for row in all_ratings if row[:2] == ("A", 2022)]
    assert_same_rows(
        elo.elo_ratings(latest_season_df, opening=opening_df, limits=limits), expected
    )


def test_parameter_sweep(spark, tables_dir):
    games = read_table_rows(tables_dir, "regular_games")
    scores = defaultdict(list)
    for k, home_advantage in product((10, 20, 40, 80), (0, 50, 100)):
        for league, win_probs in reference_elo(
            games, k, home_advantage
        ).expectations.items():
            errors = fmean((1 - p) ** 2 for p in win_probs), fmean(
                -math.log(p) for p in win_probs
            )
            scores[league].append((league, k, home_advantage, len(win_probs), *errors))
    expected = [
        (*row, row is min(rows, key=lambda r: round(r[4], 9)))
        for rows in scores.values()
        for row in rows
    ]
    assert_same_rows(ratings.elo_parameter_sweep(spark, tables_dir), expected)


def test_adjusted_ratings_match_sql_with_per_pool_and_join_based_fits(
    spark, sql_over, odd_dir
):
    adjusted_df = adjusted_net_rating(
        read_table(spark, odd_dir, "regular_games"), limits=FitLimits(0, 12)
    )
    sql_over(odd_dir).check(adjusted_df, read_definition("adjusted_net_rating"))


def assert_strengths_converged(strengths_df, games):
    teams = {
        (row.league, row.season, row.team_id): row for row in strengths_df.collect()
    }
    game_counts = Counter()
    win_counts = Counter()
    expected_wins = Counter()
    for game in games:
        winner, loser = (
            (game["league"], game["season"], game[team_col])
            for team_col in ("w_team_id", "l_team_id")
        )
        if winner != loser:
            win_counts[winner] += 1
            for team in (winner, loser):
                game_counts[team] += 1
                expected_wins[team] += teams[team].strength / (
                    teams[winner].strength + teams[loser].strength
                )
    assert teams.keys() == game_counts.keys()
    for team, row in teams.items():
        assert (row.games, row.wins) == (game_counts[team], win_counts[team])
        assert expected_wins[team] + 2 * row.strength / (
            row.strength + 1
        ) == pytest.approx(row.wins + 1, abs=1e-7)


def test_win_strengths_converge(spark, tables_dir):
    assert_strengths_converged(
        ratings.win_strength_ratings(spark, tables_dir),
        read_table_rows(tables_dir, "regular_games"),
    )


def test_win_strengths_converge_on_one_sided_matchup_and_long_chain(spark):
    games = [(n, "A", 2020, 1, 1, None, 2) for n in range(5000)]
    games += [(n, "A", 2020, 1, n, None, n + 1) for n in range(300)]
    assert_strengths_converged(
        win_strength_ratings(make_df(spark, "regular_games", games)),
        rows_to_dicts("regular_games", games),
    )


def test_win_strengths_of_oversized_pools_are_fitted_by_joins(spark):
    strengths_df = win_strength_ratings(
        make_df(spark, "regular_games", UNEVEN_POOL_GAMES), FitLimits(0, 2)
    )
    assert_strengths_converged(
        strengths_df, rows_to_dicts("regular_games", UNEVEN_POOL_GAMES)
    )


def test_only_large_leagues_are_split_into_pools(spark, monkeypatch):
    seen_leagues = set()
    original_rating_pools = elo_replay.rating_pools

    def spy_rating_pools(games_df):
        seen_leagues.update(row.league for row in games_df.collect())
        return original_rating_pools(games_df)

    monkeypatch.setattr(elo_replay, "rating_pools", spy_rating_pools)
    ratings_df = elo.elo_ratings(
        make_df(spark, "regular_games", UNEVEN_POOL_GAMES),
        limits=ReplayLimits(league_games=5),
    )
    assert_same_rows(
        ratings_df,
        reference_elo(rows_to_dicts("regular_games", UNEVEN_POOL_GAMES)).rows(),
    )
    assert seen_leagues == {"A"}


def test_pool_ratings_match_reference_with_temp_checkpoints_and_shuffle_cleanup(spark):
    with passing_scratch(spark, with_checkpoints=True), shuffle_file_cleanup(spark):
        ratings_df = elo.elo_ratings(
            make_df(spark, "regular_games", UNEVEN_POOL_GAMES),
            limits=ReplayLimits(league_games=5),
        )
        assert_same_rows(
            ratings_df,
            reference_elo(rows_to_dicts("regular_games", UNEVEN_POOL_GAMES)).rows(),
        )
