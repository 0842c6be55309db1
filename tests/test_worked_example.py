"""Check the features of a four-game dataset against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from courtcast.functions.probability import BlendSettings
from courtcast.operators.elo import elo_game_log, elo_ratings
from courtcast.operators.features import team_features
from courtcast.operators.games import with_game_metrics
from courtcast.operators.pairs import mirror_pairs, build_team_profiles, training_pairs
from courtcast.operators.runs import summary_aggregates
from courtcast.sources.tables import FeatureInputs
from tests.support.frames import assert_same_rows, make_df

GAMES = [
    (
        1,
        "M",
        2020,
        10,
        1101,
        80,
        1102,
        70,
        "H",
        28,
        60,
        8,
        25,
        10,
        25,
        12,
        25,
        58,
        6,
        25,
        8,
        22,
        14,
    ),
    (
        2,
        "M",
        2020,
        100,
        1102,
        65,
        1103,
        64,
        "A",
        24,
        55,
        5,
        20,
        9,
        24,
        11,
        23,
        57,
        7,
        15,
        11,
        21,
        13,
    ),
    (
        3,
        "M",
        2020,
        101,
        1101,
        90,
        1103,
        60,
        "N",
        33,
        62,
        10,
        18,
        12,
        28,
        9,
        21,
        59,
        4,
        20,
        7,
        19,
        16,
    ),
    (4, "M", 2022, 120, 1104, 2, 1101, 0, "N", *[0] * 14),
]
BRACKET_ENTRIES = [
    (1, "M", 2020, 1101, "W01"),
    (2, "M", 2020, 1102, "X16a"),
    (3, "M", 2020, 1103, "TBD"),
]
CONFERENCES = [
    (1, "M", 2020, 1101, "east"),
    (2, "M", 2020, 1102, "east"),
    (3, "M", 2020, 1103, "west"),
    (4, "M", 2022, 1101, "east"),
    (5, "M", 2022, 1102, "east"),
]
RANKINGS = [
    ("M", 2020, 102, "S", 1101, 99),
    ("M", 2020, 103, "S", 1101, 20),
    ("M", 2020, 133, "S", 1101, 10),
    ("M", 2020, 120, "S", 1102, 40),
]
TOURNEY_GAMES = [
    (1, "M", 2020, 136, 1101, 70, 1102, 60),
    (2, "M", 2020, 138, 1101, 70, 1999, 60),
]


@pytest.fixture(scope="module")
def inputs(spark):
    tables = zip(FeatureInputs._fields, (GAMES, BRACKET_ENTRIES, CONFERENCES, RANKINGS))
    return FeatureInputs(*(make_df(spark, table, rows) for table, rows in tables))


@pytest.fixture(scope="module")
def features(inputs):
    return team_features(inputs)


def test_game_metrics_clamp_zero_denominators_for_forfeit(inputs):
    metrics_df = with_game_metrics(inputs.regular_games.where("game_seq in (1, 4)"))
    assert_same_rows(
        metrics_df.select(
            "game_seq",
            "w_poss",
            "l_poss",
            "w_oe",
            "l_oe",
            "w_ts",
            "l_ts",
            "w_reb_rate",
            "l_reb_rate",
        ),
        [
            (
                1,
                73.0,
                75.0,
                109.589041,
                93.333333,
                0.563380,
                0.507246,
                0.538462,
                0.461538,
            ),
            (4, 0.0, 0.0, 200.0, 0.0, 2.0, 0.0, 0.0, 1.0),
        ],
        1e-6,
    )


def test_ratings_decay_once_across_season_gap_and_retain_inactive_teams(inputs):
    rating_changes_df = elo_game_log(inputs.regular_games).select(
        "game_seq", "points_moved"
    )
    assert_same_rows(
        rating_changes_df,
        [(1, 8.630864), (2, 4.515367), (3, 16.520572), (4, 5.791008)],
        1e-6,
    )
    season_end_ratings = {
        2020: [1525.151436, 1495.884502, 1478.964062],
        2022: [1513.072569, 1496.913377, 1484.223046, 1505.791008],
    }
    expected = [
        ("M", season, team, elo)
        for season, ratings in season_end_ratings.items()
        for team, elo in enumerate(ratings, 1101)
    ]
    assert_same_rows(elo_ratings(inputs.regular_games), expected)


def test_statistics_aggregate_over_wins_or_losses_only(features):
    assert_same_rows(
        features.select(
            "season",
            "team_id",
            "win_rate",
            "avg_score",
            "avg_score_allowed",
            "net_rating",
        ),
        [
            (2020, 1101, 1.0, 85.0, 0.0, 36.309825),
            (2020, 1102, 0.5, 65.0, 70.0, 1.223219),
            (2020, 1103, 0.0, 0.0, 62.0, 0.0),
            (2022, 1101, 0.0, 0.0, 0.0, 0.0),
            (2022, 1104, 1.0, 2.0, 0.0, 200.0),
        ],
        1e-6,
    )


def test_lookups_fall_back_to_defaults(features):
    lookup_cols = [
        "seed",
        "conf_avg_elo",
        "late_win_rate",
        "ordinal_rank_mean",
        "ordinal_rank_min",
        "ordinal_rank_std",
    ]
    assert_same_rows(
        features.select("season", "team_id", *lookup_cols),
        [
            (2020, 1101, 1.0, 1510.517969, 1.0, 15.0, 10.0, 7.071068),
            (2020, 1102, 16.0, 1510.517969, 0.0, 40.0, 40.0, 0.0),
            (2020, 1103, 20.0, 1478.964062, 0.0, 175.0, 175.0, 0.0),
            (2022, 1101, 20.0, 1504.992973, 0.0, 175.0, 175.0, 0.0),
            (2022, 1104, 20.0, 0.0, 0.0, 175.0, 175.0, 0.0),
        ],
        1e-7,
    )


def test_unknown_team_zeroes_pair_features_before_mirroring(spark, features):
    games_df = make_df(spark, "tourney_games", TOURNEY_GAMES)
    pairs_df = mirror_pairs(training_pairs(games_df, build_team_profiles(features)))
    assert_same_rows(
        pairs_df.select(
            "game_seq", "label", "avg_score", "seed", "elo", "elo_ratio", "seed_product"
        ),
        [
            (1, 1, 20.0, -15.0, 29.266934, 1.019565, 16.0),
            (1, 0, -20.0, 15.0, -29.266934, 0.980810, 16.0),
            (2, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
            (2, 0, 0.0, 0.0, 0.0, 100.0, 0.0),
        ],
        1e-6,
    )


def test_predictions_are_clipped_after_blending(spark):
    predictions_df = spark.createDataFrame(
        [(0.0, 0.0), (0.6, 0.4), (1.0, 1.0)], "a double, b double"
    )
    blended_df = predictions_df.select(
        BlendSettings().apply(F.col("a"), F.col("b")).alias("pred")
    )
    assert_same_rows(blended_df, [(0.025,), (0.53,), (0.975,)])
    assert_same_rows(
        blended_df.agg(*summary_aggregates()), [(3, 0, 0.51, 0.475316)], 1e-6
    )
