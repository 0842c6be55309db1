import subprocess
import sys
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.core.workspace import checkpoint, create_small_df
from courtcast.models import linear, recalibration
from courtcast.models.recalibration import apply_calibration, recalibrate
from courtcast.operators import pairs
from courtcast.operators.pairs import DIFF_FEATURES
from courtcast.plans import features, predictions
from courtcast.sources.tables import read_table
from tests.support.frames import assert_same_rows, settings


@pytest.fixture(scope="module")
def profiles(spark, medium_dir):
    return features.team_profiles(spark, medium_dir)


@pytest.fixture(scope="module")
def tournaments(spark, medium_dir):
    return read_table(spark, medium_dir, "tourney_games")


@pytest.fixture(scope="module")
def training_set(tournaments, profiles):
    return checkpoint(pairs.mirror_pairs(pairs.training_pairs(tournaments, profiles)))


@pytest.fixture(scope="module")
def requests(spark, medium_dir, profiles):
    requests_df = read_table(spark, medium_dir, "matchup_requests").select(
        "row_seq", "matchup_id"
    )
    return checkpoint(pairs.request_features(requests_df, profiles))


def test_linear_fit_raises_when_not_converged(tournaments, profiles):
    with pytest.raises(RuntimeError, match="not settled"):
        linear.fit_linear_weights(
            pairs.training_pairs(tournaments, profiles), max_steps=2
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_logistic_baseline_converges_to_exact_optimum(spark, request, folder):
    pairs_df = checkpoint(
        features.training_pairs(spark, request.getfixturevalue(folder)).withColumn(
            "fta", F.lit(0.0)
        )
    )
    games = pairs_df.toPandas()
    is_holdout = games["season"] == games["season"].max()
    feature_matrix = games[[name for name in DIFF_FEATURES if name != "fta"]].to_numpy()
    feature_matrix = feature_matrix / np.sqrt(
        (feature_matrix[~is_holdout] ** 2).mean(axis=0)
    )
    x = feature_matrix[~is_holdout]
    weights = np.zeros(feature_matrix.shape[1])
    for _ in range(30):
        residuals = 1 / (1 + np.exp(x @ weights))
        hessian = x.T * (residuals * (1 - residuals)) @ x / len(x) + 0.01 * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, residuals @ x / len(x) - 0.01 * weights)
    expected = games.loc[is_holdout, ["game_seq", "season"]].assign(
        p=1 / (1 + np.exp(-feature_matrix[is_holdout] @ weights))
    )
    assert_same_rows(
        linear.logistic_baseline(pairs_df), expected.itertuples(index=False), 1e-6
    )


def test_logistic_baseline_predicts_even_odds_without_training_data(
    tournaments, profiles
):
    first_season_pairs = pairs.training_pairs(
        tournaments.where("season = 2020"), profiles
    )
    assert_same_rows(
        linear.logistic_baseline(first_season_pairs).select("p_winner").distinct(),
        [(0.5,)],
    )


def test_recalibration_bounds_task_size_when_few_points_merge(spark, monkeypatch):
    original_pool_range = recalibration._pool_range

    def pool_range_with_size_check(points):
        if len(points) > 4:
            raise ValueError(f"{len(points)} points in one task")
        return original_pool_range(points)

    monkeypatch.setattr(recalibration, "_pool_range", pool_range_with_size_check)
    # The only monotonicity violation is on a boundary between the initial ranges, so the first pass merges nothing.
    win_counts = [0, 1, 3, 2, 4, 5, 6, 7, 8, 9]
    games = [
        (1, i / 10, int(game < wins))
        for i, wins in enumerate(win_counts)
        for game in range(10)
    ]
    actual = recalibrate(
        create_small_df(spark, games, "run_id bigint, pred double, outcome int"),
        task_points=4,
    )
    expected = [
        (1, i / 10, 10, wins, 0.25 if wins in (2, 3) else wins / 10)
        for i, wins in enumerate(win_counts)
    ]
    assert_same_rows(actual, expected)


def test_calibration_applies_to_unseen_probabilities(spark):
    steps = create_small_df(
        spark,
        [(1, 0.2, 0.1), (1, 0.6, 0.8)],
        "run_id bigint, from_pred double, calibrated double",
    )
    raw_predictions = [(1, 0.0), (1, 0.59), (1, 1.0), (1, 1.5), (1, None), (2, 0.5)]
    calibrated_df = apply_calibration(
        create_small_df(spark, raw_predictions, "run_id bigint, pred double"), steps
    )
    assert_same_rows(
        calibrated_df,
        [
            (*row, value)
            for row, value in zip(raw_predictions, [0.1, 0.1, 0.8, None, None, None])
        ],
    )
