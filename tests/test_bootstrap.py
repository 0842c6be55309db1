from itertools import product

import numpy as np
import pytest

from courtcast.core.workspace import create_small_df
from courtcast.operators.bootstrap import run_significance
from tests.support.frames import assert_same_rows, make_df

ERROR_DIFFS_BY_RUN = {
    2: [0.3],
    3: [0.0, 0.1, -0.2, 0.45],
    4: [-0.5, 0.0, 0.01, 0.02, 0.2, 0.3],
    5: [0.0] * 6,
}


@pytest.mark.parametrize("block_games", [2, 100])
def test_confidence_interval_matches_exhaustive_resampling(spark, block_games):
    runs_df = make_df(
        spark,
        "prediction_runs",
        [(run_id, "", None, 1 if run_id > 1 else None) for run_id in range(1, 7)],
    )
    errors = [
        (run_id, game_seq, 0.5 + diff)
        for run_id, diffs in {1: [0.0] * 6, **ERROR_DIFFS_BY_RUN}.items()
        for game_seq, diff in enumerate(diffs)
    ]
    scores_df = create_small_df(
        spark, errors, "run_id bigint, game_seq bigint, squared_error double"
    )
    actual = run_significance(runs_df, scores_df, block_games=block_games).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (run_id, 1, len(diffs), sum(diffs) / len(diffs))
            for run_id, diffs in ERROR_DIFFS_BY_RUN.items()
        ],
    )
    for row in actual:
        means = np.mean(
            list(product(ERROR_DIFFS_BY_RUN[row.run_id], repeat=row.games)), axis=1
        )
        for estimate, percentiles in (
            (row.gap_low, [0.5, 6]),
            (row.gap_high, [94, 99.5]),
        ):
            lower_bound, upper_bound = np.percentile(
                means, percentiles, method="inverted_cdf"
            )
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
    assert_same_rows(
        run_significance(runs_df, scores_df.repartition(3), block_games=block_games),
        actual,
    )
