"""Check that tasks process games in bounded chunks, even with large Arrow batches and large team pools."""

import numpy as np
import pyarrow as pa

from courtcast.operators.elo_fold import (
    EVENT_COLUMNS,
    GAME,
    LOGGED_COLUMNS,
    EloSettings,
    fold_log,
)


def test_chunk_size_is_bounded_by_team_count_for_large_pool():
    num_teams, num_games = 150_000, 600_000
    columns = dict.fromkeys(
        [*LOGGED_COLUMNS, *EVENT_COLUMNS], np.zeros(num_games, np.int64)
    )
    winner_ids = 2 * np.arange(num_games) % num_teams
    columns |= {
        "game_seq": np.arange(num_games),
        "kind": np.full(num_games, GAME),
        "w_team_id": winner_ids,
        "l_team_id": winner_ids + 1,
    }
    log_batches = list(fold_log(iter([pa.record_batch(columns)]), [EloSettings()]))
    assert max(map(len, log_batches)) <= num_teams
    assert np.array_equal(
        pa.Table.from_batches(log_batches)["game_seq"].to_numpy(), np.arange(num_games)
    )
