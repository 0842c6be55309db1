"""Check that write cost scales with delivery size and that stored increments add up to a full recomputation."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtcast.incremental.increments import IncrementalTable
from courtcast.incremental.team_stats import (
    merge_sliding_form,
    merge_team_stats,
    sliding_form_table,
    team_stats_table,
)
from courtcast.operators.form import sliding_form, assign_results_to_windows
from courtcast.operators.team_stats import team_season_stats
from courtcast.sources.stored import DEFAULT_BUCKETS, Delivery, StoredTable
from tests.support.frames import assert_same_rows, make_df


def count_rows_written(root: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in root.rglob("*.parquet"))


def make_daily_games(spark, day: int, num_games: int):
    return make_df(
        spark,
        "regular_games",
        [
            (10**6 * day + n, "M", 2024, day, n, 70, -n - 1, 60)
            for n in range(num_games)
        ],
    )


def test_delivery_spanning_all_buckets_writes_only_affected_teams(spark, tmp_path):
    table = team_stats_table(spark, str(tmp_path))
    backlog = make_daily_games(spark, 1, 2000)
    new_games = make_daily_games(spark, 2, 50)
    merge_team_stats(table, backlog, "backlog")
    merge_team_stats(table, new_games, "today")
    assert (len(table.folders()), count_rows_written(tmp_path)) == (
        2 * DEFAULT_BUCKETS,
        4000 + 100,
    )
    expected = team_season_stats(backlog.union(new_games))
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_compaction_bounds_increment_count_and_write_amplification(spark, tmp_path):
    table = sliding_form_table(spark, str(tmp_path))
    daily_batches = [make_daily_games(spark, 28 * n, 40) for n in range(12)]
    for batch_count, games in enumerate(daily_batches, 1):
        merge_sliding_form(table, games, f"day {batch_count}")
        assert len(table.folders()) <= DEFAULT_BUCKETS * math.log2(batch_count + 1)
    expected = [
        row
        for games in daily_batches
        for row in sliding_form(assign_results_to_windows(games)).collect()
    ]
    assert_same_rows(table.read(), expected)
    assert count_rows_written(tmp_path) < len(expected) * math.log2(len(daily_batches))


def test_append_only_table_writes_are_idempotent_and_compacted(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    batch_sizes = [0, 5, 5, 0, 0, 5, 1, 5, 5]
    for batch_id, size in enumerate(batch_sizes):
        for _ in range(2):
            table.append(spark.range(size), Delivery(f"batch {batch_id}", "same"))
        assert len(table.folders()) <= 3
    assert_same_rows(
        table.read(), [(value,) for size in batch_sizes for value in range(size)]
    )


def test_incremental_merge_after_full_load(spark, tmp_path):
    table = sliding_form_table(spark, str(tmp_path))
    games = make_daily_games(spark, 1, 40)
    StoredTable(spark, table.path, bucket_by=table.bucket_by).replace(
        sliding_form(assign_results_to_windows(games))
    )
    merge_sliding_form(table, make_daily_games(spark, 9, 1), "one more")
    assert_same_rows(
        table.read(),
        sliding_form(
            assign_results_to_windows(games.union(make_daily_games(spark, 9, 1)))
        ),
    )
