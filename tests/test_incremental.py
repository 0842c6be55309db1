"""Check that incremental results match a full recomputation, even after retries or interrupted writes."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from courtcast.core import files
from courtcast.incremental.games import (
    LEAGUE_DAY,
    append_new_reports,
    split_into_deliveries,
    upsert_games,
)
from courtcast.incremental.rankings import RankingStore
from courtcast.incremental.ratings import merge_results
from courtcast.incremental.scores import ScoreStore
from courtcast.incremental.team_stats import (
    merge_sliding_form,
    merge_team_stats,
    read_team_stats,
    sliding_form_table,
    team_stats_table,
)
from courtcast.operators.elo import elo_ratings
from courtcast.plans import updates
from courtcast.plans.definitions import read_definition
from courtcast.sources.stored import (
    BUCKETS_SETTING,
    CommitLog,
    Delivery,
    DeliveryConflictError,
    StoredTable,
    part_of,
)
from courtcast.sources.tables import read_table
from tests.support.by_hand import reference_elo, is_rated
from tests.support.failures import SimulatedFailure, stopping_before_commit
from tests.support.frames import assert_same_rows, make_df, read_table_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/my [table]", bucket_by=["league"])


def folders_before(season: int, folders: list[str]) -> list[str]:
    return [
        folder
        for folder in folders
        if int(re.search("season=([0-9]+)", folder)[1]) < season
    ]


@contextmanager
def touched_buckets(root: Path) -> Iterator[dict[str, set[str]]]:
    """Yield a dict that is populated on exit with the buckets read or written in each table under `root`."""
    buckets_by_table = defaultdict(set)
    original_scan = StoredTable._scan
    scanned_files = []
    files_before = set(root.rglob("*.parquet"))

    def scan_and_record_files(*args):
        df = original_scan(*args)
        scanned_files.extend(df.inputFiles())
        return df

    with patch.object(StoredTable, "_scan", scan_and_record_files):
        yield buckets_by_table
    for path in [
        *map(Path, scanned_files),
        *set(root.rglob("*.parquet")) - files_before,
    ]:
        buckets_by_table[path.parts[-5]].add("/".join(path.parts[-3:-1]))


@pytest.fixture
def games(spark, odd_dir):
    return read_table(spark, odd_dir, "regular_games")


def test_uncommitted_table_cannot_be_read(table, games):
    with pytest.raises(SimulatedFailure), stopping_before_commit(table.path):
        table.replace(games)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_long_commit_log_finds_deliveries_without_listing_log_directory(spark, table):
    for version in range(1, 121):
        table.log.commit({"number": version}, Delivery(f"día {version}/a-b", "content"))
    log = CommitLog(spark, table.path)
    with patch.object(files, "list_names", wraps=files.list_names) as list_names_spy:
        with patch.object(files, "exists", wraps=files.exists) as exists_spy:
            assert (log.version(), log.current()) == (120, {"number": 120})
        committed = [
            log.has(Delivery(name, "content"))
            for name in ("día 9/a-b", "día 9", "b", "")
        ]
    assert committed == [True, False, False, False]
    assert exists_spy.call_count < 20
    assert log.folder not in [call.args[1] for call in list_names_spy.call_args_list]


def test_failed_delivery_is_not_marked_merged_when_its_version_is_reused(table):
    first = Delivery("first", "a")
    second = Delivery("second", "b")
    with pytest.raises(SimulatedFailure), patch.object(
        files, "publish_bytes", side_effect=SimulatedFailure
    ):
        table.log.commit({}, first)
    table.log.commit({}, second)
    assert (table.has_merged(first), table.has_merged(second)) == (False, True)
    table.log.commit({}, first)
    assert table.has_merged(first)


def test_reusing_delivery_name_with_different_rows_raises_conflict(
    spark, odd_dir, small_dir, tmp_path
):
    first_result = updates.team_stats_incremental(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        updates.team_stats_incremental(spark, odd_dir, str(tmp_path)), first_result
    )
    with pytest.raises(DeliveryConflictError, match="early-season"):
        updates.team_stats_incremental(spark, small_dir, str(tmp_path))


def test_bucketing_is_fixed_at_table_creation(spark, table, games):
    spark.conf.set(BUCKETS_SETTING, "3")
    try:
        table.replace(games)
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    assert table.split_alike(f"{table.path}-derived").parts_of(games) == table.parts_of(
        games
    )
    assert {bucket for _, bucket in table.parts_of(games)} <= {0, 1, 2}
    with pytest.raises(ValueError, match="is split as"):
        StoredTable(spark, table.path, bucket_by=["day_num"]).append(games)


def test_single_row_delivery_reads_and_writes_one_bucket_per_table(
    spark, odd_dir, tmp_path
):
    def open_table(name, bucket_by):
        return StoredTable(spark, f"{tmp_path}/{name}", bucket_by=bucket_by)

    def merge_delivery(name, games, rankings, predictions, results):
        upsert_games(open_table("games", LEAGUE_DAY), {name: games})
        append_new_reports(open_table("reports", LEAGUE_DAY), games, name)
        merge_results(
            open_table("history", ["league"]),
            open_table("ratings", ["league"]),
            games,
            name,
        )
        same_team_games = games.withColumn("l_team_id", F.col("w_team_id"))
        merge_team_stats(
            team_stats_table(spark, f"{tmp_path}/stats"), same_team_games, name
        )
        merge_sliding_form(
            sliding_form_table(spark, f"{tmp_path}/form"), same_team_games, name
        )
        RankingStore(spark, str(tmp_path)).merge(rankings, name)
        ScoreStore(spark, str(tmp_path)).merge(predictions, results, name)

    late_rows = {
        "regular_games": (10**17, "fresh", 2024, 110, 81, 9, 82, 7),
        "ordinal_rankings": ("M", 2024, 133, "AAA", 3, 1),
        "stored_predictions": (10**17, 1, "2023_777_778", 0.5),
        "tourney_games": (10**17, "M", 2023, 140, 777, 70, 778, 60),
    }
    merge_delivery("backlog", *(read_table(spark, odd_dir, name) for name in late_rows))
    with touched_buckets(tmp_path) as buckets_by_table:
        merge_delivery(
            "one row", *(make_df(spark, name, [row]) for name, row in late_rows.items())
        )
    assert {name: len(buckets) for name, buckets in buckets_by_table.items()} == {
        path.name: 1 for path in tmp_path.iterdir()
    }


def test_overwriting_seasons_preserves_other_partitions(table, games):
    table.replace(games)
    snapshot = table.read()
    original_folders = table.folders()
    table.replace(games.where("season = 2024 and league = 'M'"), [2023, 2024])
    assert table.seasons() == [2020, 2021, 2022, 2024]
    assert (
        folders_before(2023, table.folders()) + table.superseded_folders()
        == original_folders
    )
    assert_same_rows(
        table.read(), games.where("season < 2023 or season = 2024 and league = 'M'")
    )
    assert_same_rows(snapshot, games)


def test_upsert_resumes_after_failure_and_accepts_out_of_order_deliveries(
    sql_over, odd_dir, table, games
):
    deliveries = dict(reversed(split_into_deliveries(games, 4).items()))
    with pytest.raises(SimulatedFailure), stopping_before_commit(table.path, after=2):
        upsert_games(table, deliveries)
    assert not table.read().isEmpty()
    upsert_games(table, {**deliveries, "all once more": games})
    assert table.log.version() == 5
    expected = sql_over(odd_dir).query(read_definition("game_corrections_upsert"))
    assert_same_rows(table.read().select(*expected.columns), expected.fetchall())
    assert table.read().select(*games.columns).exceptAll(games).isEmpty()


def test_team_stats_merge_is_idempotent(spark, sql_over, odd_dir, tmp_path, games):
    table = team_stats_table(spark, f"{tmp_path}/my [table]")
    merge_team_stats(table, games.where("day_num <= 100"), "first")
    with pytest.raises(SimulatedFailure), stopping_before_commit(table.path):
        merge_team_stats(table, games.where("day_num > 100"), "second")
    for _ in range(2):
        merge_team_stats(table, games.where("day_num > 100"), "second")
    sql_over(odd_dir).check(
        read_team_stats(table), read_definition("team_stats_incremental")
    )


def test_late_results_are_replayed(spark, tables_dir):
    games = sorted(
        read_table_rows(tables_dir, "regular_games"), key=lambda game: game["game_seq"]
    )
    watermarks, on_time_games, late_team_keys = {}, [], []
    for game in games:
        day = game["season"], game["day_num"]
        watermarks[game["league"]] = max(watermarks.get(game["league"], day), day)
        if day == watermarks[game["league"]]:
            on_time_games.append(game)
        elif is_rated(game):
            late_team_keys += [
                (game["league"], game["season"], game[team_col])
                for team_col in ("w_team_id", "l_team_id")
            ]
    provisional = reference_elo(on_time_games).ratings
    final = reference_elo(games).ratings
    expected = [
        (*key, provisional.get(key), late_team_keys.count(key), elo)
        for key, elo in final.items()
    ]
    assert late_team_keys
    assert_same_rows(updates.elo_late_result_replay(spark, tables_dir), expected)


def test_out_of_range_seasons_share_a_partition_and_are_still_scored(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    empty_games = make_df(spark, "tourney_games", [])
    predictions = make_df(
        spark,
        "stored_predictions",
        [(season, 1, f"{season}_1_2", 0.5) for season in range(5000, 5500)],
    )
    store.merge(predictions, empty_games, "predictions")
    (folder,) = store.predictions.folders()
    store.merge(
        predictions.limit(0),
        make_df(spark, "tourney_games", [(1, "M", 5003, 140, 1, 70, 2, 60)]),
        "result",
    )
    store.merge(
        make_df(spark, "stored_predictions", [(9000, 1, "5003_2_1", 0.0)]),
        empty_games,
        "correction",
    )
    assert set(map(part_of, store.predictions.folders())) == {part_of(folder)}
    assert_same_rows(store.scores.read(), [(1, "M", 5003, 1, 0.0, 0.0)])
