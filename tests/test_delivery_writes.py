"""Check that large batches are written without a copy or shuffle, and that small partitions still produce few files."""

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from courtcast.incremental.increments import IncrementalTable
from courtcast.operators import elo, elo_replay
from courtcast.streaming.runner import read_file_stream
from courtcast.streaming.streams import stream_elo_ratings
from tests.support.by_hand import reference_elo
from tests.support.frames import (
    make_arrow_table,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows_to_dicts,
)


def results(game_seqs: range) -> list[tuple]:
    return [
        (
            n,
            "MW"[n % 2],
            2024,
            n % 130,
            n % 50,
            61 + n % 9,
            50 + n % 47,
            60,
            "HAN"[n % 3],
        )
        for n in game_seqs
    ]


def test_large_batches_are_written_without_copy_or_shuffle(spark, tmp_path):
    games = rows_to_dicts("regular_games", results(range(50_000)))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(2):
        pq.write_table(
            make_arrow_table("regular_games", games[i * 25_000 :][:25_000]),
            input_dir / f"{i}.parquet",
        )
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        if "game_seq" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        ratings = stream_elo_ratings(
            read_file_stream(spark, str(input_dir), "regular_games", 1),
            f"{tmp_path}/live",
        ).result()
    assert ["Exchange" in plan for plan in plans] == [False, False]
    assert_same_rows(ratings, reference_elo(games).rows())
    history = IncrementalTable(spark, f"{tmp_path}/live/rated_games", ["league"])
    assert_same_rows(
        history.read().select("game_seq"), [(game["game_seq"],) for game in games]
    )
    assert len(history.folders()) == len(history.parts_of(history.read()))


def test_small_input_partitions_are_written_as_one_file_per_table_partition(
    spark, tmp_path
):
    table = IncrementalTable(spark, str(tmp_path), ["id"], reread=True)
    df = spark.range(0, 30_000, 1, 6).selectExpr("id", "2023 + id % 2 as season")
    table.append(df)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.folders())
    assert_same_rows(table.read(), df)


def test_league_seasons_are_collected_from_preaggregated_counts(spark):
    with patch.object(
        elo_replay, "checkpoint", wraps=elo_replay.checkpoint
    ) as checkpoint_spy:
        elo.elo_ratings(make_df(spark, "regular_games", results(range(100))))
    *_, scan_stage_plan = get_executed_plan(checkpoint_spy.call_args.args[0]).split(
        "Exchange"
    )
    assert "partial_count" in scan_stage_plan and "collect_set" not in scan_stage_plan
