import time
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtcast.core.components import find_connected_components
from courtcast.core.files import is_subpath
from courtcast.core.joins import lookup
from courtcast.core.ordering import latest, add_row_numbers, rank_rows
from courtcast.core.workspace import (
    run_concurrently,
    shuffle_file_cleanup,
    new_scratch_path,
    get_checkpoint_folder,
    create_small_df,
    stage,
)
from courtcast.sources.tables import read_table
from tests.support.frames import (
    LOW_SKEW_THRESHOLD_SETTINGS,
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    counted_jobs,
    get_executed_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    key = F.when(F.col("id") < 10_000, 0).otherwise(F.floor(F.col("id") / 50))
    return spark.range(0, 30_000, 1, 24).select(
        "id", key.alias("key"), F.xxhash64("id").alias("noise")
    )


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert configured_dir in new_scratch_path(spark, "trial")
    assert all(configured_dir in path for path in stage(spark.range(3)).inputFiles())


def test_configured_checkpoint_dir_overrides_spark_context(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpoint_dir = get_checkpoint_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_dir
    assert get_checkpoint_folder(spark) == checkpoint_dir
    assert is_subpath(
        spark, checkpoint_dir, f"file://{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.parametrize(
    ("limit", "fits"), [(2 * 24 + 1000, True), (2 * 24 + 999, False)]
)
def test_lookup_table_byte_size_is_measured_by_the_write_job(spark, limit, fits):
    lookup_df = create_small_df(
        spark, [(1, "é" * 500), (2, None)], "id bigint, text string"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(limit)}
    ), counted_jobs(spark) as get_job_count:
        joined_df = lookup(spark.range(10_000), lookup_df, ["id"])
        assert get_job_count() == 1
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == fits


def test_small_lookup_table_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_large_lookup_table_uses_shuffle_join_with_skew_handling(spark, skewed):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        plan = get_executed_plan(lookup(skewed, skewed.groupBy("key").count(), ["key"]))
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_lookup_works_without_adaptive_execution(spark, small_dir):
    rankings = read_table(spark, small_dir, "ordinal_rankings")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            lookup(
                rankings, rankings.groupBy("league").count(), ["league"], "inner"
            ).count()
            == rankings.count()
        )


def test_latest_preserves_null_values(spark):
    df = create_small_df(
        spark,
        [(1, 5, "old"), (1, 9, None), (2, -1, "only")],
        "key int, seq bigint, value string",
    )
    assert_same_rows(latest(df, ["key"], "seq", ["value"]), [(1, None), (2, "only")])


def test_distributed_row_numbers_match_window_function(spark, skewed):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("noise")))
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert_same_rows(
            add_row_numbers(skewed, ["key"], [F.desc("noise")], "n").select(
                *expected.columns
            ),
            expected,
        )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        numbered_df = add_row_numbers(
            skewed.where("id < 2000"), ["key"], ["noise"], "n"
        )
        rows_before = numbered_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(numbered_df, rows_before)


def test_distributed_ranking_gives_ties_the_same_rank(spark, skewed):
    df = skewed.select(
        "id",
        "key",
        F.pmod("noise", F.when(F.col("key") == 0, 4000).otherwise(3)).alias("value"),
    )
    expected = df.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert_same_rows(rank_rows(df, ["key"], "value", "place"), expected)


@pytest.mark.parametrize(
    "layout", [{}, FORCE_SHUFFLE_SETTINGS], ids=["one task", "many tasks"]
)
def test_connected_components_of_long_chain_star_and_self_loop(spark, layout):
    chain = random.Random(1).sample(range(-500, 500), 400)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("star", 2**62 + 1, leaf) for leaf in range(50)] + [
        ("star", 70, 71),
        ("star", 71, 70),
        ("loop", 1, 1),
    ]
    expected = [("chain", node, min(chain)) for node in chain]
    expected += [("star", node, 0) for node in [*range(50), 2**62 + 1]] + [
        ("star", 70, 70),
        ("star", 71, 70),
    ]
    graph = create_small_df(spark, edges, "name string, a bigint, b bigint")
    with settings(spark, layout):
        assert_same_rows(
            find_connected_components(graph, ["name"], "a", "b"),
            [row for row in expected if row[1] != row[2]],
        )


def test_connected_components_without_grouping_keys(spark):
    graph = create_small_df(
        spark, [(5, -(2**63)), (9, 5), (7, 8)], "a bigint, b bigint"
    )
    assert_same_rows(
        find_connected_components(graph, [], "a", "b"),
        [(5, -(2**63)), (9, -(2**63)), (8, 7)],
    )


def test_cleanup_removes_shuffle_files_after_staging(spark):
    def list_shuffle_files() -> set[str]:
        listing = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {path for path in listing.split("\n") if path.endswith(".data")}

    files_before = list_shuffle_files()
    with shuffle_file_cleanup(spark):
        staged_df = stage(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert staged_df.count() == 1000
