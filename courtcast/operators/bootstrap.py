"""Paired bootstrap test of whether a run outperforms its baseline on the games both scored.

The bootstrap is exact even though a run's games are partitioned into blocks: each resample's n draws are allocated to
the blocks by a multinomial draw, and each block then samples its share independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import stage
from courtcast.functions.numeric import snap_to_zero
from courtcast.operators.runs import get_baseline_pairs

GAMES_PER_BLOCK = 200_000

_RUN_COLUMNS = ["run_id", "baseline_run_id", "games"]


def run_significance(
    runs: DataFrame,
    scores: DataFrame,
    resamples: int = 1000,
    seed: int = 42,
    block_games: int = GAMES_PER_BLOCK,
) -> DataFrame:
    """For each run with a baseline, return the shared game count, Brier score minus the baseline's, and its 95% CI."""
    diffs = stage(
        _compute_error_diffs(
            runs, stage(scores.select("run_id", "game_seq", "squared_error"))
        )
    )
    with_counts = lookup(
        diffs, diffs.groupBy("run_id").agg(F.count("*").alias("games")), ["run_id"]
    )
    block = F.pmod(F.xxhash64("game_seq"), F.ceil(F.col("games") / block_games)).alias(
        "block"
    )
    sorted_diffs = F.sort_array(F.collect_list("gap")).alias("gaps")
    blocks = stage(
        with_counts.groupBy(*_RUN_COLUMNS, block).agg(
            sorted_diffs, F.count("*").alias("size"), F.sum("gap").alias("total")
        )
    )
    allocate = partial(_allocate_draws, resamples=resamples, seed=seed)
    block_sizes = blocks.select("run_id", "block", "size").groupBy("run_id")
    draws = block_sizes.applyInArrow(
        lambda table: allocate(table),
        "run_id bigint, block bigint, draws array<bigint>",
    )
    block_totals = blocks.join(draws, ["run_id", "block"]).mapInArrow(
        partial(_resample, seed=seed), "run_id bigint, resample bigint, total double"
    )
    resampled = block_totals.groupBy("run_id", "resample").agg(
        F.sum("total").alias("total")
    )
    bounds = resampled.groupBy("run_id").agg(
        F.percentile("total", [0.025, 0.975]).alias("bounds")
    )
    sums = {
        "brier_gap": F.col("total"),
        "gap_low": F.get("bounds", 0),
        "gap_high": F.get("bounds", 1),
    }
    observed = (
        blocks.groupBy(*_RUN_COLUMNS)
        .agg(F.sum("total").alias("total"))
        .join(bounds, "run_id")
    )
    return observed.select(
        *_RUN_COLUMNS,
        *(
            snap_to_zero(total / F.col("games")).alias(name)
            for name, total in sums.items()
        ),
    )


def _compute_error_diffs(runs: DataFrame, errors: DataFrame) -> DataFrame:
    baselines = errors.toDF("baseline_run_id", "game_seq", "baseline_error")
    paired = lookup(errors, get_baseline_pairs(runs), ["run_id"], "inner").join(
        baselines, ["baseline_run_id", "game_seq"]
    )
    return paired.selectExpr(
        "run_id", "baseline_run_id", "game_seq", "squared_error - baseline_error as gap"
    )


def _create_rng(*seed_parts: int) -> np.random.Generator:
    return np.random.default_rng([part % 2**64 for part in seed_parts])


def _allocate_draws(blocks: pa.Table, resamples: int, seed: int) -> pa.Table:
    blocks = blocks.sort_by("block")
    sizes = blocks["size"].to_numpy()
    draws = _create_rng(seed, blocks["run_id"][0].as_py(), -1).multinomial(
        sizes.sum(), sizes / sizes.sum(), resamples
    )
    return blocks.drop_columns("size").append_column(
        "draws", pa.array(list(draws.T), pa.list_(pa.int64()))
    )


def _resample(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run_id, block_id, diffs, draws in zip(
            *batch.select(["run_id", "block", "gaps", "draws"]).columns
        ):
            rng, values = (
                _create_rng(seed, run_id.as_py(), block_id.as_py()),
                diffs.values.to_numpy(),
            )
            totals = [rng.choice(values, count).sum() for count in draws.as_py()]
            resample_ids = np.arange(len(totals))
            yield pa.record_batch(
                {
                    "run_id": pa.repeat(run_id, len(totals)),
                    "resample": resample_ids,
                    "total": totals,
                }
            )
