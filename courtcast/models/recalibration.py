"""Isotonic recalibration: fit a non-decreasing mapping from predicted probabilities to observed win rates per run.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. A run with many distinct
probabilities is therefore split into bounded ranges that are pooled independently. The resulting steps are pooled
recursively until they fit in one task or are strictly increasing. Alternate passes offset the boundaries by half a
range, so that every adjacent pair is eventually compared.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table, with_prefix
from courtcast.core.ordering import add_row_numbers
from courtcast.core.workspace import checkpoint

MAX_POINTS_PER_TASK = 100_000

_NUM_SLICES = 256
_POOLED_SCHEMA = "run_id bigint, pred double, games bigint, wins bigint, step_pred double, calibrated double"


def recalibrate(scores: DataFrame, task_points: int = MAX_POINTS_PER_TASK) -> DataFrame:
    """Return the game count, win count and least-squares calibrated probability for each run and distinct `pred`.

    `task_points` caps the number of distinct probabilities pooled at once. It does not affect the result.
    """
    if task_points < 2:
        raise ValueError("Pooling needs at least two points in a task")
    points = scores.groupBy("run_id", "pred").agg(
        F.count("*").alias("games"), F.sum("outcome").alias("wins")
    )
    return _calibrate_points(points, task_points)


def _calibrate_points(
    points: DataFrame, task_points: int, previous_sizes: tuple[int, ...] = ()
) -> DataFrame:
    points = checkpoint(points)
    max_run_size, total_size = (
        points.groupBy("run_id").count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_run_size or 0) <= task_points:
        return (
            points.groupBy("run_id")
            .applyInArrow(_pool_range, _POOLED_SCHEMA)
            .drop("step_pred")
        )
    if previous_sizes[-2:] == (total_size, total_size):
        return points.withColumn("calibrated", F.col("wins") / F.col("games"))
    offset = len(previous_sizes) % 2 * (task_points // 2)
    numbered = add_row_numbers(points, ["run_id"], ["pred"], "place")
    ranges = numbered.withColumn(
        "range", F.floor((F.col("place") + offset) / task_points)
    ).groupBy("run_id", "range")
    pooled = checkpoint(
        ranges.applyInArrow(_pool_range, _POOLED_SCHEMA).drop("calibrated")
    )
    agg_exprs = F.sum("games").alias("games"), F.sum("wins").alias("wins")
    steps = pooled.groupBy("run_id", F.col("step_pred").alias("pred")).agg(*agg_exprs)
    calibrated_steps = _calibrate_points(
        steps, task_points, (*previous_sizes, total_size)
    )
    step_lookup = calibrated_steps.selectExpr(
        "run_id", "pred as step_pred", "calibrated"
    )
    return lookup(pooled, step_lookup, ["run_id", "step_pred"], "inner").drop(
        "step_pred"
    )


def build_calibration_steps(calibrated: DataFrame) -> DataFrame:
    """Summarize each run's calibration as steps that map predictions in [`from_pred`, `to_pred`] to `calibrated`."""
    steps = calibrated.groupBy("run_id", "calibrated").agg(
        F.min("pred").alias("from_pred"),
        F.max("pred").alias("to_pred"),
        F.sum("games").alias("games"),
    )
    return steps.select("run_id", "from_pred", "to_pred", "games", "calibrated")


def apply_calibration(predictions: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `calibrated` from the run's last step starting at or below `pred`, falling back to its first step.

    The value is null if the run has no steps or `pred` is outside [0, 1]. This is a binned range join: each step is
    exploded into every slice of [0, 1] it overlaps, so a prediction is only compared with the steps in its own slice.
    """
    window = Window.partitionBy("run_id").orderBy("from_pred")
    start = F.when(F.row_number().over(window) == 1, 0.0).otherwise(F.col("from_pred"))
    ranges = steps.select(
        "run_id",
        "calibrated",
        start.alias("start"),
        F.lead("from_pred").over(window).alias("end"),
    )
    slices = F.sequence(
        F.floor(F.col("start") * _NUM_SLICES),
        F.floor(F.coalesce("end", F.lit(1.0)) * _NUM_SLICES),
    )
    step_lookup = prepare_lookup_table(
        with_prefix(
            ranges.withColumn("slice", F.explode(slices)), "step_", ["calibrated"]
        )
    )
    pred = F.when(F.col("pred").between(0.0, 1.0), F.col("pred"))
    join_conditions = [
        F.col("run_id") == F.col("step_run_id"),
        F.floor(pred * _NUM_SLICES) == F.col("step_slice"),
        pred >= F.col("step_start"),
        F.isnull("step_end") | (pred < F.col("step_end")),
    ]
    return predictions.join(step_lookup, join_conditions, "left").select(
        *predictions.columns, "calibrated"
    )


def _pool_range(points: pa.Table) -> pa.Table:
    """Apply PAVA to a contiguous range of one run's points, adding the first `pred` and win rate of each point's step."""
    points = points.select(["run_id", "pred", "games", "wins"]).sort_by("pred")
    steps: list[tuple[int, int, int, float]] = []
    for start, games, wins in zip(
        *(points[name].to_numpy().tolist() for name in ("pred", "games", "wins"))
    ):
        num_points = 1
        # Compare win rates by integer cross-multiplication, so floating-point error cannot affect merging.
        while steps and steps[-1][0] * games >= wins * steps[-1][1]:
            prev_wins, prev_games, prev_num_points, start = steps.pop()
            wins = wins + prev_wins
            games = games + prev_games
            num_points = num_points + prev_num_points
        steps.append((wins, games, num_points, start))
    step_starts, win_rates = [], []
    for wins, games, num_points, start in steps:
        step_starts += [start] * num_points
        win_rates += [wins / games] * num_points
    with_steps = points.append_column("step_pred", pa.array(step_starts, pa.float64()))
    return with_steps.append_column("calibrated", pa.array(win_rates, pa.float64()))
