"""Mix data sources according to target weights that change over the course of training.

A source's schedule is a piecewise linear function, given as weights at evenly spaced times from 0 to 1. Its integral
determines the source's share of the budget. Documents are sampled from each source in a seeded order that repeats every
epoch, and each is assigned a training position by inverting the schedule's cumulative distribution function (CDF).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.ordering import add_row_numbers
from courtcast.core.workspace import stage
from courtcast.llm.corpus import wrap_row, unwrap_row
from courtcast.llm.expressions import bind, prefix_scan

# Anneal from a uniform mix to a skewed one, with mean weights of 3, 1 and 2.
ANNEALING_SCHEDULES = ((2.0, 4.0), (2.0, 0.0), (2.0, 2.0))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget` times the corpus size, with each document used at most `max_epochs` times.

    Running totals are computed in `strata` independent hash buckets per source, to spread large sources across tasks.
    """

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 42
    strata: int = 4096


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = ANNEALING_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin, as a `weights` column, to the sources sorted by code point with nulls last."""
    sources = add_row_numbers(
        documents.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    schedule_idx = ((F.col("place") - 1) % len(schedules)).cast("int")
    return sources.select(
        "source",
        F.lit([list(weights) for weights in schedules])[schedule_idx].alias("weights"),
    )


def plan_mix(
    documents: DataFrame,
    size: Column,
    schedules: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and the training `positions` (0 to 1) to every row.

    `schedules` has one row per `source`, with two or more non-negative `weights`. Targets are proportional to the mean
    weights and capped at `max_epochs` times the source's size; any excess is redistributed by weight. Documents are
    never split, so a source deviates from its target by at most half a document.

    A null source is treated as its own source, sources with no schedule or zero weight are not sampled, and a null size
    counts as 0. Rows within a source are ordered deterministically by a hash of doc_id and size; rows that tie on both
    are placed consecutively.
    """
    plan = _build_plan(documents, size, schedules, settings)
    return unwrap_row(
        plan, **{name: F.col(name) for name in plan.columns if name != "row"}
    )


def mix_documents(
    documents: DataFrame,
    size: Column,
    schedules: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, exploded to one per `position` and range-sorted by it."""
    exploded = _build_plan(documents, size, schedules, settings).select(
        "row", F.explode("positions").alias("position")
    )
    return unwrap_row(exploded, position=F.col("position")).orderBy(
        "position", "doc_id"
    )


def _source_key() -> Column:
    """Encode the source as a non-null key, so that joins and windows on it share one shuffle."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source")


def _build_plan(
    documents: DataFrame, size: Column, schedules: DataFrame, settings: MixSettings
) -> DataFrame:
    df = documents.select(
        wrap_row(),
        _source_key(),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    size = F.col("size")
    row_hash = F.xxhash64("row.doc_id", "size", F.lit(settings.seed))
    df = df.select(
        "*",
        row_hash.alias("draw"),
        F.pmod(row_hash, F.lit(settings.strata)).alias("stratum"),
    )
    strata = stage(df.groupBy("source", "stratum").agg(F.sum(size).alias("size")))
    targets = _compute_source_targets(
        strata.groupBy("source").agg(F.sum(size).alias("source_size")),
        schedules,
        settings,
    )
    stratum_offset = (
        F.sum(size).over(Window.partitionBy("source").orderBy("stratum")) - size
    )
    offsets = stage(
        strata.select("source", "stratum", stratum_offset.alias("before")).join(
            targets, "source"
        )
    )
    stratum_window = Window.partitionBy("source", "stratum").orderBy(
        "draw", "row.doc_id"
    )
    midpoint = (
        F.col("before")
        + F.sum(size).over(stratum_window.rowsBetween(Window.unboundedPreceding, 0))
        - size / 2
    )
    with_midpoints = df.join(offsets, ["source", "stratum"], "left").withColumn(
        "middle", midpoint
    )
    epoch_offsets = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(settings.max_epochs)
        )
    )
    target = F.col("target")
    sampled_offsets = F.filter(epoch_offsets, lambda offset: offset < target)
    positions = F.transform(
        sampled_offsets,
        lambda offset: _invert_schedule_cdf(
            offset / target, F.col("weights"), F.col("demand")
        ),
    )
    sampled_size = (size * F.size(sampled_offsets)).alias("taken")
    return with_midpoints.select(
        "row", size, "source_size", target, sampled_size, positions.alias("positions")
    )


def _integrate_schedule(weights: Column) -> Column:
    """Return the cumulative area under a schedule from time 0 to each of its points."""
    num_segments = F.size(weights) - 1
    areas = F.transform(
        weights,
        lambda weight, i: F.when(i == 0, 0.0).otherwise(
            (weights[i - 1] + weight) / 2 / num_segments
        ),
    )
    is_valid = (num_segments > 0) & F.forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    error = F.raise_error(
        F.lit("A schedule needs two or more finite weights that are not negative")
    )
    return F.when(is_valid, prefix_scan(areas, operator.add)).otherwise(error)


def _invert_schedule_cdf(
    fraction: Column, weights: Column, cum_areas: Column
) -> Column:
    """Return the time at which a schedule reaches `fraction` of its total area, by solving a quadratic in one segment."""
    num_segments = F.size(weights) - 1
    target_area = fraction * cum_areas[num_segments]

    def solve_segment(segment: Column) -> Column:
        remainder = (target_area - cum_areas[segment]) * num_segments
        w0 = weights[segment]
        w1 = weights[segment + 1]
        weight_at_root = F.sqrt(
            F.greatest(w0 * w0 + 2 * (w1 - w0) * remainder, F.lit(0.0))
        )
        return (
            segment
            + F.coalesce(F.try_divide(2 * remainder, w0 + weight_at_root), F.lit(0.0))
        ) / num_segments

    return bind(
        F.least(
            F.size(F.filter(cum_areas, lambda area: area <= target_area)), num_segments
        )
        - 1,
        solve_segment,
    )


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute per-source targets, raising the size per unit of weight until uncapped sources absorb the excess."""
    weights = F.max(F.col("weights").cast("array<double>")).alias("weights")
    integrals = (
        schedules.groupBy(_source_key())
        .agg(weights)
        .withColumn("demand", _integrate_schedule(F.col("weights")))
    )
    sources = stage(sizes.join(integrals, "source", "left"))
    weight = F.coalesce(F.element_at("demand", -1), F.lit(0.0))
    cap = F.col("source_size") * float(settings.max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum(
            settings.budget * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale
