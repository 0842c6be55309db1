"""Summarise, blend and compare stored prediction runs by matchup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import prepare_lookup_table
from courtcast.core.ordering import latest
from courtcast.functions.identifiers import unordered_pair
from courtcast.functions.numeric import (
    finite_or_null,
    nan_to_null,
    percentile_estimates,
)
from courtcast.functions.probability import BlendSettings
from courtcast.operators.matchups import filter_valid_matchups

MODEL_PAIR_KEY = ["primary_run_id", "secondary_run_id"]
MATCHUP_KEY = ["season", "low_team_id", "high_team_id"]


def summary_aggregates() -> list[Column]:
    """Return aggregates for row count, null or non-finite count, and the mean and stddev of finite predictions."""
    finite_pred = finite_or_null(F.col("pred"))
    return [
        F.count("*").alias("row_count"),
        F.count_if(finite_pred.isNull()).alias("missing_count"),
        F.avg(finite_pred).alias("mean_pred"),
        F.stddev_samp(finite_pred).alias("std_pred"),
    ]


def prediction_summary(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute `summary_aggregates` for every run that appears in `runs` or `predictions`."""
    summaries = predictions.groupBy("run_id").agg(*summary_aggregates())
    return (
        runs.select("run_id")
        .join(summaries, "run_id", "full")
        .fillna(0, ["row_count", "missing_count"])
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a well-formed id and a probability in [0, 1], adding team ids and `MATCHUP_KEY` columns."""
    valid = filter_valid_matchups(predictions.where(F.col("pred").between(0.0, 1.0)))
    return valid.withColumns(unordered_pair("team1_id", "team2_id"))


def get_model_pairs(runs: DataFrame) -> DataFrame:
    """Pair each primary run with every secondary run that shares its baseline."""
    primary, secondary = (
        runs.where(F.col("run_kind") == kind).select(
            "baseline_run_id", F.col("run_id").alias(f"{kind}_run_id")
        )
        for kind in ("primary", "secondary")
    )
    return primary.join(secondary, "baseline_run_id").select(*MODEL_PAIR_KEY)


def get_baseline_pairs(runs: DataFrame) -> DataFrame:
    """Return run_id and baseline_run_id for each run whose baseline exists in `runs`."""
    baselines = runs.select(F.col("run_id").alias("baseline_run_id"))
    return runs.join(baselines, "baseline_run_id", "left_semi").select(
        "run_id", "baseline_run_id"
    )


def align_run_predictions(
    pairs: DataFrame, predictions: DataFrame, key: str = "matchup_id"
) -> DataFrame:
    """Align the predictions of the two runs in each row of `pairs` by `key`.

    Returns first_pred and second_pred, taken from each run's latest row for the key, and the presence flags in_first
    and in_second. Rows are tagged with their run pairs and then aggregated, so deduplication and alignment share one
    shuffle, which excludes rows from unrelated runs.
    """
    first_col, second_col = pairs.columns
    roles = pairs.withColumn("is_first", F.explode(F.lit([True, False])))
    roles = roles.withColumn(
        "member",
        F.when(F.col("is_first"), F.col(first_col)).otherwise(F.col(second_col)),
    )
    keyed = predictions.where(F.col(key).isNotNull()).withColumnRenamed(
        "run_id", "member"
    )
    aggregates = []
    for role, has_role in (
        ("first", F.col("is_first")),
        ("second", ~F.col("is_first")),
    ):
        latest_pred = F.max_by("pred", F.when(has_role, F.col("row_seq")))
        aggregates += [
            latest_pred.alias(f"{role}_pred"),
            F.bool_or(has_role).alias(f"in_{role}"),
        ]
    return (
        keyed.join(prepare_lookup_table(roles), "member")
        .groupBy(first_col, second_col, key)
        .agg(*aggregates)
    )


def blend_and_clip(
    runs: DataFrame, predictions: DataFrame, blend: BlendSettings = BlendSettings()
) -> DataFrame:
    """Blend predictions for matchups present in both runs of a model pair, returning null unless both are finite."""
    matched = align_run_predictions(get_model_pairs(runs), predictions).where(
        "in_first and in_second"
    )
    pred = blend.apply(
        finite_or_null(F.col("first_pred")), finite_or_null(F.col("second_pred"))
    )
    return matched.select(*MODEL_PAIR_KEY, "matchup_id", pred.alias("pred"))


def prediction_changes(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the matchups each run added, removed or changed relative to its baseline, ignoring row order."""
    pred = nan_to_null(F.col("first_pred"))
    baseline_pred = nan_to_null(F.col("second_pred"))
    change_kind = (
        F.when(~F.col("in_second"), "added")
        .when(~F.col("in_first"), "removed")
        .when(~pred.eqNullSafe(baseline_pred), "changed")
    )
    aligned = align_run_predictions(get_baseline_pairs(runs), predictions)
    return aligned.where(change_kind.isNotNull()).select(
        *("run_id", "matchup_id"),
        change_kind.alias("change_kind"),
        pred.alias("pred"),
        baseline_pred.alias("baseline_pred"),
        F.abs(pred - baseline_pred).alias("abs_diff"),
    )


def prediction_gap_quantiles(
    runs: DataFrame, predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of each run's absolute differences from its baseline."""
    diff = F.abs(
        finite_or_null(F.col("first_pred")) - finite_or_null(F.col("second_pred"))
    )
    diffs = (
        align_run_predictions(get_baseline_pairs(runs), predictions)
        .select("run_id", diff.alias("gap"))
        .dropna()
    )
    summary = diffs.groupBy("run_id").agg(
        F.count("*").alias("gap_count"),
        F.max("gap").alias("max_gap"),
        percentile_estimates("gap", percentiles).alias("estimates"),
    )
    return summary.select("*", F.inline("estimates")).select(
        "run_id", "pct", "gap_count", "max_gap", "estimate"
    )


def prediction_symmetry(predictions: DataFrame) -> DataFrame:
    """Compute the prediction sum and symmetrised probability for matchups that a run predicts in both team orders."""
    low_first, high_first = (
        F.max_by("pred", F.when(F.col("team1_id") == F.col(team_col), F.col("row_seq")))
        for team_col in ("low_team_id", "high_team_id")
    )
    by_matchup = (
        filter_valid_predictions(predictions)
        .where("team1_id != team2_id")
        .groupBy("run_id", *MATCHUP_KEY)
    )
    symmetry = by_matchup.agg(
        low_first.alias("pred_low_first"),
        high_first.alias("pred_high_first"),
        (low_first + high_first).alias("pred_sum"),
        ((low_first + (1 - high_first)) / 2).alias("symmetric_pred"),
    )
    return symmetry.where(F.col("pred_sum").isNotNull())


def get_latest_predictions(valid_predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per run and `MATCHUP_KEY`, regardless of team order.

    Can also be applied to a union of its own outputs to merge them.
    """
    return latest(
        valid_predictions,
        ["run_id", *MATCHUP_KEY],
        "row_seq",
        ["row_seq", "team1_id", "pred"],
    )
