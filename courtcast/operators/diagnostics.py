"""Model feature diagnostics: single-feature baselines, pairwise correlations and drift."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import checkpoint, create_small_df
from courtcast.functions.numeric import snap_to_zero, nan_to_null
from courtcast.operators.pairs import DIFF_FEATURES, MODEL_FEATURES
from courtcast.sources.tables import LEAGUE_SEASON_KEY

# Single-feature baselines: 1 if the team with the higher value is the predicted winner, -1 if the lower.
BASELINE_FEATURE_SIGNS = {
    "elo": 1,
    "win_rate": 1,
    "net_rating": 1,
    "seed": -1,
    "ordinal_rank_mean": -1,
}


def baseline_backtest(pairs: DataFrame) -> DataFrame:
    """Compute each single-feature baseline's accuracy on the `training_pairs`, per league and season."""
    signed_diffs = [
        (sign * F.col(name)).alias(name)
        for name, sign in BASELINE_FEATURE_SIGNS.items()
    ]
    picks = pairs.unpivot(LEAGUE_SEASON_KEY, signed_diffs, "feature_name", "lead")
    num_correct = F.count_if(F.col("lead") > 0)
    num_incorrect = F.count_if(F.col("lead") < 0)
    return picks.groupBy(*LEAGUE_SEASON_KEY, "feature_name").agg(
        num_correct.alias("right_picks"),
        num_incorrect.alias("wrong_picks"),
        F.count_if(F.col("lead") == 0).alias("undecided"),
        F.try_divide(num_correct, num_correct + num_incorrect).alias("accuracy"),
    )


def feature_correlations(training_set: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations across the features and label; null if either column is constant."""
    columns = sorted([*MODEL_FEATURES, "label"])
    df = checkpoint(training_set.select(*columns))
    row_count, *has_variance = df.agg(
        F.count("*"), *(F.min(name) < F.max(name) for name in columns)
    ).first()
    varying_cols = [name for name, flag in zip(columns, has_variance) if flag]
    correlations = {}
    if len(varying_cols) > 1:
        vectors = df.select(
            array_to_vector(F.array(*varying_cols).cast("array<double>")).alias(
                "values"
            )
        )
        matrix = Correlation.corr(vectors, "values").first()[0]
        correlations = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(varying_cols), 2)
        }
    rows = [
        (a, b, row_count, correlations.get((a, b))) for a, b in combinations(columns, 2)
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    report = create_small_df(df.sparkSession, rows, schema)
    return report.withColumn(
        "correlation", snap_to_zero(nan_to_null(F.col("correlation")))
    )


def feature_drift(team_features: DataFrame) -> DataFrame:
    """Compute drift per league and feature as the z-score of the latest season's mean against earlier seasons' values."""
    features = checkpoint(team_features.select(*LEAGUE_SEASON_KEY, *DIFF_FEATURES))
    latest_seasons = features.groupBy("league").agg(F.max("season").alias("newest"))
    flagged = lookup(features, latest_seasons, ["league"]).withColumn(
        "is_current", F.col("season") == F.col("newest")
    )
    unpivoted = flagged.unpivot(
        ["league", "is_current"], list(DIFF_FEATURES), "feature_name", "value"
    )
    current = F.when(F.col("is_current"), F.col("value"))
    history = F.when(~F.col("is_current"), F.col("value"))
    history_std = snap_to_zero(F.stddev_samp(history))
    return unpivoted.groupBy("league", "feature_name").agg(
        F.count(current).alias("current_rows"),
        F.count(history).alias("history_rows"),
        snap_to_zero(F.avg(current)).alias("current_mean"),
        snap_to_zero(F.avg(history)).alias("history_mean"),
        history_std.alias("history_std"),
        snap_to_zero(F.try_divide(F.avg(current) - F.avg(history), history_std)).alias(
            "drift"
        ),
    )
