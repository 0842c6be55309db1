"""Incrementally maintained scores for prediction runs. Predictions and results may arrive in any order.

Scores are stored as sums. Each delivery retracts the previous contributions of its matchups and adds the updated ones,
so it writes only its own deltas and never re-aggregates a league's games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.joins import prepare_lookup_table
from courtcast.core.workspace import checkpoint, run_concurrently
from courtcast.functions.identifiers import unordered_pair
from courtcast.functions.numeric import clamp
from courtcast.incremental.increments import IncrementalTable
from courtcast.operators.evaluation import score_games
from courtcast.operators.runs import (
    MATCHUP_KEY,
    get_latest_predictions,
    filter_valid_predictions,
)
from courtcast.sources.stored import Delivery, DeliveryConflictError, resolve_delivery

# A matchup id can contain any number as its season. Out-of-range seasons are partitioned under the nearest bound.
EARLIEST_YEAR, LATEST_YEAR = 1900, 2100

_TEAM_PAIR_KEY = ["low_team_id", "high_team_id"]
_RUN_SEASON_KEY = ["run_id", "league", "season"]
_METRIC_ERROR_COLUMNS = {"brier": "squared_error", "log_loss": "log_loss"}
# Unlike doubles, decimals cancel exactly when a score is retracted.
_EXACT_DECIMAL_TYPE = "decimal(28, 18)"


class ScoreStore:
    """Stores scores and both inputs, since either may arrive first and a later prediction replaces a scored one."""

    def __init__(self, spark: SparkSession, path: str):
        self.predictions = IncrementalTable(
            spark,
            f"{path}/predictions",
            _TEAM_PAIR_KEY,
            _get_latest_predictions,
            _restore_season,
        )
        self.results = IncrementalTable(spark, f"{path}/results", _TEAM_PAIR_KEY)
        self.scores = IncrementalTable(
            spark,
            f"{path}/scores",
            ["run_id", "league"],
            _sum_error_terms,
            _compute_mean_metrics,
        )

    def merge(
        self, predictions: DataFrame, tourney_games: DataFrame, delivery: Delivery | str
    ) -> None:
        """Apply a delivery's score deltas, then store its rows. Retry an interrupted delivery before any other."""
        delivery = resolve_delivery(delivery, predictions, tourney_games)
        new_predictions = checkpoint(
            get_latest_predictions(filter_valid_predictions(predictions))
        )
        new_results = tourney_games.withColumns(
            unordered_pair("w_team_id", "l_team_id")
        )
        if not self.scores.has_merged(delivery):
            if (
                len(
                    {
                        table.log.version()
                        for table in (self.scores, self.predictions, self.results)
                    }
                )
                > 1
            ):
                raise DeliveryConflictError(
                    f"A delivery to {self.scores.path} was stopped; offer it again first"
                )
            self.scores.append(
                self._corrections(new_predictions, new_results), delivery
            )
        writes = [
            lambda: self.predictions.append(_clamp_season(new_predictions), delivery),
            lambda: self.results.append(new_results, delivery),
        ]
        run_concurrently(new_predictions.sparkSession, writes)

    def _corrections(
        self, new_predictions: DataFrame, new_results: DataFrame
    ) -> DataFrame:
        if not self.scores.exists():
            return _compute_error_terms(new_predictions, new_results, 1)
        matchups = prepare_lookup_table(
            new_predictions.select(*MATCHUP_KEY)
            .union(new_results.select(*MATCHUP_KEY))
            .distinct()
        )

        def read_existing(table: IncrementalTable, filed: DataFrame) -> DataFrame:
            return checkpoint(
                table.read(table.parts_of(filed)).join(
                    matchups, MATCHUP_KEY, "left_semi"
                )
            )

        reads = [
            lambda: read_existing(self.predictions, _clamp_season(matchups)),
            lambda: read_existing(self.results, matchups),
        ]
        old_predictions, old_results = run_concurrently(
            new_predictions.sparkSession, reads
        )
        updated_terms = _compute_error_terms(
            get_latest_predictions(old_predictions.unionByName(new_predictions)),
            old_results.unionByName(new_results),
            1,
        )
        return updated_terms.union(
            _compute_error_terms(old_predictions, old_results, -1)
        )


def _compute_error_terms(
    predictions: DataFrame, games: DataFrame, sign: int
) -> DataFrame:
    errors = (
        (sign * F.col(name)).cast(_EXACT_DECIMAL_TYPE).alias(name)
        for name in _METRIC_ERROR_COLUMNS.values()
    )
    return score_games(predictions, games).select(
        *_RUN_SEASON_KEY, F.lit(sign).alias("games"), *errors
    )


def _sum_error_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_RUN_SEASON_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("games", *_METRIC_ERROR_COLUMNS.values())
        )
    )


def _compute_mean_metrics(totals: DataFrame) -> DataFrame:
    means = (
        (F.col(total).cast("double") / F.col("games")).alias(name)
        for name, total in _METRIC_ERROR_COLUMNS.items()
    )
    return totals.select(*_RUN_SEASON_KEY, "games", *means)


def _get_latest_predictions(filed: DataFrame) -> DataFrame:
    return _clamp_season(get_latest_predictions(_restore_season(filed)))


def _clamp_season(rows: DataFrame) -> DataFrame:
    season = F.col("season")
    return rows.withColumns(
        {"stated_season": season, "season": clamp(season, EARLIEST_YEAR, LATEST_YEAR)}
    )


def _restore_season(rows: DataFrame) -> DataFrame:
    return rows.drop("season").withColumnRenamed("stated_season", "season")
