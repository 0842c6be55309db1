"""An incrementally maintained ranking consensus whose closing window advances as newer rankings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table
from courtcast.operators.rankings import (
    CLOSING_WINDOW_DAYS,
    consensus_from_totals,
    aggregate_daily_ranks,
    compute_rank_terms,
)
from courtcast.sources.stored import Delivery, StoredTable, resolve_delivery
from courtcast.sources.tables import LEAGUE_SEASON_KEY


class RankingStore:
    """Daily rank totals and the derived consensus, bucketed by league because windows advance per league."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = StoredTable(spark, f"{path}/rank_totals", bucket_by=["league"])
        self.consensus = self.totals.split_alike(f"{path}/ranking_consensus")

    def merge(self, rankings: DataFrame, delivery: Delivery | str) -> None:
        """Merge a delivery of rankings into the daily totals and recompute the consensus for the affected partitions.

        Windows only move forward, so expired days are dropped permanently and a team-season never has more than 31
        rows of totals.
        """
        delivery = resolve_delivery(delivery, rankings)
        if self.consensus.has_merged(delivery):
            return
        self.totals.merge(
            compute_rank_terms(rankings),
            lambda df: aggregate_daily_ranks(_filter_to_closing_window(df)),
            delivery,
        )
        partitions = self.totals.parts_of(rankings)
        self.consensus.replace(
            consensus_from_totals(self.totals.read(partitions)), partitions, delivery
        )


def _filter_to_closing_window(df: DataFrame) -> DataFrame:
    """Filter like `recent_rankings`, joining on league only for days where a season's league windows differ."""
    day = F.col("ranking_day_num")
    window_start = F.col("opens")
    windows = prepare_lookup_table(
        df.groupBy(*LEAGUE_SEASON_KEY).agg(
            (F.max(day) - CLOSING_WINDOW_DAYS).alias("opens")
        )
    )
    season_bounds = windows.groupBy("season").agg(
        F.min(window_start).alias("earliest"), F.max(window_start).alias("latest")
    )
    with_bounds = lookup(
        df.where(F.col("league").isNotNull()), season_bounds, ["season"], "inner"
    )
    in_all_windows = with_bounds.where(day >= F.col("latest"))
    in_some_windows = with_bounds.where(
        (day >= F.col("earliest")) & (day < F.col("latest"))
    ).select(*df.columns)
    in_league_window = in_some_windows.join(windows, LEAGUE_SEASON_KEY).where(
        day >= window_start
    )
    return in_all_windows.select(*df.columns).union(
        in_league_window.select(*df.columns)
    )
