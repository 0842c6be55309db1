"""Streaming jobs. Each takes its input streams and an output folder for its tables; see `feed` for `interval`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.incremental.games import LEAGUE_DAY, append_new_reports
from courtcast.incremental.increments import IncrementalTable
from courtcast.incremental.rankings import RankingStore
from courtcast.incremental.ratings import merge_results
from courtcast.incremental.scores import ScoreStore
from courtcast.incremental.team_stats import (
    merge_sliding_form,
    merge_team_stats,
    sliding_form_table,
    team_stats_table,
)
from courtcast.models.store import ModelStore
from courtcast.operators.elo import EloSettings
from courtcast.operators.matchups import malformed_requests
from courtcast.sources.stored import Delivery
from courtcast.streaming.runner import StreamingTable, feed


def stream_team_stats(
    games: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain team-season statistics over all games received so far."""
    table = team_stats_table(games.sparkSession, f"{store_dir}/team_season_stats")
    return feed(games, table, partial(merge_team_stats, table), interval)


def stream_sliding_form(
    games: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each team's record over four-week sliding windows with a one-week slide."""
    table = sliding_form_table(games.sparkSession, f"{store_dir}/sliding_form")
    return feed(games, table, partial(merge_sliding_form, table), interval)


def stream_distinct_games(
    games: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingTable:
    """Deduplicate game reports, regardless of how often or how late they are resent."""
    table = IncrementalTable(
        games.sparkSession, f"{store_dir}/game_reports", bucket_by=LEAGUE_DAY
    )
    return feed(games, table, partial(append_new_reports, table), interval)


def stream_elo_ratings(
    games: DataFrame,
    store_dir: str,
    interval: str | None = None,
    settings: EloSettings = EloSettings(),
) -> StreamingTable:
    """Maintain season-end Elo ratings. A late-arriving game triggers a replay of its league from that season onward."""
    history = IncrementalTable(
        games.sparkSession,
        f"{store_dir}/rated_games",
        bucket_by=["league"],
        reread=True,
    )
    ratings = history.split_alike(f"{store_dir}/elo_ratings")
    return feed(
        games,
        ratings,
        partial(merge_results, history, ratings, settings=settings),
        interval,
    )


def stream_ranking_consensus(
    rankings: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingTable:
    """Maintain the consensus over each end-of-season window, based on the rankings received so far."""
    store = RankingStore(rankings.sparkSession, store_dir)
    return feed(rankings, store.consensus, store.merge, interval)


def stream_prediction_scores(
    predictions: DataFrame,
    tourney_games: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain Brier score and log loss per run, league and season. Both streams share one query to commit together."""
    store = ScoreStore(predictions.sparkSession, store_dir)
    events = predictions.unionByName(tourney_games, allowMissingColumns=True)
    is_result = F.col("game_seq").isNotNull()

    def merge_batch(batch: DataFrame, delivery: Delivery) -> None:
        results = batch.where(is_result).select(*tourney_games.columns)
        store.merge(
            batch.where(~is_result).select(*predictions.columns), results, delivery
        )

    return feed(events, store.scores, merge_batch, interval)


def stream_request_scoring(
    requests: DataFrame, model_dir: str, store_dir: str, interval: str | None = None
) -> StreamingTable:
    """Score each request using a fully trained `ModelStore`. Malformed requests go to a quarantine table."""
    spark = requests.sparkSession
    forecaster = ModelStore(spark, model_dir).load()
    output, quarantine = (
        IncrementalTable(spark, f"{store_dir}/{name}")
        for name in ("answers", "malformed_requests")
    )

    def score_batch(batch: DataFrame, delivery: Delivery) -> None:
        quarantine.append(malformed_requests(batch), delivery)
        output.append(forecaster.score(batch), delivery)

    return feed(requests, output, score_batch, interval)
