"""Distributed Elo replay that gives the same result as a sequential one.

A game depends on all earlier games of both teams, so work can only be partitioned between teams that do not meet.
The replay uses the cheapest partitioning that keeps tasks within `ReplayLimits`:

1. By league, which needs no extra computation.
2. By pool (a connected component of the game graph), within each league that is too large.
3. A pool that is still too large is processed in consecutive day ranges. Within a short range it splits into small
   pools, and the ratings are carried from one range to the next as a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table
from courtcast.core.seasons import list_seasons
from courtcast.core.workspace import (
    checkpoint,
    create_empty_df,
    stage,
    estimate_partition_count,
)
from courtcast.operators import elo_fold
from courtcast.operators.elo_fold import EloSettings
from courtcast.operators.games import is_scored, winning_margin
from courtcast.operators.pools import rating_pools

_GAMES_PER_TASK = 2_000_000
# pool_id comes first because Spark sorts fastest when the leading key distinguishes the groups.
_GROUP_KEY = ["pool_id", "league"]
_OPENING_SCHEMA = "league string, variant int, team_id bigint, elo double"


@dataclass(frozen=True)
class ReplayLimits:
    """Maximum number of games that one task processes for a whole league and for a single pool."""

    league_games: int = 500_000
    pool_games: int = 50_000_000


class _ReplayInputs(NamedTuple):
    """Games, opening ratings and season-end markers, with each row tagged by its group key."""

    games: DataFrame
    opening: DataFrame
    season_ends: DataFrame

    def where(self, condition: Column) -> _ReplayInputs:
        return _ReplayInputs(*(df.where(condition) for df in self))

    def drop(self, *columns: str) -> _ReplayInputs:
        return _ReplayInputs(*(df.drop(*columns) for df in self))


class EloReplay:
    """Replays the scored games, ordered by season, day_num and game_seq, for each of the `variants`.

    `opening` (league, variant, team_id, elo) holds ratings at the start of each league's first season in `games`.
    """

    def __init__(
        self,
        games: DataFrame,
        variants: Sequence[EloSettings],
        opening: DataFrame | None = None,
        limits: ReplayLimits = ReplayLimits(),
    ):
        spark = games.sparkSession
        self._variants = list(variants)
        self._limits = limits
        venue = F.col("w_loc") if "w_loc" in games.columns else F.lit("N")
        scored_games = games.where(is_scored()).select(
            *("game_seq", "league", "season", "day_num", "w_team_id", "l_team_id"),
            F.when(venue == "H", 1).when(venue == "A", -1).otherwise(0).alias("venue"),
            (F.log1p(F.abs(winning_margin())) / 2).alias("margin_factor"),
        )
        # Pre-aggregate, because collect_set falls back to sorting its input once a task sees more than a few groups.
        season_counts = scored_games.groupBy("league", "season").count()
        leagues = checkpoint(
            season_counts.groupBy("league").agg(
                F.sum("count").alias("games"), F.collect_set("season").alias("seasons")
            )
        )
        total_games, max_league_games = (
            count or 0 for count in leagues.agg(F.sum("games"), F.max("games")).first()
        )
        self._large_leagues = leagues.where(
            F.col("games") > limits.league_games
        ).select("league")
        self._needs_pools = max_league_games > limits.league_games
        self._may_need_spans = max_league_games > limits.pool_games
        self._tasks = estimate_partition_count(
            spark, total_games * len(variants), _GAMES_PER_TASK
        )
        is_last_season = F.col("season") == F.array_max("seasons")
        event_kind = (
            F.when(is_last_season, elo_fold.GROUP_END)
            .otherwise(elo_fold.SEASON_END)
            .alias("kind")
        )
        season_ends = leagues.withColumn("season", F.explode("seasons")).select(
            "league", "season", event_kind
        )
        self._work = _ReplayInputs(
            scored_games,
            create_empty_df(spark, _OPENING_SCHEMA) if opening is None else opening,
            season_ends,
        )

    def season_ratings(self) -> DataFrame:
        """Return league, season, variant, team_id and elo for every team rated to date, including inactive teams."""
        return self._run(as_log=False)

    def game_log(self) -> DataFrame:
        """Return one row per game and variant, with venue, margin_factor, w_elo_before and l_elo_before."""
        return self._run(as_log=True)

    def _run(self, as_log: bool) -> DataFrame:
        if not self._needs_pools:
            return self._fold(_assign_league_groups(self._work), as_log)
        large_leagues = prepare_lookup_table(self._large_leagues)
        by_league = _assign_league_groups(
            _ReplayInputs(
                *(df.join(large_leagues, "league", "left_anti") for df in self._work)
            )
        )
        by_pool = _assign_pool_groups(
            _ReplayInputs(
                *(df.join(large_leagues, "league", "left_semi") for df in self._work)
            )
        )
        inputs = _ReplayInputs(
            *(
                left.withColumn("pool_games", F.lit(0)).unionByName(right)
                for left, right in zip(by_league, by_pool)
            )
        )
        is_oversized = F.col("pool_games") > self._limits.pool_games
        if not self._may_need_spans or inputs.season_ends.where(is_oversized).isEmpty():
            return self._fold(inputs, as_log)
        span_results = self._in_spans(
            inputs.where(is_oversized).drop("pool_id", "pool_games"), as_log
        )
        return reduce(
            DataFrame.unionByName,
            span_results,
            self._fold(inputs.where(~is_oversized), as_log),
        )

    def _fold(self, inputs: _ReplayInputs, as_log: bool) -> DataFrame:
        opening = inputs.opening.withColumnRenamed("team_id", "w_team_id").withColumn(
            "kind", F.lit(elo_fold.OPENING)
        )
        events = (
            inputs.games.withColumn("kind", F.lit(elo_fold.GAME))
            .unionByName(opening, allowMissingColumns=True)
            .unionByName(inputs.season_ends, allowMissingColumns=True)
            .repartition(self._tasks, *_GROUP_KEY)
            .sortWithinPartitions(
                *_GROUP_KEY, F.asc_nulls_first("season"), "kind", "day_num", "game_seq"
            )
        )
        if as_log:
            fold_fn = elo_fold.fold_log
            schema = elo_fold.LOG_SCHEMA
            passthrough_columns = elo_fold.LOGGED_COLUMNS
        else:
            fold_fn = elo_fold.fold_ratings
            schema = elo_fold.RATINGS_SCHEMA
            passthrough_columns = ("league", "season")
        required_columns = dict.fromkeys(
            [*passthrough_columns, *elo_fold.EVENT_COLUMNS]
        )
        return events.select(*required_columns).mapInArrow(
            partial(fold_fn, variants=self._variants), schema
        )

    def _in_spans(self, inputs: _ReplayInputs, as_log: bool) -> Iterator[DataFrame]:
        # Sort by day so that each day-range filter can skip data using Parquet statistics.
        games = stage(inputs.games.orderBy("season", "day_num", "game_seq"))
        league_seasons = checkpoint(
            inputs.season_ends.select("league", "season").distinct()
        )
        group_ends = league_seasons.select(
            "league", F.lit(elo_fold.GROUP_END).alias("kind")
        ).distinct()
        daily_counts = (
            games.groupBy("season", "day_num")
            .count()
            .orderBy("season", "day_num")
            .collect()
        )
        carryover_elo = F.get(
            F.array(*(settings.carried(F.col("elo")) for settings in self._variants)),
            "variant",
        )
        ratings = inputs.opening
        for season in list_seasons(league_seasons):
            season_col = F.lit(season).cast("long")
            games_per_day = [
                (day, count)
                for day_season, day, count in daily_counts
                if day_season == season
            ]
            for first_day, last_day in _split_day_ranges(
                games_per_day, self._limits.pool_games
            ):
                span_games = games.where(
                    (F.col("season") == season)
                    & F.col("day_num").between(first_day, last_day)
                )
                span_inputs = _assign_pool_groups(
                    _ReplayInputs(
                        span_games, ratings, group_ends.withColumn("season", season_col)
                    )
                )
                if as_log:
                    yield stage(self._fold(span_inputs, as_log=True))
                ratings = stage(self._fold(span_inputs, as_log=False).drop("season"))
            final_ratings = lookup(
                ratings, league_seasons.where(F.col("season") == season), ["league"]
            )
            is_league_active = F.col("season").isNotNull()
            if not as_log:
                yield final_ratings.where(is_league_active)
            ratings = final_ratings.withColumn(
                "elo", F.when(is_league_active, carryover_elo).otherwise(F.col("elo"))
            ).drop("season")


def _assign_league_groups(inputs: _ReplayInputs) -> _ReplayInputs:
    return _ReplayInputs(
        *(df.withColumn("pool_id", F.xxhash64("league")) for df in inputs)
    )


def _assign_pool_groups(inputs: _ReplayInputs) -> _ReplayInputs:
    """Add pool_id and pool_games to all rows. A team with a rating but no games forms its own pool."""
    pools = prepare_lookup_table(rating_pools(inputs.games).drop("pool_teams"))
    games = inputs.games.join(
        pools.withColumnRenamed("team_id", "w_team_id"), ["league", "w_team_id"]
    )
    opening = inputs.opening.join(pools, ["league", "team_id"], "left").withColumns(
        {
            "pool_id": F.coalesce("pool_id", "team_id"),
            "pool_games": F.coalesce("pool_games", F.lit(0)),
        }
    )
    root_teams = pools.unionByName(opening.select(*pools.columns)).where(
        F.col("team_id") == F.col("pool_id")
    )
    groups = checkpoint(root_teams.drop("team_id").distinct())
    return _ReplayInputs(
        games, opening, lookup(groups, inputs.season_ends, ["league"], "inner")
    )


def _split_day_ranges(
    games_per_day: Sequence[tuple[int, int]], limit: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive day ranges with at most `limit` games each. A day over the limit gets its own range."""
    days, total_games = [], 0
    for day, count in games_per_day:
        if days and total_games + count > limit:
            yield days[0], days[-1]
            days, total_games = [], 0
        days.append(day)
        total_games += count
    if days:
        yield days[0], days[-1]
