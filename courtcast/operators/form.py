"""Team form metrics: late-season, pregame and sliding-window aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, split_hot_keys
from courtcast.operators.games import explode_game_sides, explode_scored_sides
from courtcast.sources.tables import LEAGUE_SEASON_KEY, TEAM_SEASON_KEY

LATE_SEASON_AFTER_DAY = 100
RECENT_GAMES = 5
WINDOW_ROWS = 10_000

_TEAM_DAY_KEY = [*TEAM_SEASON_KEY, "day_num"]


def late_record_aggregates(after_day: int = LATE_SEASON_AFTER_DAY) -> list[Column]:
    """Return aggregates over game sides: late_wins, late_losses and late_win_rate (null without late-season games)."""
    is_late_season = F.col("day_num") > after_day
    wins = F.count_if(is_late_season & F.col("won"))
    losses = F.count_if(is_late_season & ~F.col("won"))
    win_rate = F.try_divide(wins, wins + losses)
    return [
        wins.alias("late_wins"),
        losses.alias("late_losses"),
        win_rate.alias("late_win_rate"),
    ]


def late_form(games: DataFrame, after_day: int = LATE_SEASON_AFTER_DAY) -> DataFrame:
    """Return each team's win-loss record after `after_day`, including games without scores."""
    late_games = games.where(F.col("day_num") > after_day)
    return (
        explode_game_sides(late_games)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*late_record_aggregates(after_day))
    )


def pregame_form(games: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Compute both teams' form before each scored game, using only strictly earlier days of the season.

    A team-season with more than `window_rows` games is first compacted to a few rows per day to avoid skewed window
    partitions.
    """
    sides = explode_scored_sides(games).select(
        "game_seq", *_TEAM_DAY_KEY, "margin", F.col("won").cast("long").alias("wins")
    )
    normal_sides, skewed_sides = split_hot_keys(sides, TEAM_SEASON_KEY, window_rows)
    form = _compute_running_form(
        normal_sides.withColumns({"games": F.lit(1), "margin_sum": F.col("margin")})
    )
    if skewed_sides is not None:
        daily_form = (
            _compute_running_form(_compact_daily_games(skewed_sides))
            .drop("game_seq")
            .distinct()
        )
        form = form.unionByName(
            lookup(
                skewed_sides.select("game_seq", *_TEAM_DAY_KEY),
                daily_form,
                _TEAM_DAY_KEY,
            )
        )
    return form


def _compact_daily_games(sides: DataFrame) -> DataFrame:
    """Keep the last `RECENT_GAMES` rows per team and day, with the full day's totals on the final row."""
    aggregates = {
        "games": F.count("*"),
        "wins": F.sum("wins"),
        "margin_sum": F.sum("margin"),
    }
    daily_totals = sides.groupBy(*_TEAM_DAY_KEY).agg(
        F.max("game_seq").alias("game_seq"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*_TEAM_DAY_KEY).orderBy(F.desc("game_seq"))
    )
    latest_sides = (
        sides.drop("wins")
        .withColumn("from_end", recency_rank)
        .where(F.col("from_end") <= RECENT_GAMES)
    )
    return latest_sides.join(daily_totals, [*_TEAM_DAY_KEY, "game_seq"], "left").fillna(
        0, list(aggregates)
    )


def _compute_running_form(sides: DataFrame) -> DataFrame:
    """Compute form from preceding rows, then forward-fill from each day's first row, which avoids a second sort."""
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("day_num", "game_seq")
    prior_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_games = F.sum("games").over(prior_window)
    prior_form = F.struct(
        F.coalesce(prior_games, F.lit(0)).alias("prior_games"),
        F.try_divide(F.sum("wins").over(prior_window), prior_games).alias(
            "prior_win_rate"
        ),
        F.try_divide(F.sum("margin_sum").over(prior_window), prior_games).alias(
            "prior_avg_margin"
        ),
        F.avg("margin")
        .over(team_window.rowsBetween(-RECENT_GAMES, -1))
        .alias("last5_avg_margin"),
        (F.col("day_num") - F.lag("day_num").over(team_window)).alias("rest_days"),
    )
    day_start_form = F.when(~F.col("before.rest_days").eqNullSafe(0), F.col("before"))
    form = F.last(day_start_form, ignorenulls=True).over(
        team_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_form = sides.withColumn("before", prior_form).withColumn("form", form)
    return with_form.select(
        "game_seq", "team_id", *LEAGUE_SEASON_KEY, "day_num", "form.*"
    )


def assign_results_to_windows(
    games: DataFrame, step_days: int = 7, steps: int = 4
) -> DataFrame:
    """Explode each win and loss into its sliding windows, which start every `step_days` and span `steps` steps.

    Rows are repartitioned by team-season before the explode, so `sliding_form` needs no further shuffle.
    """
    latest_start = F.col("day_num") - F.pmod("day_num", F.lit(step_days))
    window_starts = F.array(*(latest_start - step * step_days for step in range(steps)))
    win = F.col("won").cast("long")
    result_columns = win.alias("wins"), (1 - win).alias("losses")
    sides = (
        explode_game_sides(games)
        .select(*_TEAM_DAY_KEY, "won")
        .repartition(*TEAM_SEASON_KEY)
    )
    return sides.select(
        *TEAM_SEASON_KEY, F.explode(window_starts).alias("start_day"), *result_columns
    )


def sliding_form(results: DataFrame) -> DataFrame:
    """Aggregate `assign_results_to_windows` rows, optionally unioned with earlier totals, per team and window."""
    wins, losses = F.sum("wins"), F.sum("losses")
    windows = results.groupBy(*TEAM_SEASON_KEY, "start_day")
    return windows.agg(
        wins.alias("wins"),
        losses.alias("losses"),
        (wins / (wins + losses)).alias("win_rate"),
    )
