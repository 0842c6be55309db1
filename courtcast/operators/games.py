"""Per-game metrics and game table transformations shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import lookup, prepare_lookup_table, with_prefix
from courtcast.functions import box_score
from courtcast.functions.numeric import percentile_estimates
from courtcast.functions.probability import ELO_SCALE
from courtcast.sources.tables import LEAGUE_SEASON_KEY

# Natural key of a game, independent of which team is reported as the winner.
GAME_KEY = ["league", "season", "day_num", "low_team_id", "high_team_id"]


def winning_margin() -> Column:
    return F.col("w_score") - F.col("l_score")


def has_two_teams() -> Column:
    return F.col("w_team_id") != F.col("l_team_id")


def is_scored() -> Column:
    """Return whether a game report has two distinct teams and both scores. Never null."""
    return has_two_teams() & F.col("w_score").isNotNull() & F.col("l_score").isNotNull()


def with_game_metrics(games: DataFrame) -> DataFrame:
    """Add margin, total points, and each side's possessions, efficiency, true shooting and rebound share."""
    metrics = {
        "point_diff": winning_margin(),
        "total_points": F.col("w_score") + F.col("l_score"),
    }
    for side in "wl":
        score, fga, rebounds, turnovers, fta = (
            F.col(f"{side}_{c}") for c in ("score", "fga", "or", "to", "fta")
        )
        possessions = box_score.possessions(fga, rebounds, turnovers, fta)
        metrics[f"{side}_poss"] = possessions
        metrics[f"{side}_oe"] = box_score.offensive_efficiency(score, possessions)
        metrics[f"{side}_ts"] = box_score.true_shooting(score, fga, fta)
    rebound_share = box_score.rebound_share(
        F.col("w_or") + F.col("w_dr"), F.col("l_or") + F.col("l_dr")
    )
    return games.withColumns(
        {**metrics, "w_reb_rate": rebound_share, "l_reb_rate": 1 - rebound_share}
    )


def explode_game_sides(games: DataFrame) -> DataFrame:
    """Explode each game into one row per side, adding won, team_id and opp_team_id."""
    sides = games.withColumn("won", F.explode(F.lit([True, False])))
    return sides.withColumns(
        {"team_id": own("team_id"), "opp_team_id": opponent_measure("team_id")}
    )


def explode_scored_sides(games: DataFrame) -> DataFrame:
    """Apply `explode_game_sides` to the scored games and add each side's margin."""
    return explode_game_sides(games.where(is_scored())).withColumn(
        "margin", own("score") - opponent_measure("score")
    )


def own(measure: str) -> Column:
    """Select the `w_` or `l_` column for the row's team in the output of `explode_game_sides`."""
    return F.when(F.col("won"), F.col(f"w_{measure}")).otherwise(F.col(f"l_{measure}"))


def opponent_measure(measure: str) -> Column:
    return F.when(F.col("won"), F.col(f"l_{measure}")).otherwise(F.col(f"w_{measure}"))


def join_both_teams(games: DataFrame, teams: DataFrame, how: str) -> DataFrame:
    """Join a team-season table for both the winner and the loser, prefixing its columns with `w_` and `l_`."""
    team_lookup = prepare_lookup_table(teams)
    for side in ("w_", "l_"):
        games = games.join(
            with_prefix(team_lookup, side, LEAGUE_SEASON_KEY),
            [*LEAGUE_SEASON_KEY, f"{side}team_id"],
            how,
        )
    return games


def with_late_flag(games: DataFrame) -> DataFrame:
    """Add is_late: whether a game report arrived after a report for a later day in the same league.

    This holds exactly when the first report of some later day precedes it, so the window runs over a league's
    daily aggregates instead of its individual games.
    """
    day_key = [*LEAGUE_SEASON_KEY, "day_num"]
    later_days_window = (
        Window.partitionBy("league")
        .orderBy(F.desc("season"), F.desc("day_num"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_arrivals = games.groupBy(*day_key).agg(F.min("game_seq").alias("first_seq"))
    deadlines = first_arrivals.select(
        *day_key, F.min("first_seq").over(later_days_window).alias("deadline")
    )
    is_late = F.coalesce(F.col("game_seq") > F.col("deadline"), F.lit(False))
    return lookup(games, deadlines, day_key).select(
        *games.columns, is_late.alias("is_late")
    )


def home_advantage(games: DataFrame) -> DataFrame:
    """Compute home team results and the implied Elo home advantage per league and season."""
    is_home_win = F.col("w_loc") == "H"
    home_wins = F.count_if(is_home_win)
    away_wins = F.count_if(~is_home_win)
    implied_elo = F.when(
        (home_wins > 0) & (away_wins > 0),
        ELO_SCALE * F.log10(F.try_divide(home_wins, away_wins)),
    )
    non_neutral_games = games.where(is_scored() & F.col("w_loc").isin("H", "A"))
    return non_neutral_games.groupBy(*LEAGUE_SEASON_KEY).agg(
        home_wins.alias("home_wins"),
        away_wins.alias("away_wins"),
        (home_wins / F.count("*")).alias("home_win_rate"),
        F.avg(F.when(is_home_win, winning_margin()).otherwise(-winning_margin())).alias(
            "avg_home_margin"
        ),
        implied_elo.alias("implied_elo_points"),
    )


def efficiency_quantiles(
    games: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of both sides' offensive efficiency per league and season."""
    efficiencies = (
        explode_game_sides(with_game_metrics(games))
        .select(*LEAGUE_SEASON_KEY, own("oe").alias("value"))
        .dropna()
    )
    summary = efficiencies.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.count("*").alias("value_count"),
        percentile_estimates("value", percentiles).alias("estimates"),
    )
    return summary.select("*", F.inline("estimates")).select(
        *LEAGUE_SEASON_KEY, "pct", "value_count", "estimate"
    )
