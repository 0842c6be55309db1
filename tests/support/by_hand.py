"""Simple, unoptimized reference implementations of logic that is hard to express in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
from typing import NamedTuple

_NUMBER_PATTERN = re.compile(
    r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[ \t]*|[+-]?inf(inity)?",
    re.ASCII | re.IGNORECASE,
)


class ReferenceElo(NamedTuple):
    ratings: dict[tuple[str, int, int], float]
    expectations: dict[str, list[float]]

    def rows(self) -> list[tuple]:
        return [(*key, rating) for key, rating in self.ratings.items()]


def is_rated(game: dict) -> bool:
    return (
        None not in (game["w_score"], game["l_score"])
        and game["w_team_id"] != game["l_team_id"]
    )


def reference_elo(
    games: list[dict], k=20.0, home_advantage=100.0, initial=1500.0, carry_over=0.75
) -> ReferenceElo:
    """Compute Elo ratings as the initial rating plus all updates to date, each decayed by its age in seasons."""
    result = ReferenceElo({}, {})
    rated_games = sorted(
        filter(is_rated, games),
        key=lambda game: (game["season"], game["day_num"], game["game_seq"]),
    )
    for league in {game["league"] for game in rated_games}:
        league_games = [game for game in rated_games if game["league"] == league]
        seasons = sorted({game["season"] for game in league_games})
        updates_by_team: dict[int, list[tuple[int, float]]] = {}

        def compute_rating(updates: list[tuple[int, float]], season_idx: int) -> float:
            return initial + sum(
                delta * carry_over ** (season_idx - game_season_idx)
                for game_season_idx, delta in updates
                if game_season_idx <= season_idx
            )

        for game in league_games:
            season_idx = seasons.index(game["season"])
            winner_updates, loser_updates = (
                updates_by_team.setdefault(game[column], [])
                for column in ("w_team_id", "l_team_id")
            )
            rating_diff = (
                compute_rating(winner_updates, season_idx)
                - compute_rating(loser_updates, season_idx)
                + home_advantage * {"H": 1, "A": -1}.get(game["w_loc"], 0)
            )
            loser_win_prob = 1 / (1 + math.exp(rating_diff * math.log(10) / 400))
            delta = (
                loser_win_prob
                * k
                * math.log(math.sqrt(1 + abs(game["w_score"] - game["l_score"])))
            )
            winner_updates.append((season_idx, delta))
            loser_updates.append((season_idx, -delta))
            result.expectations.setdefault(league, []).append(1 - loser_win_prob)
        for team, updates in updates_by_team.items():
            for season_idx in range(updates[0][0], len(seasons)):
                result.ratings[league, seasons[season_idx], team] = compute_rating(
                    updates, season_idx
                )
    return result


def reference_parse_submission(
    content: bytes | None,
) -> tuple[list[str] | None, list[tuple]]:
    """Parse a submission CSV into its header and (id, pred) rows."""
    records = [
        row
        for row in csv.reader(
            io.StringIO((content or b"").decode("utf-8-sig"), newline="")
        )
        if row
    ]
    if not records:
        return None, []
    header, rows = records[0], []
    for record in records[1:]:
        fields = dict(reversed(list(zip(header, record))))
        is_number = _NUMBER_PATTERN.fullmatch(fields.get("Pred", ""))
        rows.append(
            (fields.get("ID") or None, float(fields["Pred"]) if is_number else None)
        )
    return header, rows
