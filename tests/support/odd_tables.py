"""Small input tables covering edge cases. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import random
from math import inf, nan

from courtcast.sources.tables import BOX_SCORE_COLUMNS
from tests.support.frames import rows_to_dicts

LARGE_ID = 9_007_199_254_740_993

# League -> (team pools, seasons). Team 1 plays in two leagues; some names need special handling in partition paths.
LEAGUES = {
    "M": ([range(1, 9), range(11, 15), range(40, 60)], [2020, 2021, 2023, 2024]),
    "a/b c=%é": ([range(LARGE_ID, LARGE_ID + 6)], [2021, 2022, 2024]),
    "01": ([[1, 2, 21, 22, -3]], [2020, 2024]),
    "solo": ([[31, 32]], [2022]),
}
SEED_CODES = [
    "W01",
    "X16a",
    "y08",
    " x03 (was X11)",
    "7",
    "Z–04",
    "-2.5",
    "W\r9",
    "TBD",
    "",
    None,
    "٣",
]
CONFERENCES = [
    *["east"] * 3,
    *["west"] * 2,
    "East",
    "west ",
    'big, "old"\\ one',
    "two\nlines",
    "a\rb\r\n",
    "",
    None,
]
NOTES = [
    None,
    None,
    "",
    " padded ",
    'a, "quoted" one',
    "back\\slash",
    "üß 試",
    "line\nbreak",
    "#hash",
    "x" * 5000,
]
MALFORMED_IDS = [
    *(None, "", "ID", "2024_1", "2024_1_2_3", "2024__2", "2024_1.0_2", "2024_a_2"),
    *("2024_1_2\n", "2024_\t1_2", f"2024_{10**18}_2", "2024_+-1_2", "2024_٣_2"),
]
UNUSUAL_IDS = [
    " 2024 _ +3_ 004 ",
    "2024_-3_21",
    "2024_3_3",
    "1999_3_4",
    "2024_3_999",
    f"2024_3_{LARGE_ID}",
]

ARCHIVED_CSV = b"ID,Pred\n1_2_3,0.25\n1_2_4,0.5\n"
UPLOADED_CSVS = [
    ARCHIVED_CSV,
    b'\xef\xbb\xbf"ID","Pred"\r\n\r\n"1_2_3",2.5e-1\r\n1_2_4,".5"',
    b"\n\nID,Pred\n1_2_3,0.3\n1_2_4,+1.\n\n",
    b"ID,Pred\n1_2_3,NaN\n1_2_4, 0.5\n",
    b"ID,Pred\n1_2_3\n1_2_4,0.5,surplus\n",
    b"ID,Pred\n1_2_4,0.5\n1_2_3,0.25\n",
    b'ID,Pred\n,1d\n"",Infinity\n',
    b'ID,Pred\n"a,""b""\r\nc",n/a\n \n',
    b"ID,Pred\n1_2_3,0.25\n",
    b"ID,Pred\na,-INF\nb,+infinity\nc, inf\nd,\t1e-3 \ne,infinit\nf,1 2\n",
    b"Pred,ID\n0.25,1_2_3\n0.5,1_2_4\n",
    b"id,pred\n1_2_3,0.25\n1_2_4,0.5\n",
    b"x,ID,Pred,ID\n7,\xc3\xa9,0.25,other\n",
    b'ID,Pred\n"' + b'a""' * 20_000 + b'",1\n',
    b"ID,Pred",
    b"\xef\xbb\xbf\r\n",
    b"",
    None,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "regular_games": _make_regular_games(rng),
        "tourney_games": _make_tourney_games(rng),
        "bracket_entries": _make_team_rows(rng, "line_code", SEED_CODES),
        "team_conferences": _make_team_rows(rng, "conf_abbrev", CONFERENCES),
        "ordinal_rankings": _make_rankings(rng),
        "matchup_requests": _make_requests(rng),
        "submission_files": _make_submission_files(),
    }
    tables["prediction_runs"], tables["stored_predictions"] = _make_runs(
        rng, tables["tourney_games"]
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _iter_pool_seasons():
    for league, (pools, seasons) in LEAGUES.items():
        yield from (
            (league, season, list(teams)) for season in seasons for teams in pools
        )


def _assign_sequence_numbers(
    rng: random.Random, rows: list[dict], column: str
) -> list[dict]:
    sequence_number = -5
    for row in rows:
        sequence_number += rng.choice([1, 1, 7, 10**13])
        row[column] = sequence_number
    return rows


def _make_game_result(
    rng: random.Random, league: str, season: int, day: int, teams: list[int]
) -> dict:
    winner, loser = sorted(rng.sample(teams, 2), reverse=rng.random() < 0.25)
    losing_score = rng.randint(40, 80)
    scores = [losing_score + rng.randint(-1, 20), losing_score]
    w_score, l_score = (None if rng.random() < 0.06 else score for score in scores)
    loser = winner if rng.random() < 0.03 else loser
    return rows_to_dicts(
        "tourney_games", [(None, league, season, day, winner, w_score, loser, l_score)]
    )[0]


def _make_regular_games(rng: random.Random) -> list[dict]:
    games = []
    for league, season, teams in _iter_pool_seasons():
        active_teams = rng.sample(teams, max(2, len(teams) - 1))
        for day in sorted(
            rng.choices(
                [-3, 0, 7, 27, 28, 70, 100, 101, 102, 131, 132], k=3 * len(teams)
            )
        ):
            game = _make_game_result(rng, league, season, day, active_teams)
            game["w_loc"] = rng.choice(["H", "H", "A", "A", "N", "h", " A", "", None])
            for column in BOX_SCORE_COLUMNS:
                valid_value = rng.randint(
                    *{"fga": (45, 70), "fgm": (15, 35)}.get(column[2:], (0, 16))
                )
                game[column] = rng.choices([valid_value, None, -2], [96, 2, 2])[0]
            if rng.random() < 0.03:
                game.update(dict.fromkeys(BOX_SCORE_COLUMNS, 0), w_score=2, l_score=0)
            games.append(game)
    for game in rng.sample(games, 30):
        swapped_teams = {"w_team_id": game["l_team_id"], "l_team_id": game["w_team_id"]}
        if game["season"] > 2020:
            games.append(
                {**game, **rng.choice([{}, {}, {"w_score": 99}, swapped_teams])}
            )
    games += rows_to_dicts(
        "regular_games",
        [(None, "M", 2024, 27, 3, 70 + margin, 4, 69) for margin in range(8)],
    )
    games += rows_to_dicts(
        "regular_games",
        [
            (None, "M", 2022, 5, 3, None, 4, 60),
            (None, "unscored", 2024, 120, 71, None, 72),
        ],
    )
    games += rows_to_dicts(
        "regular_games",
        [
            (None, "M", 2024, 132, 77, 60, 77, 50),
            (None, "fresh", 2024, 110, 81, 9, 82, 8),
        ],
    )
    return _assign_sequence_numbers(rng, games, "game_seq")


def _make_tourney_games(rng: random.Random) -> list[dict]:
    games = [
        _make_game_result(rng, league, season, 140, [*teams, 999])
        for league, season, teams in _iter_pool_seasons()
        for _ in range(len(teams))
        if season < 2024
    ]
    return _assign_sequence_numbers(
        rng, games + [dict(game) for game in rng.sample(games, 6)], "game_seq"
    )


def _make_team_rows(rng: random.Random, column: str, values: list) -> list[dict]:
    rows = [
        {
            "league": league,
            "season": season,
            "team_id": team,
            column: rng.choice(values),
        }
        for league, season, teams in [
            *_iter_pool_seasons(),
            ("ghost", 2024, [1, 2]),
            ("M", 2022, [3, 5]),
        ]
        for team in teams
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return _assign_sequence_numbers(rng, rows, "row_seq")


def _make_rankings(rng: random.Random) -> list[dict]:
    rows = [
        (
            league,
            season,
            day - season % 2,
            system,
            team,
            None if team == 5 or rng.random() < 0.1 else rank,
        )
        for league, season, teams in _iter_pool_seasons()
        for system in ("AAA", "aaa", "Zé", "flat")
        for day in rng.sample([69, 70, 99, 101, 102, 103, 120, 133], 3)
        for team in rng.choices([*teams, 998], k=len(teams))
        for rank in [9 if system == "flat" else rng.randint(1, 12)]
        if league != "01"
    ]
    return rows_to_dicts("ordinal_rankings", rows + rng.sample(rows, 50))


def _make_requests(rng: random.Random) -> list[dict]:
    ids = [
        "_".join(map(str, [season, *rng.sample(teams, 2)]))
        for _, season, teams in _iter_pool_seasons()
        for _ in range(len(teams))
    ]
    ids += [*MALFORMED_IDS, *UNUSUAL_IDS, *ids[:3]]
    rng.shuffle(ids)
    rows = [
        (None, matchup_id, rng.choice([0.5, None]), rng.choice(NOTES))
        for matchup_id in ids
    ]
    return _assign_sequence_numbers(
        rng, rows_to_dicts("matchup_requests", rows), "row_seq"
    )


def _make_runs(rng: random.Random, games: list[dict]) -> tuple[list[dict], list[dict]]:
    def sample_prediction() -> float | None:
        return rng.choices(
            [
                round(rng.random(), 2),
                rng.choice([None, nan, inf, -inf, 1.5, -0.1, 0.0, 1.0]),
            ],
            [9, 1],
        )[0]

    ids = [
        f"{g['season']}_{g[a]}_{g[b]}"
        for g in games
        for a, b in [rng.sample(["w_team_id", "l_team_id"], 2)]
    ]
    ids += [*MALFORMED_IDS, *UNUSUAL_IDS]
    baseline_predictions = [(matchup_id, rng.random() ** 9) for matchup_id in ids]
    header = ["ID", "Pred"]
    runs = {
        (1, "archived", None): baseline_predictions,
        (2, "rerun", 1): baseline_predictions,
        (3, "primary", 1): [(matchup_id, sample_prediction()) for matchup_id in ids],
        (4, "secondary", 1): [
            (matchup_id, sample_prediction()) for matchup_id in ids[5:]
        ],
        (5, "secondary", 1): [
            (matchup_id, sample_prediction())
            for matchup_id in [*ids[:40], *reversed(ids[40:])]
        ],
        (6, "rerun", 99): baseline_predictions[:4],
        (7, "primary", None): [],
        (8, "rerun", 7): [],
        (9, "rerun", 9): [("1_2_3", 0.5)],
        (10, None, 3): [(matchup_id, sample_prediction()) for matchup_id in ids],
    }
    run_rows = [
        (run_id, f"run {run_id}", kind, baseline_id, header)
        for run_id, kind, baseline_id in runs
    ]
    run_rows.append((11, "swapped", "rerun", 1, header[::-1]))
    prediction_rows = [
        (None, run_id, *prediction)
        for (run_id, _, _), predictions in runs.items()
        for prediction in predictions
    ]
    prediction_rows.append((None, 99, ids[0], 0.5))
    return rows_to_dicts("prediction_runs", run_rows), _assign_sequence_numbers(
        rng, rows_to_dicts("stored_predictions", prediction_rows), "row_seq"
    )


def _make_submission_files() -> list[dict]:
    rows = [
        (1, "archive/final.csv", None, ARCHIVED_CSV),
        (2, "inbox/lost.csv", 404, ARCHIVED_CSV),
    ]
    for i, content in enumerate(UPLOADED_CSVS):
        rows += [
            (100 + i, "inbox/entrée 1.csv", 1, content),
            (LARGE_ID + i, "again.csv", 100 + i, content),
        ]
    return rows_to_dicts("submission_files", rows)
