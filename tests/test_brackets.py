"""Check odds, picks and scores against brute-force enumeration of all outcomes of small brackets."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from courtcast.jobs.brackets import attach_win_probabilities, get_valid_entrants
from courtcast.operators import brackets
from courtcast.operators.live_odds import live_odds
from courtcast.plans import brackets as queries
from courtcast.sources.stored import StoredTable
from tests.support.frames import assert_same_rows, make_df

# Nested pairs of team IDs. The last is a stepladder bracket with nine stages.
BRACKET_TREES = {
    1: (((1, 2), 3), ((4, 5), (6, 7))),
    2: (8, 1),
    3: (((((((((10, 11), 12), 13), 14), 15), 16), 17), 18), 19),
}
# Bracket ID -> (expected error, slots). Lines a to e each have a team, `twin` duplicates a's team, `void` has none.
INVALID_BRACKETS = {
    11: ("feed_without_team", [("F", "a", None)]),
    12: ("feed_without_team", [("F", "a", "B")]),
    13: ("feed_without_team", [("F", "a", "void")]),
    14: ("feed_used_twice", [("F", "S", "S"), ("S", "a", "b")]),
    15: ("team_on_two_lines", [("F", "a", "twin")]),
    16: ("not_one_final", [("F", "a", "b"), ("G", "c", "d")]),
    17: ("not_one_final", [("F", "F", "a")]),
    18: ("slots_feed_each_other", [("F", "a", "b"), ("S", "T", "c"), ("T", "S", "d")]),
}


def get_slot_stages(tree, stage: int = 1) -> dict:
    if isinstance(tree, int):
        return {}
    return {
        tree: stage,
        **get_slot_stages(tree[0], stage + 1),
        **get_slot_stages(tree[1], stage + 1),
    }


def enumerate_outcomes(tree, win_probs: dict) -> list[tuple[int, float, dict]]:
    """Return every possible outcome of a bracket tree as (champion, probability, winners by slot)."""
    if isinstance(tree, int):
        return [(tree, 1.0, {})]
    return [
        (
            winner,
            p * q * win_probs.get((winner, loser), 0.5),
            {**left, **right, tree: winner},
        )
        for (team_a, p, left), (team_b, q, right) in product(
            enumerate_outcomes(tree[0], win_probs),
            enumerate_outcomes(tree[1], win_probs),
        )
        for winner, loser in ((team_a, team_b), (team_b, team_a))
    ]


def reference_odds(tree, win_probs: dict) -> Counter:
    odds = Counter()
    for _, probability, winners in enumerate_outcomes(tree, win_probs):
        odds.update(dict.fromkeys(winners.items(), probability))
    return odds


@pytest.fixture(scope="module")
def stated():
    rng = random.Random(1)
    values = [0.0, 1.0, None, math.nan, 1.5, *(rng.random() for _ in range(25))]
    return [(*rng.choices(range(1, 20), k=2), rng.choice(values)) for _ in range(400)]


@pytest.fixture(scope="module")
def beats(stated):
    valid_forecasts = [
        (team_a, team_b, p)
        for team_a, team_b, p in stated
        if p is not None and 0 <= p <= 1
    ]
    return dict(
        entry
        for team_a, team_b, p in valid_forecasts
        for entry in (((team_a, team_b), p), ((team_b, team_a), 1 - p))
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("brackets"))


@pytest.fixture(scope="module")
def chances(spark, stated, folder):
    def make_bracket_df(table_name: str, rows: list[tuple]):
        return make_df(
            spark, table_name, [(seq, "M", 2024, *row) for seq, row in enumerate(rows)]
        )

    slots = [(2, str(BRACKET_TREES[2]), "TBD", None)]
    slots += [
        (n, str(slot), *map(str, slot))
        for n, tree in BRACKET_TREES.items()
        for slot in get_slot_stages(tree)
    ]
    slots += [
        (n, *slot)
        for n, (_, bracket_slots) in INVALID_BRACKETS.items()
        for slot in bracket_slots
    ]
    lines = [
        (1, "3", None),
        (1, "(1, 2)", 99),
        *((n, str(team), team) for n in BRACKET_TREES for team in range(1, 20)),
    ]
    lines += [
        (n, *line)
        for n in INVALID_BRACKETS
        for line in [*zip("abcde", range(5)), ("twin", 0), ("void", None)]
    ]
    forecasts = [
        (seq, f"2024_{team_a}_{team_b}", p)
        for seq, (team_a, team_b, p) in enumerate(stated)
    ]
    forecasts += [(1000, "2023_1_2", 0.9), (1001, "1_2", 0.9), (1002, None, 0.9)]
    entrants = get_valid_entrants(
        make_bracket_df("bracket_slots", slots),
        make_bracket_df("bracket_lines", lines),
        folder,
    )
    return attach_win_probabilities(
        entrants, make_df(spark, "bracket_forecasts", forecasts), folder
    )


def test_advancement_odds_match_brute_force_enumeration(chances, beats):
    expected = []
    for bracket_id, tree in BRACKET_TREES.items():
        odds, stages = reference_odds(tree, beats), get_slot_stages(tree)
        for (slot, team), p_win in odds.items():
            p_reach = sum(1.0 if child == team else odds[child, team] for child in slot)
            expected.append(
                ("M", 2024, bracket_id, team, str(slot), stages[slot], p_reach, p_win)
            )
    assert_same_rows(brackets.advancement_odds(chances), expected)


def test_invalid_brackets_and_missing_forecasts_are_reported(
    spark, chances, beats, folder
):
    invalid_df = StoredTable(spark, f"{folder}/unsound_brackets").read()
    assert_same_rows(
        invalid_df,
        [
            ("M", 2024, bracket_id, error)
            for bracket_id, (error, _) in INVALID_BRACKETS.items()
        ],
    )
    expected = []
    for bracket_id, tree in BRACKET_TREES.items():
        teams = {team for _, team in reference_odds(tree, beats)}
        pairs = [
            (team_a, team_b) for team_a in teams for team_b in teams if team_a < team_b
        ]
        expected.append(
            (
                "M",
                2024,
                bracket_id,
                len(pairs),
                sum(pair not in beats for pair in pairs),
            )
        )
    assert_same_rows(StoredTable(spark, f"{folder}/forecast_coverage").read(), expected)


def test_best_picks_maximize_expected_points(chances, beats):
    picks = defaultdict(dict)
    for row in brackets.best_picks(chances).collect():
        picks[row.bracket_id][row.slot] = row
    for bracket_id, tree in BRACKET_TREES.items():
        odds, stages = reference_odds(tree, beats), get_slot_stages(tree)
        candidates = [winners for _, _, winners in enumerate_outcomes(tree, beats)]
        expected_points = [
            sum(odds[pick] / 2 ** (stages[pick[0]] - 1) for pick in candidate.items())
            for candidate in candidates
        ]
        chosen_index = candidates.index(
            {slot: picks[bracket_id][str(slot)].team_id for slot in stages}
        )
        assert [
            expected_points[chosen_index],
            picks[bracket_id][str(tree)].expected_points,
        ] == pytest.approx([max(expected_points)] * 2)


def test_slot_is_scored_only_from_games_between_teams_that_reached_it(
    spark, chances, beats
):
    results = [(2, 1), (1, 2), (3, 1), (2, 3), (4, 5), (4, 6), (3, 4), (8, 8)]
    games = [
        (n, "M", 2024, 140, winner, None, loser)
        for n, (winner, loser) in enumerate(results)
    ]
    games += [(20, "W", 2024, 140, 6, 1, 7), (21, "M", 2023, 140, 6, 1, 7)]
    odds = reference_odds(BRACKET_TREES[1], beats)
    expected = []
    for slot, game_seq in {(1, 2): 1, ((1, 2), 3): 2, (4, 5): 4}.items():
        p = odds[slot, results[game_seq][0]]
        brier = sum(
            (q - (team == results[game_seq][0])) ** 2
            for (odds_slot, team), q in odds.items()
            if odds_slot == slot
        )
        scores = p, brier, abs(math.log(max(p, 1e-15)))
        expected.append(
            (
                "M",
                2024,
                1,
                str(slot),
                get_slot_stages(BRACKET_TREES[1])[slot],
                game_seq,
                *results[game_seq],
                *scores,
            )
        )
    assert_same_rows(
        brackets.score_bracket_results(chances, make_df(spark, "tourney_games", games)),
        expected,
    )


def test_live_odds_match_enumeration_of_remaining_outcomes(
    spark, chances, stated, beats
):
    # Slot -> (winner, loser, day). The fourth game predates one of its feeder games, so it settles when that one does.
    played = {
        (1, 2): (2, 1, 140),
        (4, 5): (4, 5, 140),
        (6, 7): (7, 6, 143),
        ((4, 5), (6, 7)): (7, 4, 141),
    }
    played |= {
        ((1, 2), 3): (3, 2, 142),
        BRACKET_TREES[1]: (3, 7, 150),
        (10, 11): (11, 10, 139),
    }
    results = [(1, 2, 100), *played.values(), (13, 11, 139)]
    games = [
        (n, "M", 2024, day, winner, None, loser)
        for n, (winner, loser, day) in enumerate(results)
    ]
    settled_on = {
        slot: max(played[subtree][2] for subtree in get_slot_stages(slot))
        for slot in played
    }
    # Team 2 wins a game in which its forecast win probability is zero.
    expected, stated, beats = (
        [],
        [*stated, (1, 2, 1.0)],
        beats | {(1, 2): 1.0, (2, 1): 0.0},
    )
    for bracket_id, tree in BRACKET_TREES.items():
        stages = get_slot_stages(tree)
        for day in [None, *{settled_on[slot] for slot in stages if slot in played}]:
            settled = [
                slot for slot in stages if day and settled_on.get(slot, math.inf) <= day
            ]
            settled_probs = {played[slot][:2]: 1.0 for slot in settled} | {
                played[slot][1::-1]: 0.0 for slot in settled
            }
            odds, eliminated = reference_odds(tree, beats | settled_probs), {
                played[slot][1] for slot in settled
            }
            for (slot, team), p_win in odds.items():
                if slot not in settled and team not in eliminated:
                    probs = (
                        sum(
                            1.0 if child == team else odds[child, team]
                            for child in slot
                        ),
                        p_win,
                    )
                    expected.append(
                        (
                            "M",
                            2024,
                            bracket_id,
                            len(settled),
                            day,
                            team,
                            str(slot),
                            stages[slot],
                            *probs,
                        )
                    )
    forecasts = [
        (seq, f"2024_{team_a}_{team_b}", p)
        for seq, (team_a, team_b, p) in enumerate(stated)
    ]
    entrants = chances.drop("chances")
    matchups = brackets.build_bracket_matchups(
        entrants, make_df(spark, "bracket_forecasts", forecasts)
    )
    assert_same_rows(
        live_odds(entrants, matchups, make_df(spark, "tourney_games", games)), expected
    )


def test_live_odds_sum_to_two_teams_and_one_winner_per_slot(spark, medium_dir):
    live_odds_df = queries.live_bracket_odds(spark, medium_dir)
    slots = (
        live_odds_df.groupBy("league", "season", "bracket_id", "settled_slots", "slot")
        .sum("p_reach", "p_win")
        .collect()
    )
    assert len({row.settled_slots for row in slots}) > 10
    assert_same_rows([row[-2:] for row in slots], [(2.0, 1.0)] * len(slots))


def test_advancement_odds_sum_to_two_teams_and_one_winner_per_slot(spark, medium_dir):
    slots = queries.bracket_advancement_odds(spark, medium_dir).groupBy(
        "league", "season", "bracket_id", "slot"
    )
    sums = [row[-2:] for row in slots.sum("p_reach", "p_win").collect()]
    assert_same_rows(sums, [(2.0, 1.0)] * max(len(sums), 1))
