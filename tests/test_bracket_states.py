"""Check that matchups are joined to their bracket states without being shuffled once per state."""

from courtcast.operators.brackets import _with_opponent_reach
from courtcast.operators.draws import BRACKET_KEY
from tests.support.frames import assert_same_rows, get_executed_plan


def test_matchups_are_exploded_after_their_last_shuffle(spark):
    key_exprs = (
        "string(id % 2) as league",
        "id % 2 as season",
        "id % 2 as bracket_id",
        "id % 4 as team_id",
    )
    matchups_df = spark.range(12).selectExpr(*key_exprs, "id div 4 as own", "0.5d as p")
    teams_df = spark.range(20).selectExpr(
        *key_exprs, "id div 4 as state", "0.25d as reach"
    )
    sums_df = (
        _with_opponent_reach(matchups_df, teams_df, ["state"])
        .groupBy(*BRACKET_KEY, "state", "own")
        .sum("reach")
    )
    assert get_executed_plan(sums_df).partition("Exchange")[0].count("Generate") == 2
    expected = [
        (str(n), n, n, state, own_id, 0.5)
        for n in range(2)
        for state in range(5)
        for own_id in range(3)
    ]
    assert_same_rows(sums_df, expected)
