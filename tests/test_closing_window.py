"""Test the stored ranking consensus for leagues whose closing windows start on different days."""

from courtcast.incremental.rankings import RankingStore, _filter_to_closing_window
from courtcast.operators.rankings import ranking_consensus, recent_rankings
from tests.support.frames import assert_same_rows, get_executed_plan, make_df, settings


def test_window_filter_shuffles_only_days_that_need_a_league_lookup(spark, tmp_path):
    last_days = {"A": 40, "B": 55, "C": 70, None: 90}
    rows = [
        (league, 2024, day, "S", 1, day)
        for league, last_day in last_days.items()
        for day in range(last_day + 1)
    ]
    rankings = make_df(spark, "ordinal_rankings", rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50"}):
        filtered_df = _filter_to_closing_window(rankings)
        plan_above_join, _ = get_executed_plan(filtered_df).split("SortMergeJoin")
    assert (
        "Union" in plan_above_join
        and "Exchange hashpartitioning" not in plan_above_join
    )
    assert_same_rows(filtered_df, recent_rankings(rankings).drop("last_day"))
    store = RankingStore(spark, str(tmp_path))
    store.merge(rankings, "all")
    assert_same_rows(store.consensus.read(), ranking_consensus(rankings))
