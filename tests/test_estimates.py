"""Check that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from courtcast.plans import games, predictions, rankings


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_percentile(values, row, relative_error):
    min_rank = bisect_left(values, row.estimate - 1e-12) + 1
    max_rank = bisect_right(values, row.estimate + 1e-12)
    assert min_rank <= max_rank, "the estimate is none of the values"
    tolerance = relative_error * len(values) + 1
    assert min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance


def test_efficiency_quantiles(spark, sql_over, folder):
    exact = sql_over(folder).query(
        "-- uses: game_metrics\n"
        "SELECT (league, season), list(oe ORDER BY oe) FROM (SELECT *, unnest([w_oe, l_oe]) AS oe FROM game_metrics) "
        "WHERE oe IS NOT NULL GROUP BY ALL"
    )
    values = dict(exact.fetchall())
    rows = games.approx_efficiency_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values for pct in (1, 25, 50, 75, 99)
    )
    for row in rows:
        assert row.value_count == len(values[row[:2]])
        assert_near_percentile(values[row[:2]], row, 0.005)


def test_prediction_gap_quantiles(spark, sql_over, folder):
    exact = sql_over(folder).query(
        "-- uses: baseline_alignment\n"
        "SELECT run_id, list_sort(list(abs(pred - baseline_pred))) FROM baseline_alignment "
        "WHERE isfinite(pred) AND isfinite(baseline_pred) GROUP BY ALL"
    )
    gaps = dict(exact.fetchall())
    rows = predictions.approx_prediction_gap_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (run_id, pct) for run_id in gaps for pct in (50, 90, 99)
    )
    for row in rows:
        assert (row.gap_count, row.max_gap) == (
            len(gaps[row.run_id]),
            gaps[row.run_id][-1],
        )
        assert_near_percentile(gaps[row.run_id], row, 0.001)


def test_ranking_coverage(spark, sql_over, folder):
    exact = sql_over(folder).query(
        "WITH ranked AS (FROM ordinal_rankings WHERE ordinal_rank IS NOT NULL) "
        "SELECT system_name, season, count(*), count(DISTINCT (league, team_id)), "
        "(SELECT count(DISTINCT (league, team_id)) FROM ranked e "
        "WHERE e.system_name = r.system_name AND e.season <= r.season) FROM ranked r GROUP BY system_name, season"
    )
    estimates = sorted(rankings.approx_ranking_coverage(spark, folder).collect())
    for row, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
