"""Check that column profiling aggregates values before attaching column names."""

from courtcast.jobs.intake import column_profile
from tests.support.frames import assert_same_rows, get_executed_plan


def test_column_names_are_attached_after_aggregation(spark):
    profile = column_profile(
        {
            "scores": spark.range(4).selectExpr(
                "'M' as league", "nullif(id % 3, 2) as score"
            )
        }
    )
    assert "column_name" not in get_executed_plan(profile).rpartition("Exchange")[2]
    assert_same_rows(profile, [("scores", "M", "score", 4, 1, 2, 0, 1, 1 / 3)])
