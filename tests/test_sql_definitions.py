"""Check that each query with a companion SQL file returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from courtcast import plans
from courtcast.operators.form import pregame_form
from courtcast.plans.definitions import read_definition
from courtcast.sources.tables import read_table

QUERIES = [
    query
    for path in sorted(Path(plans.__file__).parent.glob("*/*.sql"))
    if (
        query := getattr(
            import_module(f"{plans.__name__}.{path.parent.name}"), path.stem, None
        )
    )
]


@pytest.fixture(scope="module")
def results(spark, tables_dir):
    """Run the queries concurrently, since stage scheduling dominates runtime on tables this small."""

    def run_query(query):
        result_df = query(spark, tables_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in QUERIES}
        pool.shutdown(cancel_futures=True)


def test_pregame_form_matches_sql_when_teams_exceed_window_row_limit(
    spark, sql_over, odd_dir
):
    form_df = pregame_form(read_table(spark, odd_dir, "regular_games"), window_rows=6)
    sql_over(odd_dir).check(form_df, read_definition("pregame_form"))
