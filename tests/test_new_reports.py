"""Check that report deduplication uses hashes only to find candidate duplicates, so collisions never drop rows."""

from courtcast.incremental import games
from courtcast.sources.stored import StoredTable
from tests.support.frames import assert_same_rows, get_executed_plan, make_df


def test_reports_with_unique_hashes_skip_the_shuffle(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), bucket_by=games.LEAGUE_DAY)
    plans = []
    original_append = StoredTable.append

    def capture_plan_and_append(df, delivery) -> None:
        plans.append(get_executed_plan(df))
        original_append(table, df, delivery)

    monkeypatch.setattr(table, "append", capture_plan_and_append)
    monkeypatch.setattr(games, "_BITMAP_WORDS", 1)
    # Hashing ignores nulls, so the two reports for each team collide.
    first_batch = [(n, "M", 2024, 1, n, 70, 0, 60, "H", 5, None) for n in range(200)]
    second_batch = [
        (200 + n, "M", 2024, 1, n, 70, 0, 60, "H", None, 5) for n in range(20)
    ]
    duplicates = [
        (1000 + game_seq, *content)
        for game_seq, *content in (*first_batch[-5:], *second_batch[:5])
    ]
    games.append_new_reports(
        table, make_df(spark, "regular_games", first_batch + duplicates[:2]), "first"
    )
    games.append_new_reports(
        table, make_df(spark, "regular_games", second_batch + duplicates), "second"
    )
    assert_same_rows(
        table.read(), make_df(spark, "regular_games", first_batch + second_batch)
    )
    assert all("Union" in plan.partition("Exchange")[0] for plan in plans)
