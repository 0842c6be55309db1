from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtcast.core.workspace import create_small_df
from courtcast.llm import queries
from courtcast.llm.expressions import word_count
from courtcast.llm.mixing import (
    MixSettings,
    mix_documents,
    plan_mix,
    assign_schedules_round_robin,
)
from tests.llm.samples import make_edge_case_rows, words_of
from tests.support.frames import (
    FORCE_SHUFFLE_SETTINGS,
    assert_same_rows,
    settings,
    read_table_rows,
)

SIZES = "doc_id bigint, source string, size bigint"
SCHEDULES = "source string, weights array<double>"


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_matches_targets(plan_rows: list[tuple]) -> None:
    """Check a full plan of (source, size, source_size, target, taken) rows against the reference targets."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, taken in plan_rows:
        assert taken in (0, size, 2 * size)
        source_sizes[source] += size
        sampled_sizes[source] += taken
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(source_sizes)
    for source, _, source_size, target, _ in plan_rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    counts = {"a": 3, "B": 400, "\uffff": 40, "😀": 90, "": 130, None: 200, "z": 150}
    rows = [
        (n, source, 1 + n % 17)
        for source, count in counts.items()
        for n in range(count)
    ] + [(0, "silent", None)]
    sizes_df = create_small_df(spark, rows, SIZES)
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        plan_df, repartitioned_plan_df = (
            plan_mix(
                df,
                F.col("size"),
                assign_schedules_round_robin(df),
                MixSettings(strata=5),
            )
            for df in (sizes_df, sizes_df.repartition(3))
        )
    assert_matches_targets(
        plan_df.select("source", "size", "source_size", "target", "taken").collect()
    )
    assert_same_rows(plan_df, repartitioned_plan_df)


def test_sampling_rates_follow_schedules(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
        "off": [0.0, 0.0],
    }
    sizes_df = create_small_df(
        spark,
        [(n, source, 10) for source in [*schedules, "unplanned"] for n in range(300)],
        SIZES,
    )
    mixed_df = mix_documents(
        sizes_df,
        F.col("size"),
        create_small_df(spark, schedules.items(), SCHEDULES),
        MixSettings(budget=0.9),
    )
    mixed_df = mixed_df.toPandas()
    times = np.linspace(0, 1, 3001)
    assert mixed_df["position"].is_monotonic_increasing
    assert mixed_df["source"].value_counts().to_dict() == {
        "rising": 450,
        "falling": 450,
        "pausing": 450,
    }
    for source, group in mixed_df.groupby("source"):
        weights = np.interp(
            times, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        expected_counts = 450 * np.cumsum(weights) / weights.sum()
        assert (
            np.abs(np.searchsorted(group["position"], times) - expected_counts).max()
            <= 1
        )
        assert group["doc_id"][:300].is_unique


def test_edge_case_rows_are_planned_and_mixed_with_columns_preserved(odd_documents):
    args = (
        odd_documents,
        word_count(F.col("text")),
        assign_schedules_round_robin(odd_documents),
    )
    plan_rows = plan_mix(*args).collect()
    num_columns = len(odd_documents.columns)
    expected = [
        (doc_id, len(words_of(text))) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan_rows], expected)
    assert_matches_targets([(row.source, *row[num_columns:-1]) for row in plan_rows])
    assert_same_rows(
        mix_documents(*args),
        [
            (*row[:num_columns], position)
            for row in plan_rows
            for position in row.positions
        ],
    )


def test_empty_input_returns_empty_mix(no_documents):
    assert mix_documents(
        no_documents, F.col("n_chars"), assign_schedules_round_robin(no_documents)
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [[1.0], [1.0, -1.0], [1.0, None], [1.0, float("nan")]]
)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(PySparkException, match="A schedule needs"):
        plan_mix(
            create_small_df(spark, [(1, "a", 5)], SIZES),
            F.lit(5),
            create_small_df(spark, [("a", weights)], SCHEDULES),
        )


def test_query_meets_all_source_targets(spark, medium_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(medium_dir, "documents")
    }
    plan_rows = (
        queries.source_mix(spark, medium_dir)
        .drop("first_position", "last_position")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in plan_rows],
        [(doc_id, len(words_of(row["text"]))) for doc_id, row in docs_by_id.items()],
    )
    assert_matches_targets(
        [(docs_by_id[row.doc_id]["source"], *row[1:]) for row in plan_rows]
    )
