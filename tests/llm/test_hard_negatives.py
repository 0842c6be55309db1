import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import RDD
from pyspark.sql import functions as F

from courtcast.core.workspace import create_small_df
from courtcast.llm import hard_negatives, queries
from courtcast.llm.hard_negatives import Mining, ScoredPair, mine_hard_negatives
from tests.llm.samples import assert_matches_sql
from tests.support.frames import FORCE_SHUFFLE_SETTINGS, assert_same_rows, settings


def embeddings(spark, rows: list[tuple]):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("row", "size", "key", "rank", "anchor_id", "part")
        }
    )


def make_random_rows(
    seed: int, count: int, values: list[float], length: int = 3
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, rng.choices(values, k=length), rng.randrange(3))
        for n in rng.sample(range(-20, count - 20), count)
    ]


def reference_triples(
    rows: list[tuple], anchor_modulus: int, mining: Mining = Mining()
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        candidates = [
            row
            for row in valid_rows
            if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), n, label)
            for n, vector, label in candidates
        )
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in [
            (n, -score) for score, n, label in ranked if label == anchor_label
        ][: mining.positives]:
            negatives_in_window = [
                entry
                for entry in negatives
                if mining.low_percent * positive_score
                <= 100 * entry[1]
                <= mining.high_percent * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                negatives_in_window[: mining.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triples


def assert_mining_matches_reference(
    df, rows: list[tuple], anchor_modulus: int, mining: Mining = Mining()
) -> list[tuple]:
    expected = reference_triples(rows, anchor_modulus, mining)
    assert_same_rows(
        mine_hard_negatives(df, F.col("vec_id") % anchor_modulus == 0, mining), expected
    )
    return expected


@given(
    st.lists(
        st.builds(
            ScoredPair,
            st.integers(0, 2),
            st.integers(-(2**62), 2**62),
            st.booleans(),
            st.integers(-9, 9),
        )
    )
)
def test_keys_sort_by_anchor_descending_score_role_and_id(pairs):
    sorted_by_key = [ScoredPair.of(key) for key in sorted(pair.key() for pair in pairs)]
    assert sorted_by_key == sorted(
        pairs, key=lambda pair: pair._replace(score=-pair.score)
    )


def test_edge_case_rows_match_reference(spark):
    rows = make_random_rows(1, 120, [-0.5, -0.001, 0.0, 0.003, 0.25, 0.3, 0.5])
    invalid_vectors = [
        None,
        [0.5, None, 0.5],
        [math.nan] * 3,
        [0.5, math.inf, 0.5],
        [1e300] * 3,
        [1e30, 0.0, 0.0],
    ]
    rows += [(1000 + 4 * n, vector, n % 3) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [0.5] * 3, 1),
        (2000, [0.5] * 3, None),
        (-(2**63), [0.5] * 3, 0),
        (2**63 - 1, [0.4] * 3, 1),
    ]
    rows += [
        (3000 + n, vector, n % 2)
        for n, vector in enumerate([[]] * 5 + [[0.0] * 3] + [[1.0] * 5000] * 3)
    ]
    rows += [(3009, [0.9] * 5000, 1), *rows[:40]]
    expected = assert_mining_matches_reference(embeddings(spark, rows), rows, 4)
    assert {0, 5000 * 256**2} < {triple[4] for triple in expected}


def test_scores_beyond_double_precision_are_exact(spark):
    rows = make_random_rows(
        2, 60, [3e6 + step / 256 for step in (1, 3, 7)] + [2e6 + 1 / 256, 0.5]
    )
    expected = assert_mining_matches_reference(
        embeddings(spark, rows).repartition(20), rows, 5
    )
    assert any(int(float(triple[5])) != triple[5] for triple in expected)


@pytest.mark.parametrize("large", [0.5, 9.237, 9.24, 3e6 + 1 / 256])
def test_score_pruning_preserves_ties_for_all_dtypes(spark, monkeypatch, large):
    monkeypatch.setattr(hard_negatives, "_TILE_ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "_TILE_ROWS", 5)
    # Sort by descending ID so later rows win tie-breaks. Only some batches contain a large component.
    rows = sorted(
        make_random_rows(5, 400, [-0.3, 0.25, 0.3, 0.5] * 20 + [large]), reverse=True
    )
    rows += [
        (-100 - 5 * n, [large, large, large * (1 - n / 23)], n % 2) for n in range(20)
    ]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (
            len(
                assert_mining_matches_reference(
                    embeddings(spark, rows).coalesce(1), rows, 10
                )
            )
            > 300
        )


def test_duplicate_vectors_match_reference_across_blocks_and_partitions(spark):
    rows = make_random_rows(3, 600, [step / 7 for step in range(-7, 8)], length=6)
    rows = [
        (vec_id, [0.9] * 6 if vec_id % 3 == 0 else vector, label)
        for vec_id, vector, label in rows
    ]
    mining = Mining(
        positives=2,
        negatives=4,
        low_percent=10,
        high_percent=100,
        scale=16,
        block_bytes=5000,
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (
            len(
                assert_mining_matches_reference(
                    embeddings(spark, rows).repartition(5), rows, 10, mining
                )
            )
            > 400
        )


def test_shuffle_size_is_bounded_per_anchor_and_task(spark, monkeypatch):
    shuffle_counts = []
    original_sort = RDD.repartitionAndSortWithinPartitions

    def count_and_sort(keys: RDD, *args) -> RDD:
        shuffle_counts.append(keys.count())
        return original_sort(keys, *args)

    monkeypatch.setattr(RDD, "repartitionAndSortWithinPartitions", count_and_sort)
    rows = make_random_rows(4, 5000, [0.3, 0.4, 0.5])
    assert_mining_matches_reference(embeddings(spark, rows).repartition(2), rows, 500)
    assert shuffle_counts[0] == 10 * 2 * 5 and shuffle_counts[1] <= 10 * (5 + 2 * 15)


@pytest.mark.parametrize("values", [[], [1.0], [math.nan], [1.0, -1.0, -0.7]])
def test_returns_no_triples_without_usable_positive(spark, values):
    rows = [(vec_id, [value], vec_id // 2) for vec_id, value in enumerate(values)]
    assert not assert_mining_matches_reference(embeddings(spark, rows), rows, 50)


def test_rejects_window_above_positive_score():
    with pytest.raises(ValueError, match="window"):
        Mining(high_percent=101)


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_sql(queries.hard_negatives, spark, f"{data_root}/sf0.1")
