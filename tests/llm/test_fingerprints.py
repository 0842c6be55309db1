from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtcast.core.workspace import create_small_df
from courtcast.llm.fingerprints import (
    ScaledSketch,
    serialize_sketch,
    deserialize_sketch,
    estimate_jaccard,
    with_sketch,
)
from tests.llm.samples import (
    PYTHON_OPERATOR_PATTERN,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support.frames import assert_same_rows, get_executed_plan

SKETCH = ScaledSketch()


def pair_columns():
    return F.col("one"), F.col("other")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_sketch(shingle_set: set[tuple[str, ...]]) -> list[int]:
    hashes = [
        reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
        >> 1
        for shingle in shingle_set
    ]
    return sorted({value for value in hashes if value < 2**60} | {min(hashes)})


def compute_sketches(spark, pairs, sketch=SKETCH):
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    return pairs_df.select(
        *(sketch.of(F.col(name)).alias(name) for name in pairs_df.columns)
    )


def test_sketch_contains_all_hashes_below_threshold(odd_documents):
    sketched_df = with_sketch(odd_documents.withColumn("sketch", F.lit("older")))
    assert sketched_df.columns == [*odd_documents.columns, "sketch"]
    expected = [
        (doc_id, reference_sketch(shingles(text)))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(sketched_df.select("doc_id", "sketch"), expected)
    assert_same_rows(
        sketched_df.select(
            "doc_id", deserialize_sketch(serialize_sketch(F.col("sketch")))
        ),
        expected,
    )


def test_containment_detects_excerpt_in_long_document(spark):
    excerpt = generate_text(1, 600)
    unrelated = generate_text(2, 600)
    long_text = f"{generate_text(3, 20_000)} {excerpt} {generate_text(4, 20_000)}"
    sketches_df = compute_sketches(
        spark,
        [
            (excerpt, long_text),
            (f"{excerpt} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    )
    full_match, half_match, no_match = sketches_df.select(
        SKETCH.containment(*pair_columns()), estimate_jaccard(*pair_columns())
    ).collect()
    assert (full_match[0], half_match[0], no_match[0]) == (
        1.0,
        pytest.approx(0.5, abs=0.12),
        0.0,
    )
    assert full_match[1] < 0.03


def test_merged_sketches_equal_sketch_of_union(spark):
    pairs = [
        (generate_text(seed, size), generate_text(seed + 1, 6))
        for seed, size in enumerate([0, 1, 5, 6, 7, 30, 400])
    ]
    expected = [
        (reference_sketch(shingles(left) | shingles(right)),) for left, right in pairs
    ]
    assert_same_rows(
        compute_sketches(spark, pairs).select(SKETCH.merge(*pair_columns())), expected
    )


def test_jaccard_is_exact_without_sampling(spark):
    pairs = [
        (generate_text(1, 100), generate_text(1, size)) for size in (3, 40, 100)
    ] + [(None, " "), ("a b", "a c")]
    expected = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert_same_rows(
        compute_sketches(spark, pairs, ScaledSketch(fraction=1)).select(
            estimate_jaccard(*pair_columns())
        ),
        zip(expected),
    )


def test_jaccard_distinguishes_texts_without_sampled_shingles(spark):
    unsampled_texts = [
        text for text in "abcdefgh" if reference_sketch(shingles(text))[0] >= 2**60
    ]
    sketches_df = compute_sketches(
        spark,
        [
            (unsampled_texts[0], unsampled_texts[0]),
            (unsampled_texts[0], unsampled_texts[1]),
        ],
    )
    assert_same_rows(
        sketches_df.select(
            estimate_jaccard(*pair_columns()), SKETCH.containment(*pair_columns())
        ),
        [(1.0, None), (0.0, None)],
    )


def test_sketch_plan_has_no_python_operators_or_shuffle(spark, small_dir, no_documents):
    plan = get_executed_plan(
        with_sketch(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and not PYTHON_OPERATOR_PATTERN.search(plan)
    assert with_sketch(no_documents).isEmpty()


def test_rejects_zero_fraction():
    with pytest.raises(ValueError, match="fraction"):
        ScaledSketch(fraction=0)
