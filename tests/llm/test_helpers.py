import operator
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.core.workspace import create_small_df
from courtcast.llm.batches import EncodedWords, iter_chunks
from courtcast.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    in_fold,
    labelled_sample,
)
from courtcast.llm.expressions import prefix_scan
from tests.llm.samples import documents, labels, words_of
from tests.support.frames import assert_same_rows

TEXTS = st.lists(
    st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aAé😀", max_size=12), min_size=1, max_size=9
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_contain_every_word_exactly_once(texts, limit):
    actual = []
    for chunk in iter_chunks([pa.record_batch({"text": texts})], limit=limit):
        words = EncodedWords.of(chunk["text"])
        actual += [
            list(doc_words)
            for doc_words in np.split(
                np.asarray(words.vocabulary)[words.codes], words.offsets[1:-1]
            )
        ]
    assert actual == list(map(words_of, texts))


def test_prefix_scan_matches_accumulate_across_array_lengths(spark):
    arrays = [[(7 * n) % 11 for n in range(size)] for size in range(35)]
    values = F.col("values")
    cumulative_df = create_small_df(spark, zip(arrays), "values array<int>").select(
        prefix_scan(values, operator.add), prefix_scan(values, F.greatest)
    )
    assert_same_rows(
        cumulative_df,
        [(list(accumulate(array)), list(accumulate(array, max))) for array in arrays],
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).selectExpr("id as doc_id", "string(X'61FF62') as text")
    assert select_id_and_text(corrupt_df).toArrow()["text"].to_pylist() == ["a\ufffdb"]


def test_fold_assignment_uses_crc32_of_id_string(spark):
    ids = [-7, 0, 12, 2**63 - 1]
    folds_df = documents(spark, [(doc_id, "") for doc_id in [*ids, None]]).select(
        "doc_id", in_fold(3, 1)
    )
    assert_same_rows(
        folds_df,
        [(None, False), *((n, zlib.crc32(str(n).encode()) % 3 == 1) for n in ids)],
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 40)
        for num_partitions in (1, 7)
    )
    assert first_df.count() == 40
    assert_same_rows(first_df, second_df)


def test_labelled_sample_deduplicates_and_drops_null_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "copy"),
            (2, "copy"),
            (3, None),
            (4, "unknown"),
            (None, "nameless"),
            (1, "copy"),
        ],
    )
    labels_df = labels(spark, [(1, 1), (2, 1), (3, 0), (4, None), (None, 1), (8, 1)])
    assert_same_rows(
        labelled_sample(docs_df, labels_df, 10), [("copy", 1.0), ("", 0.0)]
    )
