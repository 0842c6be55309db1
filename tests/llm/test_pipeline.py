"""Tests for the corpus pipeline. All injected duplicates, footers and credentials are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from courtcast.core.workspace import stage
from courtcast.llm.packing import assemble_sequences
from courtcast.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER_FILE
from courtcast.llm.tokens import TOKEN_DTYPE
from tests.llm.samples import (
    DOCUMENT_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.llm.test_packing import (
    reference_fill_sizes,
    collect_fill_sizes,
    reference_pieces,
)
from tests.support.frames import assert_same_rows, settings

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "Subscribe to our newsletter today"


@pytest.fixture(scope="module")
def results(spark):
    """Return each stage's output for 40 clean documents plus some with low quality, duplicate text or secrets."""
    clean_rows = [
        (n, f"{generate_text(n, 900)}\n{FOOTER}", "ab"[n % 2]) for n in range(40)
    ]
    dirty_rows = [
        (100, "too short", "a"),
        (101, "again and " * 60, "a"),
        (102, clean_rows[0][1], "b"),
        (103, clean_rows[1][1].upper(), "a"),
        (
            104,
            f"{generate_text(104, 80)} password=hunter2hunter2 and xQ7vLp2ZrK9mWb4TnY6cHs8d",
            "a",
        ),
    ]
    docs_df = documents(spark, clean_rows + dirty_rows)
    rows_by_stage = {}
    for name, run_stage in STAGES.items():
        result_df = run_stage(spark, docs_df, "unused")
        docs_df, rows_by_stage[name] = stage(result_df), result_df.collect()
    return rows_by_stage


def test_removes_low_quality_documents_and_boilerplate(results):
    filtered_rows = results["quality_rules"]
    assert sorted(row.doc_id for row in filtered_rows) == [*range(40), 102, 103, 104]
    assert all(
        FOOTER.lower() not in row.text.lower() and row.n_chars == len(row.text)
        for row in filtered_rows
    )


def test_keeps_one_document_per_duplicate_group(results):
    assert sorted(row.doc_id for row in results["near_duplicates"]) == [*range(40), 104]


def test_secret_scan_redacts_only_secrets(results):
    (redacted_row,) = set(results["secret_scan"]) - set(results["near_duplicates"])
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{generate_text(104, 80)} password=[SECRET] and [SECRET]",
        len(redacted_row.text),
    )
    assert len(results["secret_scan"]) == len(results["near_duplicates"])


def test_mix_upsamples_and_ends_with_higher_weight_source(results):
    mixed_rows = results["source_mix"]
    assert set(mixed_rows) <= set(results["secret_scan"])
    assert Counter(row.source for row in mixed_rows) == {"a": 42, "b": 20}
    assert {row.source for row in mixed_rows[-5:]} == {"a"}


def test_every_mixed_row_is_packed(results):
    first_piece_counts = Counter(
        row.doc_id for row in results["best_fit_packing"] if row.piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in results["source_mix"])


def test_packing_stage_preserves_tokens_in_training_sequences(spark, tokenizer_dir):
    texts = [generate_text(n, num_words) for n, num_words in enumerate([60, 300, 3000])]
    packed_df = stage(
        STAGES["best_fit_packing"](spark, documents(spark, enumerate(texts)), "unused")
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = [[] for _ in texts]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens_by_doc == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == SEQUENCE_TOKENS


def test_packed_sequences_follow_source_schedules(spark):
    # The weights ramp from (2, 2) to (4, 0), so the second source's share of words at time t is (1 - t) / 2.
    docs_df = documents(
        spark,
        [(n, generate_text(n, 60 + n % 7 * 40), "aaab"[n % 4]) for n in range(2000)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = stage(STAGES["source_mix"](spark, docs_df, "unused"))
    assert len(mixed_df.inputFiles()) > 4
    packed_pdf = (
        STAGES["best_fit_packing"](spark, mixed_df, "unused").drop("ids").toPandas()
    )
    quarters = packed_pdf.assign(
        second=packed_pdf["length"] * (packed_pdf["doc_id"] % 4 == 3)
    ).groupby(packed_pdf["position"] // 0.25)
    shares = quarters["second"].sum() / quarters["length"].sum()
    assert shares.tolist() == pytest.approx([7 / 16, 5 / 16, 3 / 16, 1 / 16], abs=0.07)
    assert packed_pdf["sequence_id"].nunique() == len(
        reference_fill_sizes(packed_pdf["length"].tolist(), SEQUENCE_TOKENS)
    )


def test_keeps_one_of_many_near_duplicates(spark):
    words = " \n".join(generate_text(-line, 60) for line in range(1, 6)).split(" ")
    docs_df = documents(
        spark,
        [
            (n, " ".join([*words[:n], f"{words[n]}x", *words[n + 1 :]]))
            for n in range(300)
        ],
    )
    deduplicated_df = STAGES["near_duplicates"](
        spark, stage(STAGES["quality_rules"](spark, docs_df, "unused")), "unused"
    )
    assert (
        len(set(deduplicated_df.collect()) & set(docs_df.collect()))
        == deduplicated_df.count()
        == 1
    )


def test_packing_preserves_all_tokens_of_joined_edge_case_rows(
    spark, odd_documents, tokenizer_dir
):
    joined_df = stage(odd_documents).join(
        stage(spark.range(9).toDF("doc_id")), "doc_id", "left"
    )
    packed_df = stage(STAGES["best_fit_packing"](spark, joined_df, "unused"))
    expected = reference_pieces(
        make_edge_case_rows(), f"{tokenizer_dir}/{TOKENIZER_FILE}", SEQUENCE_TOKENS
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert collect_fill_sizes(packed_df) == reference_fill_sizes(
        [piece[3] for piece in expected], SEQUENCE_TOKENS
    )


def edge_case_rows_after_stage(stage_name: str) -> list[tuple]:
    if stage_name == "quality_rules":
        return [row for row in make_edge_case_rows() if len(words_of(row[1])) >= 50]
    if stage_name == "near_duplicates":
        # Deduplication drops two extra texts with no words, one uppercase copy and one exact duplicate row.
        return [
            row
            for row in dict.fromkeys(make_edge_case_rows())
            if row[0] not in (1, 2, 15)
        ]
    secret = "0123456789abcdef" * 2
    return [
        (doc_id, text and text.replace(secret, "[SECRET]"), source)
        for doc_id, text, source in make_edge_case_rows()
    ]


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, name
):
    edge_case_df, empty_df = (
        stage(STAGES[name](spark, docs_df, "unused"))
        for docs_df in (odd_documents, no_documents)
    )
    assert not edge_case_df.isEmpty() and empty_df.isEmpty()
    assert edge_case_df.dtypes == empty_df.dtypes
    assert (edge_case_df.columns == DOCUMENT_COLUMNS) == (name != "best_fit_packing")
    if name == "source_mix":
        output_counts = Counter(
            map(tuple, edge_case_df.select("doc_id", "text", "source").collect())
        )
        input_counts = Counter(make_edge_case_rows())
        assert output_counts <= input_counts + input_counts and {
            row[2] for row in output_counts
        } == {row[2] for row in input_counts}
    elif name != "best_fit_packing":
        assert_same_rows(
            edge_case_df.select("doc_id", "text", "source"),
            edge_case_rows_after_stage(name),
        )


def test_pipeline_is_deterministic_and_tolerates_executor_loss(spark, small_dir):
    first_run_df = corpus_pipeline.run(spark, small_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not first_run_df.isEmpty()
    assert_same_rows(first_run_df, corpus_pipeline.run(spark, small_dir))
