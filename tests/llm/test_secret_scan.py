"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from courtcast.core.workspace import create_small_df
from courtcast.llm import queries
from courtcast.llm.corpus import read_corpus
from courtcast.llm.secret_samples import build_labelled_samples
from courtcast.llm.secret_scan import (
    ALPHABET,
    REDACTION_MARKER,
    RandomnessModel,
    redact_secrets,
    scan_secrets,
)
from tests.llm.samples import PYTHON_OPERATOR_PATTERN, documents, make_edge_case_rows
from tests.support.frames import assert_same_rows, get_executed_plan, read_table_rows

SAMPLES_SCHEMA = "sample string, is_random boolean"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *(
        "token=",
        "PassWord : '",
        'api_key":"',
        "apikey",
        "secret=",
        "toKen=",
        "AKIA",
        "ABCDEFG",
        "0123456",
        "deadbeef",
    ),
    *("=", " ", "\n", "😀", "\ufeff", "x.", "_"),
]
IDENTIFIERS = [
    *(
        "getUserAccountBalance",
        "max_connections_per_host",
        "AbstractSingletonProxyFactoryBean",
        "internationalization",
    ),
    *(
        "DEFAULT_RETRY_INTERVAL",
        "src/main/resources/application",
        "release-candidate-2024-11",
        "XMLHttpRequestUpload",
    ),
]


def reference_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(0 if whole_matches else group), kind)
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_redact(text: str | None) -> str | None:
    secret_offsets = {
        offset
        for start, end, _ in reference_spans(text)
        for offset in range(start, end)
    }
    return text and "".join(
        (
            REDACTION_MARKER * (i - 1 not in secret_offsets)
            if i in secret_offsets
            else char
        )
        for i, char in enumerate(text)
    )


def collect_spans(df, model) -> list[tuple]:
    return [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in scan_secrets(df, model).collect()
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return RandomnessModel.fit(create_small_df(spark, [], SAMPLES_SCHEMA))


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return RandomnessModel.fit(build_labelled_samples(read_corpus(spark, small_dir)))


@pytest.fixture(scope="module")
def tangled():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in [*[40] * 300, 30_000]]
    return list(
        enumerate(
            [*texts, "token=secret: abcdefghijklmnop", "a" * 16, "AKIA" + "A" * 13]
        )
    )


def test_pattern_spans_match_python_regex(spark, untrained, tangled):
    expected = [(doc_id, reference_spans(text)) for doc_id, text in tangled]
    assert {kind for _, spans in expected for *_, kind in spans} == set(RULES)
    assert_same_rows(collect_spans(documents(spark, tangled), untrained), expected)


def test_redaction_replaces_exactly_the_detected_spans(spark, untrained, tangled):
    redacted_df = redact_secrets(documents(spark, tangled), untrained).select(
        "doc_id", "text"
    )
    assert_same_rows(
        redacted_df, [(doc_id, reference_redact(text)) for doc_id, text in tangled]
    )


def test_log_ratio_matches_transition_counts(spark):
    samples = [("abab", True), ("aab é", False), (None, True), ("zz", None)]
    model = RandomnessModel.fit(
        create_small_df(spark, samples, SAMPLES_SCHEMA), smoothing=0
    )
    total_pseudocount = 0.1 * len(ALPHABET)
    expected = math.log(2.1 / 1.1) + math.log(
        (1.1 / (1 + total_pseudocount)) / (0.1 / total_pseudocount)
    )
    assert spark.range(1).select(model.log_ratio(F.lit("aba"))).first()[
        0
    ] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_model_detects_random_keys_missed_by_patterns(spark, trained, alphabet):
    rng = random.Random(2)
    rows = [
        (n, f"é uses {''.join(rng.choices(alphabet, k=32))}, sadly") for n in range(200)
    ]
    assert (
        sum(
            spans == [(7, 39, "random")]
            for _, spans in collect_spans(documents(spark, rows), trained)
        )
        >= 190
    )


def test_no_false_positives_on_identifiers_or_unseen_prose(spark, trained, medium_dir):
    assert not any(
        spans
        for _, spans in collect_spans(documents(spark, enumerate(IDENTIFIERS)), trained)
    )
    expected = [
        (row["doc_id"], reference_spans(row["text"]))
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows(collect_spans(read_corpus(spark, medium_dir), trained), expected)


def test_redaction_handles_edge_cases_and_preserves_other_columns(
    odd_documents, no_documents
):
    model = RandomnessModel.fit(build_labelled_samples(odd_documents))
    redacted_df = redact_secrets(odd_documents, model)
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(n, reference_redact(text)) for n, text, _ in make_edge_case_rows()],
    )
    assert_same_rows(redacted_df.drop("text"), odd_documents.drop("text"))
    assert scan_secrets(
        no_documents, RandomnessModel.fit(build_labelled_samples(no_documents))
    ).isEmpty()


def test_query_hashes_spans_without_python_udfs_or_shuffle(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        spans = reference_spans(row["text"], whole_matches=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                row["doc_id"],
                *map(serialized.count, RULES),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    findings_df = queries.secret_findings(spark, medium_dir).drop("n_random")
    plan = get_executed_plan(findings_df)
    assert_same_rows(findings_df, expected)
    assert "Exchange" not in plan and not PYTHON_OPERATOR_PATTERN.search(plan)


def test_query_includes_key_name_in_assignment_span(spark, tangled, tmp_path):
    rows = [*tangled, (-1, '😀\0\r\u2028 Token = "0123456789abcdef"'), (-2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans_by_doc = {
        n: ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text, True)
        )
        for n, text in rows
    }
    assert spans_by_doc[-1] == "assign:5:30,hex:14:30"
    expected = [
        (n, *map(spans.count, RULES), hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in spans_by_doc.items()
    ]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)).drop("spans", "n_random"),
        expected,
    )
