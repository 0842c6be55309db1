"""Small test corpora. All text here, including credentials and garbled characters, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import create_small_df
from courtcast.llm.corpus import COLUMN_TYPES
from tests.support.frames import assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PYTHON_OPERATOR_PATTERN = re.compile("EvalPython|InPandas|InArrow")
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "host",
        "content",
        "kept",
        "lines",
        "n_words",
        "count",
        "score",
        "label",
        "spans",
        "fingerprint",
        "root",
    ),
    *(
        "draw",
        "stratum",
        "before",
        "weights",
        "serial",
        "rank",
        "each",
        "shape",
        "template",
        "a.b",
        "two words",
    ),
]

_SYLLABLES = (
    "ba be di do fa fu ga hi ka ko la le mi mo na nu pa pe ra ri sa so ta tu".split()
)


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Build (doc_id, text, source) rows covering nulls, ties, duplicates, and texts from empty to very long."""
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One  two",
            "one two three",
            "ÉCOLE école İ ẞ Σ",
        ),
        *("a\xa0b\u2003c\x85d\x1ce", "😀 \x00 e\u0301 \ufeff<|endoftext|> it's 12,5!"),
        *("a a a a a a", "x\ny\nx\n \n \nx\r\ny", "$$$ <a> #1 & 5% | *"),
        f"😀 token={'0123456789abcdef' * 2} {generate_text(1, 60)}",
        "w" * 20_000,
        generate_text(2, 70),
        generate_text(2, 70).upper(),
        generate_text(3, 30_000),
    ]
    sources = ["a", "B", None, "", "é"]
    rows = [
        (doc_id, text, sources[doc_id % len(sources)])
        for doc_id, text in enumerate(texts)
    ]
    ids = [-(2**63), 2**63 - 1, None, None, 5]
    return (
        rows
        + [(doc_id, generate_text(10 + i, 80), "a") for i, doc_id in enumerate(ids)]
        + [(99, generate_text(4, 90), "a")] * 3
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, *(rest or ["web"]), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return create_small_df(
        spark,
        records,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_matches_sql(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, folder: str
) -> None:
    """Assert that a query's result matches that of its same-named SQL file, run by DuckDB on the same tables."""
    connection = duckdb.connect()
    for table in COLUMN_TYPES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(
        files("courtcast.llm")
        .joinpath(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    actual = query(spark, folder)
    assert actual.columns == expected.columns and not actual.isEmpty()
    assert_same_rows(actual, expected.fetchall())
