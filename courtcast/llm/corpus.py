"""Corpus table schemas, fold assignment, sampling, and helpers for passing input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core import files
from courtcast.core.workspace import stage
from courtcast.sources.tables import require_columns

COLUMN_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}

_HASH_RANGE = 1 << 62


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the declared columns of a corpus table and cast them to their declared types."""
    require_columns(df.columns, COLUMN_TYPES[table], table)
    return df.select(
        *(F.col(name).cast(dtype) for name, dtype in COLUMN_TYPES[table].items())
    )


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return cast_to_schema(
        spark.read.parquet(files.escape_glob(f"{folder}/{table}.parquet")), table
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 bytes replaced by U+FFFD, so that tasks can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"), valid_utf8_text())


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the doc_id string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a staged sample of up to `limit` distinct rows with the lowest hashes, independent of partitioning.

    A hash prefilter keeps about twice the limit, regardless of input size. Only the hashes are sorted, so the rows
    themselves stay distributed across tasks.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    candidates = stage(df.where(row_hash < int(fraction * _HASH_RANGE)).distinct())
    lowest_hashes = (
        candidates.select(row_hash.alias("draw")).orderBy("draw").limit(limit)
    )
    return candidates.where(row_hash <= lowest_hashes.agg(F.max("draw")).first()[0])


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` labelled ids and stage their distinct texts, each with its mean `label`.

    `labels` has a doc_id and a label of 0 or 1; rows with a null in either are ignored. The sampled labels are
    broadcast to avoid shuffling the corpus.
    """
    sampled_labels = bounded_sample(labels.select("doc_id", "label").dropna(), limit)
    labelled_documents = select_id_and_text(documents).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return stage(labelled_documents.groupBy("text").agg(F.avg("label").alias("label")))


def wrap_row() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the `wrap_row` struct, with `updates` replacing existing columns in place or appending new ones."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(F.inline(F.array(row)))
