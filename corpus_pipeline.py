"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes all of `docs`. Its result is written as Parquet, by default to the
shared checkpoint folder, and read back, so losing an executor recomputes at most part of one stage. All stages but the
last return the columns of `documents` and drop any others. See each operator in `courtcast.llm` for how it handles
nulls, duplicate rows and empty tables. Very long texts are not truncated, and need memory proportional to their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import resolve_output_folder, passing_scratch
from courtcast.llm import mixing, quality_rules, secret_scan, simhash
from courtcast.llm.corpus import read_corpus, cast_to_schema
from courtcast.llm.expressions import word_count
from courtcast.llm.queries import packed_tokens
from courtcast.llm.secret_samples import build_labelled_samples
from courtcast.sources.stored import store


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate.

    If stripping would eliminate a whole group of near-duplicates, one is kept. Null and empty texts count as short.
    """
    rules = quality_rules.QualityRules(spare_one=True)
    return _recompute_char_count(
        quality_rules.filter_documents(cast_to_schema(docs, "documents"), rules=rules)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id of each SimHash cluster (three-word shingles, linked at Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(
        cast_to_schema(docs, "documents"), simhash.SimHash(shingle_words=3, radius=3)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    docs = cast_to_schema(docs, "documents")
    return _recompute_char_count(
        secret_scan.redact_secrets(
            docs, secret_scan.RandomnessModel.fit(build_labelled_samples(docs))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order. A document sampled twice appears twice, with the same doc_id."""
    docs = cast_to_schema(docs, "documents")
    return mixing.mix_documents(
        docs, word_count(F.col("text")), mixing.assign_schedules_round_robin(docs)
    ).drop("position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the token ids, sequence and offset of every chunk.

    The input row order defines the curriculum; sort the sequences by `position` to follow it.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, writing each result to `<output_dir>/<stage name>`."""
    docs = read_corpus(spark, sf_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    for stage_name, stage_fn in STAGES:
        with passing_scratch(spark):
            docs = store(stage_fn(spark, docs, sf_dir), f"{output_folder}/{stage_name}")
    return docs
