"""Predefined queries that each apply one operator, with production settings, to a full table in a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.core.workspace import stage
from courtcast.llm import (
    lexical_search,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    url_filter,
)
from courtcast.llm.corpus import in_fold, read_corpus
from courtcast.llm.expressions import word_count
from courtcast.llm.hard_negatives import mine_hard_negatives
from courtcast.llm.language_model import LanguageModel
from courtcast.llm.quality_classifier import QualityClassifier
from courtcast.llm.secret_samples import build_labelled_samples
from courtcast.llm.sequences import tokenize_and_pack
from courtcast.llm.token_counts import count_tokens
from courtcast.llm.tokens import tokenize_into_pieces
from courtcast.llm.toxicity import ToxicityModel
from courtcast.llm.url_filter import ALLOW, BLOCK, UrlRule

SEQUENCE_TOKENS = 2048
ANCHOR_SPACING = 50
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_PIECE_ORDER = ("doc_id", "piece", "ids_crc32")


def _classify_documents(
    spark: SparkSession,
    tables_dir: str,
    classifier: type[ToxicityModel | QualityClassifier],
    label_col: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    documents = read_corpus(spark, tables_dir)
    labels_df = read_corpus(spark, tables_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    scored_df = classifier.fit(
        documents.where(~held_out), labels_df.where(~held_out)
    ).score(documents)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third from training. Scores >= 0.7 are classified as toxic."""
    return _classify_documents(
        spark, tables_dir, ToxicityModel, "toxic", in_fold(3, 1), 0.7
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth from training. Scores >= 0.3 are classified as good."""
    return _classify_documents(
        spark, tables_dir, QualityClassifier, "quality", in_fold(5, 0), 0.3
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models, holding out a seventh."""
    documents = read_corpus(spark, tables_dir)
    held_out = in_fold(7, 2)
    scored_df = LanguageModel.fit(documents.where(~held_out)).score(documents)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in `tokenizer_dir`, falling back to the TOKENIZER_DIR env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        read_corpus(spark, tables_dir), tokenizer_file(tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with token ids replaced by their CRC-32."""
    pieces_df = tokenize_into_pieces(
        documents, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums_df, SEQUENCE_TOKENS, _PIECE_ORDER)


def packed_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents in row order and return each piece's token `ids` and position, for `assemble_sequences`."""
    packed_df = tokenize_and_pack(
        documents, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_layout` of all documents packed into 2048-token sequences."""
    return packing_layout(read_corpus(spark, tables_dir), tokenizer_dir)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words an annealing mix takes from each document, ordered by first use in training."""
    sizes_df = stage(
        read_corpus(spark, tables_dir).select(
            "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    plan_df = mixing.plan_mix(
        sizes_df, F.col("size"), mixing.assign_schedules_round_robin(sizes_df)
    )
    position_cols = F.array_min("positions").alias("first_position"), F.array_max(
        "positions"
    ).alias("last_position")
    report_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", *position_cols
    )
    return report_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a SHA-256 of its base-rule spans, and all spans as a string."""
    documents = read_corpus(spark, tables_dir)
    model = secret_scan.RandomnessModel.fit(build_labelled_samples(documents))
    scanned_df = secret_scan.scan_secrets(documents, model, whole_matches=True)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return scanned_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.LONG_TOKEN_RULE.kind),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules, using `source` as the host."""
    evaluated_df = quality_rules.evaluate_documents(read_corpus(spark, tables_dir))
    return evaluated_df.withColumn(
        "removed_lines", F.size("removed_lines").cast("bigint")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest doc_id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus(spark, tables_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the quality of pages with the same template."""
    pages_df = read_corpus(spark, tables_dir, "pages")
    return url_filter.classify_urls(
        pages_df, url_filter.is_bad_page(F.col("html")), URL_RULES
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical match for each benchmark item."""
    return lexical_search.search(
        read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark")
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine training triplets from all embeddings, using those whose id is divisible by 50 as anchors."""
    return mine_hard_negatives(
        read_corpus(spark, tables_dir, "embeddings"),
        F.col("vec_id") % ANCHOR_SPACING == 0,
    )
