"""Secret detection and redaction using only Spark built-in functions.

Regular expressions detect secrets with known formats. To detect the rest, each long token is scored by the
log-likelihood ratio of two first-order character Markov models, one for random strings and one for ordinary
identifiers. Scanning requires no shuffle, and the model is a fixed-size lookup table embedded in the query plan.
"""

from __future__ import annotations

import json
import math
import operator
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.corpus import text_or_empty
from courtcast.llm.expressions import bind, prefix_scan

ALPHABET = string.ascii_letters + string.digits + "+/_-"
REDACTION_MARKER = "[SECRET]"

_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string, secret_length: int>>"


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Capture group `group` of `pattern` holds the secret and must end the match. Matches whose secret is shorter than
    `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Match assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Match candidate tokens for the Markov models to score.
LONG_TOKEN_RULE = SecretRule("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")


def _transition_indices(token: Column) -> Column:
    """Return each character bigram's index in the flattened transition matrix, skipping those outside `ALPHABET`."""
    char_codes = F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character) - 1
    )

    def encode_bigrams(codes: Column) -> Column:
        return F.zip_with(
            codes,
            F.slice(codes, 2, F.size(codes)),
            lambda first, second: F.when(
                (first >= 0) & (second >= 0), first * len(ALPHABET) + second
            ),
        )

    return F.array_compact(bind(char_codes, encode_bigrams))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus identifiers, one per character transition."""

    log_ratios: tuple[float, ...]
    threshold: float = 12.0

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.02) -> RandomnessModel:
        """Fit the model from the transition counts in `sample` for each `is_random` label, ignoring rows with nulls.

        Each Markov model is mixed with a uniform distribution with weight `smoothing`, which bounds the effect of a
        single unseen transition. With no samples, both models are uniform and no token is classified as random.
        """
        pairs_df = samples.select(
            "is_random", F.explode(_transition_indices(F.col("sample"))).alias("pair")
        )
        counts = {
            (label, pair): n
            for label, pair, n in pairs_df.groupBy("is_random", "pair")
            .count()
            .collect()
        }
        n_chars = len(ALPHABET)

        def estimate_probs(is_random: bool) -> list[float]:
            freqs = [
                counts.get((is_random, pair), 0) + 0.1
                for pair in range(n_chars * n_chars)
            ]
            totals = [
                sum(freqs[start : start + n_chars])
                for start in range(0, n_chars * n_chars, n_chars)
            ]
            return [
                (1 - smoothing) * n / totals[pair // n_chars] + smoothing / n_chars
                for pair, n in enumerate(freqs)
            ]

        return cls(
            tuple(
                round(math.log(a / b), 3)
                for a, b in zip(estimate_probs(True), estimate_probs(False))
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of the token being a random string rather than an identifier."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, pair: acc + table[pair]
        )


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    rules: tuple[SecretRule, ...] = BASE_RULES,
    whole_matches: bool = False,
) -> Column:
    """Return the secret spans in a non-null text, ordered by start offset and then by rule.

    Each span has a kind, a start and an exclusive end, as zero-based code point offsets. Each rule yields its leftmost
    non-overlapping matches, but spans from different rules may overlap. The model adds `random` spans for secrets not
    already found by a rule. With `whole_matches`, a span also includes the part of the match before the secret, such
    as the name in an assignment.
    """
    rule_spans = [
        _find_match_spans(text, rule, rank, whole=whole_matches)
        for rank, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(
        F.concat(
            *rule_spans, _find_match_spans(text, LONG_TOKEN_RULE, len(rules), model)
        )
    )

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            preceding = F.array(
                *(F.get(spans, i - lag) for lag in range(1, len(rules) + 2))
            )
            length, end = span["secret_length"], span["end"]
            duplicates = F.filter(
                preceding,
                lambda other: (other["secret_length"] == length)
                & (other["end"] == end),
            )
            return (span["rank"] < len(rules)) | (F.size(duplicates) == 0)

        return F.transform(
            F.filter(spans, should_keep),
            lambda span: span.dropFields("rank", "secret_length"),
        )

    return bind(sorted_spans, deduplicate_spans)


def _find_match_spans(
    text: Column,
    rule: SecretRule,
    rank: int,
    model: RandomnessModel | None = None,
    whole: bool = False,
) -> Column:
    """Return the spans of a rule's accepted matches.

    `regexp_extract_all` does not return offsets, so end offsets are computed as the cumulative length of consecutive
    text segments that each end with a match.
    """

    def get_length_if_accepted(secret: Column) -> Column:
        is_accepted = F.length(secret) >= rule.min_length
        if model:
            is_accepted &= model.log_ratio(secret) >= model.threshold
        return F.when(is_accepted, F.length(secret))

    def get_match_lengths(pattern: str) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), lambda match: F.length(match)
        )

    def to_span(match: Column) -> Column:
        length, end = match["length"], match["end"]
        return F.when(
            length.isNotNull(),
            F.struct(end - match["width"], F.lit(rank), end, F.lit(rule.kind), length),
        )

    def build_spans(lengths: Column) -> Column:
        ends = prefix_scan(
            get_match_lengths(rf"\G(?s:.*?)(?:{rule.pattern})"), operator.add
        )
        widths = get_match_lengths(rule.pattern) if whole and rule.group else lengths
        matches = F.arrays_zip(lengths, widths, ends).cast(
            "array<struct<length: int, width: int, end: int>>"
        )
        spans = F.array_compact(F.transform(matches, to_span)).cast(_SPANS_TYPE)
        return F.when(F.array_max(lengths).isNotNull(), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return bind(
        F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
            get_length_if_accepted,
        ),
        build_spans,
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    rules: tuple[SecretRule, ...] = BASE_RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Return doc_id and `spans` (see `find_secret_spans`) for each input row. Null or empty text has no spans."""
    return documents.select(
        "doc_id",
        find_secret_spans(text_or_empty(), model, rules, whole_matches).alias("spans"),
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    rules: tuple[SecretRule, ...] = BASE_RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each run of adjacent or overlapping secrets in `text` with a single `marker`.

    All rows and columns are preserved, and null text stays null.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        next_starts = F.array_append(
            F.slice(spans["start"], 2, F.size(spans)), F.length(text).cast("bigint") + 1
        )
        gaps = F.arrays_zip(
            prefix_scan(spans["end"], F.greatest).alias("start"),
            next_starts.alias("end"),
        )

        def build_segments(utf32_text: Column) -> Column:
            def prepend_marker(gap: Column) -> Column:
                gap_bytes = F.substring(
                    utf32_text, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
                )
                return F.decode(
                    F.concat(F.encode(F.lit(marker), "UTF-32"), gap_bytes), "UTF-32"
                )

            return F.transform(
                F.filter(gaps, lambda gap: gap["end"] > gap["start"]), prepend_marker
            )

        # UTF-32 uses four bytes per code point, so a substring does not need to scan the preceding text.
        segments = F.left(text, spans[0]["start"]), bind(
            F.encode(text, "UTF-32"), build_segments
        )
        return F.when(F.size(spans) == 0, text).otherwise(F.concat_ws("", *segments))

    return documents.withColumn(
        "text", bind(find_secret_spans(text_or_empty(), model, rules), redact)
    )
