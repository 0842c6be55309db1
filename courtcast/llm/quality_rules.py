"""Rule-based quality filtering, in built-in functions only.

Two rules look at a document alone: it needs enough words, and not too many of them in repeated phrases. The third
looks across documents: lines that many documents of one host share are boilerplate. They are removed, and a document
that has little else is rejected. Only hashes are shuffled to count lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import stage
from courtcast.llm.corpus import wrap_row, unwrap_row, text_or_empty
from courtcast.llm.expressions import (
    WORD_PATTERN,
    bind,
    window_at,
    window_starts,
    words_of,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 3

_POSITION_BITS = 32
_TEXT = ["host", "content"]
_LINE = ["host", "line"]


@dataclass(frozen=True)
class QualityRules:
    """A line is boilerplate if more than `line_documents` documents of a host have it, and more than `line_share`.

    For a line of `ceiling_words` words or more, that share never asks for more than `line_ceiling` documents, however
    large the host.

    Many near copies deplete each other, which takes their text out of the corpus altogether. With `spare_one`, lines
    that only depleted documents have stay in the longest of them, if it is the longest for all such lines that it has.
    """

    min_words: int = 50
    max_repeated_share: float = 0.5
    line_documents: int = 5
    line_share: float = 0.005
    max_removed_share: float = 0.5
    line_ceiling: int = 50
    ceiling_words: int = 3
    spare_one: bool = False


def evaluate_documents(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row, with its doc_id, measures and verdict.

    - n_words, word_chars (code points in words), n_symbols (characters of `SYMBOL`).
    - n_dup_lines: lines with a word that equal an earlier line of the text.
    - n_repeat_words: words in three-word phrases that the text has more than once.
    - base_failed: too few words, as in a null or empty text, or too many repeated ones.
    - kept: neither base_failed nor depleted by the loss of its boilerplate.
    - removed_lines, removed_words: the numbers of its boilerplate lines, from 0, and the words in them.

    Lines are compared without regard to case, spacing and the values of numbers. Exact copies within a host count as
    one document, so they do not deplete each other and are left to deduplication. Null hosts form one host. A text of
    n words takes n log n steps.
    """
    return _evaluate_rules(documents, F.col("doc_id"), host, rules)


def filter_documents(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns and without the boilerplate lines in `text`."""
    kept = _evaluate_rules(documents, wrap_row(), host, rules).where("kept")
    return unwrap_row(
        kept, text=_remove_lines(F.col("row.text"), F.col("removed_lines"))
    )


def _evaluate_rules(
    documents: DataFrame, carried: Column, host: str, rules: QualityRules
) -> DataFrame:
    text = text_or_empty()
    identity = F.xxhash64(host).alias("host"), F.unhex(F.md5(text)).alias("content")
    normal = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    lines = _hash_lines(F.transform(F.split(normal, "\n"), words_of))
    removals = _find_boilerplate(
        documents.select(*identity, lines.alias("lines")), rules
    )
    # A generator keeps later filters from being pushed below the measures, which would compute them again.
    measured = documents.select(
        carried, *identity, F.inline(F.array(_compute_text_metrics(text)))
    )
    words = F.col("n_words")
    removed = F.coalesce("removed_words", F.lit(0))
    base_failed = (words < rules.min_words) | (
        F.col("n_repeat_words") > rules.max_repeated_share * words
    )
    return measured.join(removals, ["host", "content"], "left").select(
        *measured.drop("host", "content").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (removed <= rules.max_removed_share * words)).alias("kept"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        removed.alias("removed_words"),
    )


def _compute_text_metrics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return bind(words_of(text), measure)


def _count_repeated_words(words: Column) -> Column:
    """Exact, in two sorts: one of numbers that hold a phrase's hash and position, then one of the suspects' words."""

    def tag(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*window_at(words, start, PHRASE_WORDS)), _POSITION_BITS
            )
            + start
        )

    def spell(tagged: Column) -> Column:
        start = tagged.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(words, start, PHRASE_WORDS)).alias("phrase"),
            start.alias("start"),
        )

    tags = F.transform(window_starts(words, PHRASE_WORDS), tag)
    suspects = _filter_duplicate_keys(
        tags, lambda tagged: F.shiftright(tagged, _POSITION_BITS)
    )
    repeats = _filter_duplicate_keys(
        F.transform(suspects, spell), lambda found: found["phrase"]
    )
    covered = F.transform(
        repeats,
        lambda found: F.array(*(found["start"] + step for step in range(PHRASE_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting the items must bring equal keys together."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return bind(F.sort_array(items), beside_a_twin)


def _hash_lines(lines: Column) -> Column:
    """Of each line with a word: its number, the hash of its words, and how many they are."""

    def describe(words: Column, number: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.xxhash64(words).alias("line"),
            F.size(words).alias("words"),
        )

    return F.filter(F.transform(lines, describe), lambda line: line["words"] > 0)


def _find_frequent_lines(distinct: DataFrame, rules: QualityRules) -> DataFrame:
    """The lines of each host that more of its distinct texts have than their limit allows."""
    shares = distinct.groupBy("host").agg(
        (F.count("*") * rules.line_share).alias("share")
    )
    ordered = F.sort_array(F.transform("lines", lambda line: line.dropFields("number")))
    # On structs, `array_distinct` would compare all pairs.
    once_each = bind(
        ordered,
        lambda lines: F.filter(
            lines, lambda line, i: ~line.eqNullSafe(F.get(lines, i - 1))
        ),
    )
    usage = (
        distinct.select("host", F.inline(once_each))
        .groupBy("host", "line", "words")
        .count()
    )
    limit = F.least(
        "share", F.when(F.col("words") >= rules.ceiling_words, rules.line_ceiling)
    )
    shared = lookup(
        usage.where(F.col("count") > rules.line_documents), shares, ["host"]
    )
    return shared.where(F.col("count") > limit).select(*_LINE)


def _find_boilerplate(hashed: DataFrame, rules: QualityRules) -> DataFrame:
    """For each host and content with boilerplate, the lines to remove and the words in them."""
    distinct = stage(hashed.dropDuplicates(_TEXT))
    size = F.aggregate(
        "lines.words", F.lit(0), lambda total, words: total + words
    ).alias("size")
    uses = distinct.select(*_TEXT, size, "lines").select(
        *_TEXT, "size", F.inline("lines")
    )
    found = lookup(uses, _find_frequent_lines(distinct, rules), _LINE, "left_semi")
    if rules.spare_one:
        found = stage(found)
        found = found.join(
            _find_exempt_occurrences(found, rules), [*_TEXT, "number"], "left_anti"
        )
    removed = F.sort_array(F.collect_list("number")).alias("removed_lines"), F.sum(
        "words"
    ).alias("removed_words")
    return stage(found.groupBy(*_TEXT).agg(*removed))


def _find_exempt_occurrences(found: DataFrame, rules: QualityRules) -> DataFrame:
    """Those uses of frequent lines that `spare_one` leaves in place."""
    depleted = (F.sum("words") > rules.max_removed_share * F.max("size")).alias(
        "depleted"
    )
    holders = found.join(found.groupBy(*_TEXT).agg(depleted), _TEXT).groupBy(*_LINE)
    heirs = holders.agg(
        F.when(
            F.bool_and("depleted"), F.max(F.struct("size", "content"))["content"]
        ).alias("heir")
    )
    orphans = stage(lookup(found, heirs.dropna(), _LINE, "inner"))
    claims = orphans.groupBy(*_TEXT).agg(
        F.bool_and(F.col("content") == F.col("heir")).alias("inherits_all")
    )
    return orphans.join(claims.where("inherits_all"), _TEXT, "left_semi")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.concat_ws("\n", F.transform(staying, lambda number: lines[number]))

    return F.when(F.size(numbers) == 0, text).otherwise(
        bind(F.split(text, "\n"), rejoin)
    )
