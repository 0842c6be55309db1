"""Column expressions for text and arrays. Each runs in at most O(n log n) time for n words."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in array functions."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def window_at(words: Column, start: Column, width: int) -> list[Column]:
    """Return `width` words from the zero-based `start`, padded with nulls. `words` must be bound with `bind`."""
    return [
        F.get(words, start + offset if offset else start) for offset in range(width)
    ]


def window_starts(words: Column, width: int) -> Column:
    """Return the start index of each sliding window of `width` words. Shorter or empty arrays get one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return bind(values, run_scan)
