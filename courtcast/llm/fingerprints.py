"""Document fingerprints as threshold-scaled sketches, in built-in functions only.

A sketch keeps every shingle hash in the lowest `fraction` of the hash range (Broder 1997; Irber et al. 2022). All texts
thus sample the same shingles, and a sketch grows with its text. Unlike a sketch of fixed size it can tell how much of
a paragraph lies in a book, and the sketches of several texts merge into that of their union.

A text too short to have a hash below the threshold keeps its lowest one, so that short texts do not all look alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.expressions import bind, window_at, window_starts, words_of

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class ScaledSketch:
    """Makes and compares sketches: sorted arrays of distinct hashes. Only those of equal settings are comparable."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs a fraction above 0 and up to 1, and shingles of at least one word"
            )

    def of(self, text: Column) -> Column:
        """The sketch of a whole text. Fewer words than a shingle, or none (also for null), count as one shingle."""

        def hashes(words: Column) -> Column:
            return F.transform(
                window_starts(words, self.shingle_words),
                lambda start: F.shiftrightunsigned(
                    F.xxhash64(*window_at(words, start, self.shingle_words)), 1
                ),
            )

        return bind(bind(words_of(text), hashes), self._retain)

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all the shingles behind the given ones."""
        return bind(F.concat(*sketches), self._retain)

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of `part` that `whole` has too; null if none of them was sampled."""
        return F.when(
            self._is_sampled(part[0]),
            F.size(F.array_intersect(part, whole)) / F.size(part),
        )

    def _is_sampled(self, value: Column) -> Column:
        return value <= int(self.fraction * _HASH_RANGE) - 1

    def _retain(self, hashes: Column) -> Column:
        return F.sort_array(
            F.array_union(
                F.filter(hashes, self._is_sampled), F.array(F.array_min(hashes))
            )
        )


def estimate_jaccard(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity, from 0 to 1, of the shingles behind two sketches."""
    return bind(
        F.size(F.array_intersect(one, other)),
        lambda shared: shared / (F.size(one) + F.size(other) - shared),
    )


def serialize_sketch(sketch: Column) -> Column:
    """A sketch as hexadecimal numbers between colons."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ":")


def deserialize_sketch(fingerprint: Column) -> Column:
    return F.transform(
        F.split(fingerprint, ":"), lambda digits: F.conv(digits, 16, 10).cast("bigint")
    )


def with_sketch(
    documents: DataFrame,
    text: str = "text",
    name: str = "sketch",
    sketch: ScaledSketch = ScaledSketch(),
) -> DataFrame:
    """Add the sketch of the column `text` as `name`, in place of any such column. Rows stay as they are; no shuffle."""
    return documents.withColumn(name, sketch.of(F.col(text)))
