"""Lexicon and regex labelling functions (LFs) for toxicity, and lexicon mining from labelled texts.

A term is a lowercased word stripped of surrounding punctuation, or a stem such as `idiot*`. Stems also match harmless
words, so a stem only counts if several distinct words in the text start with it, too often to be a chance match.

Each LF scores both the whole text and its densest passage, so benign text cannot dilute a short toxic passage.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.batches import EncodedWords, iter_chunks

# Abusive English terms by category. The seed lexicons and patterns require no labels.
SEED_LEXICONS = {
    "stupidity": "cretin dimwit dumb fool idiot idiots imbecile moron morons stupid".split(),
    "contempt": "clown coward creep jerk loser losers pathetic useless worthless".split(),
    "disgust": "disgusting filth garbage parasite repulsive scum trash vermin vile".split(),
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking shit".split(),
}
# RE2 patterns for hostile phrases and obfuscated insults, matched against lowercased text.
SEED_PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|pathetic|worthless)",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody likes you|i hate you)\b",
    "threat": r"\b(?:kill|hurt|destroy|punch) (?:you|yourself)\b",
    "disguise": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|id[1!][o0]t|idi0t|m[o0]r0n|stup[1!]d)",
}

STEM_LENGTHS = (4, 5, 6, 7, 8)
# A labelling function fires at a rate of one hit per this many words, with a minimum of one hit.
WORDS_PER_HIT = 250
# It also fires on this many hits in any passage of `WORDS_PER_HIT` words. A single hit there is treated as noise.
PASSAGE_HITS = 4

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
# Mined words are bucketed into lexicons by support (number of toxic texts), using these lower bounds.
_SUPPORT_TIERS = (3, 5, 9, 17)
_MIN_STEM_SUPPORT, _MIN_PRECISION = 2, 0.8


class TermCounts(NamedTuple):
    """Sparse counts: `names[codes[k]]` occurs `counts[k]` times in text `rows[k]`. An LF fires at `needed[row]` hits."""

    names: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    needed: np.ndarray
    words: EncodedWords

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        words = EncodedWords.of(texts)
        words = words.respelled(
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
        )
        min_hits = np.maximum(words.sizes / WORDS_PER_HIT, 1)
        pairs, counts = np.unique(words.rows << 32 | words.codes, return_counts=True)
        rows, codes = np.divmod(pairs, 1 << 32)
        names = [words.vocabulary]
        entries = [(rows, codes, counts)]
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
        for length in STEM_LENGTHS:
            stems = _truncate_to_stems(words.vocabulary, length).dictionary_encode()
            eligible = np.flatnonzero(lengths >= length)
            keys = rows[eligible] << 32 | stems.indices.to_numpy()[codes[eligible]]
            pairs, inverse, num_distinct = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            (row, stem), stem_counts = np.divmod(pairs, 1 << 32), np.bincount(
                inverse, counts[eligible]
            )
            is_present = (
                (num_distinct >= 2)
                & (num_distinct >= min_hits[row] ** 0.5)
                & (stem_counts >= min_hits[row])
            )
            entries.append(
                (
                    row[is_present],
                    stem[is_present] + sum(map(len, names)),
                    stem_counts[is_present],
                )
            )
            names.append(stems.dictionary)
        return cls(
            pa.concat_arrays(names),
            *map(np.concatenate, zip(*entries)),
            min_hits,
            words,
        )

    def among(self, terms: Sequence[str]) -> TermCounts:
        """Filter to `terms`, which must be distinct, and re-encode each term as its index in that list."""
        names = pa.array(terms, self.names.type)
        codes = pc.index_in(self.names, names).fill_null(-1).to_numpy()[self.codes]
        matched = np.flatnonzero(codes >= 0)
        return TermCounts(
            names,
            self.rows[matched],
            codes[matched],
            self.counts[matched],
            self.needed,
            self.words,
        )

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions in `words` and codes of all term occurrences, regardless of overall frequency.

        A stem occurrence counts only if the previous or next one is a different word less than a passage away.
        """
        words, rows = self.words, self.words.rows

        def find_occurrences(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            codes = (
                pc.index_in(vocabulary, self.names)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            positions = np.flatnonzero(codes >= 0)
            positions = positions[np.argsort(codes[positions], kind="stable")]
            return positions, codes[positions]

        occurrences = [find_occurrences(words.vocabulary)]
        lengths = pc.utf8_length(words.vocabulary)
        for length in STEM_LENGTHS:
            positions, codes = find_occurrences(
                pc.if_else(
                    pc.greater_equal(lengths, length),
                    _truncate_to_stems(words.vocabulary, length),
                    None,
                )
            )
            is_near = (
                (np.diff(codes) == 0)
                & (np.diff(rows[positions]) == 0)
                & (np.diff(positions) < WORDS_PER_HIT)
            )
            pair_starts = np.flatnonzero(
                is_near & (np.diff(words.codes[positions]) != 0)
            )
            pair_indices = np.union1d(pair_starts, pair_starts + 1)
            occurrences.append((positions[pair_indices], codes[pair_indices]))
        positions, codes = map(np.concatenate, zip(*occurrences))
        order = np.argsort(positions)
        return positions[order], codes[order]

    def strengths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows, codes and term strengths, taking the higher of the whole-text and densest-passage scores."""
        (positions, codes), num_words = self.places(), len(self.words.codes)
        keys = np.append(
            self.words.rows[positions] << 32 | codes, self.rows << 32 | self.codes
        )
        pairs, inverse = np.unique(keys, return_inverse=True)
        # Offset the positions so that each (text, term) pair has its own disjoint range.
        max_hits = _max_hits_per_passage(
            np.sort(inverse[: len(positions)] * num_words + positions),
            np.arange(len(pairs) + 1) * num_words,
        )
        strengths = _passage_strength(max_hits)
        np.maximum.at(
            strengths, inverse[len(positions) :], self.counts / self.needed[self.rows]
        )
        return *np.divmod(pairs, 1 << 32), strengths


@dataclass(frozen=True)
class LabellingFunctions:
    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def strengths(self, texts: pa.Array, term_counts: TermCounts) -> np.ndarray:
        """Score each text and LF as the higher of hits / threshold and passage strength. An LF fires at 1 or above."""
        lexicon_terms = term_counts.among(self.terms)
        (positions, codes), hits, max_hits = lexicon_terms.places(), [], []
        for lexicon in self.lexicons.values():
            matched = lexicon_terms.among(sorted(set(lexicon)))
            in_lexicon = pc.is_in(lexicon_terms.names, matched.names).to_numpy(
                zero_copy_only=False
            )
            hits.append(np.bincount(matched.rows, matched.counts, len(texts)))
            max_hits.append(
                _max_hits_per_passage(
                    positions[in_lexicon[codes]], term_counts.words.offsets
                )
            )
        lowercased = pc.ascii_lower(texts)
        for pattern in self.patterns.values():
            hits.append(pc.count_substring_regex(lowercased, pattern).to_numpy())
            max_hits.append(_max_matches_per_passage(lowercased, pattern, hits[-1]))
        return np.maximum(
            np.column_stack(hits) / term_counts.needed[:, None],
            _passage_strength(np.column_stack(max_hits)),
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        return (self.strengths(texts, TermCounts.of(texts)) >= 1).astype(np.uint8)


def mine_lexicons(
    sample: DataFrame, prefix: str, known_terms: Sequence[str] = ()
) -> dict[str, list[str]]:
    """Mine all high-precision toxic terms from a bounded sample, grouped by stem length or word support.

    `sample` has `text` and a `label` in [0, 1]. Lexicon names start with `prefix`. Terms in `known_terms` are
    excluded.
    """
    toxic_count = F.round("toxic", 3)
    term = F.col("term")
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_terms, "term string, texts bigint, toxic double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    has_support = F.round(toxic_count) >= F.when(
        term.endswith("*"), _MIN_STEM_SUPPORT
    ).otherwise(_SUPPORT_TIERS[0])
    toxic_terms = totals.where(
        has_support
        & (toxic_count >= _MIN_PRECISION * F.col("texts"))
        & ~term.isin("", *known_terms)
    )
    lexicons = defaultdict(list)
    for name, support in (
        toxic_terms.orderBy(toxic_count.desc(), term)
        .select(term, F.round(toxic_count))
        .collect()
    ):
        tier = max((tier for tier in _SUPPORT_TIERS if tier <= support), default=None)
        lexicons[
            (
                f"{prefix}_stems_{len(name) - 1}"
                if name.endswith("*")
                else f"{prefix}_words_{tier}"
            )
        ].append(name)
    return dict(sorted(lexicons.items()))


def _truncate_to_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    return pc.utf8_replace_slice(vocabulary, length, 1 << 31, "*")


def _passage_strength(hits: np.ndarray) -> np.ndarray:
    return (hits - 1) / (PASSAGE_HITS - 1)


def _max_hits_per_passage(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum hit count in a sliding window of `WORDS_PER_HIT` words. `positions` must be sorted."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    max_hits = np.zeros(len(offsets) - 1, np.int64)
    window_ends = np.minimum(positions + WORDS_PER_HIT, offsets[rows + 1])
    np.maximum.at(
        max_hits,
        rows,
        np.searchsorted(positions, window_ends) - np.arange(len(positions)),
    )
    return max_hits


def _max_matches_per_passage(
    lowercased: pa.Array, pattern: str, match_counts: np.ndarray
) -> np.ndarray:
    multi_match_rows = np.flatnonzero(match_counts > 1)
    max_hits = match_counts.copy()
    if len(multi_match_rows):
        # The texts are lowercased, so an uppercase letter is a safe marker for the start of each match.
        words = EncodedWords.of(
            pc.replace_substring_regex(
                lowercased.take(multi_match_rows), pattern, r"A\0"
            )
        )
        word_hits = pc.count_substring(words.vocabulary, "A").to_numpy()[words.codes]
        max_hits[multi_match_rows] = _max_hits_per_passage(
            np.repeat(np.arange(len(word_hits)), word_hits), words.offsets
        )
    return max_hits


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = TermCounts.of(chunk["text"])
        doc_freq = np.bincount(terms.codes, minlength=len(terms.names))
        toxic_freq = np.bincount(
            terms.codes, chunk["label"].to_numpy()[terms.rows], len(terms.names)
        )
        yield pa.record_batch(
            {"term": terms.names, "texts": doc_freq, "toxic": toxic_freq.astype(float)}
        ).filter(doc_freq > 0)
