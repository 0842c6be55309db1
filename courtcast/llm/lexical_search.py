"""BM25 ranked search (Robertson and Zaragoza 2009) that scans the documents instead of indexing them.

The query items are indexed instead: their space-padded terms form a single automaton (Aho and Corasick 1975). Tasks
replace non-term bytes with spaces, so the automaton only matches whole terms, and each match maps to the items that
contain the term. One scan computes document frequencies and a second computes scores. Text is never shuffled, only the
frequencies and each task's top-k documents per item. Scores are integers, so they do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.batches import iter_chunks, sizes_to_offsets, get_run_positions
from courtcast.llm.corpus import text_or_empty
from courtcast.llm.searching import NO_SCORE, TopKAccumulator, search_in_blocks, shared

_SPACE_BYTE = ord(" ")
# Terms consist of digits, letters and non-ASCII bytes. Only A to Z are lowercased.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
).lower()
_RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
_CELLS_PER_STEP = 2 << 20
_MERGE_GROUPS = 64


@dataclass(frozen=True)
class BM25Settings:
    """Settings for retrieving the `top` documents per item, with BM25's k1 in tenths and b in percent.

    Items are processed in blocks of about `block_bytes`, with two scans per block. Block size does not affect results.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "A ranking needs at least one place, a k1 that is not negative, and a b from 0 to 100"
            )


class _Postings(NamedTuple):
    """Posting lists delimited by `offsets`: the `items` that contain each term, and its frequency in each item."""

    offsets: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


class _TermMatches(NamedTuple):
    """Document lengths in terms, and the term frequency of each matching (document, query term) pair."""

    lengths: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


def search(
    documents: DataFrame, items: DataFrame, ranking: BM25Settings = BM25Settings()
) -> DataFrame:
    """Return the top documents scoring above 0 for each row of `items` (item_id, text): item_id, rank, doc_id, score.

    Given N documents with at least one term and L terms in total, a term with document frequency df has an IDF weight
    of floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm m = 100 - b + b n N div L, and scores
    weight * (10^9 tf div (1000 tf + k1 m)) for each query term, including repeats. Ties are broken by ascending doc_id.

    Null and empty texts have no terms and never match. Neither input is deduplicated. A document with a null id counts
    towards N, L and df but is not returned; an item with a null id still gets results. Texts of any length are scanned
    in full, in linear time and with about ten bytes of memory per input byte.
    """
    text = text_or_empty().cast("binary").alias("text")
    texts = documents.select(F.col("doc_id").cast("bigint"), text)
    # In addition to its terms, each item needs memory for its top-k documents in every task.
    query_bytes = F.octet_length("text") + 16 * ranking.top
    queries = items.select(F.col("item_id").cast("bigint"), text)
    return search_in_blocks(
        queries,
        query_bytes,
        ranking.block_bytes,
        partial(_search_block, texts, ranking),
        _RESULT_SCHEMA,
    )


def _search_block(
    texts: DataFrame, ranking: BM25Settings, items: pa.Table, folder: str
) -> None:
    spark, (automaton, postings) = texts.sparkSession, _build_inverted_index(
        items["text"].to_pylist()
    )
    if not len(automaton):
        return
    with shared(spark, automaton) as matcher:
        task_counts = texts.select("text").mapInArrow(
            partial(_count, matcher=matcher), "place bigint, count bigint"
        )
        indices, sums = task_counts.groupBy("place").sum("count").toArrow().columns
        totals = np.zeros(len(automaton) + 2, np.int64)
        totals[indices.to_numpy()] = sums.to_numpy()
        *doc_freqs, num_docs, total_terms = totals.tolist()
        if not any(doc_freqs):
            return
        idf = np.array(
            [
                math.floor(1000 * math.log((2 * num_docs + 2) / (2 * freq + 1)))
                for freq in doc_freqs
            ]
        )
        with shared(
            spark, (items["item_id"].combine_chunks(), tuple(postings), idf)
        ) as block:
            score_fn = partial(
                _score_documents,
                matcher=matcher,
                block=block,
                corpus=(num_docs, total_terms),
                ranking=ranking,
            )
            task_top_k = texts.mapInArrow(
                score_fn, "item bigint, item_id bigint, doc_id bigint, score bigint"
            )
            # Every task emits candidates for each item. Merge them in two stages so no single sort handles them all.
            group_top_k = _select_top_k(
                task_top_k,
                ranking.top,
                F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_GROUPS)),
            )
            _select_top_k(group_top_k, ranking.top).select(
                "item_id", "rank", "doc_id", "score"
            ).write.parquet(folder)


def _select_top_k(candidates: DataFrame, k: int, *group_cols: Column) -> DataFrame:
    rank_window = Window.partitionBy("item", *group_cols).orderBy(
        F.desc("score"), "doc_id"
    )
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _normalise_and_pad(text: bytes) -> bytes:
    return b" " + text.translate(_NORMALISATION_TABLE) + b" "


def _build_inverted_index(
    texts: Iterable[bytes],
) -> tuple[ahocorasick.Automaton, _Postings]:
    """Build an automaton that maps query terms to term ids, and the posting lists indexed by those ids."""
    term_postings = defaultdict(list)
    for item_idx, text in enumerate(texts):
        for term, freq in Counter(_normalise_and_pad(text).split()).items():
            term_postings[term].append((item_idx, freq))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(term_postings):
        automaton.add_word(_normalise_and_pad(term).decode("latin-1"), term_id)
    automaton.make_automaton()
    entries = np.array(
        [entry for postings in term_postings.values() for entry in postings], np.int64
    ).reshape(-1, 2)
    return automaton, _Postings(
        sizes_to_offsets(list(map(len, term_postings.values()))), *entries.T.copy()
    )


def _scan(automaton: ahocorasick.Automaton, texts: pa.Array) -> _TermMatches:
    lengths, pair_keys = [], []
    for row, text in enumerate(map(_normalise_and_pad, texts.to_pylist())):
        in_term = np.frombuffer(text, np.uint8) != _SPACE_BYTE
        lengths.append(np.count_nonzero(in_term[1:] > in_term[:-1]))
        term_ids = np.fromiter(
            map(itemgetter(1), automaton.iter(text.decode("latin-1"))), np.int64
        )
        pair_keys.append(term_ids + row * len(automaton))
    pair_keys, frequencies = np.unique(np.concatenate(pair_keys), return_counts=True)
    return _TermMatches(
        np.array(lengths), *np.divmod(pair_keys, len(automaton)), frequencies
    )


def _count(
    batches: Iterator[pa.RecordBatch], matcher: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's document frequencies, then the count and total length of documents with any terms."""
    totals = np.zeros(len(matcher.value) + 2, np.int64)
    for chunk in iter_chunks(batches):
        matches = _scan(matcher.value, chunk["text"])
        totals += np.bincount(matches.terms, minlength=len(totals))
        totals[-2:] += np.count_nonzero(matches.lengths), matches.lengths.sum()
    yield pa.record_batch(
        {"place": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _score_documents(
    batches: Iterator[pa.RecordBatch],
    matcher: Broadcast,
    block: Broadcast,
    corpus: tuple[int, int],
    ranking: BM25Settings,
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top-k documents for each item."""
    (item_ids, postings, idf), (num_docs, total_terms), b = (
        block.value,
        corpus,
        ranking.b_percent,
    )
    postings = _Postings(*postings)
    top_k = TopKAccumulator(len(item_ids), ranking.top)
    # Size each step for the worst case: a document can match every posting and has a score for every item.
    docs_per_step = max(1, _CELLS_PER_STEP // max(len(postings.items), len(item_ids)))
    for chunk in iter_chunks(batches):
        chunk = chunk.drop_null().sort_by("doc_id")
        for docs in (
            chunk.slice(start, docs_per_step)
            for start in range(0, len(chunk), docs_per_step)
        ):
            matches = _scan(matcher.value, docs["text"])
            norms = np.array(
                [
                    100 - b + b * n * num_docs // total_terms
                    for n in matches.lengths.tolist()
                ]
            )
            tf = matches.frequencies
            term_scores = idf[matches.terms] * (
                10**9 * tf // (1000 * tf + ranking.k1_tenths * norms[matches.rows])
            )
            scores = _sum_scores_by_item(matches, term_scores, postings, len(item_ids))
            top_k.offer(
                np.arange(len(item_ids)),
                docs["doc_id"].to_numpy(),
                np.where(scores > 0, scores, NO_SCORE),
            )
    item_idx, score, doc_id = top_k.entries()
    yield pa.record_batch(
        {
            "item": item_idx,
            "item_id": item_ids.take(item_idx),
            "doc_id": doc_id,
            "score": score,
        }
    )


def _sum_scores_by_item(
    matches: _TermMatches, term_scores: np.ndarray, postings: _Postings, items: int
) -> np.ndarray:
    """Add each match's score to every item containing its term, and return an [item, document] score matrix."""
    starts = postings.offsets[matches.terms]
    num_docs = len(matches.lengths)
    match_idx, positions = get_run_positions(
        postings.offsets[matches.terms + 1] - starts
    )
    posting_idx = starts.take(match_idx) + positions
    scores = np.zeros(items * num_docs, np.int64)
    flat_idx = postings.items.take(posting_idx) * num_docs + matches.rows.take(
        match_idx
    )
    np.add.at(
        scores,
        flat_idx,
        term_scores.take(match_idx) * postings.repeats.take(posting_idx),
    )
    return scores.reshape(items, num_docs)
