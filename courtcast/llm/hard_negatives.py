"""Exact hard negative mining for contrastive training, using a secondary sort.

Each scored (anchor, row) pair is packed into a binary key that sorts by anchor, descending score and id.
`repartitionAndSortWithinPartitions` streams each anchor's keys in that order. Each positive defines a score window below
its own score, which is filled by the negatives that follow. An anchor's rows are never all held in memory at once.

Each block of anchors is scored against all rows, but only viable candidates are shuffled. The first scan emits each
task's top positives, which determine the windows. The second emits each task's top negatives per window. As a task's
top-k lists fill up, nearly all pairs fall below the thresholds and cost only an inner product and one comparison.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import estimate_partition_count
from courtcast.llm.searching import NO_SCORE, TopKAccumulator, search_in_blocks, shared

# Key layout: anchor index within the block, score, is_negative flag and id, with unsigned integers. The flag sorts a
# positive before negatives with the same score, which can fall inside its window when that score is 0.
_KEY_FORMAT = ">IQ?Q"
_KEYS_PER_TASK = 500_000
_TILE_ANCHORS, _TILE_ROWS = 256, 2048
# Dtypes, fastest first, mapped to the squared norm below which their inner products are exact.
_EXACT_INTEGER_LIMITS = {"float32": 2.0**24, "float64": 2.0**52, "int64": 2.0**62}
_RESULT_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class Mining:
    """Mining configuration: the number of `positives` per anchor and `negatives` per positive.

    A negative must score from `low_percent` to `high_percent` of its positive's score. Vector components are multiplied
    by `scale` and floored. Anchors are broadcast in blocks of about `block_bytes`, which does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: float = 256.0
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and a window that rises within 0 to 100 percent"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for hard negatives. The range is empty if `positive_score` is below 0."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


class ScoredPair(NamedTuple):
    anchor: int
    score: int
    is_negative: bool
    vec_id: int

    def key(self) -> bytes:
        return struct.pack(
            _KEY_FORMAT,
            self.anchor,
            2**63 - self.score,
            self.is_negative,
            2**63 + self.vec_id,
        )

    @classmethod
    def of(cls, key: bytes) -> ScoredPair:
        anchor_idx, inverted_score, is_negative, shifted_id = struct.unpack(
            _KEY_FORMAT, key
        )
        return cls(anchor_idx, 2**63 - inverted_score, is_negative, shifted_id - 2**63)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()
) -> DataFrame:
    """Mine triples, with the negative's `rank` and both scores, from rows of vec_id, embedding and integer label.

    Rows are ranked by descending integer inner product with the anchor, with ties broken by lowest id. An anchor's
    positives are its top rows with the same label. Each positive gets the top rows with other labels in its window.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or a score could overflow.
    Vectors of any dimension are supported, but only equal dimensions are compared; empty vectors score 0. Rows are not
    deduplicated, but a row with the anchor's id is never its positive or negative. Extra columns are ignored.
    """
    columns = F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding"
    rows, anchors = (
        df.select(*columns).dropna() for df in (embeddings, embeddings.where(is_anchor))
    )
    anchor_bytes = 8 * F.size("embedding").cast("bigint") + 16 * mining.positives * (
        mining.negatives + 1
    )
    return search_in_blocks(
        anchors,
        anchor_bytes,
        mining.block_bytes,
        partial(_mine_block, rows, mining),
        _RESULT_SCHEMA,
    )


def _mine_block(
    rows: DataFrame, mining: Mining, anchors: pa.Table, folder: str
) -> None:
    spark = rows.sparkSession
    num_anchors = len(anchors)

    def repartition_and_sort(keys: RDD) -> RDD:
        max_keys = (
            keys.getNumPartitions() * num_anchors * mining.positives * mining.negatives
        )
        num_partitions = min(
            num_anchors, estimate_partition_count(spark, max_keys, _KEYS_PER_TASK)
        )
        return keys.repartitionAndSortWithinPartitions(num_partitions, _get_anchor_id)

    anchors_by_dim = {
        dim: tuple(vectors) for dim, vectors in _quantise_vectors(anchors, mining.scale)
    }
    with shared(spark, (anchors["vec_id"].to_numpy(), anchors_by_dim)) as block:
        candidates = _build_candidate_keys(
            rows, partial(_select_top_positives, block=block, mining=mining)
        )
        positives = repartition_and_sort(candidates).mapPartitions(
            partial(_take_top_per_anchor, count=mining.positives)
        )
        # Score window bounds, indexed by [positive, anchor]. Slots without a positive keep an empty range.
        bounds = np.tile([1, 0], (mining.positives, num_anchors, 1))
        for anchor_idx, anchor_keys in groupby(
            positives.keys().collect(), _get_anchor_id
        ):
            for positive_idx, key in enumerate(anchor_keys):
                bounds[positive_idx, anchor_idx] = mining.window(
                    ScoredPair.of(key).score
                )
        with shared(spark, bounds) as windows:
            negatives = _build_candidate_keys(
                rows,
                partial(
                    _select_top_negatives, block=block, windows=windows, mining=mining
                ),
            )
            triples = repartition_and_sort(positives.union(negatives)).mapPartitions(
                partial(_build_triples, block=block, mining=mining)
            )
            spark.createDataFrame(
                triples, _RESULT_SCHEMA, verifySchema=False
            ).write.parquet(folder)


def _build_candidate_keys(
    rows: DataFrame,
    select_pairs: Callable[[Iterator[pa.RecordBatch]], Iterable[ScoredPair]],
) -> RDD:
    """Return an RDD of (sort key, None) for the pairs selected in each partition."""

    def encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "key": pa.array(
                    [pair.key() for pair in select_pairs(batches)], pa.binary()
                )
            }
        )

    return rows.mapInArrow(encode_keys, "key binary").rdd.map(
        lambda row: (bytes(row[0]), None)
    )


def _get_anchor_id(key: bytes) -> int:
    return struct.unpack(_KEY_FORMAT, key)[0]


def _take_top_per_anchor(
    entries: Iterable[tuple[bytes, None]], count: int
) -> Iterator[tuple[bytes, None]]:
    for _, anchor_entries in groupby(entries, lambda entry: _get_anchor_id(entry[0])):
        yield from islice(anchor_entries, count)


def _build_triples(
    entries: Iterable[tuple[bytes, None]], block: Broadcast, mining: Mining
) -> Iterator[tuple]:
    """Yield triples from sorted keys, keeping only the current anchor's score windows in memory."""
    anchor_ids, _ = block.value
    for anchor_idx, pairs in groupby(
        (ScoredPair.of(key) for key, _ in entries), lambda pair: pair.anchor
    ):
        windows = []
        for pair in pairs:
            if not pair.is_negative:
                windows.append(
                    (
                        pair,
                        *mining.window(pair.score),
                        iter(range(1, mining.negatives + 1)),
                    )
                )
                continue
            for positive, low, high, remaining_ranks in windows:
                if low <= pair.score <= high and (rank := next(remaining_ranks, None)):
                    yield int(
                        anchor_ids[anchor_idx]
                    ), positive.vec_id, rank, pair.vec_id, positive.score, pair.score


def _select_top_positives(
    batches: Iterator[pa.RecordBatch], block: Broadcast, mining: Mining
) -> Iterator[ScoredPair]:
    top_k = TopKAccumulator(len(block.value[0]), mining.positives)
    for anchors, ids, scores, same_label in _iter_score_tiles(
        batches, block, mining.scale, top_k.floors
    ):
        top_k.offer(anchors, ids, np.where(same_label, scores, NO_SCORE))
    return _pairs(top_k, is_negative=False)


def _select_top_negatives(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    windows: Broadcast,
    mining: Mining,
) -> Iterator[ScoredPair]:
    top_k_by_window = [
        TopKAccumulator(len(bounds), mining.negatives) for bounds in windows.value
    ]

    def get_thresholds(anchors: np.ndarray) -> np.ndarray:
        low, high = np.moveaxis(windows.value[:, anchors], 2, 0)
        thresholds = np.maximum(
            low, [top_k.floors(anchors) for top_k in top_k_by_window]
        )
        return thresholds.min(axis=0, where=low <= high, initial=np.iinfo(np.int64).max)

    for anchors, ids, scores, same_label in _iter_score_tiles(
        batches, block, mining.scale, get_thresholds
    ):
        scores[same_label] = NO_SCORE
        for top_k, bounds in zip(top_k_by_window, windows.value):
            in_window = (scores >= bounds[anchors, :1]) & (
                scores <= bounds[anchors, 1:]
            )
            top_k.offer(anchors, ids, np.where(in_window, scores, NO_SCORE))
    # Deduplicate across windows. Duplicate input rows keep their highest count in any single window.
    pair_counts = Counter()
    for top_k in top_k_by_window:
        pair_counts |= Counter(_pairs(top_k, is_negative=True))
    return pair_counts.elements()


def _pairs(top_k: TopKAccumulator, is_negative: bool) -> Iterator[ScoredPair]:
    entries = zip(*(column.tolist() for column in top_k.entries()))
    return (
        ScoredPair(anchor_idx, score, is_negative, vec_id)
        for anchor_idx, score, vec_id in entries
    )


class _QuantisedVectors(NamedTuple):
    """Quantised vectors of equal dimension, sorted by ascending id. `places` holds their source row indices."""

    places: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def _quantise_vectors(
    rows: pa.Table | pa.RecordBatch, scale: float
) -> Iterator[tuple[int, _QuantisedVectors]]:
    """Quantise the vectors and yield the valid ones, grouped by dimension."""
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    id_order = np.argsort(ids)
    for dim in np.unique(dims).tolist():
        row_indices = id_order[dims[id_order] == dim]
        components = (
            pc.list_flatten(rows["embedding"].take(row_indices))
            .cast(pa.float64())
            .fill_null(np.nan)
        )
        with np.errstate(over="ignore"):
            values = np.floor(
                components.to_numpy().reshape(len(row_indices), dim) * scale
            )
            squared_norms = np.square(values).sum(axis=1)
        is_valid = squared_norms < _EXACT_INTEGER_LIMITS["int64"]
        if is_valid.any():
            row_indices, max_squared_norm = (
                row_indices[is_valid],
                squared_norms[is_valid].max(),
            )
            dtype = next(
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if max_squared_norm < limit
            )
            yield dim, _QuantisedVectors(
                row_indices,
                ids[row_indices],
                labels[row_indices],
                values[is_valid].astype(dtype),
            )


def _slice_vectors(vectors: _QuantisedVectors, size: int) -> list[_QuantisedVectors]:
    starts = range(0, len(vectors.ids), size)
    return [
        _QuantisedVectors(*(column[start : start + size] for column in vectors))
        for start in starts
    ]


def _iter_score_tiles(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    scale: float,
    get_thresholds: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (anchor indices, row ids, scores, same-label mask) per tile, with matrices indexed by [anchor, row].

    `get_thresholds` returns each anchor's current minimum score. Anchors and rows with no qualifying score are pruned.
    """
    _, anchors_by_dim = block.value
    for dim, vectors in (
        group
        for batch in batches
        for group in _quantise_vectors(batch, scale)
        if group[0] in anchors_by_dim
    ):
        for rows, anchors in product(
            _slice_vectors(vectors, _TILE_ROWS),
            _slice_vectors(_QuantisedVectors(*anchors_by_dim[dim]), _TILE_ANCHORS),
        ):
            dtype = max(
                anchors.values.dtype.name,
                rows.values.dtype.name,
                key=_EXACT_INTEGER_LIMITS.get,
            )
            scores = (
                anchors.values.astype(dtype, copy=False)
                @ rows.values.astype(dtype, copy=False).T
            )
            meets_threshold = (
                scores >= get_thresholds(anchors.places).astype(dtype)[:, None]
            )
            anchor_indices = np.flatnonzero(meets_threshold.any(axis=1))
            row_indices = np.flatnonzero(meets_threshold.any(axis=0))
            if len(anchor_indices):
                scores = (
                    scores.take(anchor_indices, axis=0)
                    .take(row_indices, axis=1)
                    .astype(np.int64)
                )
                scores[anchors.ids[anchor_indices, None] == rows.ids[row_indices]] = (
                    NO_SCORE
                )
                yield anchors.places[anchor_indices], rows.ids[
                    row_indices
                ], scores, anchors.labels[anchor_indices, None] == rows.labels[
                    row_indices
                ]
