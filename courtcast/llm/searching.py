"""Exhaustive top-k search utilities: queries are broadcast in blocks, and each task keeps only its top-scoring rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.core.files import make_folder
from courtcast.core.workspace import new_scratch_path, stage
from courtcast.llm.corpus import wrap_row, unwrap_row

# Sentinel score for rows that are not candidates.
NO_SCORE = np.iinfo(np.int64).min


def search_in_blocks(
    queries: DataFrame,
    size: Column,
    block_size: int,
    search_block: Callable[[pa.Table, str], None],
    schema: str,
) -> DataFrame:
    """Call `search_block(block, path)` for each block of queries and return the Parquet rows written to those paths.

    Query sizes must be positive. A block's total size is less than `block_size` plus the size of one query, which
    bounds the broadcast. Completed blocks are on shared storage, so executor loss recomputes at most part of one block.
    """
    spark = queries.sparkSession
    output_dir = new_scratch_path(spark, "answers")
    make_folder(spark, output_dir)
    for block_index, block in enumerate(
        filter(len, _iter_query_blocks(queries, size, block_size))
    ):
        search_block(block, f"{output_dir}/{block_index}")
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def _iter_query_blocks(
    queries: DataFrame, size: Column, block_size: int
) -> Iterator[pa.Table]:
    order_cols = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("serial")
    sized_df = stage(queries.select(wrap_row(), size.alias("size"), *order_cols))
    size = F.col("size")
    total_size = sized_df.agg(F.sum(size)).first()[0] or 0
    if total_size <= block_size:
        yield unwrap_row(sized_df).toArrow()
        return
    partitions_df = sized_df.groupBy("part").agg(F.sum(size).alias("size"))
    offsets_df = partitions_df.select(
        "part", (F.sum(size).over(Window.orderBy("part")) - size).alias("start")
    )
    row_offset = (
        F.col("start")
        + F.sum(size).over(Window.partitionBy("part").orderBy("serial"))
        - size
    )
    indexed_df = stage(
        sized_df.join(offsets_df, "part").select("row", row_offset.alias("start"))
    )
    for block_start in range(0, total_size, block_size):
        yield unwrap_row(
            indexed_df.where(
                F.col("start").between(block_start, block_start + block_size - 1)
            )
        ).toArrow()


@contextmanager
def shared(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast `value` and destroy the broadcast on exit. The value must be deserializable without this package."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


class TopKAccumulator:
    """Track the top `size` scores for each of several result lists. Ties are broken by the lower id."""

    def __init__(self, n_lists: int, size: int):
        self._scores = np.full((n_lists, size), NO_SCORE)
        self._ids = np.zeros((n_lists, size), np.int64)

    def floors(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the cutoff score of each given list. Candidates that score below it cannot enter the list."""
        return self._scores[list_ids, -1]

    def offer(self, list_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate rows into the given lists, where `scores[i, j]` is the score of `ids[j]` for `list_ids[i]`.

        `list_ids` must be distinct, and `ids` must be in non-decreasing order.
        """
        size = self._scores.shape[1]
        has_candidates = scores.max(axis=1, initial=NO_SCORE) >= np.maximum(
            self._scores[list_ids, -1], NO_SCORE + 1
        )
        list_ids = list_ids[has_candidates]
        scores = scores[has_candidates]
        indices = np.arange(len(list_ids))
        best_scores = [self._scores[list_ids]]
        best_ids = [self._ids[list_ids]]
        for _ in range(min(size, len(ids))):
            best = scores.argmax(axis=1)
            best_scores.append(scores[indices, best])
            best_ids.append(ids[best])
            scores[indices, best] = NO_SCORE
        scores = np.column_stack(best_scores)
        ids = np.column_stack(best_ids)
        top_k = indices[:, None], np.lexsort((ids, ~scores))[:, :size]
        self._scores[list_ids], self._ids[list_ids] = scores[top_k], ids[top_k]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, score and id of every filled slot, ordered by list and then by descending score."""
        is_filled = self._scores > NO_SCORE
        return is_filled.nonzero()[0], self._scores[is_filled], self._ids[is_filled]
