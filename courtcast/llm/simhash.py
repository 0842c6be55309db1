"""Near-duplicate detection using SimHash (Charikar 2002), with no false negatives within the Hamming radius.

Fingerprints are deduplicated first, so any number of exact duplicates collapses to one row. The 64 bits are split into
`radius + 2` blocks; two fingerprints within the radius agree on at least two, so each pair of blocks is a bucket key
(Manku et al. 2007). Oversized buckets are split recursively on the bits that still vary within them, until every
bucket is bounded in size. Buckets are then divided into tiles, and tile pairs are distributed across tasks for
bit-sliced comparison. Each task emits one edge per fingerprint instead of all matching pairs, and a connected
components pass merges the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtcast.core.components import find_connected_components
from courtcast.core.joins import lookup, prepare_lookup_table
from courtcast.core.workspace import stage
from courtcast.llm.bit_slices import BITS, find_fingerprint_roots
from courtcast.llm.corpus import wrap_row, unwrap_row, text_or_empty

_KEY_BLOCKS = 2
_HASHES_PER_COUNT = 1 << 15
_IDENTITY_TYPE = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching parameters.

    `bucket_size` and `tile_size` limit the number of fingerprints per bucket and tile, and do not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 2048
    bucket_size: int = 16_384

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

        ASCII letters are lowercased. Text shorter than a shingle forms one shingle; text with no words returns zero.
        """
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed)),
            "<u8",
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_COUNT):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_COUNT].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )

    def key_masks(self) -> list[int]:
        """Return signed bitmasks such that any two fingerprints within the radius match under at least one."""
        n_blocks = self.radius + _KEY_BLOCKS
        blocks = [
            sum(1 << bit for bit in range(start, BITS, n_blocks))
            for start in range(n_blocks)
        ]
        return (
            np.array(list(map(sum, combinations(blocks, _KEY_BLOCKS))), np.uint64)
            .view(np.int64)
            .tolist()
        )


def find_near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each input row's doc_id, `fingerprint` and `component_id` (the lowest doc_id in its connected component).

    Texts with no words, including nulls, have fingerprint zero and are matched like any other. Rows with a null doc_id
    are also matched; component_id is null only if every doc_id in the group is null.
    """
    fingerprints_df = _compute_fingerprints(documents.select("doc_id", "text"), simhash)
    groups_df = _group_fingerprints(fingerprints_df, simhash)
    component_ids_df = groups_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    components_df = lookup(groups_df, component_ids_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints_df, components_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `find_near_duplicate_groups`.

    The row with the lowest doc_id is kept, with nulls ordered last. Ties are broken by the text hash, and identical
    rows are kept only once.
    """
    # Match the key's exact type when read back, so that deduplication and the join can share one shuffle.
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty())).cast(
        _IDENTITY_TYPE
    )
    fingerprints_df = _compute_fingerprints(
        documents.select(row_key.alias("doc_id"), "text"), simhash
    )
    canonical_df = stage(
        _group_fingerprints(fingerprints_df, simhash)
        .groupBy("root")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("root")
    )
    deduped_df = documents.select(row_key.alias("doc_id"), wrap_row()).dropDuplicates(
        ["doc_id"]
    )
    return unwrap_row(deduped_df.join(canonical_df, "doc_id", "left_semi"))


def _compute_fingerprints(documents: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash.fingerprint(text.as_py()) for text in batch["text"]],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts_df = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return stage(
        texts_df.mapInArrow(
            fingerprint_batches,
            texts_df.select("doc_id").schema.add("fingerprint", "long"),
        )
    )


def _group_fingerprints(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint with its lowest doc_id and `root`, the lowest fingerprint in its group."""
    deduped_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    cells_df = (
        _assign_cells(deduped_df, simhash)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    edges_df = cells_df.mapInArrow(
        partial(_find_edges, radius=simhash.radius), "one bigint, other bigint"
    )
    roots_df = find_connected_components(
        edges_df, [], "one", "other"
    ).withColumnRenamed("node", "fingerprint")
    return stage(
        deduped_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _assign_buckets(deduped_df: DataFrame, simhash: SimHash) -> Iterator[DataFrame]:
    """Yield fingerprints with their `bucket` and its `count`, such that any two within the radius share a bucket.

    The varying bits of an oversized bucket are split round-robin into `radius + 1` blocks, and two fingerprints within
    the radius agree on at least one. Each split fixes more bits, and v varying bits allow only 2^v fingerprints, so
    the loop terminates after a few splits.
    """
    fingerprint = F.col("fingerprint")
    bucket_keys = (
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(F.lit(mask)))
        for mask in simhash.key_masks()
    )
    bucketed_df = deduped_df.select(
        fingerprint, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    agg_exprs = F.count("*").alias("count"), F.bit_or(fingerprint).bitwiseXOR(
        F.bit_and(fingerprint)
    ).alias("varying")
    is_oversized = F.col("count") > max(simhash.bucket_size, 2**simhash.radius)
    while True:
        stats_df = prepare_lookup_table(
            bucketed_df.groupBy("bucket").agg(*agg_exprs).where(F.col("count") > 1)
        )
        yield bucketed_df.join(stats_df.where(~is_oversized).drop("varying"), "bucket")
        if stats_df.where(is_oversized).isEmpty():
            return
        masks = F.explode(
            _split_mask_round_robin(F.col("varying"), simhash.radius + 1)
        ).alias("mask")
        split_df = lookup(
            bucketed_df,
            stats_df.where(is_oversized).select("bucket", masks),
            ["bucket"],
            "inner",
        )
        bucketed_df = stage(
            split_df.select(
                fingerprint,
                F.xxhash64(
                    "bucket", "mask", fingerprint.bitwiseAND(F.col("mask"))
                ).alias("bucket"),
            )
        )


def _split_mask_round_robin(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across an array of `n_blocks` masks."""
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("bigint"), position) for position in range(BITS))
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_block_mask)


def _assign_cells(deduped_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign fingerprints to cells of at most about two tiles, such that any two in the same bucket share a cell."""
    fingerprint = F.col("fingerprint")
    n_tiles = F.greatest(F.ceil(F.col("count") / simhash.tile_size), F.lit(2))
    tile = F.pmod(F.xxhash64(fingerprint), n_tiles)
    other_tiles = F.explode(
        F.array_remove(F.sequence(F.lit(0), n_tiles - 1), tile)
    ).alias("partner")
    tile_pairs_df = reduce(
        DataFrame.union, _assign_buckets(deduped_df, simhash)
    ).select(fingerprint, "bucket", tile.alias("tile"), other_tiles)
    cell = F.xxhash64(
        "bucket", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    return tile_pairs_df.select(cell.alias("cell"), fingerprint)


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        roots = fingerprints[
            find_fingerprint_roots(
                fingerprints.view(np.uint64),
                np.searchsorted(cells, cells, "right"),
                radius,
            )
        ]
        has_edge = fingerprints != roots
        yield pa.record_batch({"one": fingerprints[has_edge], "other": roots[has_edge]})


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into arrays of cells and fingerprints so that no cell spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete, buffer = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        if complete.size:
            yield complete
    if buffer.size:
        yield buffer
