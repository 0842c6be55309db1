"""Best-fit bin packing of pieces into training sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with the same remaining capacity, so best-fit decreasing
can assign them in bulk (Krell et al. 2021). This uses as many sequences as packing one piece at a time, but the plan's
size depends only on the capacity. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.ordering import add_row_numbers
from courtcast.core.workspace import create_small_df, stage
from courtcast.llm.corpus import wrap_row, unwrap_row


class SlotRange(NamedTuple):
    """A range of `sequences` consecutive sequences, with `each` pieces of `length` per sequence from `first_offset`."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield slot ranges by running best-fit decreasing on a histogram of piece lengths.

    Each length adds at most three sequence ranges, and a sequence holds fewer than sqrt(2 * capacity) distinct lengths.
    This bounds the plan's size regardless of the number of pieces; in practice it has about two rows per length.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    # Sorted ranges of (free space, first sequence, count). Start with enough empty sequences for all pieces.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            free_space, first_sequence, num_available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - num_assigned)
            num_used = min(num_available, (count - num_assigned) // per_sequence)
            yield SlotRange(
                length,
                num_assigned,
                first_sequence,
                num_used,
                per_sequence,
                capacity - free_space,
            )
            num_assigned += num_used * per_sequence
            insort(
                ranges, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                insort(
                    ranges,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows contiguously by `length`, adding each row's `sequence_id` and its `offset` within that sequence.

    The `order_by` columns rank pieces of equal length deterministically. Tied rows, such as duplicates or rows with null
    ids, each get their own slot. A length that is null or outside 1 to `capacity` raises ValueError. Ranks come from a
    range-partitioned sort, which spreads even the most common length across many tasks.
    """
    assigned = _assign_slots(
        _stage_pieces(pieces), capacity, _ranking_columns(order_by)
    )
    return unwrap_row(
        assigned, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def pack_in_order(
    pieces: DataFrame, capacity: int, order_by: Sequence[str]
) -> DataFrame:
    """Pack into the same number of sequences as `pack_pieces`, following the training order given by `order_by`.

    Pieces of equal length can swap slots freely. Sequences of each layout are spread evenly over the training run, and
    the slots of each length are filled earliest first, so pieces packed together are close in training order.
    `position` is the mean position of a sequence's tokens in that order, from 0 to 1. Sort by it to restore a curriculum.
    """
    assigned = stage(
        _assign_slots(
            add_row_numbers(
                _stage_pieces(pieces), [], _ranking_columns(order_by), "turn"
            ),
            capacity,
            ["turn"],
        )
    )
    num_pieces, num_sequences = (
        total or 1
        for total in assigned.agg(F.count("*"), F.max("sequence_id") + 1).first()
    )
    permuted_id = (
        F.col("sequence_id").cast("decimal(19, 0)")
        * _golden_ratio_stride(num_sequences)
        % num_sequences
    ).cast("bigint")
    slots = assigned.select("length", permuted_id.alias("sequence_id"), "offset")
    ranked = add_row_numbers(slots, ["length"], ["sequence_id", "offset"], "rank")
    sequence_window = Window.partitionBy("sequence_id")
    mean_order = F.sum(F.col("turn") * F.col("length")).over(sequence_window) / F.sum(
        "length"
    ).over(sequence_window)
    packed = (
        assigned.drop("sequence_id", "offset")
        .join(ranked, ["length", "rank"])
        .withColumn("mean_turn", mean_order)
    )
    position = (F.col("mean_turn") - 0.5) / num_pieces
    return unwrap_row(
        packed,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
        position=position,
    )


def _golden_ratio_stride(count: int) -> int:
    """Return a stride coprime to `count` that spreads any run of consecutive indices evenly over the range."""
    stride = round(count * (math.sqrt(5) - 1) / 2)
    while math.gcd(stride, count) > 1:
        stride += 1
    return stride


def _stage_pieces(pieces: DataFrame) -> DataFrame:
    return stage(
        pieces.select(
            wrap_row(), "length", F.monotonically_increasing_id().alias("serial")
        )
    )


def _ranking_columns(order_by: Sequence[str]) -> list[Column]:
    return [*(F.col("row")[name] for name in order_by), F.col("serial")]


def _assign_slots(
    df: DataFrame, capacity: int, ranking: Sequence[str | Column]
) -> DataFrame:
    """Add each row's `rank` among rows of the same length, and its sequence_id and offset from the packing plan."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    plan = plan_slots(dict(df.groupBy(valid_length).count().collect()), capacity)
    slots = create_small_df(
        df.sparkSession, plan, ", ".join(f"{name} bigint" for name in SlotRange._fields)
    )
    ranked = add_row_numbers(df, ["length"], ranking, "rank")
    slot_idx = F.col("rank") - 1 - F.col("first_rank")
    per_sequence = F.col("each")
    assigned = ranked.join(F.broadcast(slots), "length").where(
        (slot_idx >= 0) & (slot_idx < F.col("sequences") * per_sequence)
    )
    return assigned.select(
        *ranked.columns,
        (
            F.col("first_sequence") + F.call_function("div", slot_idx, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + slot_idx % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and per-piece `doc_ids` and `offsets`.

    The `position` column is preserved if present.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    output_cols = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    group_cols = [
        name for name in ("sequence_id", "position") if name in packed.columns
    ]
    return packed.groupBy(*group_cols).agg(parts).select(*group_cols, *output_cols)
