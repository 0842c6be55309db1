"""Exact row numbers and ranks for groups too large for a window function, which would sort each group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import checkpoint, stage


def latest(
    df: DataFrame, keys: Sequence[str], sequence_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols`, nulls included, from each key's row with the highest `sequence_col`, which must be unique."""
    return df.groupBy(*keys).agg(
        *(F.max_by(name, sequence_col).alias(name) for name in value_cols)
    )


def add_row_numbers_from_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    counter_col: str,
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, given a counter that already numbers them within ordered blocks.

    `counter_col` must be consecutive within each group and block, and the `block` columns must define the block order.
    The per-group window only sums block sizes. `df` is scanned twice and must be materialized, so that both scans see
    the same counters even after an executor is lost.
    """
    block_stats_df = df.groupBy(*keys, *block).agg(
        F.count("*").alias("size"), F.max(counter_col).alias("last")
    )
    running_window = Window.partitionBy(*keys).orderBy(*block)
    offsets_df = block_stats_df.select(
        *keys,
        *block,
        (F.sum("size").over(running_window) - F.col("last")).alias("_shift"),
    )
    joined_df = lookup(df, offsets_df, [*keys, *block], "inner")
    return joined_df.withColumn(output_col, F.col(counter_col) + F.col("_shift")).drop(
        counter_col, "_shift", *block
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Compute `row_number` with each group spread across range partitions. `order_by` must not have ties."""
    position_cols = {
        "_block": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    return add_row_numbers_from_blocks(
        stage(df.orderBy(*keys, *order_by).withColumns(position_cols)),
        keys,
        ["_block"],
        "_counter",
        output_col,
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute `rank` by ascending `value_col`, which must not be null. Ties are aggregated before sorting."""
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("size"))
    value_counts_df = checkpoint(
        value_counts_df.repartitionByRange(*keys, value_col).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*keys, "_block"]
    size = F.col("size")
    block_sizes_df = value_counts_df.groupBy(*block_keys).agg(F.sum(size).alias("size"))
    block_offset = F.sum(size).over(Window.partitionBy(*keys).orderBy("_block")) - size
    offset_in_block = (
        F.sum(size).over(Window.partitionBy(*block_keys).orderBy(value_col)) - size
    )
    offsets_df = value_counts_df.join(
        block_sizes_df.select(*block_keys, block_offset.alias("offset")), block_keys
    )
    ranks_df = offsets_df.select(
        *keys, value_col, (F.col("offset") + offset_in_block + 1).alias(output_col)
    )
    return lookup(df, ranks_df, [*keys, value_col], "inner").select(
        *df.columns, output_col
    )
