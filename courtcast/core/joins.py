"""Lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from courtcast.core.workspace import checkpoint

_FIELD_BYTES = 8


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row. Supports numeric, boolean, string and binary columns."""
    row_bytes = F.lit(_FIELD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, (NumericType, BooleanType)):
            raise TypeError(
                f"Cannot measure {field.name}, a column of {field.dataType.simpleString()}"
            )
    return row_bytes


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join, which has one or a few rows per key, and choose its join strategy.

    The table's size is measured while it is written. It is broadcast only if it fits within the session's
    `spark.sql.autoBroadcastJoinThreshold`. A larger table uses a sort-merge join, in which adaptive query execution
    can split skewed partitions; it cannot do so when the join directly follows an aggregation on the same keys.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.coalesce(F.sum(_estimate_row_bytes(df)), F.lit(0)).alias("bytes"),
        )
    )
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        F.broadcast(checkpointed_df)
        if threshold > 0 and observation.get["bytes"] <= threshold
        else checkpointed_df.hint("merge")
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to `lookup_df` using `prepare_lookup_table`."""
    return df.join(prepare_lookup_table(lookup_df), list(keys), how)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of keys with at most `max_rows` rows and those of hot keys (None if there are none)."""
    hot_keys_df = checkpoint(
        df.groupBy(*keys).count().where(F.col("count") > max_rows).drop("count")
    )
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = prepare_lookup_table(hot_keys_df)
    return df.join(hot_keys_df, list(keys), "left_anti"), df.join(
        hot_keys_df, list(keys), "left_semi"
    )


def merge_columns(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join narrow tables with unique keys, using one aggregation instead of a chain of sort-merge joins."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return union_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in union_df.columns if name not in keys)
    )


def with_prefix(df: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns except `exclude`, so that the same table can be joined once for each team in a game."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))
