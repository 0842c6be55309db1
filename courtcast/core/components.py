"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and in practice even a long chain converges in a logarithmic number of iterations. Before the first one,
each task contracts its own range of edges into stars. When connected nodes have similar ids, this leaves about one
edge per node and little remaining work; otherwise the optimization is just less effective.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.chunks import iter_chunks
from courtcast.core.joins import lookup, prepare_lookup_table
from courtcast.core.workspace import stage

# Maximum number of edges that a task contracts at a time.
_EDGES_PER_CHUNK = 200_000


def find_connected_components(
    input_edges: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to `root`, the lowest id in its connected component. Root nodes are omitted from the result.

    Each distinct value of `group_cols` is a separate graph. If `group_cols` is empty, all edges form one graph.
    """
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    edges = (
        input_edges.where(F.col(src_col) != F.col(dst_col))
        .select(*group_cols, *endpoints)
        .distinct()
    )
    edges = edges.orderBy(*group_cols, "low", "high").mapInArrow(
        _contract_chunks, edges.schema
    )
    while True:
        edges = stage(edges)
        nodes = prepare_lookup_table(_summarize_neighbourhoods(edges, group_cols))
        if nodes.where("unsettled").isEmpty():
            return edges.withColumnsRenamed({"high": "node", "low": "root"})
        edges = _small_star(_large_star(edges, nodes, group_cols), group_cols)


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, lambda: _EDGES_PER_CHUNK):
        yield from _contract_to_stars(chunk).to_batches()


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Replace the sorted `edges` with direct edges from each node to the lowest id in its local component."""
    group_keys = edges.drop_columns(["high", "low"])
    is_group_start = np.zeros(len(edges), bool)
    for column in group_keys.columns:
        is_group_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    endpoint_ids = np.column_stack(
        [edges["high"].to_numpy(), edges["low"].to_numpy()]
    ).ravel()
    node_keys = (
        np.cumsum(is_group_start).repeat(2) * len(endpoint_ids)
        + np.unique(endpoint_ids, return_inverse=True)[1]
    )
    _, first_indices, node_indices = np.unique(
        node_keys, return_index=True, return_inverse=True
    )
    node_ids = endpoint_ids[first_indices]
    root_ids = node_ids[
        find_component_roots(node_indices.reshape(-1, 2), len(node_ids))
    ]
    group_arrays = {
        name: group_keys[name].take(first_indices // 2)
        for name in group_keys.column_names
    }
    return pa.table(
        {**group_arrays, "high": node_ids, "low": root_ids}, edges.schema
    ).filter(node_ids != root_ids)


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component. Nodes are indexed from 0."""
    parents = np.arange(num_nodes)
    while (edges := edges[edges[:, 0] != edges[:, 1]]).size:
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return parents


def _summarize_neighbourhoods(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the lowest id among each node and its neighbours, and flag nodes not yet a star's centre or leaf."""
    endpoints = edges.select(
        *group_cols, F.explode(F.array("high", "low")).alias("node"), "low"
    )
    is_unconverged = (F.min("low") < F.col("node")) & (F.count("*") > 1)
    return endpoints.groupBy(*group_cols, "node").agg(
        F.min("low").alias("lowest"), is_unconverged.alias("unsettled")
    )


def _large_star(
    edges: DataFrame, nodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Connect each node's higher neighbours to the lowest id in its neighbourhood."""
    joined = edges.join(nodes.withColumnRenamed("node", "low"), [*group_cols, "low"])
    return joined.select(*group_cols, "high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy(*group_cols, "high").agg(
        F.min("low").alias("lowest")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, min_neighbours, [*group_cols, "high"], "inner")
    return joined.select(
        *group_cols, new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
