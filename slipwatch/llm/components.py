"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Between iterations, the
edges are partitioned into blocks of bounded size, and each block is reduced to stars in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from slipwatch.llm.batches import Batches, rebatch_by_size
from slipwatch.llm.staging import Scratch, materialize
from slipwatch.operators.joins import skew_safe_join

EDGE_SCHEMA = "high bigint, low bigint"

LINKS_PER_BLOCK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``root``, the smallest node in its component.

    Edges are undirected pairs of longs, ``high`` and ``low``, and may contain duplicates.
    Self-loops and edges with a null endpoint are ignored.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges.select("high", "low").dropna())
        n_partitions = edges.count() // LINKS_PER_BLOCK + 1
        edges = scratch.store(_reduce_partitions_to_stars(edges, n_partitions))
        while not _is_star_forest(edges):
            edges = scratch.store(
                _reduce_partitions_to_stars(
                    _small_star(_large_star(edges)), n_partitions
                )
            )
        nodes = edges.select(explode(array("high", "low")).alias("node"), "low")
        return materialize(nodes.groupBy("node").agg(F.min("low").alias("root")))


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parents[non_roots]]


def _reduce_partitions_to_stars(edges: DataFrame, n_partitions: int) -> DataFrame:
    def reduce_to_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, 2 * LINKS_PER_BLOCK):
            high, low = compute_star_edges(
                block["high"].to_numpy(), block["low"].to_numpy()
            )
            yield pa.record_batch({"high": high, "low": low})

    return (
        edges.distinct().coalesce(n_partitions).mapInArrow(reduce_to_stars, EDGE_SCHEMA)
    )


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add each ``endpoint``'s smallest lower neighbour as ``lowest``, handling skew from hubs."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return skew_safe_join(
        edges.withColumn("node", col(endpoint)),
        min_neighbours,
        ["node"],
        ["high", "low"],
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(edges, "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether, for every node, all incident edges share the same ``low`` endpoint."""
    nodes = edges.select(explode(array("high", "low")).alias("node"), "low")
    conflict_flags = nodes.groupBy("node").agg(
        (F.min("low") < F.max("low")).alias("torn")
    )
    return conflict_flags.filter("torn").isEmpty()
