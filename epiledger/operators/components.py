"""Connected components of a graph stored as an edge list.

Each iteration first contracts bounded blocks of edges into stars within each task. Components that
span blocks are merged by a large-star and a small-star step, following Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, converged components are
excluded from later iterations, and a long path takes roughly O(log n) iterations.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.batches import is_group_start
from epiledger.operators.skew import lookup_join, with_group_aggregates
from epiledger.workspace import materialize


def connected_components(graph: DataFrame, edges_per_block: int = 500_000) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `graph` is an edge list with two columns of non-null nodes: numbers, strings or flat structs of
    these. Roots have no output row. Each task holds at most about `edges_per_block` edges at once.
    """
    converged = []
    while True:
        edges = _contract_edges(graph.toDF("node", "neighbour"), edges_per_block)
        junctions = materialize(_find_junctions(edges))
        if junctions.isEmpty():
            return reduce(DataFrame.union, converged, edges).toDF("node", "root")
        flagged = _flag_open_edges(edges, junctions)
        converged.append(flagged.filter(F.isnull("open")).select(edges.columns))
        graph = _small_star(
            materialize(_large_star(flagged.filter("open").select(edges.columns)))
        )


class UnionFind:
    """Vectorized union-find over the integers in `range(size)`."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def apart(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return a mask of the node pairs that are in different components."""
        return self.roots[src] != self.roots[dst]

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (disjoint := self.apart(src, dst)).any():
            src = self.roots[src[disjoint]]
            dst = self.roots[dst[disjoint]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots, the smallest node of each component."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]


def _contract_edges(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Contract each block into star edges from larger to smaller nodes, preserving connectivity."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield _to_star_edges(block)
                block = []
        if block:
            yield _to_star_edges(block)

    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / edges_per_block))
    return materialize(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)
    )


def _to_star_edges(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([batch[side] for side in (0, 1) for batch in block])
    fields = pa.table({"end": endpoints}).flatten()
    sort_indices = pc.sort_indices(
        fields, [(name, "ascending") for name in fields.column_names]
    )
    is_first = is_group_start(fields.take(sort_indices))
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[sort_indices.to_numpy()] = np.cumsum(is_first) - 1
    nodes = endpoints.take(sort_indices.filter(is_first))
    forest = UnionFind(len(nodes))
    forest.link(*node_ids.reshape(2, -1))
    return pa.record_batch(
        [nodes.take(ids) for ids in forest.stars()], schema=block[0].schema
    )


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return each `node` of degree > 1 with an edge to a smaller node. Stars have no such nodes."""
    nodes = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("points", "node")
    )
    degrees = nodes.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).select("node")


def _flag_open_edges(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Add `open`, true for edges whose destination is a junction or a junction's out-neighbour."""
    junction_edges = lookup_join(edges, junctions, ["node"], "left_semi")
    endpoints = junction_edges.select(
        F.explode(F.array("node", "neighbour")).alias("neighbour")
    )
    flags = endpoints.distinct().withColumn("open", F.lit(True))
    return lookup_join(edges, flags, ["neighbour"], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    return (
        _with_smallest_neighbour(symmetric_edges)
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "smallest").alias("neighbour"),
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_smallest = F.col("neighbour") == F.col("smallest")
    new_src = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour"))
    return (
        _with_smallest_neighbour(edges)
        .select(new_src.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", smallest=(F.min, "neighbour")
    )
