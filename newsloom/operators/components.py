"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, stack, when

from newsloom.operators.skew import with_group_totals
from newsloom.storage.scratch import materialize

# Number of Arrow batches of edges that a task processes at once, to bound its memory use.
_BATCHES_PER_CHUNK = 200


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``input_edges`` has two columns of node ids. The iteration count grows with the logarithm of
    component size rather than with path length, and a node's neighbours are never collected in one
    task. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(_compress_local_paths(edges.distinct()), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _compress_local_paths(_small_star(_large_star(edges))), "links"
        )
    return edges


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's minimum reachable node, given a 2 x N array of zero-based endpoints."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Compress paths into stars within each partition to reduce the number of iterations.

    Edges are sorted first so that task retries are deterministic. Mixing partial output from two
    different sets of stars would not preserve connectivity.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = np.stack(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            roots = ids[
                find_component_roots(indices.reshape(endpoints.shape), len(ids))
            ]
            yield pa.record_batch(
                [ids[roots != ids], roots[roots != ids]], ["node", "root"]
            )

    return (
        edges.sortWithinPartitions("root", "node")
        .mapInArrow(compress_partition, edges.schema)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("edges"))
    )
    return node_stats.filter(
        (F.col("lowest") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", lowest=(F.min, F.col("other"))
    )
    larger = neighbours.filter(F.col("other") > F.col("node"))
    return (
        larger.select("other", least("lowest", "node")).toDF("node", "root").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller = with_group_totals(edges, ["node"], "root", lowest=(F.min, F.col("root")))
    child = when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return smaller.select(child, "lowest").toDF("node", "root").distinct()
