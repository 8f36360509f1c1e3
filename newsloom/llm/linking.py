"""Shared helpers for similarity joins: block matrix products and connected components of links."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from newsloom.llm.corpus import materialize_and_free_shuffles
from newsloom.llm.ragged import parent_indices, concat_ranges, find_runs
from newsloom.operators.components import connected_components, find_component_roots

LINK_SUMMARY_SCHEMA = "node long, root long, links long"

# Dense multiplication is cheaper for columns affecting more than this fraction of output cells.
_DENSITY_THRESHOLD = 1 / 2048
_PANEL_COLUMNS = 1024


class SparseRows(NamedTuple):
    """A block of sparse matrix rows, stored as row lengths, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(self.columns)
        return (
            self.columns[order],
            parent_indices(self.lengths)[order],
            self.values[order],
        )


class BlockMembers(NamedTuple):
    """The nodes in a block and the number of identical rows each one represents."""

    nodes: np.ndarray
    copies: np.ndarray


def compute_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Sum the left values over the shared columns for each pair of left and right rows."""
    height = len(left.lengths)
    width = len(right.lengths)
    columns, rows, values = left.by_column()
    right_columns, right_rows, _ = right.by_column()
    right_starts = np.searchsorted(right_columns, columns)
    right_counts = np.searchsorted(right_columns, columns, "right") - right_starts
    left_starts, left_counts = find_runs(columns)
    is_dense = (
        left_counts * right_counts[left_starts] > _DENSITY_THRESHOLD * height * width
    )

    sparse_counts = np.where(np.repeat(is_dense, left_counts), 0, right_counts)
    cells = (
        np.repeat(rows * width, sparse_counts)
        + right_rows[concat_ranges(right_starts, sparse_counts)]
    )
    overlaps = np.bincount(
        cells, np.repeat(values, sparse_counts), height * width
    ).reshape(height, width)
    left_starts = left_starts[is_dense]
    left_counts = left_counts[is_dense]
    for offset in range(0, len(left_starts), _PANEL_COLUMNS):
        starts = left_starts[offset : offset + _PANEL_COLUMNS]
        counts = left_counts[offset : offset + _PANEL_COLUMNS]
        left_panel = np.zeros((height, len(starts)))
        right_panel = np.zeros((len(starts), width))
        entries = concat_ranges(starts, counts)
        left_panel[rows[entries], parent_indices(counts)] = values[entries]
        right_panel[
            parent_indices(right_counts[starts]),
            right_rows[concat_ranges(right_starts[starts], right_counts[starts])],
        ] = 1
        overlaps = overlaps + left_panel @ right_panel
    return overlaps.astype(np.int64)


def summarize_links(
    adjacency: np.ndarray, left: BlockMembers, right: BlockMembers
) -> pa.RecordBatch:
    """Reduce an adjacency matrix to one row per linked node, to avoid emitting pairs.

    The matrix must contain each link once. ``root`` is the minimum node reachable within this
    matrix, and ``links`` is the number of rows the node is linked to.
    """
    left_indices, right_indices = np.nonzero(adjacency)
    nodes, node_indices = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    edges = np.stack(
        [node_indices[left_indices], node_indices[len(left.nodes) + right_indices]]
    )
    neighbor_copies = np.concatenate(
        [right.copies[right_indices], left.copies[left_indices]]
    )
    link_counts = np.bincount(edges.ravel(), neighbor_copies, len(nodes)).astype(
        np.int64
    )
    roots = nodes[find_component_roots(edges, len(nodes))]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )


def aggregate_link_summaries(summaries: DataFrame) -> DataFrame:
    """Return the total ``links`` and the ``component_id`` for each linked ``node``."""
    summaries = materialize_and_free_shuffles(summaries, "link-summaries")
    roots = connected_components(summaries.select("node", "root"))
    totals = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    return totals.join(roots, "node", "left").select(
        "node", "links", coalesce("root", "node").alias("component_id")
    )
