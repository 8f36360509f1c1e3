"""Tests that nearest-neighbour search processes vectors in small blocks without dropping any."""

import tracemalloc

import numpy as np
import pyarrow as pa

from newsloom.operators import neighbours
from tests import brute_force


def vectors(embeddings: np.ndarray, first_id: int = 0) -> pa.Table:
    return pa.table(
        {"vec_id": first_id + np.arange(len(embeddings)), "embedding": list(embeddings)}
    )


def test_full_tile_search_has_bounded_peak_memory():
    rng = np.random.default_rng(1)
    queries, candidates = (
        rng.standard_normal((size, 64), np.float32) for size in (16_384, 400)
    )
    query_table = vectors(queries, first_id=len(candidates))
    candidate_table = vectors(candidates)
    tracemalloc.start()
    try:
        pairs, _ = neighbours._nearest_neighbours(query_table, candidate_table, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    exact_distances = brute_force.pairwise_distances(
        queries.astype(float), candidates.astype(float)
    )
    assert np.array_equal(
        pairs["neighbour_id"], exact_distances.argsort()[:, :5].ravel()
    )
    assert np.allclose(pairs["distance"], np.sort(exact_distances)[:, :5].ravel())
    assert peak_bytes < 8 * queries.nbytes


def test_queries_in_every_block_search_only_their_probe_cells(spark):
    rng = np.random.default_rng(2)
    queries, candidates = (
        rng.standard_normal((size, 8), np.float32) for size in (5_000, 120)
    )
    candidate_cells = np.arange(len(candidates)) % 6
    probe_cells = rng.random((len(queries), 6)).argsort()[:, :2]
    query_table = vectors(queries, first_id=len(candidates)).append_column(
        "cells", pa.array(list(probe_cells))
    )
    candidate_table = vectors(candidates).append_column(
        "cell", pa.array(candidate_cells)
    )
    pairs = neighbours._search_cells(
        *map(spark.createDataFrame, (query_table, candidate_table)), 5
    ).toArrow()
    exact_distances = brute_force.pairwise_distances(
        queries.astype(float), candidates.astype(float)
    )
    exact_distances[(probe_cells[:, :, None] != candidate_cells).all(axis=1)] = np.inf
    sorted_pairs = pairs.sort_by([("vec_id", "ascending"), ("distance", "ascending")])
    assert np.array_equal(
        sorted_pairs["neighbour_id"], exact_distances.argsort()[:, :5].ravel()
    )
