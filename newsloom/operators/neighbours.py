"""Approximate nearest neighbour search on dense vectors with a two-level inverted file (IVF) index.

K-means clusters the vectors into regions, and each region into cells of about ``cell_size``. Only
the region centroids, about the square root of the number of cells, are broadcast. Each vector is
indexed in its nearest cell and probes several nearby cells. A query vector is shuffled once per
shard (a group of cells, identified by the ``shelf`` column) rather than once per cell.

Probe counts are calibrated to the target recall using the exact neighbours of a small sample.
Clustered vectors need few probes; unstructured vectors must probe a large fraction of the cells,
as they would with any index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
)

from newsloom.functions.columns import is_finite
from newsloom.functions.ids import DEFAULT_SEED, random_int_below, random_fraction
from newsloom.operators.ranking import top_per_group, top_per_small_group
from newsloom.operators.sampling import uniform_sample
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import repartition_small_scan, task_count
from newsloom.storage.scratch import materialize

_PAIR_SCHEMA = "vec_id bigint, neighbour_id bigint, distance double"
_NEIGHBOUR_SORT_KEYS = ["distance", "neighbour_id"]

_NUM_CALIBRATION_VECTORS = 256
_SAMPLES_PER_CENTROID = 48
_KMEANS_ITERATIONS = 8

# A cell id stores its region id above these bits. A shard is a group of 2^4 cells in one region.
_REGION_SHIFT = 32
_CELL_GROUP_SHIFT = 4

# Per-task memory limits: the approximate maximum number of vectors from each side, the number of
# queries per batch, and the maximum number of entries in an intermediate matrix.
_TILE_SIZE = 16_384
_QUERY_BATCH_SIZE = 2_048
_MAX_MATRIX_ENTRIES = 2**17


@dataclass(frozen=True)
class CellIndex:
    """IVF index: the region centroids and a table of each ``cell``'s ``region`` and centroid."""

    regions: Broadcast
    cells: DataFrame

    @classmethod
    def train(
        cls, vectors: DataFrame, total: int, cell_size: int, seed: int
    ) -> "CellIndex":
        def train_cells(sample: pa.Table) -> pa.Table:
            points = _to_matrix(sample.sort_by("ticket")["embedding"])
            centroids = _kmeans(
                points, math.ceil(len(points) / min(_SAMPLES_PER_CENTROID, cell_size))
            )
            region_ids = sample["region"].to_numpy()[: len(centroids)]
            cell_ids = (region_ids << _REGION_SHIFT) + np.arange(len(centroids))
            return pa.table(
                {"region": region_ids, "cell": cell_ids, "centre": list(centroids)}
            )

        num_regions = math.ceil(math.sqrt(total / cell_size))
        sample_size = num_regions * _SAMPLES_PER_CENTROID
        sc = vectors.sparkSession.sparkContext
        region_sample = uniform_sample(
            vectors, sample_size, "vec_id", seed, total
        ).toArrow()
        region_centroids = sc.broadcast(
            _kmeans(_to_matrix(region_sample["embedding"]), num_regions)
        )
        # The cell sample is a superset of the region sample, so every region gets a cell.
        cutoff = random_fraction(
            lit(region_sample["vec_id"][-1].as_py()).cast("long"), seed
        )
        cell_sample = vectors.withColumn(
            "ticket", random_fraction("vec_id", seed)
        ).filter(
            col("ticket") <= greatest(lit(_SAMPLES_PER_CENTROID / cell_size), cutoff)
        )
        cells = (
            _assign_regions(cell_sample, region_centroids, 1)
            .groupBy("region")
            .applyInArrow(train_cells, "region long, cell long, centre array<double>")
        )
        return cls(region_centroids, materialize(cells, "cells"))

    def nearest_cells(
        self, vectors: DataFrame, num_regions: int, num_cells: int
    ) -> DataFrame:
        """Add ``cells``: each vector's nearest cells in its nearest regions, sorted by distance."""

        def rank_cells(queries: pa.Table, region_cells: pa.Table) -> pa.Table:
            if not (len(queries) and len(region_cells)):
                return pa.table({})
            points = _to_matrix(queries["embedding"])
            centroids = _to_matrix(region_cells["centre"])
            indices, distances = _top_k_nearest(points, centroids, num_cells)
            arrays = [
                distances.ravel(),
                region_cells["cell"].to_numpy()[indices].ravel(),
            ]
            candidates = _to_equal_length_lists(
                pa.StructArray.from_arrays(arrays, ["gap", "cell"]), indices.shape[1]
            )
            return pa.table({"vec_id": queries["vec_id"], "near": candidates})

        probes = materialize(
            _assign_regions(vectors, self.regions, num_regions), "visits"
        )
        ranked = _cogroup_tiles(
            probes, "vec_id", self.cells, "cell", "region"
        ).applyInArrow(
            rank_cells, "vec_id long, near array<struct<gap: double, cell: long>>"
        )
        nearest = F.slice(sort_array(flatten(collect_list("near"))), 1, num_cells)[
            "cell"
        ]
        return vectors.join(
            ranked.groupBy("vec_id").agg(nearest.alias("cells")), "vec_id"
        )


def nearest_neighbours(
    embeddings: DataFrame,
    k: int = 5,
    dimensions: int = 64,
    recall: float = 0.9,
    cell_size: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find up to ``k`` neighbours per valid vector, with rank (``place``) and exact ``distance``."""
    all_finite = size(F.filter("embedding", is_finite)) == dimensions
    valid_embeddings = embeddings.filter((size("embedding") == dimensions) & all_finite)
    vectors = valid_embeddings.select("vec_id", "embedding")
    if len(vectors.take(2)) < 2:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id bigint, neighbour_id bigint, place int, distance double"
        )
    candidates = _search_cells(*plan_search(vectors, k, recall, cell_size, seed), k)
    top_k = top_per_small_group(candidates, ["vec_id"], _NEIGHBOUR_SORT_KEYS, k)
    return top_k.select("vec_id", "neighbour_id", "place", "distance")


def plan_search(
    vectors: DataFrame, k: int, recall: float, cell_size: int, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with the ``cells`` to probe, and the indexed vectors with their ``cell``."""
    # Among duplicate vectors, only the k + 1 lowest ids can appear in any top-k result.
    eligible = top_per_group(vectors, ["embedding"], ["vec_id"], k + 1).drop("place")
    targets = materialize(eligible, "vectors")
    total = targets.count()
    index = CellIndex.train(targets, total, cell_size, seed)
    assignments = index.nearest_cells(targets, 1, 1).withColumn("cell", col("cells")[0])
    indexed = materialize(assignments.drop("cells"), "filed")
    sample = materialize(
        uniform_sample(targets, _NUM_CALIBRATION_VECTORS, "vec_id", seed + 1, total),
        "trial",
    )
    probe_counts = _calibrate_probe_counts(sample, indexed, index, k, recall)
    return (
        materialize(index.nearest_cells(vectors, *probe_counts), "searching"),
        indexed,
    )


def _calibrate_probe_counts(
    sample: DataFrame, indexed: DataFrame, index: CellIndex, k: int, recall: float
) -> tuple[int, int]:
    """Return the number of regions and cells to probe to reach ``recall`` on the sample.

    One third of the allowed recall loss is allocated to region selection.
    """
    queries = sample.toArrow().sort_by("vec_id")

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, target_rows = _nearest_neighbours(queries, batch, k)
            yield pairs.append_column("cell", batch["cell"].take(target_rows))

    candidates = repartition_small_scan(indexed).mapInArrow(
        exact_search, f"{_PAIR_SCHEMA}, cell long"
    )
    ground_truth = top_per_group(
        candidates, ["vec_id"], _NEIGHBOUR_SORT_KEYS, k
    ).toArrow()
    query_rows = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["vec_id"].to_numpy()
    )
    region_ranks = (
        _ranking_distances(_to_matrix(queries["embedding"]), index.regions.value)
        .argsort()
        .argsort()
    )
    regions_needed = (
        region_ranks[query_rows, ground_truth["cell"].to_numpy() >> _REGION_SHIFT] + 1
    )
    num_regions = int(
        np.quantile(regions_needed, 1 - (1 - recall) / 3, method="higher")
    )

    ranked = index.nearest_cells(sample, num_regions, index.cells.count())
    joined = ranked.join(sample.sparkSession.createDataFrame(ground_truth), "vec_id")
    cell_ranks = joined.select(array_position("cells", col("cell"))).collect()
    hit_ranks = sorted(rank for (rank,) in cell_ranks if rank)
    return num_regions, hit_ranks[math.ceil(recall * len(cell_ranks)) - 1]


def _assign_regions(
    vectors: DataFrame, centroids: Broadcast, num_regions: int
) -> DataFrame:
    def find_nearest_regions(embedding: pa.Array) -> pa.Array:
        nearest, _ = _top_k_nearest(_to_matrix(embedding), centroids.value, num_regions)
        return _to_equal_length_lists(nearest.ravel(), nearest.shape[1])

    nearest = arrow_udf(find_nearest_regions, "array<long>")("embedding")
    return vectors.withColumn("region", explode(nearest))


def _to_equal_length_lists(values: np.ndarray | pa.Array, length: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def _cogroup_tiles(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, key: str
):
    """Cogroup two materialized DataFrames on a key, salting skewed keys into tiles on both sides."""

    def count_tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(
            ceil(count("*") / _TILE_SIZE).cast("int").alias(name)
        )

    grid = materialize(
        count_tiles(left, "rows").join(count_tiles(right, "columns"), key), "tiles"
    )

    def group_by_tile(df: DataFrame, row_id: str, salt_col: str, replica_col: str):
        salted = lookup_join(df, grid, [key], row_id)
        salted = salted.withColumn(salt_col, random_int_below(col(salt_col), row_id))
        salted = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        keys = [key, "rows", "columns"]
        return salted.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)

    left_tiles = group_by_tile(left, left_id, "rows", "columns")
    return left_tiles.cogroup(group_by_tile(right, right_id, "columns", "rows"))


def _search_cells(query_vectors: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest neighbours per shard, searching only its probed cells."""

    def search_shard(queries: pa.Table, targets: pa.Table) -> pa.Table:
        if not (len(queries) and len(targets)):
            return pa.table({})
        cell_ids = targets["cell"].to_numpy()
        shard = {cell: targets.filter(cell_ids == cell) for cell in np.unique(cell_ids)}
        batches = queries.to_batches(_QUERY_BATCH_SIZE)
        return pa.concat_tables(_nearest_in_shard(batch, shard, k) for batch in batches)

    shard_ids = array_distinct(
        transform("cells", lambda cell: shiftright(cell, _CELL_GROUP_SHIFT))
    )
    shard_cells = F.filter(
        "cells", lambda cell: shiftright(cell, _CELL_GROUP_SHIFT) == col("shelf")
    )
    probes = query_vectors.withColumn("shelf", explode(shard_ids)).withColumn(
        "cells", shard_cells
    )
    sharded = indexed.withColumn("shelf", shiftright("cell", _CELL_GROUP_SHIFT))
    tiles = _cogroup_tiles(probes, "vec_id", sharded, "vec_id", "shelf")
    return tiles.applyInArrow(search_shard, _PAIR_SCHEMA)


def _nearest_in_shard(
    queries: pa.RecordBatch, shard: dict[int, pa.Table], k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours across the ``cells`` it probes in this shard."""
    probes = queries["cells"]
    query_rows = probes.value_parent_indices().to_numpy()
    cell_ids = probes.flatten().to_numpy()
    candidates = pa.Table.from_batches(
        _nearest_neighbours(queries.take(query_rows[cell_ids == cell]), targets, k)[0]
        for cell, targets in shard.items()
    ).sort_by([(name, "ascending") for name in ("vec_id", *_NEIGHBOUR_SORT_KEYS)])
    ids = candidates["vec_id"].to_numpy()
    return candidates.filter(np.arange(len(ids)) - np.searchsorted(ids, ids) < k)


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, seeded from the first points. Drop empty clusters."""
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(
            _top_k_nearest(points, centroids, 1)[0][:, 0], return_inverse=True
        )
        centroids = np.stack(
            [np.bincount(labels, axis) / np.bincount(labels) for axis in points.T], 1
        )
    return centroids[np.unique(_top_k_nearest(points, centroids, 1)[0])]


def _nearest_neighbours(queries, targets, k: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return top-k pairs with exact distances, excluding self-matches, and the target row indices."""
    query_ids = np.asarray(queries["vec_id"])
    target_ids = np.asarray(targets["vec_id"])
    query_rows = target_rows = np.empty(0, dtype=np.int64)
    distances = np.empty(0)
    if len(query_ids) and len(target_ids):
        query_matrix = _to_matrix(queries["embedding"])
        target_matrix = _to_matrix(targets["embedding"])
        # Fetch extra candidates to allow for the self-match and duplicates tied at the cutoff.
        indices, _ = _top_k_nearest(query_matrix, target_matrix, 2 * (k + 1))
        exact_dists = _distances(query_matrix, target_matrix, indices)
        exact_dists[target_ids[indices] == query_ids[:, None]] = np.inf
        top_k = np.lexsort((target_ids[indices], exact_dists))[:, :k]
        indices = np.take_along_axis(indices, top_k, 1)
        exact_dists = np.take_along_axis(exact_dists, top_k, 1)
        valid = np.isfinite(exact_dists)
        query_rows = np.nonzero(valid)[0]
        target_rows = indices[valid]
        distances = exact_dists[valid]
    columns = [query_ids[query_rows], target_ids[target_rows], distances]
    return pa.record_batch(columns, ["vec_id", "neighbour_id", "distance"]), target_rows


def _distances(
    queries: np.ndarray, targets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute exact Euclidean distances from each query to the targets at its ``indices``."""
    distances = np.empty(indices.shape)
    for block in _row_slices(len(queries), indices.shape[1] * queries.shape[1]):
        distances[block] = np.linalg.norm(
            targets[indices[block]] - queries[block, None], axis=2
        )
    return distances


def _top_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranking distances of each query's ``k`` nearest targets, unsorted."""
    k = min(k, len(targets))
    squared_norms = (targets**2).sum(axis=1)
    indices, values = [], []
    for block in _row_slices(len(queries), len(targets)):
        distances = _ranking_distances(queries[block], targets, squared_norms)
        indices.append(np.argpartition(distances, k - 1, axis=1)[:, :k].copy())
        values.append(np.take_along_axis(distances, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(values)


def _row_slices(num_rows: int, width: int) -> list[slice]:
    """Split rows into slices sized to keep a matrix of ``width`` columns within the entry limit."""
    step = max(1, _MAX_MATRIX_ENTRIES // width)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def _ranking_distances(
    queries: np.ndarray, targets: np.ndarray, squared_norms: np.ndarray | None = None
) -> np.ndarray:
    """Compute squared distances minus each query's squared norm, which does not affect ranking.

    Pass ``squared_norms`` to reuse precomputed squared norms of the targets.
    """
    squared_norms = (targets**2).sum(axis=1) if squared_norms is None else squared_norms
    return squared_norms - 2 * queries @ targets.T


def _to_matrix(embedding: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embedding, pa.ChunkedArray):
        embedding = embedding.combine_chunks()
    return embedding.flatten().to_numpy().reshape(len(embedding), -1).astype(np.float64)
