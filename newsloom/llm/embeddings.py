"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors by random hyperplanes near their centroid (Dasgupta
and Freund, 2008). A vector close to a hyperplane spills to both sides (Liu et al., 2004). Vectors
that share a leaf in any tree are compared exactly, and the links form connected components.

Trees are built in a few distributed passes, each of which computes statistics for oversized leaves
and splits them several levels further. Identical vectors are deduplicated first. A leaf so dense
that splitting would only lose links, such as a cluster of near-duplicates, is compared in tiles
spread across executors. Each pair is counted in its first shared leaf and is never emitted.

Tree depth is not known in advance, so each vector accumulates its probability of being separated
from a neighbour over all passes. Vectors that fall short of the target recall get additional trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    log2,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from newsloom.functions.columns import is_finite, let
from newsloom.functions.ids import DEFAULT_SEED, random_int_below
from newsloom.llm.corpus import (
    deduplicate_by_id,
    slice_batches,
    materialize_and_free_shuffles,
    hash128,
)
from newsloom.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    BlockMembers,
    SparseRows,
    aggregate_link_summaries,
    compute_overlaps,
    summarize_links,
)
from newsloom.llm.ragged import list_lengths
from newsloom.llm.words import mix64
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import task_count

_NUM_DIRECTIONS = 2048
_MAX_PASSES = 6
# One tree replicates a dense cluster's vectors about as much as this many tiles do.
_TILES_PER_TREE = 4
_STANDARD_NORMAL = NormalDist()


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for building the spill tree forest.

    ``recall`` is the target recall for a pair exactly at the threshold, and sets the number of
    trees. ``spill`` is the width of the overlap region, relative to the distance of such a pair.
    """

    recall: float = 0.999
    leaf_size: int = 512
    spill: float = 0.5
    seed: int = DEFAULT_SEED

    def exposure(self, distance: float) -> float:
        """Return the probability of separating a pair at ``distance``, per unit hyperplane density."""
        return (
            2
            * (
                _STANDARD_NORMAL.pdf(self.spill)
                - self.spill * _STANDARD_NORMAL.cdf(-self.spill)
            )
            * distance
        )

    def trees(
        self, distance: float, levels: Column, scatter: Column, miss_rate: float
    ) -> Column:
        """Return the tree count to meet ``miss_rate`` at ``distance``, given a leaf's ``scatter``."""
        separation_prob = least(
            self.exposure(distance) * _STANDARD_NORMAL.pdf(0) / scatter, lit(0.5)
        )
        return ceil(
            math.log(miss_rate) / log1p(-F.pow(1 - separation_prob, levels + 1))
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Vectors with the same ``label`` are linked if the cosine similarity of their ``embedding``, in
    double precision, is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. Links may be missed, but there are no false positives.

    A vector has no links if its label is null, if it is null, empty or zero, or if it contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows are deduplicated
    by ``vec_id``, keeping the greatest embedding; rows with a null id are dropped. Other columns are
    ignored. Empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be in (0, 1)")
    rows = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    rows = deduplicate_by_id(
        rows.filter(col("vec_id").isNotNull()), "vec_id", "embedding"
    )
    has_valid_embedding = forall("embedding", is_finite) & exists(
        "embedding", lambda x: x != 0
    )
    is_valid = coalesce(has_valid_embedding & col("label").isNotNull(), lit(False))
    hashed_rows = rows.filter(is_valid).withColumn(
        "pattern", hash128("label", "embedding")
    )
    points = hashed_rows.groupBy("pattern", "label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    points = materialize_and_free_shuffles(points, "points")
    leaves = assign_forest_leaves(points, threshold, forest)
    components = aggregate_link_summaries(
        _compare_within_leaves(points, leaves, threshold, 2 * forest.leaf_size)
    )
    pattern_results = points.join(components, "node", "left").select(
        "pattern",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )
    valid_results = lookup_join(
        hashed_rows,
        materialize_and_free_shuffles(pattern_results, "verdicts"),
        ["pattern"],
        "vec_id",
    )
    invalid_results = rows.filter(~is_valid).select(
        "vec_id", lit(0), col("vec_id").alias("component_id")
    )
    result = valid_results.select("vec_id", "n_links", "component_id").union(
        invalid_results
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def assign_forest_leaves(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> DataFrame:
    """Assign points (``node``, ``label``, ``embedding``) to leaves; return ``node`` and ``leaf``."""
    distance = math.sqrt(2 - 2 * threshold)
    pending = points.select("node", "label", "embedding", lit(1.0).alias("miss"))
    target_miss_rate = 1 - forest.recall
    worst_miss_rate = 1.0
    rounds = []
    while worst_miss_rate is not None:
        leaves = materialize_and_free_shuffles(
            _build_trees(
                pending,
                len(rounds),
                distance,
                target_miss_rate / worst_miss_rate,
                forest,
            ),
            "grove",
        )
        rounds.append(leaves.select("node", "leaf"))
        recall_by_tree = leaves.groupBy("node", "tree").agg(
            avg("together").alias("together")
        )
        miss_rates = recall_by_tree.groupBy("node").agg(
            product(1 - col("together")).alias("missed")
        )
        updated = pending.join(miss_rates, "node").withColumn(
            "miss", col("miss") * col("missed")
        )
        pending = materialize_and_free_shuffles(
            updated.filter(col("miss") > target_miss_rate).drop("missed"), "wanting"
        )
        worst_miss_rate = pending.agg(F.max("miss")).first()[0]
    return reduce(DataFrame.union, rounds)


def _build_trees(
    points: DataFrame,
    round_index: int,
    distance: float,
    miss_rate: float,
    forest: ForestConfig,
) -> DataFrame:
    """Build trees; return ``node``, ``tree``, ``leaf`` and the probability a pair stays together."""
    root = xxhash64("label", size("embedding")).bitwiseXOR(round_index).alias("leaf")
    initial_columns = lit(0).cast("long").alias("tree"), lit(1.0).alias("together")
    active = points.select("node", "embedding", root, *initial_columns)
    finished = []
    output_columns = "node", "tree", "leaf", "together"
    num_trees = forest.trees(distance, col("levels"), col("scatter"), miss_rate)
    for pass_index in range(_MAX_PASSES):
        splits = _plan_splits(active, distance, forest.leaf_size)
        if round_index > 0 and pass_index == 0:
            # Fall back to all-pairs comparison where it is cheaper than building more trees.
            splits = splits.filter(
                F.pow(2, col("levels") - 3) > _TILES_PER_TREE * num_trees
            )
        splits = materialize_and_free_shuffles(splits, "splits")
        if splits.isEmpty():
            break
        with_splits = lookup_join(active, splits, ["leaf"], "node", "left")
        finished.append(with_splits.filter(isnull("levels")).select(*output_columns))
        active = with_splits.filter(col("levels").isNotNull())
        if pass_index == 0:
            active = active.withColumn("tree", explode(sequence(lit(1), num_trees)))
            active = active.withColumn(
                "leaf", xxhash64("leaf", "tree", lit(forest.seed))
            )
        active = materialize_and_free_shuffles(
            _descend_trees(active, distance, forest), "leaves"
        )
    return reduce(DataFrame.union, finished, active.select(*output_columns))


def _plan_splits(members: DataFrame, distance: float, leaf_size: int) -> DataFrame:
    """Return the leaves to split, with their ``centre``, ``scatter`` and number of ``levels``."""

    def squared_norm(vector: Column | str) -> Column:
        return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)

    def divide(vector: Column | str, divisor: Column) -> Column:
        return let(divisor, lambda divisor: transform(vector, lambda x: x / divisor))

    large_leaves = members.groupBy("leaf").count().filter(col("count") > leaf_size)
    large_leaf_members = lookup_join(
        members,
        materialize_and_free_shuffles(large_leaves, "large-leaves"),
        ["leaf"],
        "node",
    )
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    unit_vector = let(
        divide("embedding", max_abs),
        lambda scaled: divide(scaled, sqrt(squared_norm(scaled))),
    )
    centroids = large_leaf_members.groupBy("leaf", "count").agg(
        vector_to_array(Summarizer.mean(array_to_vector(unit_vector))).alias("centre")
    )
    return centroids.select(
        "leaf",
        "centre",
        sqrt(F.abs(1 - squared_norm("centre"))).alias("scatter"),
        (ceil(log2(col("count") / leaf_size)) + 2).alias("levels"),
    ).filter(col("scatter") > distance)


def _descend_trees(
    members: DataFrame, distance: float, forest: ForestConfig
) -> DataFrame:
    """Route each member down ``levels`` splits. A tree node's hyperplane is derived from its id."""
    margin = forest.spill * distance / 2
    separation_factor = forest.exposure(distance)
    seed = forest.seed
    passthrough_columns = ["node", "embedding", "tree"]

    def route_batch(
        batch: pa.RecordBatch, directions: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        centred = _normalise_rows(batch["embedding"]) - _to_matrix(batch["centre"])
        levels = batch["levels"].to_numpy()
        scatter = batch["scatter"].to_numpy()
        rows = np.arange(len(batch))
        leaf_ids = batch["leaf"].to_numpy().view(np.uint64)
        # Hyperplane density increases as a pair's midpoint approaches the centroid.
        midpoint_distance = np.sqrt(
            np.maximum((centred**2).sum(axis=1) - distance**2 / 4, 0)
        )
        separation_prob = separation_factor / np.maximum(
            math.sqrt(math.tau) * midpoint_distance, scatter
        )
        same_leaf_prob = batch["together"].to_numpy() * (1 - separation_prob) ** levels
        for level in range(1, levels.max() + 1):
            # Offset the hyperplane, or a dense cluster at the centroid would spill to both sides.
            shift = ((leaf_ids >> 32) / 2**32 - 0.5) * scatter[rows]
            projection = (
                np.einsum(
                    "ij,ij->i", centred[rows], directions[leaf_ids % _NUM_DIRECTIONS]
                )
                - shift
            )
            below = projection <= margin
            above = projection >= -margin
            rows = np.concatenate([rows[below], rows[above]])
            leaf_ids = mix64(np.concatenate([leaf_ids[below], ~leaf_ids[above]]))
            is_done = levels[rows] == level
            finished = batch.select(passthrough_columns).take(rows[is_done])
            finished = finished.append_column(
                "together", pa.array(same_leaf_prob[rows[is_done]])
            )
            yield finished.append_column(
                "leaf", pa.array(leaf_ids[is_done].view(np.int64))
            )
            rows = rows[~is_done]
            leaf_ids = leaf_ids[~is_done]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = {}
        for batch in slice_batches(batches, "embedding", 1 << 18):
            dims = list_lengths(batch["embedding"])
            for dim in np.unique(dims):
                if dim not in directions:
                    rng = np.random.default_rng(seed)
                    directions[dim] = rng.normal(size=(_NUM_DIRECTIONS, dim))
                yield from route_batch(batch.filter(dims == dim), directions[dim])

    return members.mapInArrow(
        route_partition, members.select(*passthrough_columns, "together", "leaf").schema
    )


def _compare_within_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compute link summaries for all leaves, with one group per pair of tiles in a leaf."""

    def unpack_tile(rows: pa.Table) -> tuple[BlockMembers, SparseRows]:
        earlier_leaves = rows["earlier"].combine_chunks()
        leaf_ids = earlier_leaves.flatten().to_numpy()
        members = BlockMembers(rows["node"].to_numpy(), rows["copies"].to_numpy())
        return members, SparseRows(
            list_lengths(earlier_leaves), leaf_ids, np.ones(len(leaf_ids))
        )

    def compare_tiles(key: tuple, rows: pa.Table) -> pa.Table:
        rows, tiles = rows.sort_by("node"), [tile.as_py() for tile in key[1:]]
        unit_vectors = _normalise_rows(rows["embedding"].combine_chunks())
        left, right = (
            np.flatnonzero(rows["tile"].to_numpy() == tile) for tile in tiles
        )
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        is_linked = np.triu(is_linked, 1) if tiles[0] == tiles[1] else is_linked
        left_has_link = is_linked.any(axis=1)
        right_has_link = is_linked.any(axis=0)
        a, a_leaves = unpack_tile(rows.take(left[left_has_link]))
        b, b_leaves = unpack_tile(rows.take(right[right_has_link]))
        is_new_link = is_linked[np.ix_(left_has_link, right_has_link)] & (
            compute_overlaps(a_leaves, b_leaves) == 0
        )
        return pa.table(summarize_links(is_new_link, a, b))

    tile_counts = leaves.groupBy("leaf").agg(
        ceil(count("*") / tile_size).cast("int").alias("tiles")
    )
    large_leaves = materialize_and_free_shuffles(
        tile_counts.filter(col("tiles") > 1), "crowded-leaves"
    )
    leaf_info = struct("leaf", coalesce("tiles", lit(1)).alias("tiles"))
    leaves_by_node = (
        lookup_join(leaves, large_leaves, ["leaf"], "node", "left")
        .groupBy("node")
        .agg(sort_array(collect_list(leaf_info)).alias("places"))
    )
    assignments = points.join(leaves_by_node, "node").select(
        "*", posexplode("places").alias("rank", "place")
    )
    tiled = assignments.select(
        "place.leaf",
        "node",
        "copies",
        "embedding",
        F.slice("places.leaf", 1, col("rank")).alias("earlier"),
        random_int_below(col("place.tiles"), "node").alias("tile"),
        explode(sequence(lit(0), col("place.tiles") - 1)).alias("other"),
    )
    tile_pairs = tiled.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    repartitioned = tile_pairs.repartition(
        task_count(points.sparkSession), "leaf", "low", "high"
    )
    return repartitioned.groupBy("leaf", "low", "high").applyInArrow(
        compare_tiles, LINK_SUMMARY_SCHEMA
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _normalise_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise rows, first scaling losslessly by a power of two to avoid over- or underflow."""
    matrix = _to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
