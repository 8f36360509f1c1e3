import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.llm.embeddings import (
    ForestConfig,
    assign_forest_leaves,
    find_near_duplicate_vectors,
)
from tests.llm.made_up import (
    index_by_id,
    connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INFINITY = float("nan"), float("inf")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def table(spark, vectors: np.ndarray):
    ids = np.arange(len(vectors))
    embeddings = pa.array(list(vectors.astype(np.float32)))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, "label": 0 * ids})
    )


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = l2_normalize(vectors.astype(np.float32).astype(float))
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(normalized), dtype=bool)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INFINITY]]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 20)]
    rows += [
        (i, [1.0, 0.0], label) for i, label in [(7, None), (8, None), (9, 2), (None, 1)]
    ]
    rows += [(10, [1.0, 0.0, 0.0], 1), (11, [0.0, -1.0], 1)]
    chain = [[1.0, 0.0], [1.0, 0.0], [3e38, 1e38], [8e-30, 6e-30]]
    rows += [(i, vector, 1) for i, vector in enumerate(chain, 1)] + [
        (1, chain[0], 1),
        (1, None, 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "node", "leaf", "pattern"
    )
    connected = {
        1: (1, 2, 1, True),
        2: (2, 2, 1, False),
        3: (3, 3, 1, False),
        4: (4, 1, 1, False),
    }
    singletons = {i: (i, 0, i, True) for i, _, _ in rows if i is not None}
    assert (
        index_by_id(find_near_duplicate_vectors(vectors_df), "vec_id")
        == singletons | connected
    )


def test_matches_doubles_whose_squares_overflow_or_underflow(spark):
    directions = [(1.0, 0.0), (1.0, 0.1), (1.0, -0.1), (0.0, -1.0)]
    scaled = zip(directions, [1.0, 1e300, 1e-300, 1e-300])
    rows = [(i, [x * scale, y * scale], 0) for i, ((x, y), scale) in enumerate(scaled)]
    vectors_df = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    result_df = find_near_duplicate_vectors(
        vectors_df, forest=ForestConfig(leaf_size=3)
    ).orderBy("vec_id")
    assert result_df.select("n_links", "component_id").collect() == [
        (2, 0),
        (2, 0),
        (2, 0),
        (0, 3),
    ]


def test_recall_at_threshold_in_sparse_and_dense_clusters(spark):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(1_000, 64)))
    clustered = make_vectors_at_cosine(
        np.repeat(background[:2], 300, axis=0), 0.85, rng
    )
    base = np.concatenate([background, clustered])
    vectors = np.concatenate(
        [
            base,
            make_vectors_at_cosine(base, 0.9301, rng),
            make_vectors_at_cosine(base, 0.9299, rng),
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, vectors), forest=ForestConfig(leaf_size=64)
    )
    actual = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_recall_in_dense_cluster_split_by_later_passes(spark):
    rng, num_pairs = np.random.default_rng(4), 2_000
    background = l2_normalize(rng.normal(size=(8_000, 64)))
    midpoints = make_vectors_at_cosine(
        np.repeat(background[:1], num_pairs, axis=0), 0.91, rng
    )
    offsets = (
        make_vectors_at_cosine(midpoints, 0, rng) * ((1 - 0.9301) / (1 + 0.9301)) ** 0.5
    )
    vectors_df = table(
        spark, np.concatenate([midpoints + offsets, midpoints - offsets, background])
    )
    leaves_df = assign_forest_leaves(
        vectors_df.withColumnRenamed("vec_id", "node"), 0.93, ForestConfig(leaf_size=32)
    )
    known_pairs_df = leaves_df.filter(col("node") < 2 * num_pairs).withColumn(
        "pair", col("node") % num_pairs
    )
    same_leaf_df = (
        known_pairs_df.groupBy("pair", "leaf").count().filter(col("count") == 2)
    )
    assert same_leaf_df.select("pair").distinct().count() >= 0.998 * num_pairs


def test_counts_each_edge_once_in_tiled_dense_cluster(spark, no_broadcasts):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(500, 32)))
    cluster = make_vectors_at_cosine(np.repeat(background[:1], 250, axis=0), 0.999, rng)
    vectors = rng.permutation(
        np.concatenate([background, cluster, cluster[:50], background[:20]])
    )
    adjacency = exact_adjacency_matrix(vectors)
    roots = connected_components(range(len(vectors)), zip(*adjacency.nonzero()))
    result_df = find_near_duplicate_vectors(
        table(spark, vectors), forest=ForestConfig(leaf_size=32)
    )
    expected = {
        i: (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    }
    assert index_by_id(result_df, "vec_id") == expected


def test_leaf_assignment_prunes_most_candidate_pairs(spark):
    vectors = np.random.default_rng(3).normal(size=(20_000, 32)) + 1
    vectors_df = table(spark, vectors).withColumnRenamed("vec_id", "node")
    leaf_sizes_df = (
        assign_forest_leaves(vectors_df, 0.93, ForestConfig(leaf_size=128))
        .groupBy("leaf")
        .count()
    )
    assert leaf_sizes_df.agg(F.sum(col("count") ** 2)).first()[0] < 0.2 * 20_000**2


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
