"""Tests for hashed term vectors, similarity search and clustering."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsloom.operators.neighbours import plan_search
from newsloom.operators.term_vectors import TermWeights
from newsloom.plans import vectors
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples
from tests.running import parametrize_queries

ALL_FOLDERS = ("odd", "medium", "empty")


def compute_term_counts(folder: str) -> tuple[list[int], np.ndarray]:
    articles = brute_force.table(folder, "articles")
    tokens = [brute_force.tokens(row["content"]) for row in articles]
    return [row["record_id"] for row in articles], brute_force.build_count_matrix(
        tokens
    )


@parametrize_queries("hashed_term_counts", on=ALL_FOLDERS)
def test_hashed_term_counts_match_brute_force(answer, folders, query, folder):
    ids, counts = compute_term_counts(folders[folder])
    expected = [
        (ids[row], int(slot), int(counts[row, slot]))
        for row, slot in np.argwhere(counts)
    ]
    assert sorted(to_tuples(answer(query, folder))) == expected


@parametrize_queries("term_idf", on=ALL_FOLDERS)
def test_computes_idf_for_every_hash_slot(answer, folders, query, folder):
    _, counts = compute_term_counts(folders[folder])
    expected = zip(
        range(1024), (counts > 0).sum(axis=0).tolist(), brute_force.idf(counts).tolist()
    )
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("tfidf_vector_lists", on=ALL_FOLDERS)
def test_sparse_tfidf_vectors_match_brute_force(answer, folders, query, folder):
    ids, counts = compute_term_counts(folders[folder])
    actual = sorted(to_tuples(answer(query, folder)))
    assert [row[0] for row in actual] == ids
    expected = counts * brute_force.idf(counts)
    for (_, slots, weights, norm), term_counts, vector in zip(actual, counts, expected):
        assert slots == np.flatnonzero(term_counts).tolist()
        assert [*weights, norm] == pytest.approx(
            [*vector[slots], np.linalg.norm(vector)]
        )


def test_idf_weights_and_vectors_round_trip(spark, folders, tmp_path):
    _, counts = compute_term_counts(folders["odd"])
    vectors.term_idf(spark, folders["odd"], output=str(tmp_path))
    vectors.tfidf_vector_lists(spark, folders["odd"], output=str(tmp_path))
    saved = TermWeights.load(spark, f"{tmp_path}/weights")
    assert saved.idf == pytest.approx(brute_force.idf(counts))
    written = (
        pq.read_table(tmp_path / "vectors").sort_by("record_id")["vector"].to_pylist()
    )
    assert np.array(written) == pytest.approx(counts * brute_force.idf(counts))


@parametrize_queries("hashed_minhash_tables")
def test_minhash_agreement_approximates_jaccard_similarity(
    answer, folders, query, folder
):
    ids, counts = compute_term_counts(folders[folder])
    actual = sorted(to_tuples(answer(query, folder)))
    sizes = (counts > 0).sum(axis=1)
    assert [row[:2] for row in actual] == list(zip(ids, sizes))
    assert [row[2] is None for row in actual] == (sizes == 0).tolist()

    binary_vectors = (counts[sizes > 0] > 0).astype(float)
    sizes = sizes[sizes > 0]
    hashes = np.array([row[2] for row in actual if row[2]])
    intersection = binary_vectors @ binary_vectors.T
    jaccard = intersection / (sizes[:, None] + sizes - intersection)
    agreement = (hashes[:, None] == hashes).mean(axis=2)
    off_diagonal = ~np.eye(len(binary_vectors), dtype=bool)
    assert hashes.shape[1] == 5 and (agreement[jaccard == 1] == 1).all()
    assert (hashes[:, None] <= hashes)[intersection == sizes].all()
    assert agreement[off_diagonal & (jaccard >= 0.8)].mean() >= 0.7
    assert agreement[jaccard <= 0.1].mean() <= 0.3


@parametrize_queries("headline_projection_hash_stream")
def test_nearby_vectors_hash_to_nearby_buckets(answer, folders, query, folder):
    messages = brute_force.table(folders[folder], "headline_messages")
    contents = [
        brute_force.extract_message_fields(message, "content")[0]
        for message in messages
    ]
    counts = brute_force.build_count_matrix(list(map(brute_force.tokens, contents)))
    weights = counts * brute_force.idf(counts)
    ids, norms, hashes = map(np.array, zip(*sorted(to_tuples(answer(query, folder)))))
    assert ids.tolist() == [message["message_id"] for message in messages]
    assert norms == pytest.approx(np.linalg.norm(weights, axis=1))

    bucket_diffs = abs(hashes[:, None] - hashes).max(axis=2)
    distances = brute_force.pairwise_distances(weights, weights)
    assert hashes.shape[1] == 3 and hashes.any() and not hashes[norms == 0].any()
    assert (bucket_diffs <= distances / 2 + 1).all() and not bucket_diffs[
        distances < 1e-4
    ].any()


@parametrize_queries("tfidf_close_pairs", on=ALL_FOLDERS)
def test_similarity_join_has_high_recall_and_no_false_positives(
    answer, folders, query, folder
):
    tfidf_by_id = brute_force.compute_tfidf_vectors(folders[folder])
    ids = list(tfidf_by_id)
    points = np.reshape(list(tfidf_by_id.values()), (-1, 1024))
    distances = brute_force.pairwise_distances(points, points)
    expected = {
        (ids[a], ids[b]): distances[a, b]
        for a, b in np.argwhere(distances <= 0.5)
        if a < b
    }
    actual = to_tuples(answer(query, folder))
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(
        distance == pytest.approx(expected[a, b], abs=1e-6) for a, b, distance in actual
    )


@parametrize_queries("article_topic_clusters")
def test_assigns_texts_to_nearest_centroid(answer, folders, query, folder):
    tfidf_by_id = brute_force.compute_tfidf_vectors(folders[folder])
    ids, clusters, actual = map(
        np.array, zip(*sorted(to_tuples(answer(query, folder))))
    )
    points = np.array(list(tfidf_by_id.values()))
    cluster_ids, assigned_indices = np.unique(clusters, return_inverse=True)
    distances = brute_force.pairwise_distances(
        points, np.array([points[clusters == n].mean(0) for n in cluster_ids])
    )
    assert ids.tolist() == list(tfidf_by_id) and set(cluster_ids) <= set(range(12))
    assert actual == pytest.approx(
        distances[np.arange(len(ids)), assigned_indices], abs=1e-6
    )
    assert (actual <= distances.min(axis=1) + 1e-6).mean() >= 0.95
    if len(ids) >= 1000:
        assert len(cluster_ids) == 12
        assert (actual**2).sum() <= 0.99 * ((points - points.mean(axis=0)) ** 2).sum()


@parametrize_queries("embedding_neighbours", on=("odd", "medium", "large"))
def test_nearest_neighbour_search_has_high_recall(answer, folders, query, folder):
    valid_embeddings = {
        row["vec_id"]: np.array(row["embedding"], dtype=float)
        for row in brute_force.table(folders[folder], "embeddings")
        if np.isfinite(np.array(row["embedding"], float)).all()
        and len(row["embedding"]) == 64
    }
    ids = np.array(list(valid_embeddings))
    points = np.array(list(valid_embeddings.values()))
    actual = brute_force.group_by(
        sorted(to_tuples(answer(query, folder))), lambda row: row[0]
    )
    assert list(actual) == list(valid_embeddings)
    hits = 0
    for vec_id, rows in actual.items():
        distances = dict(
            zip(ids, np.linalg.norm(points - valid_embeddings[vec_id], axis=1))
        )
        nearest = sorted(
            distances.keys() - {vec_id}, key=lambda other: (distances[other], other)
        )
        neighbours = [row[1] for row in sorted(rows, key=lambda row: row[2])]
        assert sorted(row[2] for row in rows) == list(range(1, min(5, len(rows)) + 1))
        assert neighbours == sorted(set(neighbours), key=nearest.index)
        assert [row[3] for row in rows] == pytest.approx(
            [distances[row[1]] for row in rows]
        )
        hits += len(set(neighbours) & set(nearest[:5]))
    assert hits >= 0.85 * 5 * len(valid_embeddings)


@pytest.mark.parametrize("size", [4_000, 32_000])
def test_search_limits_candidate_pairs_for_clustered_vectors(spark, size):
    rng = np.random.default_rng(size)
    points = np.repeat(rng.normal(size=(size // 20, 16)), 20, 0) + rng.normal(
        0, 0.2, (size, 16)
    )
    table = pa.table(
        {"vec_id": np.arange(size), "embedding": list(points.astype(np.float32))}
    )
    probes_df, index_df = plan_search(
        spark.createDataFrame(table), 5, 0.9, cell_size=64
    )
    candidate_count = (
        probes_df.selectExpr("explode(cells) AS cell").join(index_df, "cell").count()
    )
    assert candidate_count < 500 * size


@parametrize_queries(
    "article_topic_clusters",
    "embedding_neighbours",
    "hashed_minhash_tables",
    on=("empty",),
)
def test_empty_input_returns_no_rows(answer, query, folder):
    assert answer(query, folder).num_rows == 0
