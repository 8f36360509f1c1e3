"""Tests that LSH finds similar pairs without needing more hash tables as the archive grows."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.operators.rewrites import Hyperplanes
from newsloom.operators.sketches import SKETCH_WORDS, SketchSearch, similar_pairs
from tests.comparing import to_tuples


def members(spark, sketch_bits: np.ndarray, buckets: np.ndarray):
    """Build one row per text and hash table from 256-bit sketches and bucket assignments."""
    ids = np.repeat(np.arange(len(sketch_bits)), buckets.shape[1])
    words = np.packbits(sketch_bits, axis=1).view(np.int64)[ids]
    columns = {
        "text_id": ids,
        **dict(zip(SKETCH_WORDS, words.T)),
        "bucket": buckets.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def test_hash_table_count_does_not_grow_with_archive_size():
    small, large = (
        Hyperplanes.sized(num_texts, 0.5, 0.98) for num_texts in (10_000, 15_000_000)
    )
    assert large.tables == small.tables <= 20


def test_recall_at_distance_threshold_with_large_archive_keys(spark):
    planes = Hyperplanes.sized(15_000_000, 0.5, 0.98)
    num_pairs = 3_000
    flip_probability = 2 * math.asin(0.25) / math.pi
    rng = np.random.default_rng(1)
    bits = rng.random((num_pairs, 256 + planes.tables * planes.bits)) < 0.5
    bits = np.concatenate([bits, bits ^ (rng.random(bits.shape) < flip_probability)])
    keys = bits[:, 256:].reshape(len(bits), planes.tables, -1) @ (
        1 << np.arange(planes.bits)
    )
    df = members(spark, bits[:, :256], keys * planes.tables + np.arange(planes.tables))
    actual = to_tuples(similar_pairs(df, SketchSearch(planes.separated, 42)))
    assert all(b == a + num_pairs for a, b in actual)
    assert len(set(actual)) == len(actual) >= 0.98 * num_pairs


@pytest.mark.parametrize(
    "sizes", [{}, {"tile_size": 8}, {"tile_size": 16, "share_size": 50}]
)
def test_finds_all_pairs_in_large_clusters_and_split_buckets(spark, sizes):
    rng = np.random.default_rng(2)
    cluster_ids = rng.permutation(
        np.concatenate([np.zeros(60, int), np.repeat(np.arange(1, 71), 2)])
    )
    bits = (rng.random((71, 256)) < 0.5)[cluster_ids] ^ (rng.random((200, 256)) < 0.003)
    buckets = np.stack([np.zeros(200, int), 1 + cluster_ids % 5], axis=1)
    pairs_df = similar_pairs(
        members(spark, bits, buckets), SketchSearch(0.16, 42, **sizes)
    )
    expected = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if cluster_ids[a] == cluster_ids[b]
    ]
    assert sorted(to_tuples(pairs_df)) == expected


def test_excludes_self_pairs_and_null_ids(spark):
    schema = ", ".join(f"{name} long" for name in ["text_id", *SKETCH_WORDS, "bucket"])
    df = spark.createDataFrame(
        [(text_id, 1, 2, 3, 4, 0) for text_id in (7, 7, None, 9)], schema
    )
    assert to_tuples(similar_pairs(df, SketchSearch(0.16, 42))) == [(7, 9)]
