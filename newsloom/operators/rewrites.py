"""Similarity search and topic clustering over L2-normalized TF-IDF vectors.

Expects the output of ``term_vectors.unit_vectors``: ``text_id`` and a sparse ``vector``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    sqrt,
    zip_with,
)

from newsloom.functions.columns import large_literal
from newsloom.functions.ids import DEFAULT_SEED
from newsloom.operators.pairs import with_both_texts
from newsloom.operators.sketches import (
    BUCKET_RECALL,
    SKETCH_WORDS,
    SketchSearch,
    similar_pairs,
    tables_for_recall,
)
from newsloom.operators.stages import repartition_small_scan, with_computed
from newsloom.operators.term_vectors import SLOTS, norm, slot_values, used_slots
from newsloom.storage.scratch import materialize

# Maximum average bucket size, and the minimum key width assumed when choosing the table count.
# Only archives above 2^24 texts need more tables; smaller ones get higher recall.
_BUCKET_SIZE = 2**16
_COVERED_BITS = 8

# Project vectors in batches to bound the size of the intermediate matrices.
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplane LSH (Charikar, 2002), tuned to an archive size and distance threshold.

    A hyperplane separates two vectors with probability angle / pi. With ``tables`` hash keys of
    ``bits`` bits each, a pair at the threshold collides with the target probability. Keys are short
    and buckets are large, so an additional 256-bit sketch selects candidate pairs within each
    bucket before any vectors are fetched.
    """

    bits: int
    tables: int
    separated: float

    @classmethod
    def sized(cls, num_texts: int, max_distance: float, recall: float) -> "Hyperplanes":
        if not (0 < max_distance < math.sqrt(2) and 0 < recall < 1):
            raise ValueError(
                "distance lies between 0 and sqrt(2), recall between 0 and 1"
            )
        separation_prob = 2 * math.asin(max_distance / 2) / math.pi
        bits = max(1, math.ceil(math.log2((num_texts + 1) / _BUCKET_SIZE)))
        match_prob = BUCKET_RECALL * (1 - separation_prob) ** max(bits, _COVERED_BITS)
        return cls(bits, tables_for_recall(recall, match_prob), separation_prob)

    def hashes(self, indices: Column, values: Column, seed: int) -> Column:
        """Return an array of the sketch's 64-bit words followed by one hash key per table."""
        widths = [64] * len(SKETCH_WORDS) + [self.bits] * self.tables
        starts = np.cumsum(widths) - widths
        bit_weights = 1 << np.concatenate([np.arange(width) for width in widths])

        def project(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
            planes = np.random.default_rng(seed).standard_normal(
                (SLOTS, sum(widths)), np.float32
            )
            dense = np.zeros((len(index_lists), SLOTS), dtype=np.float32)
            dense[index_lists.value_parent_indices(), index_lists.flatten()] = (
                value_lists.flatten()
            )
            blocks = np.array_split(dense, math.ceil(len(dense) / _ROWS_PER_BATCH))
            keys = np.concatenate(
                [
                    np.add.reduceat((block @ planes > 0) * bit_weights, starts, axis=1)
                    for block in blocks
                ]
            )
            offsets = np.arange(0, keys.size + 1, len(widths), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, keys.ravel())

        return arrow_udf(project, "array<bigint>")(indices, values)


def close_pairs(
    vectors: DataFrame,
    max_distance: float = 0.5,
    recall: float = 0.98,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find text pairs with LSH, keeping those within ``max_distance`` (exact Euclidean)."""
    sparse_cols = [
        used_slots("vector").alias("slots"),
        slot_values("vector").alias("values"),
    ]
    texts = materialize(vectors.select("text_id", *sparse_cols), "vectors")
    planes = Hyperplanes.sized(texts.count(), max_distance, recall)
    hashes = planes.hashes(col("slots"), col("values"), seed).alias("hashes")
    keys = F.slice("hashes", len(SKETCH_WORDS) + 1, planes.tables)
    members = materialize(
        repartition_small_scan(texts).select("text_id", hashes), "hashes"
    ).select(
        "text_id",
        *[col("hashes")[i].alias(name) for i, name in enumerate(SKETCH_WORDS)],
        posexplode(keys).alias("table", "key"),
    )
    # Combine key and table: Spark sorts much faster on one numeric column than on two.
    bucket = (col("key") * planes.tables + col("table")).alias("bucket")
    members = members.select("text_id", *SKETCH_WORDS, bucket)
    candidates = similar_pairs(members, SketchSearch(planes.separated, seed))

    diffs = map_zip_with(
        map_from_arrays("a.slots", "a.values"),
        map_from_arrays("b.slots", "b.values"),
        lambda index, a, b: coalesce(a, lit(0.0)) - coalesce(b, lit(0.0)),
    )
    distances = with_computed(
        with_both_texts(candidates, texts), distance=norm(map_values(diffs))
    )
    return distances.filter(col("distance") <= max_distance).select(
        "text_a", "text_b", "distance"
    )


def topic_clusters(
    vectors: DataFrame,
    num_clusters: int = 12,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means and return the cluster assignments and the centroids.

    Each assignment has the text's ``cluster_no`` and its ``distance`` to the centroid.
    """
    texts = repartition_small_scan(materialize(vectors, "vectors"))
    if texts.isEmpty():
        assignments = texts.withColumn("cluster_no", lit(0))
    else:
        kmeans = KMeans(
            featuresCol="vector",
            predictionCol="cluster_no",
            k=num_clusters,
            maxIter=max_iter,
        )
        assignments = kmeans.setSeed(seed).fit(texts).transform(texts)
    means, sizes = _cluster_means(assignments, num_clusters)

    # Start from the centroid's squared norm and adjust only for the text's non-zero features.
    centroid_lookup = large_literal(means.tolist(), "array<array<double>>")
    centroid = centroid_lookup[col("cluster_no")]
    adjustments = zip_with(
        used_slots("vector"),
        slot_values("vector"),
        lambda index, x: x * (x - 2 * centroid[index]),
    )
    squared_norm = large_literal((means**2).sum(axis=1).tolist(), "array<double>")[
        col("cluster_no")
    ]
    squared_dist = greatest(
        aggregate(adjustments, squared_norm, lambda acc, x: acc + x), lit(0.0)
    )

    cluster_ids = vectors.sparkSession.range(num_clusters, numPartitions=1)
    centroids = cluster_ids.select(
        col("id").cast("int").alias("cluster_no")
    ).withColumns(
        {
            "texts": large_literal(sizes.tolist(), "array<bigint>")[col("cluster_no")],
            "centre": centroid,
        }
    )
    distances = assignments.select(
        "text_id", "cluster_no", sqrt(squared_dist).alias("distance")
    )
    return distances, centroids.filter(col("texts") > 0)


def _cluster_means(
    assignments: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the final cluster means and sizes; the model's centroids lag by one iteration."""
    # Append a constant feature of 1 to every vector to get cluster sizes in the same pass.
    indices = array_append(used_slots("vector"), SLOTS).alias("slot")
    values = array_append(slot_values("vector"), 1.0).alias("value")
    features = assignments.select("cluster_no", inline(arrays_zip(indices, values)))
    sums = np.zeros((num_clusters, SLOTS + 1))
    for cluster_no, index, total in (
        features.groupBy("cluster_no", "slot").sum("value").collect()
    ):
        sums[cluster_no, index] = total
    sizes = sums[:, SLOTS].astype(np.int64)
    return sums[:, :SLOTS] / np.maximum(sizes, 1)[:, None], sizes
