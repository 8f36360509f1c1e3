"""Cluster articles into stories: the connected components of the near-duplicate graph.

Two texts have an edge if they share a MinHash band and meet the Jaccard threshold. A cluster only
needs enough edges to stay connected, so large buckets are never expanded into all of their pairs:

1. Each text is compared with a few *leaders* (representatives) of its buckets. If a bucket has at
   most ``leaders`` members, all of them are leaders and the bucket is fully resolved.
2. In a larger bucket, those edges usually connect most members. Members of its largest cluster
   need no further comparison with each other; only the remaining *outliers* (``strays``) do.
3. A hot bucket with many outliers is caused by shared boilerplate and is split on its rare words.
   In all other buckets, the outliers are compared with the whole bucket in tiles, and each tile
   pair emits no more edges than it has texts.

The result is identical to clustering on the full edge set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.ids import random_int_below
from newsloom.functions.minhash import Banding
from newsloom.functions.word_sets import extract_distinct_words
from newsloom.operators import copies
from newsloom.operators.boilerplate import split_hot_buckets
from newsloom.operators.components import connected_components, find_component_roots
from newsloom.operators.ranking import first_per_key, top_per_group
from newsloom.operators.skew import lookup_join, with_group_totals
from newsloom.operators.stages import task_count
from newsloom.storage.scratch import materialize

# In a large bucket, leaders only need to identify the largest cluster, so a few are enough.
_LEADERS_PER_LARGE_BUCKET = 4

# Number of words per batch when comparing tiles, which bounds the matrix size.
_WORDS_PER_BATCH = 4096

# Approximate number of in-tile comparisons that cost as much as one join row.
_COMPARISONS_PER_ROW = 10


def story_clusters(
    articles: DataFrame,
    threshold: float = copies.NEAR_DUPLICATE_THRESHOLD,
    banding: Banding = copies.TWO_BANDS,
    leaders: int = 16,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each record's ``story_id`` (its cluster's lowest record ID) and ``story_size``."""
    # Give each record without words a unique key so that it forms a singleton cluster.
    unique_key = when(
        col("distinct_words") == 0, col("record_id").cast("string").cast("binary")
    )
    records = copies.with_words(articles.select("record_id", "content")).drop("content")
    records = materialize(
        records.withColumn("word_set", coalesce(unique_key, "word_set")), "words"
    )
    texts = first_per_key(records, ["word_set"], "record_id", records=count("*"))
    texts = copies.with_text_signature(
        texts.withColumnRenamed("record_id", "text_id"), banding.hashes
    )
    texts = materialize(texts, "texts")

    roots = _story_roots(texts, threshold, banding, leaders, tile_size)
    stories = with_group_totals(
        _with_story_id(texts.select("word_set", "text_id", "records"), roots),
        ["story_id"],
        "text_id",
        story_size=(F.sum, col("records")),
    )
    stories = materialize(
        stories.select("word_set", "story_id", "story_size"), "stories"
    )
    clustered = lookup_join(records, stories, ["word_set"], "record_id")
    return clustered.select("record_id", "story_id", "story_size")


def _story_roots(
    texts: DataFrame, threshold: float, banding: Banding, leaders: int, tile_size: int
) -> DataFrame:
    members = copies.band_members(texts.filter(col("signature").isNotNull()), banding)
    members = with_group_totals(members, ["bucket"], "text_id", size=(F.sum, lit(1)))
    word_sets = texts.select("text_id", "words", "distinct_words")
    members = materialize(
        members.filter(col("size") > 1).join(word_sets, "text_id"), "members"
    )

    roots = connected_components(_leader_links(members, threshold, leaders))
    large_buckets = members.filter(col("size") > leaders)
    if large_buckets.isEmpty():
        return roots
    unresolved = _with_outliers(_with_story_id(large_buckets, roots))
    edges = roots
    budget = col("strays") / _COMPARISONS_PER_ROW * col("size")
    budgets = unresolved.filter(col("strays") > tile_size).select(
        "bucket", budget.alias("budget")
    )
    if not budgets.isEmpty():
        candidates, unresolved = split_hot_buckets(
            unresolved, budgets.distinct(), word_sets, threshold, family="story_id"
        )
        edges = edges.union(
            copies.filter_similar_pairs(candidates, word_sets, threshold).drop(
                "jaccard"
            )
        )
    return connected_components(
        edges.union(_outlier_links(unresolved, threshold, tile_size))
    )


def _with_story_id(texts: DataFrame, roots: DataFrame) -> DataFrame:
    joined = texts.join(roots.toDF("text_id", "story_id"), "text_id", "left")
    return joined.withColumn("story_id", coalesce("story_id", "text_id"))


def _leader_links(members: DataFrame, threshold: float, leaders: int) -> DataFrame:
    text = struct(
        xxhash64("text_id").alias("ticket"), "text_id", "words", "distinct_words"
    )
    candidates = members.select("bucket", "size", text.alias("a"))
    ranked = top_per_group(candidates, ["bucket"], ["a.ticket", "a.text_id"], leaders)
    is_leader = (col("size") <= leaders) | (col("place") <= _LEADERS_PER_LARGE_BUCKET)
    leader_texts = materialize(
        ranked.filter(is_leader).select("bucket", "a"), "leaders"
    )
    member_texts = members.select("bucket", text.alias("b"))
    pairs = lookup_join(member_texts, leader_texts, ["bucket"], "b.text_id")
    scored_pairs = copies.with_jaccard(pairs.filter(col("a") < col("b")))
    return scored_pairs.filter(col("jaccard") >= threshold).select(
        col("a.text_id").alias("text_a"), col("b.text_id").alias("text_b")
    )


def _with_outliers(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the largest cluster and the outlier count."""
    story_sizes = members.groupBy("bucket", "story_id").count()
    largest = story_sizes.groupBy("bucket").agg(
        F.max(struct("count", "story_id")).alias("main")
    )
    joined = lookup_join(
        members, materialize(largest, "main-stories"), ["bucket"], "text_id"
    )
    joined = joined.withColumn("strays", col("size") - col("main.count"))
    return materialize(joined.filter(col("strays") > 0), "unsettled")


def _outlier_links(members: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return enough edges to connect each outlier to its near-duplicates in the same bucket."""
    # Assign outliers to a bucket's first tiles and members of its largest cluster to the rest.
    is_outlier = col("story_id") != col("main.story_id")
    num_outlier_tiles = ceil(col("strays") / tile_size).cast("int")
    num_main_tiles = ceil(col("main.count") / tile_size).cast("int")
    tile = when(is_outlier, random_int_below(num_outlier_tiles, "text_id")).otherwise(
        num_outlier_tiles + random_int_below(num_main_tiles, "text_id")
    )
    fanout = when(is_outlier, num_outlier_tiles + num_main_tiles).otherwise(
        num_outlier_tiles
    )
    replicated = members.withColumn("tile", tile).select(
        "bucket",
        "text_id",
        "words",
        "tile",
        explode(_index_range(fanout)).alias("other"),
    )
    replicated = replicated.withColumns(
        {"row": least("tile", "other"), "column": greatest("tile", "other")}
    )

    def compare_tiles(texts: pa.Table) -> pa.Table:
        return _spanning_links(texts, threshold)

    keys = ["bucket", "row", "column"]
    tile_pairs = replicated.repartition(
        task_count(members.sparkSession), *keys
    ).groupBy(*keys)
    return tile_pairs.applyInArrow(compare_tiles, "text_a bigint, text_b bigint")


def _index_range(stop: Column) -> Column:
    return sequence(lit(0), stop - 1)


def _spanning_links(texts: pa.Table, threshold: float) -> pa.Table:
    """Compare two tiles, or a tile with itself, and link each text to its component's root."""
    tiles = texts["tile"].to_numpy()
    left = np.flatnonzero(tiles == texts["row"][0].as_py())
    right = np.flatnonzero(tiles == texts["column"][0].as_py())
    words = extract_distinct_words(texts["words"].combine_chunks())
    sizes = words.value_lengths().to_numpy()
    overlap = _shared_word_counts(words, left, right)
    rows, columns = np.nonzero(
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )

    roots = find_component_roots(np.stack([left[rows], right[columns]]), len(sizes))
    ids = texts["text_id"].to_numpy()
    is_non_root = roots != np.arange(len(sizes))
    return pa.table({"text_a": ids[roots[is_non_root]], "text_b": ids[is_non_root]})


def _shared_word_counts(
    words: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the words shared by each left/right pair by multiplying binary term matrices."""
    text_indices = words.value_parent_indices().to_numpy()
    word_ids = words.values.indices.to_numpy()
    is_shared = np.bincount(word_ids) > 1
    mask = is_shared[word_ids]
    text_indices = text_indices[mask]
    word_ids = (np.cumsum(is_shared) - 1)[word_ids[mask]]
    overlap = np.zeros((len(left), len(right)))
    vocab_size = int(is_shared.sum())
    for start in range(0, vocab_size, _WORDS_PER_BATCH):
        in_batch = (word_ids >= start) & (word_ids < start + _WORDS_PER_BATCH)
        matrix = np.zeros(
            (len(words), min(_WORDS_PER_BATCH, vocab_size - start)), dtype=np.float32
        )
        matrix[text_indices[in_batch], word_ids[in_batch] - start] = 1
        overlap += matrix[left] @ matrix[right].T
    return overlap
