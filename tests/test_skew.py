"""Tests that skew-aware operators match their naive equivalents and spread hot keys over partitions."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lag,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from newsloom.operators.components import connected_components
from newsloom.operators.history import with_preceding_aggregates
from newsloom.operators.pairs import bucket_pairs
from newsloom.operators.phrases import PhraseFinder
from newsloom.operators.ranking import first_per_key, last_per_key, top_per_group
from newsloom.operators.skew import fits_broadcast, lookup_join, with_group_totals
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, to_tuples
from tests.running import setting


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 101)
    return spark.range(6_000).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


def max_partition_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    df = spark.range(100).select(array(repeat(lit("x"), 1_000)).alias("texts"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50kb"):
        assert fits_broadcast(df.limit(10)) and not fits_broadcast(df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot, no_broadcasts, how):
    df = hot.withColumn("key", nullif("key", lit(7)))
    lookup_df = spark.range(100).select(
        (col("id") % 90).alias("key"), col("id").alias("found")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, to_tuples(df.join(lookup_df, "key", how)))
    assert max_partition_share(joined_df.filter("key = 0")) < 0.5


def test_lookup_join_uses_requested_partition_count(spark, hot, no_broadcasts):
    lookup_df = spark.range(101).select(
        col("id").alias("key"), F.hash("id").alias("found")
    )
    joined_df = lookup_join(hot, lookup_df, ["key"], "id", tasks=40)
    assert_same_rows(joined_df, to_tuples(hot.join(lookup_df, "key")))
    assert (
        joined_df.rdd.getNumPartitions() == 40 and max_partition_share(joined_df) < 0.1
    )


def test_group_totals_match_window_aggregates_without_skew(hot, no_broadcasts):
    aggregates = {"lowest": (F.min, col("value")), "size": (F.sum, lit(1))}
    actual_df = with_group_totals(hot, ["key"], "id", **aggregates)
    window = Window.partitionBy("key")
    expected_df = hot.select(
        "key", "id", "value", F.min("value").over(window), count("*").over(window)
    )
    assert_same_rows(actual_df, to_tuples(expected_df))
    assert max_partition_share(actual_df.filter("key = 0")) < 0.5


def test_preceding_aggregates_span_block_boundaries(hot, no_broadcasts):
    aggregates = {"total": (F.sum, col("value")), "previous": (F.max, col("id"))}
    actual_df = with_preceding_aggregates(
        hot, ["key"], ["id"], expr("id div 250"), **aggregates
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_sum = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = hot.select(
        "key", "id", "value", preceding_sum, lag("id").over(window)
    )
    assert_same_rows(actual_df, to_tuples(expected_df))
    assert max_partition_share(actual_df.filter("key = 0")) < 0.5


def test_top_per_group_matches_row_number_window(hot, no_broadcasts):
    rank = row_number().over(Window.partitionBy("key").orderBy("value"))
    expected_df = hot.withColumn("place", rank).filter("place <= 3")
    assert_same_rows(top_per_group(hot, ["key"], ["value"], 3), to_tuples(expected_df))


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, "x"), (1, 3, None)], "k int, v int, t string"
    )
    assert to_tuples(last_per_key(df, ["k"], "v", n=count("*"))) == [(1, 3, None, 3)]
    assert to_tuples(first_per_key(df, ["k"], "v")) == [(1, 1, None)]


def test_bucket_pairs_splits_skewed_bucket_into_tiles(hot, no_broadcasts):
    members_df = hot.filter("id < 600").select("id", "key")
    pairs_df = bucket_pairs(members_df, ["key"], "id", tile_size=32)
    buckets = brute_force.group_by(
        sorted(to_tuples(members_df)), lambda row: row[1]
    ).values()
    expected = [(a[0], b[0]) for rows in buckets for a, b in combinations(rows, 2)]
    assert sorted(to_tuples(pairs_df.select("a.id", "b.id"))) == sorted(expected)
    assert max_partition_share(pairs_df.filter("key = 0")) < 0.5


def test_connected_components_handles_long_chains_and_large_stars(spark, no_broadcasts):
    nodes = random.Random(6).sample(range(-500, 5_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    ring = nodes[890:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[3:] + ring)]
    edges += [(star[7], leaf) for leaf in star]
    actual_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert_same_rows(
        actual_df,
        [pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["scanned", "joined"])
def test_phrase_finder_matches_overlapping_phrases(spark, inline_limit):
    phrases = [
        "",
        "snow",
        "now",
        "snow squall",
        "snow squalls; h",
        "😀 か",
        "l\ns",
        "absent",
        "snow",
    ]
    finder = PhraseFinder(
        spark.createDataFrame([(p,) for p in phrases], "phrase string"), inline_limit
    )
    df = spark.createDataFrame(list(enumerate(odd_rows.TEXTS)), "id int, text string")
    expected = [
        (
            i,
            text,
            sorted(
                {phrase for phrase in phrases if text is not None and phrase in text}
            ),
        )
        for i, text in enumerate(odd_rows.TEXTS)
    ]
    assert_same_rows(finder.search(df, "id", found=col("text")), expected)
