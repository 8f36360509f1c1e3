"""Split hot MinHash buckets caused by shared boilerplate rather than by near-duplicates.

Texts generated from one template, such as failure notices, collide on many hashes without being
near-duplicates, and comparing them all would be quadratic. Prefix filtering avoids this: with words
ranked by document frequency, two texts can only reach the similarity threshold if they share one of
their rarest words (Bayardo et al., 2007). Boilerplate is never rare, so joining on those words
finds every near-duplicate with few false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    row_number,
    struct,
)

from newsloom.functions.word_sets import word_set_to_array
from newsloom.operators.pairs import distinct_pairs
from newsloom.operators.skew import lookup_join
from newsloom.storage.scratch import materialize


def find_hot_bucket_pairs(
    hot_members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs among the ``text_id`` values in ``hot_members``, which may repeat.

    All hot buckets are processed together, so texts that collide in every band are joined once.
    """
    hot_texts = materialize(
        texts.join(hot_members.select("text_id"), "text_id", "left_semi"), "crowd"
    )
    prefixes = materialize(_select_prefix_words(hot_texts, threshold), "rare-words")
    probes = prefixes.filter("seeks").select("word", _text("a"))
    matches = lookup_join(
        prefixes.select("word", _text("b")), probes, ["word"], "b.text_id"
    )
    return _filter_by_upper_bound(matches, threshold)


def split_hot_buckets(
    members: DataFrame,
    budgets: DataFrame,
    texts: DataFrame,
    threshold: float,
    family: str = "text_id",
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs from buckets that split within budget, and the members of all others.

    ``budgets`` lists the buckets to try, each with a ``budget``: the maximum number of join matches
    for which prefix filtering is cheaper than the caller's fallback. Matches are counted before the
    join runs. Texts in the same ``family`` are already known to be linked and are never paired, so
    a bucket can be split even if it mixes boilerplate with large families of true duplicates.
    """
    memberships = members.select("bucket", "text_id", col(family).alias("family"))
    hot_members = lookup_join(memberships, budgets, ["bucket"], "text_id")
    hot_texts = materialize(
        texts.join(hot_members.select("text_id"), "text_id", "left_semi"), "crowd"
    )
    prefixes = materialize(
        _select_prefix_words(hot_texts, threshold).join(hot_members, "text_id"),
        "rare-words",
    )

    family_counts = prefixes.groupBy("bucket", "budget", "word", "family").agg(
        count_if("seeks").cast("double").alias("seeking"), count("*").alias("texts")
    )
    family_counts = materialize(family_counts, "word-holders")
    match_count = F.sum("seeking") * F.sum("texts") - F.sum(
        col("seeking") * col("texts")
    )
    splittable_buckets = (
        family_counts.groupBy("bucket", "budget", "word")
        .agg(match_count.alias("meetings"))
        .groupBy("bucket")
        .agg((F.sum("meetings") <= F.max("budget")).alias("loose"))
        .filter("loose")
    )
    splittable_buckets = materialize(splittable_buckets, "loose-buckets")

    prefixes = lookup_join(prefixes, splittable_buckets, ["bucket"], "text_id")
    join_keys = ["bucket", "word", "family"]
    probes = (
        prefixes.filter("seeks")
        .select(*join_keys, _text("a"))
        .withColumnRenamed("family", "own")
    )
    family_probes = lookup_join(
        probes, family_counts.select(*join_keys), ["bucket", "word"], "a.text_id"
    )
    family_probes = materialize(
        family_probes.filter(col("own") != col("family")), "visits"
    )
    matches = lookup_join(
        prefixes.select(*join_keys, _text("b")), family_probes, join_keys, "b.text_id"
    )

    flagged = lookup_join(members, splittable_buckets, ["bucket"], "text_id", "left")
    return _filter_by_upper_bound(matches, threshold), flagged.filter(
        col("loose").isNull()
    ).drop("loose")


def jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    """Return the Jaccard similarity of two sets from their sizes and intersection size."""
    return overlap / (size + other_size - overlap)


def _text(name: str) -> Column:
    return struct("distinct_words", "text_id", "left").alias(name)


def _filter_by_upper_bound(matches: DataFrame, threshold: float) -> DataFrame:
    a, b = col("a"), col("b")
    upper_bound = jaccard(
        least(a["left"], b["left"]), a["distinct_words"], b["distinct_words"]
    )
    return distinct_pairs(matches.filter((a < b) & (upper_bound >= threshold)))


def _select_prefix_words(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each ``word`` of a text that could be the rarest one it shares with a near-duplicate.

    ``left`` counts that word and the more frequent ones, giving an upper bound on the overlap.
    ``seeks`` marks probe words, whose bound meets the threshold even against a text at least as
    long. The shorter text of every pair must match on such a word.
    """
    size = col("distinct_words")
    max_overlap = col("left")
    text_words = texts.select(
        "text_id", size, explode(word_set_to_array("words")).alias("word")
    )
    word_counts = materialize(text_words.groupBy("word").count(), "word-counts")
    frequency_window = Window.partitionBy("text_id").orderBy(desc("count"), "word")
    return (
        lookup_join(text_words, word_counts, ["word"], "text_id")
        .withColumn("left", row_number().over(frequency_window))
        .filter(
            (col("count") > 1) & (jaccard(max_overlap, size, max_overlap) >= threshold)
        )
        .withColumn("seeks", jaccard(max_overlap, size, size) >= threshold)
        .drop("count")
    )
