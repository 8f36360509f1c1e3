"""Detect duplicate, reprinted and near-duplicate articles by comparing their word sets.

Records with identical word sets are deduplicated into one *text*, identified by their minimum
``record_id``. Comparisons run on texts, so a story counts once however many copies it has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    min_by,
    posexplode,
    shiftright,
    struct,
    try_divide,
    zip_with,
)

from newsloom.functions import minhash
from newsloom.functions.dates import seconds_between
from newsloom.functions.ids import DEFAULT_SEED, digest
from newsloom.functions.minhash import NUM_HASHES, Banding
from newsloom.functions.text import NOT_AVAILABLE
from newsloom.functions.word_sets import word_set_to_array, word_set
from newsloom.operators import pairs
from newsloom.operators.boilerplate import find_hot_bucket_pairs, jaccard
from newsloom.operators.pages import is_boilerplate
from newsloom.operators.ranking import first_per_key, top_per_group
from newsloom.operators.skew import broadcast_if_small, lookup_join, with_group_totals
from newsloom.operators.stages import (
    repartition_small_scan,
    with_computed,
    with_computed_fields,
)
from newsloom.storage.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = 0.8
TWO_BANDS = Banding(2)


def with_words(articles: DataFrame) -> DataFrame:
    """Add the content's set of ``words``, its size ``distinct_words`` and its hash ``word_set``."""
    tokenized = with_computed_fields(articles, word_set("content"))
    return tokenized.withColumn("word_set", digest("words"))


def with_signature(
    articles: DataFrame, num_hashes: int = NUM_HASHES, fewest_words: int = 1
) -> DataFrame:
    """Add a MinHash ``signature``; keep records with at least ``fewest_words`` distinct words."""
    signatures = with_computed_fields(
        articles, minhash.signature("content", num_hashes)
    )
    return signatures.filter(col("distinct_words") >= fewest_words)


def distinct_texts(articles: DataFrame) -> DataFrame:
    """Deduplicate articles to one row per non-empty ``word_set``.

    Each row also has ``text_id``, ``words`` and ``distinct_words``.
    """
    texts = with_words(articles.select(col("record_id").alias("text_id"), "content"))
    texts = texts.filter(col("distinct_words") > 0).drop("content")
    return first_per_key(texts, ["word_set"], "text_id")


def with_text_signature(texts: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """Add the MinHash ``signature`` of each text's ``words``, or null if it has none."""
    return with_computed(
        texts, signature=minhash.signature("words", num_hashes)["signature"]
    )


def with_jaccard(text_pairs: DataFrame) -> DataFrame:
    """Add ``jaccard``, the Jaccard similarity of the word sets of texts ``a`` and ``b``."""
    intersection = array_intersect(
        word_set_to_array("a.words"), word_set_to_array("b.words")
    )
    similarity = jaccard(
        col("_shared"), col("a.distinct_words"), col("b.distinct_words")
    )
    overlaps = with_computed(text_pairs, _shared=F.size(intersection))
    return overlaps.withColumn("jaccard", similarity).drop("_shared")


def filter_similar_pairs(
    candidates: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs (``text_a``, ``text_b``) with ``jaccard >= threshold``."""
    word_sets = texts.select("text_id", "words", "distinct_words")
    scored = with_jaccard(pairs.with_both_texts(candidates, word_sets))
    return scored.filter(col("jaccard") >= threshold).select(
        "text_a", "text_b", "jaccard"
    )


def band_members(
    signatures: DataFrame, banding: Banding, *extra_cols: Column
) -> DataFrame:
    """Return one row per text and LSH band, with the text's ``bucket`` key in that band."""
    keys = minhash.band_keys(col("signature"), banding)
    return signatures.select("text_id", *extra_cols, explode(keys).alias("bucket"))


def band_buckets(df: DataFrame, banding: Banding) -> DataFrame:
    """Return one row per input row and ``band``, with its content's published ``bucket_hash``."""
    hashed = with_computed(df, _names=minhash.bucket_hashes("content", banding))
    return hashed.select(*df.columns, posexplode("_names").alias("band", "bucket_hash"))


def signature_groups(articles: DataFrame) -> DataFrame:
    """Summarize groups of two or more records with identical signatures, with no size limit."""
    signatures = with_signature(articles).select(
        minhash.signature_key(col("signature")).alias("group"),
        digest("content").alias("text"),
        "source_domain",
        "record_id",
        "title",
        "ingested_at",
    )
    groups = signatures.groupBy("group").agg(
        F.min("record_id").alias("first_record_id"),
        min_by("title", "record_id").alias("title"),
        count("*").alias("records"),
        count_distinct("text").alias("contents"),
        count_distinct("source_domain").alias("sources"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return groups.filter(col("records") > 1).drop("group")


def estimate_banding_costs(
    articles: DataFrame, band_counts: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Count the buckets and candidate pairs for each band count without generating the pairs."""
    bandings = [Banding(num_bands) for num_bands in band_counts]
    keys_by_band_count = map_from_arrays(
        lit(list(band_counts)),
        array(*[minhash.band_keys(col("signature"), banding) for banding in bandings]),
    )
    bucket_sizes = (
        with_text_signature(distinct_texts(articles))
        .select(explode(keys_by_band_count).alias("bands", "keys"))
        .select("bands", explode("keys").alias("bucket"))
        .groupBy("bands", "bucket")
        .agg(count("*").alias("size"))
    )
    # Add an empty bucket per banding so that each has an output row even when there are no texts.
    empty_buckets = articles.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(band_counts))).alias("bands"), col("id").alias("size")
    )
    size = col("size")
    costs = (
        bucket_sizes.select("bands", "size")
        .union(empty_buckets)
        .groupBy("bands")
        .agg(
            count_if(size > 0).alias("buckets"),
            count_if(size > 1).alias("shared_buckets"),
            F.max(size).alias("largest_bucket"),
            F.sum(shiftright(size * (size - 1), 1)).alias("pair_count"),
        )
    )
    band_size = floor(NUM_HASHES / col("bands")).cast("int").alias("band_size")
    return costs.select("bands", band_size, *costs.columns[1:])


def find_candidate_pairs(
    articles: DataFrame, banding: Banding = TWO_BANDS
) -> DataFrame:
    """Return all text pairs that share a bucket, with matching hash count and exact similarity."""
    signatures = with_text_signature(distinct_texts(articles), banding.hashes)
    texts = materialize(signatures.drop("word_set"), "texts")
    candidates = pairs.bucket_pairs(band_members(texts, banding), ["bucket"], "text_id")
    scored = with_jaccard(
        pairs.with_both_texts(pairs.distinct_pairs(candidates), texts)
    )
    hash_matches = zip_with("a.signature", "b.signature", lambda a, b: a == b)
    match_count = F.size(array_remove(hash_matches, False)).alias("agreeing_hashes")
    return scored.select("text_a", "text_b", match_count, "jaccard")


def banding_for_recall(num_texts: int, threshold: float, recall: float) -> Banding:
    """Choose a banding that achieves at least ``recall`` for pairs at or above ``threshold``.

    Band size grows with the corpus, so that a text collides with an unrelated one in at most one
    band in ten, assuming unrelated texts share a tenth of their words. An extra band is much
    cheaper than a comparison.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie strictly between 0 and 1")
    band_size = max(4, math.ceil(math.log10(num_texts + 1)) + 1)
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**band_size))
    return Banding(num_bands, num_bands * band_size)


def find_near_duplicates(
    articles: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    recall: float = 0.99,
    seed: int = DEFAULT_SEED,
    tile_size: int = pairs.TILE_SIZE,
) -> DataFrame:
    """Use MinHash LSH to find text pairs whose exact Jaccard similarity is at least ``threshold``.

    These hashes are never published, so a fast hash function replaces SHA-256. Hot buckets are not
    expanded into all pairs; their members are joined on rare words instead.
    """
    texts = materialize(distinct_texts(articles).drop("word_set"), "texts")
    banding = banding_for_recall(texts.count(), threshold, recall)
    keys = minhash.fast_band_keys("words", banding, seed).alias("keys")
    members = materialize(
        repartition_small_scan(texts).select("text_id", "distinct_words", keys), "bands"
    )
    members = members.select(
        "text_id", "distinct_words", explode("keys").alias("bucket")
    )
    hot_buckets = pairs.oversized_buckets(members, ["bucket"], tile_size)

    def pair_with_size_filter(bucket_members: DataFrame) -> DataFrame:
        joined = pairs.tiled_pairs(bucket_members, ["bucket"], "text_id", None)
        sizes = ["a.distinct_words", "b.distinct_words"]
        return pairs.distinct_pairs(
            joined.filter(least(*sizes) / greatest(*sizes) >= threshold)
        )

    if hot_buckets is None:
        return filter_similar_pairs(pair_with_size_filter(members), texts, threshold)
    flagged = lookup_join(members, hot_buckets, ["bucket"], "text_id", "left")
    is_hot = col("size").isNotNull()
    candidates = pair_with_size_filter(flagged.filter(~is_hot))
    candidates = candidates.union(
        find_hot_bucket_pairs(flagged.filter(is_hot), texts, threshold)
    )
    return filter_similar_pairs(candidates.distinct(), texts, threshold)


def syndication_links(articles: DataFrame, fewest_words: int = 20) -> DataFrame:
    """Compute the story count and mean delay for each pair of origin and follower outlets."""
    attributed = articles.filter(col("source_domain") != NOT_AVAILABLE)
    first_publications = (
        with_signature(attributed, fewest_words=fewest_words)
        .groupBy(
            minhash.signature_key(col("signature")).alias("story"),
            lower("source_domain").alias("follower"),
        )
        .agg(F.min(struct("ingested_at", "record_id")).alias("run"))
    )
    publications = with_group_totals(
        materialize(first_publications, "first-runs"),
        ["story"],
        "follower",
        first=(F.min, struct("run", col("follower").alias("origin"))),
    )
    delay = seconds_between(col("first.run.ingested_at"), col("run.ingested_at"))
    return (
        publications.filter(col("follower") != col("first.origin"))
        .groupBy(col("first.origin").alias("origin"), "follower")
        .agg(
            count("*").alias("stories"),
            (F.sum(delay).cast("double") / count("*")).alias("mean_delay_seconds"),
        )
    )


def audit_reprint_flags(articles: DataFrame, group_col: str) -> DataFrame:
    """Measure, per group, how well the ``reprint`` flag identifies duplicates.

    A duplicate has the same signature as an earlier record. ``precision`` is the fraction of
    flagged records that are duplicates, and ``recall`` is the fraction of duplicates that are
    flagged. ``stock_repeats`` counts boilerplate duplicates. Records without words are excluded.
    """
    signatures = with_signature(articles).select(
        minhash.signature_key(col("signature")).alias("story"),
        "record_id",
        group_col,
        "reprint",
        is_boilerplate("content").alias("stock"),
    )
    records = with_group_totals(
        materialize(signatures, "signatures"),
        ["story"],
        "record_id",
        first=(F.min, col("record_id")),
    )
    is_duplicate = col("record_id") > col("first")
    flagged_count = count_if("reprint")
    duplicate_count = count_if(is_duplicate)
    true_positives = count_if(col("reprint") & is_duplicate)
    return records.groupBy(group_col).agg(
        count("*").alias("records"),
        flagged_count.alias("flagged"),
        duplicate_count.alias("repeats"),
        try_divide(true_positives, flagged_count).alias("precision"),
        try_divide(true_positives, duplicate_count).alias("recall"),
        count_if(is_duplicate & col("stock")).alias("stock_repeats"),
    )


def get_first_record_per_bucket(
    articles: DataFrame, banding: Banding = TWO_BANDS
) -> DataFrame:
    """Build a lookup table of the minimum ``record_id`` per ``bucket``, across all bands."""
    signatures = with_signature(articles, banding.hashes)
    members = band_members(
        signatures.withColumnRenamed("record_id", "text_id"), banding
    )
    return members.groupBy("bucket").agg(F.min("text_id").alias("record_id"))


def find_related_texts(
    articles: DataFrame, group_col: str = "category", top_n: int = 10
) -> DataFrame:
    """Find the other texts most similar to each group's latest non-empty record (the probe).

    Similarity is exact. Texts are joined to probes on shared words, so the corpus is compared in a
    single pass.
    """
    has_words = col("content").rlike(r"\P{IsWhite_Space}")
    grouped = articles.filter(col(group_col).isNotNull() & has_words).groupBy(group_col)
    probe_ids = materialize(
        grouped.agg(F.max("record_id").alias("record_id")), "probe-ids"
    )
    probes = with_words(
        articles.join(broadcast_if_small(probe_ids), [group_col, "record_id"])
    )
    exploded_word = explode(word_set_to_array("words")).alias("word")
    probe_words = probes.select(
        group_col,
        col("record_id").alias("probe_id"),
        col("distinct_words").alias("probe_size"),
        exploded_word,
    )
    text_words = distinct_texts(articles).select(
        "word_set", "text_id", "distinct_words", exploded_word
    )
    overlaps = (
        lookup_join(text_words, materialize(probe_words, "probes"), ["word"], "text_id")
        .groupBy(
            "word_set", "text_id", "distinct_words", group_col, "probe_id", "probe_size"
        )
        .agg(count("*").alias("shared"))
    )
    union_size = col("distinct_words") + col("probe_size") - col("shared")
    candidates = overlaps.filter(col("shared") < union_size).select(
        group_col, "probe_id", "text_id", (col("shared") / union_size).alias("jaccard")
    )
    ranked = top_per_group(candidates, [group_col], [desc("jaccard"), "text_id"], top_n)
    return ranked.select(group_col, "place", "probe_id", "text_id", "jaccard")
