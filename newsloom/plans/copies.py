"""MinHash signature queries for detecting duplicates, reprints and near-duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions import minhash
from newsloom.functions.minhash import NUM_HASHES, Banding
from newsloom.jobs import archive
from newsloom.operators import copies, stories
from newsloom.plans.inputs import read_article_texts, replay_topic, with_report_columns
from newsloom.storage.scratch import new_output_folder, output_folder, write_table
from newsloom.streaming import alerts, hashing


def minhash_signatures(
    spark: SparkSession, data_dir: str, num_hashes: int = NUM_HASHES
) -> DataFrame:
    """Compute the SHA-256 MinHash signature of every record.

    The fraction of matching hashes between two records estimates the Jaccard similarity of their
    word sets. A record without words has no signature.
    """
    signatures = copies.with_signature(
        read_article_texts(spark, data_dir), num_hashes, fewest_words=0
    )
    hex_signature = minhash.signature_to_hex(col("signature")).alias("signature")
    return signatures.select("record_id", "distinct_words", hex_signature)


def minhash_band_buckets(
    spark: SparkSession,
    data_dir: str,
    num_hashes: int = NUM_HASHES,
    num_bands: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Write a table of each record's LSH bucket per band, for looking up similar articles.

    With more bands, less similar records collide. Contents without words share one bucket.
    """
    articles = read_article_texts(spark, data_dir).filter(col("content").isNotNull())
    buckets = copies.band_buckets(articles, Banding(num_bands, num_hashes))
    table_path = f"{output_folder(spark, output, 'bands')}/buckets"
    return write_table(
        buckets.select("record_id", "band", "title", "bucket_hash"), table_path
    )


def article_minhash_bucket_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each valid article message to a single bucket derived from all ten hashes.

    Only near-identical texts share a bucket. A valid message has a title key and string content;
    all other messages are quarantined.
    """
    output = new_output_folder(spark, output, "buckets")
    replay_topic(
        hashing.bucket_articles, spark, data_dir, "article_messages", output=output
    )
    return hashing.article_buckets(output).read(spark).drop("band")


def stream_repeat_story_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return article messages with a previously seen signature, each with its first occurrence.

    ``same_content`` distinguishes exact duplicates from lightly edited ones.
    """
    output = new_output_folder(spark, output, "alerts")
    replay_topic(
        alerts.flag_repeated_stories, spark, data_dir, "article_messages", output=output
    )
    return alerts.repeat_alerts(output).read(spark).drop("same_title")


def stream_archive_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return article messages that share a MinHash band with the archive, with the matched record.

    A match shows at ingestion time that an article's story is already known, unless its content is
    only boilerplate (``stock_notice``).
    """
    output = new_output_folder(spark, output, "matches")
    archive.write_bucket_table(read_article_texts(spark, data_dir), f"{output}/buckets")
    job_kwargs = {"buckets": spark.read.parquet(f"{output}/buckets"), "output": output}
    replay_topic(
        alerts.match_archive, spark, data_dir, "article_messages", **job_kwargs
    )
    return alerts.archive_matches(output).read(spark)


def signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signatures shared by multiple records.

    Each group is identified by its first record. A single content from many ``sources`` indicates
    a reprint, while multiple ``contents`` indicate edited copies.
    """
    return copies.signature_groups(read_article_texts(spark, data_dir))


def banding_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bucket sizes and candidate pair counts for each banding configuration.

    Run this before a similarity join: ``pair_count`` is the number of pairs the join would process.
    """
    return copies.estimate_banding_costs(read_article_texts(spark, data_dir))


def band_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text pairs that share half a signature, with their estimated and exact similarity.

    No threshold is applied, so the result shows how well ``agreeing_hashes`` predicts ``jaccard``.
    """
    return copies.find_candidate_pairs(read_article_texts(spark, data_dir))


def near_duplicate_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = copies.NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Return pairs of texts whose Jaccard similarity meets the threshold.

    Records with the same word set are deduplicated into one text, identified by their lowest ID.
    About 1% of the pairs right at the threshold are missed; every reported ``jaccard`` is exact.
    """
    return copies.find_near_duplicates(read_article_texts(spark, data_dir), threshold)


def syndication_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the outlets that publish stories first to the outlets that republish them.

    A story is a group of records with the same signature. Short texts are excluded because
    boilerplate notices would link unrelated outlets.
    """
    return copies.syndication_links(read_article_texts(spark, data_dir))


def reprint_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each source's reprint flag, which searches use to exclude duplicates.

    A record is a true duplicate if an earlier record has the same signature.
    """
    return copies.audit_reprint_flags(
        with_report_columns(read_article_texts(spark, data_dir)), "source"
    )


def related_articles(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the texts most similar to the latest article in each category.

    Uses exact Jaccard similarity on word sets. Duplicates of the article itself are excluded.
    """
    return copies.find_related_texts(
        read_article_texts(spark, data_dir), "category", top_n
    )


def story_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table that maps each record to its story cluster.

    Transitively linked near-duplicates form one story, identified by its lowest record ID. Counting
    stories instead of records prevents a widely reprinted article from dominating a report.
    """
    clustered = stories.story_clusters(read_article_texts(spark, data_dir))
    return write_table(clustered, f"{output_folder(spark, output, 'stories')}/stories")
