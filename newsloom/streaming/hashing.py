"""Streaming jobs that compute locality-sensitive hashes (LSH) for each message in a topic."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions import json_text
from newsloom.functions.minhash import NUM_HASHES, Banding
from newsloom.operators import copies, term_vectors
from newsloom.operators.messages import HEADLINES, unreadable_reason, value_fields
from newsloom.operators.stages import cached, with_computed
from newsloom.sources.topics import Start, Topic
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder
from newsloom.streaming.runner import (
    POLL_CONTINUOUSLY,
    Batch,
    for_each_batch,
    write_to_files,
)


def article_buckets(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/buckets",
        "message_id bigint, band int, title string, bucket_hash string",
    )


def bucket_articles(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    hashes: int = NUM_HASHES,
    bands: int = 1,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Write each article's title and MinHash LSH buckets for near-duplicate detection."""
    banding = Banding(bands, hashes)
    fields = col("fields")
    content = json_text.text_if_type(fields["content"], "string")
    reason = coalesce(
        unreadable_reason(),
        when(fields["title"].isNull(), "missing_title").when(
            content.isNull(), "missing_content"
        ),
    )
    messages = source.subscribe(spark, checkpoint)
    parsed = with_computed(messages, fields=value_fields(typed=True))
    validated = parsed.withColumn("reason", reason).select(
        "message_id",
        fields["title"]["text"].alias("title"),
        content.alias("content"),
        "reason",
        when(col("reason").isNotNull(), col("msg_value")).alias("raw"),
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            invalid_df = rejected(df, "message_id", col("raw"))
            quarantine_folder(f"{output}/set_aside").append(invalid_df, batch.label)
            buckets = copies.band_buckets(accepted(df), banding)
            article_buckets(output).append(buckets, batch.label)

    return for_each_batch(validated, process_batch, checkpoint, poll_seconds)


def project_headlines(
    spark: SparkSession,
    source: Topic,
    model: str,
    output: str,
    checkpoint: str,
    start: Start = "earliest",
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Write each headline's random-projection buckets, using the fitted pipeline at ``model``."""
    headlines = HEADLINES.decode(source.subscribe(spark, checkpoint, start), "content")
    hashed = term_vectors.with_projection_hashes(headlines, PipelineModel.load(model))
    df = hashed.select("message_id", "vector_norm", "hashes")
    return write_to_files(df, "parquet", output, checkpoint, poll_seconds)
