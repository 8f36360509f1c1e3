"""Streaming jobs that sample messages from a topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.ids import DEFAULT_SEED
from newsloom.operators import sampling, term_vectors
from newsloom.operators.messages import (
    ARTICLES,
    HEADLINES,
    unreadable_reason,
    with_fields,
)
from newsloom.operators.scored_articles import SCORED, scored_articles
from newsloom.operators.sentiment import Lexicon
from newsloom.operators.stages import cached
from newsloom.sources.topics import Topic, to_messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder
from newsloom.streaming.runner import POLL_CONTINUOUSLY, Batch, for_each_batch

log = logging.getLogger(__name__)


def get_batch_samples_folder(output: str) -> BatchFolder:
    """Return the folder of scored per-batch samples, including content MinHash values."""
    return BatchFolder(
        f"{output}/samples",
        "message_id bigint, batch_no bigint, batch_rows bigint, article_id string, source string, "
        "title string, content string, sentiment double, sentiment_feedback string, "
        "hashes array<bigint>",
    )


def get_uniform_reservoir_folder(output: str) -> BatchFolder:
    """Return the folder of per-batch uniform reservoir snapshots; the latest is current."""
    return BatchFolder(
        f"{output}/reservoir",
        "message_id bigint, article_id string, title string, description string, content string, "
        "published_date string, url string",
    )


def get_recency_reservoir_folder(output: str) -> BatchFolder:
    """Return the folder of per-batch recency-biased reservoir snapshots; the latest is current."""
    return BatchFolder(
        f"{output}/reservoir",
        "message_id bigint, slot int, age bigint, headline string, url string, content string",
    )


def score_batch_samples(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    target: Topic,
    output: str,
    checkpoint: str,
    size: int = 400,
    seed: int = DEFAULT_SEED,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Draw a uniform sample from each batch of articles, score it and publish the scored records.

    Messages are sampled before decoding, so downstream steps only process the sample.
    """
    minhash_model = term_vectors.minhash_model(spark, seed=seed)
    samples_folder = get_batch_samples_folder(output)

    def process_batch(batch: Batch) -> None:
        row_count = batch.rows.count()
        sample_df = sampling.uniform_sample(
            batch.rows, size, "message_id", seed, row_count
        )
        hashed_df = term_vectors.with_minhashes(
            scored_articles(sample_df, lexicon), minhash_model
        )
        metadata = {"batch_no": batch.number, "batch_rows": row_count}
        output_df = hashed_df.withColumns(
            {name: lit(n).cast("long") for name, n in metadata.items()}
        )
        stored_df = samples_folder.read(
            batch.spark, [samples_folder.append(output_df, batch.label)]
        )
        target.publish(
            to_messages(stored_df, SCORED.encode(), headers=["message_id"]), batch.label
        )

    messages = source.subscribe(spark, checkpoint).select("message_id", "msg_value")
    return for_each_batch(messages, process_batch, checkpoint, poll_seconds)


def keep_uniform_sample(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    size: int = 15,
    seed: int = DEFAULT_SEED,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Maintain a uniform reservoir sample of all parseable article messages received so far."""
    reservoir_folder = get_uniform_reservoir_folder(output)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as validated_df:
            rejected_df = rejected(validated_df, "message_id", col("raw"))
            quarantine_folder(f"{output}/set_aside").append(rejected_df, batch.label)
            previous_df = reservoir_folder.read_newest(batch.spark)
            sample_df = sampling.uniform_sample(
                accepted(validated_df), size, "message_id", seed
            )
            combined_df = previous_df.union(
                ARTICLES.decode(sample_df).select(*previous_df.columns)
            )
            updated_df = sampling.merge_samples(combined_df, size, "message_id", seed)
            _write_and_log_sample(updated_df, reservoir_folder, batch, "title")

    validated_df = with_fields(source.subscribe(spark, checkpoint)).select(
        "message_id",
        "fields",
        unreadable_reason().alias("reason"),
        when(col("fields").isNull(), col("msg_value")).alias("raw"),
    )
    return for_each_batch(validated_df, process_batch, checkpoint, poll_seconds)


def keep_recent_sample(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    size: int = 100,
    seed: int = DEFAULT_SEED,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Maintain a recency-biased headline sample in which each new message replaces a random one."""
    reservoir_folder = get_recency_reservoir_folder(output)

    def process_batch(batch: Batch) -> None:
        previous_df = reservoir_folder.read_newest(batch.spark)
        latest_per_slot_df, arrival_count = sampling.latest_per_slot(
            batch.rows, size, previous_df.count(), source.arrival_order, seed
        )
        replacements_df = HEADLINES.decode(latest_per_slot_df).select(
            *previous_df.columns
        )
        updated_df = sampling.replace_slots(previous_df, replacements_df, arrival_count)
        _write_and_log_sample(updated_df, reservoir_folder, batch, "headline")

    messages = source.subscribe(spark, checkpoint).select(
        *source.arrival_order, "msg_value"
    )
    return for_each_batch(messages, process_batch, checkpoint, poll_seconds)


def _write_and_log_sample(
    sample_df: DataFrame, reservoir_folder: BatchFolder, batch: Batch, log_col: str
) -> None:
    reservoir_folder.append(sample_df, batch.label)
    if log.isEnabledFor(logging.INFO):
        stored_df = reservoir_folder.read_newest(batch.spark).select(
            "message_id", log_col
        )
        for row in stored_df.toLocalIterator():
            log.info("sample after batch %d: %d %s", batch.number, *row)
