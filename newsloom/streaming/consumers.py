"""Basic topic consumers that copy, print, count and summarise messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators import summaries
from newsloom.operators.messages import HEADLINES
from newsloom.sources.topics import Start, Topic
from newsloom.storage.batch_folder import BatchFolder
from newsloom.streaming import runner
from newsloom.streaming.runner import POLL_CONTINUOUSLY, Batch


def consumption_log(output: str, group: str) -> BatchFolder:
    """Return the log of a consumer group's metrics per batch and partition."""
    return BatchFolder(
        f"{output}/{group}",
        "group_name string, batch_no bigint, partition_no int, messages bigint, "
        "value_bytes bigint, first_message_id bigint, last_message_id bigint",
    )


def consumed_totals(spark: SparkSession, output: str, group: str) -> DataFrame:
    """Return a consumer group's cumulative metrics per partition."""
    return (
        consumption_log(output, group)
        .read(spark)
        .groupBy("group_name", "partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.min("first_message_id").alias("first_message_id"),
            F.max("last_message_id").alias("last_message_id"),
        )
    )


def frequent_term_reports(output: str) -> BatchFolder:
    """Return the folder of per-batch frequent-term reports; each supersedes the previous one."""
    return BatchFolder(
        f"{output}/terms", "term string, occurrences bigint, total_terms bigint"
    )


def print_messages(
    spark: SparkSession,
    source: Topic,
    checkpoint: str,
    start: Start = "earliest",
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Print the raw key and value of every message as text."""
    messages = source.subscribe(spark, checkpoint, start).select(
        "message_id", *[col(name).cast("string") for name in ("msg_key", "msg_value")]
    )
    return runner.write_to_console(messages, checkpoint, poll_seconds)


def copy_headlines(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    start: Start = "latest",
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Write decoded headlines to a table. By default, the first run starts at the latest offset."""
    headlines = HEADLINES.decode(source.subscribe(spark, checkpoint, start))
    df = headlines.select("message_id", *HEADLINES.keys)
    return runner.write_to_files(df, "parquet", output, checkpoint, poll_seconds)


def consume_as_group(
    spark: SparkSession,
    source: Topic,
    group: str,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Consume a topic with a per-group checkpoint and record metrics for each batch."""
    group_checkpoint = f"{checkpoint}/{group}"

    def process_batch(batch: Batch) -> None:
        metrics = batch.rows.groupBy("partition_no").agg(
            lit(group).alias("group_name"),
            lit(batch.number).cast("long").alias("batch_no"),
            count("*").alias("messages"),
            coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
        consumption_log(output, group).append(metrics, batch.label)

    message_sizes = source.subscribe(spark, group_checkpoint).select(
        "message_id", "partition_no", octet_length("msg_value").alias("value_bytes")
    )
    return runner.for_each_batch(
        message_sizes, process_batch, group_checkpoint, poll_seconds
    )


def track_frequent_terms(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    share: float = 0.002,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Report the most frequent headline terms so far, using a fixed-size sketch."""
    headlines = HEADLINES.decode(source.subscribe(spark, checkpoint), "headline")
    return runner.for_each_batch(
        summaries.frequent_terms(headlines, "headline", share),
        lambda batch: frequent_term_reports(output).append(batch.rows, batch.label),
        checkpoint,
        poll_seconds,
        output_mode="complete",
    )
