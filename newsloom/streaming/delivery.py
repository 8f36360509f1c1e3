"""Message publishing with delivery receipts that record each message's destination or error."""

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.ids import random_int_below
from newsloom.sources.topics import Topic, header, to_messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.streaming.runner import POLL_CONTINUOUSLY, Batch, for_each_batch

log = logging.getLogger(__name__)

TOO_LARGE = "too_large"

_SEND_ERRORS = (OSError, PySparkException, Py4JJavaError)
_CANCELLATION_PATTERN = re.compile(
    "SPARK_JOB_CANCELLED|InterruptedException|SparkContext was shut down"
)

# A batch that fails to publish is retried in this many splits.
_NUM_SPLITS = 8


def receipt_folder(output: str) -> BatchFolder:
    """Return the per-message receipt folder. Failures keep ``error``, key and value for retries."""
    return BatchFolder(
        f"{output}/receipts",
        "topic string, partition_no int, headers array<struct<key: string, value: binary>>, "
        "size bigint, error string, msg_key binary, msg_value binary",
    )


def forward_messages(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    output: str,
    checkpoint: str,
    max_bytes: int = 1 << 20,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Forward every message unchanged to the same partition of another topic and store receipts.

    ``max_bytes`` is the maximum combined key and value size that the target accepts.
    """
    message_args = col("msg_value"), col("msg_key"), ["message_id"], col("partition_no")

    def process_batch(batch: Batch) -> None:
        send(
            to_messages(batch.rows, *message_args),
            target,
            output,
            batch.label,
            max_bytes,
        )

    return for_each_batch(
        source.subscribe(spark, checkpoint), process_batch, checkpoint, poll_seconds
    )


def send(
    messages: DataFrame,
    target: Topic,
    output: str,
    label: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Publish the messages idempotently per label, then store and return their receipts.

    Deliveries are confirmed by reading back from the target. A failed batch is split by partition
    and retried, and only messages in splits that fail again are marked with the error.
    """
    spark = messages.sparkSession
    receipts = receipt_folder(output)
    if batch_name := receipts.find(spark, label):
        return receipts.read(spark, [batch_name])
    is_oversized = lit(False) if max_bytes is None else _size() > max_bytes
    outcomes = [(messages.filter(is_oversized), TOO_LARGE)]
    outcomes += _publish(messages.filter(~is_oversized), target, label)
    receipts_df = reduce(
        DataFrame.union, (_build_receipts(df, target, error) for df, error in outcomes)
    )
    return receipts.read(spark, [receipts.append(receipts_df, label)])


def delivery_report(receipts: DataFrame) -> DataFrame:
    """Summarise attempts, deliveries, failures and the first failed id per topic and partition."""
    is_delivered = col("error").isNull()
    receipts_with_id = receipts.select("*", header("message_id", "long"))
    return receipts_with_id.groupBy("topic", "partition_no").agg(
        count("*").alias("attempted"),
        count_if(is_delivered).alias("delivered"),
        F.sum(when(is_delivered, col("size")).otherwise(0)).alias("delivered_bytes"),
        count("error").alias("failed"),
        F.min(when(~is_delivered, col("message_id"))).alias("first_failed_id"),
    )


def _publish(
    messages: DataFrame, target: Topic, label: str
) -> list[tuple[DataFrame, str | None]]:
    """Publish a batch, retrying in splits on failure. Return (messages, error or None) pairs."""
    spark = messages.sparkSession

    def try_publish(df: DataFrame, label: str) -> tuple[DataFrame, str | None]:
        try:
            return target.publish(df, label), None
        except _SEND_ERRORS as error:
            # Cancellations and post-write errors are not send failures; raise to replay the batch.
            if _CANCELLATION_PATTERN.search(str(error)) or label in target.labels(
                spark
            ):
                raise
            log.warning("could not send %s to %s", label, target.name, exc_info=True)
            return df, f"{type(error).__name__}: {error}"[:500]

    split_labels = [f"{label}.share{i}" for i in range(_NUM_SPLITS)]
    if target.labels(spark).isdisjoint(split_labels):
        published, error = try_publish(messages, label)
        if error is None:
            return [(published, None)]
    split_id = pmod(
        coalesce(_partition_column(messages), random_int_below(_NUM_SPLITS, "msg_key")),
        _NUM_SPLITS,
    )
    return [
        try_publish(messages.filter(split_id == i), split_label)
        for i, split_label in enumerate(split_labels)
    ]


def _build_receipts(messages: DataFrame, target: Topic, error: str | None) -> DataFrame:
    return messages.select(
        lit(target.name).alias("topic"),
        _partition_column(messages).alias("partition_no"),
        "headers",
        _size().alias("size"),
        lit(error).cast("string").alias("error"),
        *[
            when(lit(bool(error)), col(name)).alias(name)
            for name in ("msg_key", "msg_value")
        ],
    )


def _partition_column(messages: DataFrame) -> Column:
    """Return the partition column, or null if the target assigns it and has not reported it."""
    return (
        col("partition_no")
        if "partition_no" in messages.columns
        else lit(None).cast("int")
    )


def _size() -> Column:
    key_bytes, value_bytes = (
        coalesce(octet_length(name), lit(0)) for name in ("msg_key", "msg_value")
    )
    return key_bytes.cast("long") + value_bytes
