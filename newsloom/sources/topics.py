"""Interchangeable message topics backed by Kafka or a folder.

Consumers receive rows matching ``MESSAGE_SCHEMA``. Producers publish the output of
``to_messages``. Addresses and credentials come only from the caller's options.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftleft,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.storage.batch_folder import BatchFolder, label_of

MESSAGE_SCHEMA = (
    "message_id bigint, partition_no int, sent_at timestamp_ntz, msg_key binary, "
    "msg_value binary, headers array<struct<key: string, value: binary>>"
)

Start = Literal["earliest", "latest"]

# Number of low bits of a Kafka message ID reserved for the partition. The rest hold the offset.
_PARTITION_BITS = 16


def to_messages(
    df: DataFrame,
    value: Column,
    key: Column | None = None,
    headers: Sequence[str] = (),
    partition: Column | None = None,
) -> DataFrame:
    """Convert rows to messages, serializing the columns in ``headers`` as string headers."""
    entries = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in headers
    ]
    return df.select(
        (lit(None) if key is None else key).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        array(*entries)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
        *([] if partition is None else [partition.alias("partition_no")]),
    )


def header(name: str, data_type: str) -> Column:
    """Extract a message header as a column of the same name, using the last value if repeated."""
    values = F.filter("headers", lambda entry: entry["key"] == name)["value"]
    return (
        try_element_at(values, lit(-1)).cast("string").try_cast(data_type).alias(name)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once batch writes. Supports one producer at a time.

    ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 6

    arrival_order: ClassVar = ("message_id",)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        """Return a message stream for the consumer that tracks its progress in ``checkpoint``.

        'latest' skips messages published before the consumer's first run. The starting position
        is persisted, so a restart does not skip messages that have arrived since.
        """
        _validate_start(start)
        messages = self._log.stream(spark, **self.options)
        if start == "earliest":
            return messages
        position_store = BatchFolder(f"{checkpoint}/start", "last_skipped string")
        latest_batch = max(self._log.batches(spark), default="")
        position = spark.range(1, numPartitions=1).select(
            lit(latest_batch).alias("last_skipped")
        )
        position_store.append(position, "first")
        batch_name = regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
        return messages.filter(
            batch_name > position_store.read(spark).first()["last_skipped"]
        )

    def labels(self, spark: SparkSession) -> set[str]:
        """Return the labels of previously published batches, which ``publish`` would skip."""
        return set(map(label_of, self._log.batches(spark)))

    def publish(self, messages: DataFrame, label: str) -> DataFrame:
        """Append the messages unless ``label`` was already published, and return the stored batch.

        New IDs are greater than all existing ones. If ``partition_no`` is not provided, keyed
        messages are hash-partitioned by key and unkeyed messages are distributed evenly.
        """
        spark = messages.sparkSession
        with_ids = messages.withColumn(
            "message_id", monotonically_increasing_id() + self._next_id(spark)
        )
        if "partition_no" not in messages.columns:
            key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
            partition = pmod(coalesce(key_hash, "message_id"), lit(self.partitions))
            with_ids = with_ids.withColumn("partition_no", partition.cast("int"))
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        return self._log.read(
            spark, [self._log.append(with_ids.withColumn("sent_at", now), label)]
        )

    @property
    def _log(self) -> BatchFolder:
        return BatchFolder(self.path, MESSAGE_SCHEMA)

    def _next_id(self, spark: SparkSession) -> int:
        for batch_name in reversed(self._log.batches(spark)):
            max_id = (
                self._log.read(spark, [batch_name]).agg(F.max("message_id")).first()[0]
            )
            if max_id is not None:
                return max_id + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the Spark Kafka connector.

    ``options`` are passed unchanged to the Kafka source and sink: ``kafka.security.protocol``,
    ``kafka.sasl.jaas.config``, ``kafka.group.id``, ``maxOffsetsPerTrigger`` and so on.
    """

    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"

    # IDs increase only within a partition; offsets do not indicate recency across partitions.
    arrival_order: ClassVar = ("sent_at", "partition_no", "message_id")

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(
            **self.source_options("earliest")
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: Start = "earliest"
    ) -> DataFrame:
        """Return a message stream. Spark itself persists the starting offsets in ``checkpoint``."""
        reader = spark.readStream.format(self.format).options(
            **self.source_options(start)
        )
        return from_kafka_records(reader.load())

    def labels(self, spark: SparkSession) -> set[str]:
        """Return an empty set, since Kafka does not track batch labels."""
        return set()

    def publish(self, messages: DataFrame, label: str) -> DataFrame:
        """Publish the messages and return them once the broker has acknowledged them all.

        A replayed batch is sent again, with the same values and headers.
        """
        column_mapping = {
            "msg_key": "key",
            "msg_value": "value",
            "partition_no": "partition",
        }
        records = messages.withColumnsRenamed(column_mapping)
        records.write.format(self.format).mode("append").options(
            **self.sink_options()
        ).save()
        return messages

    def source_options(self, start: Start) -> dict[str, str]:
        _validate_start(start)
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a folder path."""
    if not location.startswith("kafka://"):
        return FolderTopic(location, options or {})
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {location!r}")
    return KafkaTopic(name, servers, options or {})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to ``MESSAGE_SCHEMA``. IDs are unique and increase within a partition."""
    local_time = col("timestamp").cast("timestamp_ntz")
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("partition_no"),
        convert_timezone(None, lit("UTC"), local_time).alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
    )


def _validate_start(start: str) -> None:
    if start not in ("earliest", "latest"):
        raise ValueError(f"a consumer starts at 'earliest' or 'latest', not {start!r}")
