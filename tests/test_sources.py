"""Tests for topic, collection and file sources. All addresses and credentials are fake."""

import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, nullif
from newsloom.operators import bulk
from newsloom.sources import dumps
from newsloom.sources.collections import (
    ConnectorCollection,
    FolderCollection,
    open_collection,
)
from newsloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    header,
    open_topic,
    to_messages,
)
from newsloom.streaming.index_sync import forward_index
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW, await_queries
from tests.comparing import records, to_tuples


def make_numbered_messages(spark, start: int, end: int):
    df = spark.range(start, end).withColumn("key", nullif(col("id") % 3, lit(0)))
    return to_messages(df, col("id").cast("string"), col("key").cast("string"), ["id"])


def test_folder_topic_assigns_ordered_ids_and_partitions_by_key(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for label, start, end in [
        ("a", 0, 30),
        ("empty", 0, 0),
        ("a", 90, 99),
        ("b", 30, 60),
    ]:
        topic.publish(make_numbered_messages(spark, start, end), label)
    messages_df = topic.read(spark)
    ordered_df = messages_df.orderBy("message_id").select(header("id", "int"))
    assert to_tuples(ordered_df) == [(i,) for i in range(60)]
    keyed_df = messages_df.filter("msg_key IS NOT NULL")
    assert keyed_df.select("msg_key", "partition_no").distinct().count() == 2


def test_kafka_options_are_passed_through_and_hidden_from_repr():
    security = {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "made-up-secret",
    }
    topic = open_topic("kafka://a.example:9092,b.example:9092/news", security)
    servers = {"kafka.bootstrap.servers": "a.example:9092,b.example:9092"}
    assert topic.sink_options() == {**servers, "topic": "news", **security}
    assert topic.source_options("latest") == {
        **servers,
        "subscribe": "news",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        **security,
    }
    assert "made-up-secret" not in repr(topic)
    with pytest.raises(ValueError, match="earliest"):
        topic.source_options("newest")
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://a.example:9092")


def test_kafka_records_are_converted_to_messages(spark, tmp_path):
    """Simulate a broker with Parquet files that use the Kafka connector's schema."""
    sink_topic = KafkaTopic(
        "news", "a.example:9092", {"path": f"{tmp_path}/sent"}, format="parquet"
    )
    sink_topic.publish(make_numbered_messages(spark, 4, 6), "load")
    timestamp = datetime(2025, 2, 1, 12, tzinfo=UTC)
    broker_columns = {
        "partition": header("id", "int"),
        "offset": lit(2**40),
        "timestamp": lit(timestamp),
    }
    spark.read.parquet(f"{tmp_path}/sent").withColumns(broker_columns).write.parquet(
        f"{tmp_path}/held"
    )

    source_topic = KafkaTopic(
        "news", "a.example:9092", {"path": f"{tmp_path}/held"}, format="parquet"
    )
    assert sorted(to_tuples(source_topic.read(spark).drop("headers"))) == [
        (2**56 + 4, 4, timestamp.replace(tzinfo=None), b"1", b"4"),
        (2**56 + 5, 5, timestamp.replace(tzinfo=None), b"2", b"5"),
    ]


def test_collections_use_configured_format_database_and_name(spark, tmp_path):
    assert open_collection("db.a.b", {"path": "root"}) == FolderCollection(
        "root", "db", "a.b"
    )
    mongo_collection = open_collection(
        "db.a", {"format": "mongodb", "connection.uri": "made-up"}
    )
    assert mongo_collection == ConnectorCollection(
        "mongodb", "db", "a", {"connection.uri": "made-up"}
    )

    parquet_collection = ConnectorCollection(
        "parquet", "db", "a", {"path": str(tmp_path)}
    )
    parquet_collection.insert(spark.range(1), "load")
    assert to_tuples(parquet_collection.read(spark, "id bigint")) == [(0,)]


def test_builds_bulk_request_from_operation_list(spark):
    operations = [
        {"index": {"_index": "books", "_id": "1"}},
        {"name": "Snow", "page_count": 3},
    ]
    (book,) = records(
        bulk.to_book_versions(
            bulk.validate_pairs(dumps.bulk_request(spark, 1, operations))
        )
    )
    assert (book["doc_id"], book["name"]) == ("1", "Snow")
    assert json.loads(book["payload"]) == operations[1]
