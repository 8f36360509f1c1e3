"""Decode, validate and profile raw messages from the article and headline topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    lit,
    map_entries,
    map_keys,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from newsloom.functions import json_text
from newsloom.functions.dates import seconds_between
from newsloom.operators.history import id_block, with_preceding_aggregates
from newsloom.operators.skew import broadcast_if_small
from newsloom.operators.stages import with_computed
from newsloom.storage.scratch import materialize

UNIFIED_COLUMNS = [
    "article_id",
    "outlet_id",
    "source_domain",
    "title",
    "description",
    "content",
    "url",
    "published_date",
]


@dataclass(frozen=True)
class MessageFormat:
    """The JSON payload schema of a topic.

    ``keys`` maps column names to JSON keys, in serialization order. ``unified`` maps each column
    of the unified article table to its candidate JSON keys, newest schema version first.
    """

    topic: str
    keys: Mapping[str, str]
    required: tuple[str, ...] = ()
    unified: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def encode(self, *columns: str) -> Column:
        """Serialize the given columns (default: all) as a message value with explicit nulls."""
        return json_text.encode(
            {self.keys[column]: column for column in columns or self.keys}
        )

    def decode(self, messages: DataFrame, *columns: str) -> DataFrame:
        """Add the given columns (default: all) from the payload; null if it cannot be parsed."""
        decoded = {
            column: col("fields")[self.keys[column]] for column in columns or self.keys
        }
        return with_fields(messages).withColumns(decoded)


_ARTICLE_KEYS = {
    "article_id": "articleID",
    "title": "title",
    "description": "description",
    "content": "content",
    "published_date": "publishedDate",
    "url": "url",
    "source_domain": "sourceDomain",
}

ARTICLES = MessageFormat(
    topic="articles",
    keys=_ARTICLE_KEYS,
    required=("title", "content"),
    unified={column: (key,) for column, key in _ARTICLE_KEYS.items()},
)

HEADLINES = MessageFormat(
    topic="headlines",
    keys={"id": "id", "headline": "headline", "url": "url", "content": "content"},
    required=("headline", "content"),
    unified={
        "outlet_id": ("id",),
        "title": ("headline", "Headline"),
        "url": ("url", "URL"),
        "content": ("content", "Full Content"),
    },
)


def decode_value() -> Column:
    """Decode the message value to a string, or null if it is not valid UTF-8."""
    return json_text.utf8_text(col("msg_value"))


@cache
def value_fields(typed: bool = False) -> Column:
    """Parse the message value into a map of string values, with their JSON types if ``typed``."""
    return (json_text.typed_fields if typed else json_text.fields)(decode_value())


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, the payload as a string map; null unless it is a UTF-8 JSON object."""
    if "fields" in messages.columns:
        return messages
    return with_computed(messages, fields=value_fields())


@cache
def unreadable_reason() -> Column:
    """Return the reason ``fields`` could not be parsed, or null if parsing succeeded."""
    text = decode_value()
    reason = (
        when(col("msg_value").isNull() | text.rlike(r"\A\s*\z"), "empty")
        .when(text.isNull(), "bad_encoding")
        .when(json_text.is_json(text), "not_object")
        .otherwise("bad_json")
    )
    return when(col("fields").isNull(), reason)


def with_fields_or_fail(messages: DataFrame) -> DataFrame:
    """Like ``with_fields``, but fail the job on a parse error, with the message id and reason."""
    error = format_string(
        "message %d is unreadable: %s", "message_id", unreadable_reason()
    )
    validated_fields = coalesce("fields", raise_error(error))
    return with_computed(with_fields(messages), fields=validated_fields)


def with_verdict(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add ``verdict``: 'ok', or the message's first validation error."""
    num_missing = size(
        array_except(array(*map(lit, message_format.required)), map_keys("fields"))
    )
    status = coalesce(
        unreadable_reason(), when(num_missing > 0, "missing_field"), lit("ok")
    )
    return with_fields(messages).withColumn("verdict", status)


def unified_columns(message_format: MessageFormat) -> list[Column]:
    """Return expressions that map a topic's ``fields`` to the unified article columns."""
    null_string = lit(None).cast("string")
    return [
        coalesce(
            *[col("fields")[key] for key in message_format.unified.get(column, ())],
            null_string,
        ).alias(column)
        for column in UNIFIED_COLUMNS
    ]


def unified_records(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Normalize a topic's parseable messages to the unified article schema."""
    return (
        with_fields(messages)
        .filter(col("fields").isNotNull())
        .select(
            lit(message_format.topic).alias("topic"),
            "message_id",
            *unified_columns(message_format),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count parseable messages by ``topic``, top-level key and JSON type."""
    parsed = with_computed(messages, fields=value_fields(typed=True))
    field_types = transform(
        map_entries("fields"),
        lambda entry: struct(
            entry["key"].alias("field_name"), entry["value"]["type"].alias("json_type")
        ),
    )
    # Append one null sentinel per message so the same pass also computes the per-topic totals.
    counts = (
        parsed.select(
            "topic", "message_id", inline(array_append(field_types, lit(None)))
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("messages"), F.min("message_id").alias("first_message_id")
        )
    )
    counts = materialize(counts, "field-counts")
    is_total = col("field_name").isNull()
    totals = counts.filter(is_total).select("topic", col("messages").alias("readable"))
    return (
        counts.filter(~is_total)
        .join(broadcast_if_small(totals), "topic")
        .select(
            "topic",
            "field_name",
            "json_type",
            "messages",
            (col("messages") / col("readable")).alias("share"),
            "first_message_id",
        )
    )


def partition_health(messages: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Compute message share and lateness metrics per ``topic`` and partition.

    Lateness is how far a message lags the maximum ``sent_at`` of the preceding messages in its
    partition. ``late`` counts the messages that a watermark of the given tolerance could drop.
    """
    partition_cols = ["topic", "partition_no"]
    with_running_max = with_preceding_aggregates(
        messages.select(*partition_cols, "message_id", "sent_at"),
        partition_cols,
        ["message_id"],
        id_block("message_id"),
        latest=(F.max, col("sent_at")),
    )
    lateness = greatest(seconds_between(col("sent_at"), col("latest")), lit(0))
    metrics = with_running_max.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        count_if(lateness > tolerance_seconds).alias("late"),
        F.max(lateness).cast("double").alias("worst_lateness_seconds"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return metrics.withColumn("share", col("messages") / topic_total)
