"""Sentiment jobs for the headline topic. Malformed messages are kept, with null fields."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions import json_text
from newsloom.functions.ids import hex_id
from newsloom.operators import tone
from newsloom.operators.messages import HEADLINES
from newsloom.operators.ranking import last_per_key
from newsloom.operators.sentiment import SIGN_MARGIN, Lexicon, sentiment_class
from newsloom.operators.stages import cached
from newsloom.sources.collections import Collection
from newsloom.sources.topics import Topic, to_messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.keyed_table import KeyedTable
from newsloom.streaming import runner
from newsloom.streaming.runner import POLL_CONTINUOUSLY, Batch

SCORED_SCHEMA = (
    "message_id bigint, id string, headline string, url string, content string, "
    "sentiment struct<score: float, category: string>, sentiment_score float, "
    "sentiment_category string"
)

# Name of the output column that each live view adds to a message.
_SHOWN = {"polarity": "sentiment", "class": "sentiment_category"}


def scored_headlines(messages: DataFrame, lexicon: Lexicon, *more: Column) -> DataFrame:
    """Decode messages and add the content's sentiment score and class, both nested and flat."""
    scored_df = lexicon.score(HEADLINES.decode(messages), "content", "polarity")
    score = col("polarity").cast("float")
    category = sentiment_class("polarity", SIGN_MARGIN)
    return scored_df.select(
        "message_id",
        *HEADLINES.keys,
        struct(score.alias("score"), category.alias("category")).alias("sentiment"),
        score.alias("sentiment_score"),
        category.alias("sentiment_category"),
        *more,
    )


def scored_documents(messages: DataFrame, lexicon: Lexicon, *more: Column) -> DataFrame:
    """Return ``scored_headlines`` with an ``_id`` column derived from the message ID."""
    doc_id = hex_id(24, "headline", "message_id").alias("_id")
    return scored_headlines(messages, lexicon, *more).select(doc_id, "*")


def scored_json(output: str) -> BatchFolder:
    return BatchFolder(output, SCORED_SCHEMA, "json")


def view_folder(output: str, view_name: str) -> BatchFolder:
    """Return the output folder of the 'polarity' or 'class' view."""
    fields_ddl = ", ".join(
        f"{name} string" for name in ("key_text", *HEADLINES.keys, _SHOWN[view_name])
    )
    return BatchFolder(f"{output}/{view_name}", f"message_id bigint, {fields_ddl}")


def hourly_table(output: str) -> KeyedTable:
    """Return the hourly totals table. Upserts add to an hour's existing totals."""

    def merge_totals(hourly_df: DataFrame) -> DataFrame:
        counts = [
            F.sum(c).alias(c) for c in ("messages", "positive", "negative", "neutral")
        ]
        weighted_mean = F.sum(col("mean_sentiment") * col("messages")) / F.sum(
            "messages"
        )
        return hourly_df.groupBy("hour_start").agg(
            *counts, weighted_mean.alias("mean_sentiment")
        )

    return KeyedTable(
        f"{output}/hour_totals",
        "hour_start timestamp_ntz, messages bigint, positive bigint, negative bigint, "
        "neutral bigint, mean_sentiment double",
        merge_totals,
    )


def outlet_table(output: str) -> KeyedTable:
    return KeyedTable(
        f"{output}/outlets",
        tone.OUTLET_STATE_SCHEMA,
        lambda df: last_per_key(df, ["outlet"], "messages"),
    )


def write_scored_json(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Append every scored headline to a folder of JSON files."""
    messages = source.subscribe(spark, checkpoint)
    score_batch = partial(scored_headlines, lexicon=lexicon)
    return runner.append_each_batch(
        messages, scored_json(output), checkpoint, poll_seconds, score_batch
    )


def publish_scored(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    target: Topic,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Publish every scored headline as JSON, keyed by outlet ID and omitting null fields."""

    def process_batch(batch: Batch) -> None:
        scored_df = scored_headlines(batch.rows, lexicon)
        value = json_text.encode(
            {name: name for name in scored_df.columns[1:]}, keep_nulls=False
        )
        target.publish(
            to_messages(scored_df, value, col("id"), ["message_id"]), batch.label
        )

    messages = source.subscribe(spark, checkpoint)
    return runner.for_each_batch(messages, process_batch, checkpoint, poll_seconds)


def store_scored(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    collection: Collection,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Store one document per scored headline, with an ID derived from the message ID."""

    def process_batch(batch: Batch) -> None:
        collection.insert(scored_documents(batch.rows, lexicon), batch.label)

    messages = source.subscribe(spark, checkpoint)
    return runner.for_each_batch(messages, process_batch, checkpoint, poll_seconds)


def watch_sentiment(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    checkpoint: str,
    output: str | None = None,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> list[StreamingQuery]:
    """Run the 'polarity' and 'class' views concurrently, writing to the console or two folders."""

    def start_view(name: str, value_col: Column) -> StreamingQuery:
        def build_view(messages: DataFrame) -> DataFrame:
            key_text = json_text.utf8_text(col("msg_key")).alias("key_text")
            scored_df = lexicon.score(HEADLINES.decode(messages), "content", "polarity")
            return scored_df.select(
                "message_id", key_text, *HEADLINES.keys, value_col.alias(_SHOWN[name])
            )

        view_checkpoint = f"{checkpoint}/{name}"
        messages = source.subscribe(spark, view_checkpoint)
        if output is None:
            return runner.write_to_console(
                messages, view_checkpoint, poll_seconds, build_view
            )
        folder = view_folder(output, name)
        return runner.append_each_batch(
            messages, folder, view_checkpoint, poll_seconds, build_view
        )

    return [
        start_view("polarity", col("polarity").cast("string")),
        start_view("class", sentiment_class("polarity", SIGN_MARGIN)),
    ]


def count_hourly(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Maintain class counts and mean sentiment per one-hour tumbling window.

    There is no watermark, so a message updates its window no matter how late it arrives.
    """

    def process_batch(batch: Batch) -> None:
        hourly_df = (
            lexicon.score(HEADLINES.decode(batch.rows, "content"), "content")
            .groupBy(window("sent_at", "1 hour")["start"].alias("hour_start"))
            .agg(*tone.summary_aggregates(SIGN_MARGIN, "messages"))
        )
        hourly_table(output).upsert(hourly_df, batch.label)

    messages = source.subscribe(spark, checkpoint)
    return runner.for_each_batch(messages, process_batch, checkpoint, poll_seconds)


def track_outlets(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Maintain each outlet's total sentiment, latest headline and number of sentiment flips.

    State is stored in the output table: each batch is aggregated in parallel and merged with the
    stored row. Per-key streaming state would route all of a busy outlet's messages to one task.
    """
    table = outlet_table(output)

    def process_batch(batch: Batch) -> None:
        if table.has(batch.spark, batch.label):
            return
        scored_df = lexicon.score(HEADLINES.decode(batch.rows), "content")
        with cached(tone.outlet_states(scored_df, source.arrival_order)) as updates_df:
            stored_df = table.lookup(updates_df.select("outlet")).withColumn(
                "turn", lit(0)
            )
            combined_df = stored_df.unionByName(updates_df.withColumn("turn", lit(1)))
            table.upsert(tone.merge_outlet_states(combined_df, "turn"), batch.label)

    messages = source.subscribe(spark, checkpoint)
    return runner.for_each_batch(messages, process_batch, checkpoint, poll_seconds)
