"""Queries over the raw article and headline topics and their consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_filter, map_keys, when

from newsloom.jobs import publishing
from newsloom.operators import messages
from newsloom.operators.messages import ARTICLES, HEADLINES, MessageFormat
from newsloom.plans.inputs import (
    read_article_texts,
    load_lexicon,
    replay_job,
    replay_topic,
)
from newsloom.sources.tables import tables_fingerprint, read_table, read_texts
from newsloom.sources.topics import FolderTopic, header
from newsloom.storage.scratch import (
    new_output_folder,
    output_folder,
    scratch_folder,
    write_table,
)
from newsloom.streaming import alerts, consumers, delivery
from newsloom.streaming.replay import create_topic_feed, assign_wave_number
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW, await_queries


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate both topics, quarantine invalid messages and return each message's status.

    ``verdict`` is 'ok' or the first validation error: 'empty', 'bad_encoding', 'bad_json',
    'not_object' or 'missing_field'. Quarantined messages keep their raw bytes so they can be fixed
    and replayed.
    """
    output = output_folder(spark, output, "quarantine")
    tables = publishing.quarantine_messages(_read_both_topics(spark, data_dir), output)
    valid_df, quarantined_df = (
        df.select("topic", "message_id", "verdict", "value_bytes")
        for df in tables.values()
    )
    return valid_df.union(quarantined_df)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in each topic.

    No schema is assumed, so schema drift (a renamed key or a changed type) appears as a new row
    with the ID of the first affected message.
    """
    return messages.profile_fields(_read_all_messages(spark, data_dir))


def topic_partition_health(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 600
) -> DataFrame:
    """Report partition skew and message lateness for each topic.

    Useful for detecting hot keys and estimating how much late data a watermark would drop.
    """
    return messages.partition_health(
        _read_all_messages(spark, data_dir), tolerance_seconds
    )


def unified_article_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the records of both topics to a common schema and write them to one table.

    Both legacy and current key names are supported. Fields that a producer does not send are null,
    and malformed messages are dropped.
    """
    articles_df, headlines_df = (
        messages.unified_records(*topic) for topic in _read_both_topics(spark, data_dir)
    )
    output = output_folder(spark, output, "unified")
    return write_table(articles_df.union(headlines_df), f"{output}/records")


def article_json_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive into a topic and return the decoded messages.

    Null fields are serialized explicitly and listed in ``null_keys``, so consumers see every key
    and can distinguish a null from an empty string.
    """
    topic = FolderTopic(f"{output_folder(spark, output, 'archive')}/articles")
    load_id = tables_fingerprint(spark, data_dir, "articles")
    publishing.replay_archive(read_article_texts(spark, data_dir), topic, load_id)
    null_fields = map_filter("fields", lambda key, value: value.isNull())
    return ARTICLES.decode(topic.read(spark), "title", "content").select(
        header("record_id", "long"),
        col("msg_value").cast("string"),
        map_keys(null_fields).alias("null_keys"),
        "title",
        "content",
    )


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: str = "2025-02-08 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Return the headlines read by a consumer that starts at the latest offset at ``first_start``.

    The backlog of earlier messages is skipped. All later messages are consumed, including those
    that arrive while the consumer is stopped.
    """
    log_df = read_table(spark, data_dir, "headline_messages")
    is_backlog = col("sent_at") < lit(first_start).cast("timestamp_ntz")
    feed = create_topic_feed(
        log_df, 3, when(is_backlog, 0).otherwise(1 + assign_wave_number(log_df, 2))
    )
    output = f"{new_output_folder(spark, output, 'copy')}/headlines"
    replay_job(
        consumers.copy_headlines,
        feed,
        source=feed.source,
        output=output,
        start="latest",
    )
    schema = "message_id bigint, id string, headline string, url string, content string"
    return spark.read.schema(schema).parquet(output)


def topic_delivery_report(
    spark: SparkSession, data_dir: str, output: str | None = None, max_bytes: int = 2048
) -> DataFrame:
    """Forward both message logs to their topics and count delivery results by topic and partition.

    The target topics reject messages whose key and value together exceed ``max_bytes``. Counts come
    from the per-message delivery receipts, which also retain failed messages for retry.
    """
    output = new_output_folder(spark, output, "delivery")
    receipt_dfs = []
    for name, table in ("articles", "article_messages"), (
        "headlines",
        "headline_messages",
    ):
        target = FolderTopic(f"{output}/topics/{name}")
        job_output = f"{output}/{name}"
        job_kwargs = {"target": target, "output": job_output, "max_bytes": max_bytes}
        replay_topic(delivery.forward_messages, spark, data_dir, table, **job_kwargs)
        receipt_dfs.append(delivery.receipt_folder(job_output).read(spark))
    return delivery.delivery_report(DataFrame.union(*receipt_dfs))


def consumer_group_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return article topic totals for two consumer groups, one of which pauses and resumes.

    Each group has its own checkpoint, so both end with the same totals for every partition.
    """
    output = new_output_folder(spark, output, "groups")
    feed = create_topic_feed(read_table(spark, data_dir, "article_messages"), waves=3)
    groups = ["sampling", "hashing"]
    checkpoint = scratch_folder(spark, "progress")
    for wave, active_groups in enumerate([groups, ["sampling"], groups]):
        feed.deliver(wave)
        await_queries(
            [
                consumers.consume_as_group(
                    spark, feed.source, group, output, checkpoint, TRIGGER_AVAILABLE_NOW
                )
                for group in active_groups
            ]
        )
    sampling_df, hashing_df = (
        consumers.consumed_totals(spark, output, group) for group in groups
    )
    return sampling_df.union(hashing_df)


def stream_first_seen_headlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the headline stream by URL, keeping the first message.

    Polling resends a headline for as long as it remains a top headline; consumers of the output
    topic receive it once. Messages without a URL are dropped.
    """
    target = FolderTopic(f"{new_output_folder(spark, output, 'first-seen')}/topic")
    replay_topic(
        alerts.pass_first_sightings, spark, data_dir, "headline_messages", target=target
    )
    lineage_cols = [header("message_id", "long"), header("sent_at", "timestamp_ntz")]
    return HEADLINES.decode(target.read(spark)).select(
        "url", *lineage_cols, "id", "headline", "content"
    )


def stream_phrase_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the article messages that match a saved search's phrases, with their sentiment.

    There is one row per message and search, listing all of that search's phrases found in the title
    or content. Matching is case-insensitive.
    """
    output = new_output_folder(spark, output, "alerts")
    replay_topic(
        alerts.alert_on_phrases,
        spark,
        data_dir,
        "article_messages",
        requests=read_table(spark, data_dir, "search_requests"),
        lexicon=load_lexicon(spark, data_dir),
        output=output,
    )
    return alerts.phrase_alerts(output).read(spark)


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the most frequent headline terms (heavy hitters) using fixed-size streaming state.

    Every term that accounts for at least 0.2% of all occurrences is included. Counts may be
    overestimated by less than 0.1% of that total.
    """
    output = new_output_folder(spark, output, "terms")
    job = consumers.track_frequent_terms
    replay_topic(job, spark, data_dir, "headline_messages", output=output)
    return consumers.frequent_term_reports(output).read_newest(spark)


def _read_both_topics(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, MessageFormat]]:
    return [
        (read_texts(spark, data_dir, "article_messages"), ARTICLES),
        (read_texts(spark, data_dir, "headline_messages"), HEADLINES),
    ]


def _read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    articles_df, headlines_df = (
        df.withColumn("topic", lit(message_format.topic))
        for df, message_format in _read_both_topics(spark, data_dir)
    )
    return articles_df.union(headlines_df)
