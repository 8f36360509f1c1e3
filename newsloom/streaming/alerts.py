"""Streaming jobs for deduplication, near-duplicate detection and saved-search alerts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    get,
    lower,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions import minhash
from newsloom.functions.ids import digest
from newsloom.operators import copies
from newsloom.operators.messages import ARTICLES, HEADLINES
from newsloom.operators.pages import is_boilerplate
from newsloom.operators.phrases import PhraseFinder
from newsloom.operators.requests import request_phrases
from newsloom.operators.sentiment import Lexicon
from newsloom.operators.skew import broadcast_if_small, lookup_join
from newsloom.operators.stages import cached, with_computed
from newsloom.sources.topics import Topic, to_messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.key_order import key_filter
from newsloom.streaming.runner import POLL_CONTINUOUSLY, Batch, for_each_batch


def repeat_alerts(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/alerts",
        "message_id bigint, first_message_id bigint, title string, same_content boolean, "
        "same_title boolean",
    )


def archive_matches(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/matches",
        "message_id bigint, record_id bigint, known_bands int, stock_notice boolean",
    )


def phrase_alerts(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/alerts",
        "message_id bigint, request_id bigint, phrases array<string>, sentiment double",
    )


def pass_first_sightings(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Deduplicate headlines by URL, forwarding the first message for each URL unchanged."""
    headlines = HEADLINES.decode(source.subscribe(spark, checkpoint), "url")
    keyed = headlines.filter(col("url").isNotNull()).select(
        digest("url").alias("key"),
        _arrival_order(source),
        "message_id",
        "sent_at",
        "msg_key",
        "msg_value",
    )

    def process_batch(messages: DataFrame, first_seen: DataFrame, label: str) -> None:
        deduped = messages.join(
            first_seen.select("first.message_id"), "message_id", "left_semi"
        )
        header_cols = ["message_id", "sent_at"]
        target.publish(
            to_messages(deduped, col("msg_value"), col("msg_key"), header_cols), label
        )

    return _track_first_seen(keyed, [], process_batch, checkpoint, poll_seconds)


def flag_repeated_stories(
    spark: SparkSession,
    source: Topic,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Flag articles with a duplicate MinHash signature, linking each to the first occurrence.

    Signatures are kept in the query's state store, which grows unbounded in the checkpoint.
    """
    articles = ARTICLES.decode(source.subscribe(spark, checkpoint), "title", "content")
    columns = {
        "key": minhash.signature_key(col("signature")),
        "turn": _arrival_order(source),
        "message_id": col("message_id"),
        "title": col("title"),
        "text": digest("content"),
    }
    # The state and alert branches need identical computed columns, so Spark reuses this shuffle
    # exchange and each article is read and hashed only once.
    hashed = with_computed(copies.with_signature(articles), **columns).select(*columns)
    keyed = hashed.repartition("message_id")
    title_hash = digest("title")

    def process_batch(messages: DataFrame, first_seen: DataFrame, label: str) -> None:
        compared = lookup_join(messages, first_seen, ["key"], "message_id").withColumns(
            {
                "first_message_id": col("first.message_id"),
                "same_content": col("text") == col("first.text"),
                "same_title": title_hash.eqNullSafe(col("first.heading")),
            }
        )
        duplicates = compared.filter(col("message_id") != col("first_message_id"))
        repeat_alerts(output).append(duplicates, label)

    state_cols = [col("text"), title_hash.alias("heading")]
    return _track_first_seen(keyed, state_cols, process_batch, checkpoint, poll_seconds)


def match_archive(
    spark: SparkSession,
    source: Topic,
    buckets: DataFrame,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Match each incoming article to the first archived record that shares a MinHash band with it.

    ``buckets`` is the table written by ``write_bucket_table``. For a small batch, predicate
    pushdown limits the scan to the Parquet pages that contain the batch's buckets.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as members:
            bucket_keys = members.select("bucket").distinct()
            predicate = key_filter(bucket_keys, buckets)
            pruned = buckets if predicate is None else buckets.filter(predicate)
            with cached(
                pruned.join(broadcast_if_small(bucket_keys), "bucket", "left_semi")
            ) as candidates:
                matches = (
                    lookup_join(members, candidates, ["bucket"], "text_id")
                    .groupBy(col("text_id").alias("message_id"), "stock_notice")
                    .agg(
                        F.min("record_id").alias("record_id"),
                        count("*").cast("int").alias("known_bands"),
                    )
                )
                archive_matches(output).append(matches, batch.label)

    articles = ARTICLES.decode(source.subscribe(spark, checkpoint), "content")
    hashed = copies.with_signature(articles).withColumnRenamed("message_id", "text_id")
    boilerplate_flag = is_boilerplate("content").alias("stock_notice")
    members = copies.band_members(hashed, copies.TWO_BANDS, boilerplate_flag)
    return for_each_batch(members, process_batch, checkpoint, poll_seconds)


def alert_on_phrases(
    spark: SparkSession,
    source: Topic,
    requests: DataFrame,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Route each article, with its sentiment, to the saved searches whose phrases it contains."""
    search_phrases = request_phrases(requests).filter(col("phrase") != "")
    finder = PhraseFinder(search_phrases)
    # Keep the request's full phrase list on every row, so one row can report all of its matches.
    routes = search_phrases.groupBy("request_id").agg(
        collect_list("phrase").alias("asked")
    )
    routes = routes.withColumn("phrase", explode("asked"))

    def process_batch(batch: Batch) -> None:
        searched = finder.search(
            batch.rows,
            "message_id",
            in_title=lower("title"),
            in_content=lower("content"),
        ).select(
            "message_id",
            "content",
            array_union("in_title", "in_content").alias("found"),
        )
        hits = lexicon.score(searched.filter(size("found") > 0), "content").drop(
            "content"
        )
        hits = hits.withColumn("phrase", explode("found"))
        routed = lookup_join(hits, routes, ["phrase"], "message_id").withColumn(
            "phrases", sort_array(array_intersect("found", "asked"))
        )
        deduped = routed.filter(col("phrase") == get("phrases", 0))
        phrase_alerts(output).append(deduped, batch.label)

    articles = ARTICLES.decode(source.subscribe(spark, checkpoint), "title", "content")
    texts = articles.select("message_id", "title", "content")
    return for_each_batch(texts, process_batch, checkpoint, poll_seconds)


def _arrival_order(source: Topic) -> Column:
    return struct(*source.arrival_order).alias("turn")


def _track_first_seen(
    keyed: DataFrame,
    state_cols: list[Column],
    process_batch: Callable[[DataFrame, DataFrame, str], None],
    checkpoint: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and the ``first`` message ever seen per ``key`` in it.

    The state store holds one small row per key and never evicts it. It is populated by an
    aggregation, which combines hot keys before the shuffle and, unlike ``dropDuplicates``, picks
    the lowest ``turn`` within a batch. A batch accesses only its own keys, whatever the state size.
    """
    arrival = struct(
        current_timestamp().alias("batch_time"), "turn", "message_id", *state_cols
    )
    first_seen = (
        keyed.withColumn("first", arrival)
        .groupBy("key")
        .agg(F.min("first").alias("first"))
    )

    def split_batch(batch: Batch) -> None:
        is_state = col("first").isNotNull()
        messages = batch.rows.filter(~is_state).drop("first")
        states = batch.rows.filter(is_state)
        process_batch(messages, states.select("key", "first"), batch.label)

    combined = keyed.unionByName(first_seen, allowMissingColumns=True)
    return for_each_batch(
        combined, split_batch, checkpoint, poll_seconds, output_mode="update"
    )
