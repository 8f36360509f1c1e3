"""Tests for message delivery receipts and the pipeline from polls to stored headlines."""

import logging
import time

import numpy as np
from pyspark.sql.functions import col, lit

from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import FolderTopic, header
from newsloom.streaming import delivery, headline_chain, polls, replay
from newsloom.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    ProgressLoggingListener,
    await_queries,
)
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, records, to_tuples
from tests.running import parametrize_queries

OUTAGE_MESSAGE = "an outage made up for this test"


class PartiallyFailingTopic(FolderTopic):
    """A topic that fails any write containing a message with the key 'down'."""

    def publish(self, messages, label):
        if not messages.filter(col("msg_key") == lit(b"down")).isEmpty():
            raise OSError(OUTAGE_MESSAGE)
        return super().publish(messages, label)


def land_poll(spark, base_dir, poll_id: int, *entries: str) -> str:
    body = f'{{"articles": [{", ".join(entries)}]}}'
    poll = {"poll_id": poll_id, "country": "us", "http_status": 200, "body": body}
    poll_df = odd_rows.make_df(spark, "headline_polls", [poll])
    return LandingFolder(f"{base_dir}/polls", "headline_polls").land(poll_df).path


@parametrize_queries("topic_delivery_report", on=("odd", "medium", "empty"))
def test_report_counts_every_message_as_delivered_or_failed(
    answer, folders, query, folder
):
    expected = []
    for topic, table in ("articles", "article_messages"), (
        "headlines",
        "headline_messages",
    ):
        message_log = brute_force.table(folders[folder], table)
        for partition, messages in brute_force.group_by(
            message_log, lambda m: m["partition_no"]
        ).items():
            sizes = {
                m["message_id"]: len(m["msg_key"] or b"") + len(m["msg_value"] or b"")
                for m in messages
            }
            delivered_sizes = [size for size in sizes.values() if size <= 2048]
            failed_ids = [
                message_id for message_id, size in sizes.items() if size > 2048
            ]
            metrics = (
                len(messages),
                len(delivered_sizes),
                sum(delivered_sizes),
                len(failed_ids),
                min(failed_ids, default=None),
            )
            expected.append((topic, partition, *metrics))
    assert_same_rows(to_tuples(answer(query, folder)), expected)


def test_partition_failure_does_not_block_other_partitions(spark, tmp_path):
    messages = [
        (0, b"k", b"123"),
        (0, b"k", b"1234"),
        (1, b"down", None),
        (2, None, None),
    ]
    columns = ("message_id", "partition_no", "msg_key", "msg_value")
    message_log = [
        dict(zip(columns, (i, *message))) for i, message in enumerate(messages)
    ]
    feed = replay.create_topic_feed(
        odd_rows.make_df(spark, "article_messages", message_log), waves=1
    )
    feed.deliver(0)
    target = PartiallyFailingTopic(f"{tmp_path}/news")
    output_dir = str(tmp_path)
    for _ in range(2):
        locations = feed.source, target, output_dir, f"{output_dir}/c"
        await_queries(
            delivery.forward_messages(
                spark, *locations, max_bytes=4, poll_seconds=TRIGGER_AVAILABLE_NOW
            )
        )

    assert_same_rows(
        target.read(spark).select(*columns[1:]), [messages[0], messages[3]]
    )
    receipts_df = delivery.receipt_folder(output_dir).read(spark)
    failed_df = receipts_df.filter("error IS NOT NULL")
    assert_same_rows(
        failed_df.select(header("message_id", "long"), "error", "msg_key"),
        [(1, "too_large", b"k"), (2, f"OSError: {OUTAGE_MESSAGE}", b"down")],
    )
    assert_same_rows(
        delivery.delivery_report(receipts_df),
        [
            ("news", 0, 2, 1, 4, 1, 1),
            ("news", 1, 1, 0, 0, 1, 2),
            ("news", 2, 1, 1, 0, 0, None),
        ],
    )


def test_reports_failed_send_and_logs_progress(spark, tmp_path, caplog):
    entry_template = '{"title": "t", "url": "u", "source": {"id": "%s"}}'
    polls_path = land_poll(
        spark,
        tmp_path,
        1,
        entry_template % "down",
        entry_template % "up",
        entry_template % "up",
        "{}",
    )
    topic = PartiallyFailingTopic(f"{tmp_path}/topic")
    output_dir = str(tmp_path)
    listener = ProgressLoggingListener()
    caplog.set_level(logging.INFO, "newsloom")
    spark.streams.addListener(listener)
    try:
        query = polls.publish_headlines(
            spark,
            polls_path,
            output_dir,
            topic,
            output_dir,
            f"{output_dir}/c",
            TRIGGER_AVAILABLE_NOW,
        )
        await_queries(query)
        stop_message = f"query {query.id} stopped"
        deadline = time.monotonic() + 30
        while stop_message not in caplog.messages and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert stop_message in caplog.messages
    assert any(
        line.startswith(f"query {query.id}, batch 0: 1 rows")
        for line in caplog.messages
    )
    assert records(polls.delivery_reports(output_dir).read(spark)) == [
        {"batch_no": 0, "delivered": 2, "set_aside": 1, "total": 2, "failed": 1}
    ]


@parametrize_queries("poll_to_store_end_to_end", on=("odd", "medium", "empty"))
def test_every_published_headline_is_stored_with_its_score(
    answer, folders, query, folder
):
    scorer = brute_force.make_sentiment_scorer(folders[folder])
    expected = []
    passthrough_columns = ["poll_id", "entry_no", "headline", "url", "content"]
    for row in to_tuples(
        answer("headline_scrape_publish", folder).select(passthrough_columns)
    ):
        score = scorer(row[-1])
        expected.append(
            (*row, float(np.float32(score)), brute_force.classify_sentiment(score, 0))
        )
    assert_same_rows(to_tuples(answer(query, folder)), expected)


def test_pipeline_rerun_processes_only_new_polls(spark, lexicon, tmp_path):
    for run_number in 1, 2:
        polls_path = land_poll(
            spark, tmp_path, run_number, '{"title": "t", "url": "u"}', "{}"
        )
        locations = f"{tmp_path}/out", f"{tmp_path}/c"
        counts = headline_chain.polls_to_store(
            spark, polls_path, f"{tmp_path}/pages", lexicon, *locations
        )
        assert counts == {
            "set_aside": run_number,
            "headline_topic": run_number,
            "collection": run_number,
        }
