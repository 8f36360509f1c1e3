"""Tests that streaming jobs produce the same results when restarted after a post-write crash."""

import shutil
from collections.abc import Iterator

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.plans import catalog, inputs, messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.streaming import consumers
from newsloom.streaming.chain import SearchPipeline
from newsloom.streaming.replay import create_file_feed
from newsloom.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    await_queries,
    write_to_files,
)
from tests import odd_rows
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.running import QueryRuns, parametrize_queries

CRASH_MESSAGE = "a crash made up for this test"

QUERIES = [
    "approx_frequent_terms",
    "article_minhash_bucket_stream",
    "article_reservoir_stream",
    "collection_mirror_sync",
    "headline_poll_listing",
    "headline_recent_reservoir_stream",
    "headline_sentiment_console",
    "headline_sentiment_doc_store",
    "headline_sentiment_json_sink",
    "headline_sentiment_keyed_topic",
    "poll_to_store_end_to_end",
    "sampled_sentiment_stream",
    "scraped_article_publish",
    "stream_archive_matches",
    "stream_country_totals",
    "stream_first_seen_headlines",
    "stream_hourly_sentiment",
    "stream_index_live_counts",
    "stream_outlet_running_sentiment",
    "stream_phrase_alerts",
    "stream_poll_fetch_join",
    "stream_repeat_story_alerts",
    "topic_delivery_report",
]


@pytest.fixture(scope="module")
def crashing(spark, folders, runs, request) -> Iterator[QueryRuns]:
    """Yield query runs with a crash injected after each new write in the second micro-batch."""
    runs.start_for(request)
    runs.wait()
    original_append = BatchFolder.append

    def append_and_crash(folder, rows, label):
        is_new = not folder.has(rows.sparkSession, label)
        stored_batch = original_append(folder, rows, label)
        if is_new and label.endswith(".1"):
            raise OSError(CRASH_MESSAGE)
        return stored_batch

    def replay_with_restarts(start_query, *feeds):
        crash_count = 0
        for batch_index in range(feeds[0].waves):
            for feed in feeds:
                feed.deliver(batch_index)
            while _crashes(start_query):
                crash_count += 1
        assert crash_count

    with pytest.MonkeyPatch.context() as patch, QueryRuns(
        spark, folders
    ) as recovery_runs:
        patch.setattr(BatchFolder, "append", append_and_crash)
        patch.setattr(inputs, "replay", replay_with_restarts)
        recovery_runs.start_for(request)
        yield recovery_runs


@parametrize_queries(*QUERIES, on=("odd",))
def test_results_are_unchanged_after_crash_recovery(answer, crashing, query, folder):
    assert_same_rows(
        to_tuples(crashing.result(query, folder)), to_tuples(answer(query, folder))
    )


def test_consumer_groups_count_replayed_batch_once(
    spark, folders, crashing, monkeypatch
):
    original_consume = consumers.consume_as_group
    failed_calls = []

    def consume_with_restarts(*args):
        while _crashes(lambda: original_consume(*args)):
            failed_calls.append(args)
        return original_consume(*args)

    monkeypatch.setattr(consumers, "consume_as_group", consume_with_restarts)
    actual = to_tuples(messages.consumer_group_resume(spark, folders["odd"]))
    expected = run_sql(
        catalog.sql_statements()["consumer_group_resume"], folders["odd"]
    )
    assert len(failed_calls) >= 2
    assert_same_rows(actual, to_tuples(expected))


def test_search_pipeline_recovers_at_every_stage(spark, lexicon, crashing, tmp_path):
    feed = create_file_feed(
        odd_rows.make_df(spark, "search_responses"), "search_responses", waves=2
    )
    pipeline = SearchPipeline(spark, f"{tmp_path}/out", f"{tmp_path}/c")
    crash_count = 0
    for batch_index in range(feed.waves):
        feed.deliver(batch_index)
        while _crashes(lambda: pipeline.start(feed.source.path, lexicon)):
            crash_count += 1
    expected_counts = dict.fromkeys(
        ["article_topic", "scored_topic", "collection"], 141
    )
    assert crash_count == 5 and pipeline.row_counts() == {
        "set_aside": 84,
        **expected_counts,
        "index": 10,
    }


def test_file_sink_writes_uncommitted_batch_exactly_once(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
    await_queries(
        write_to_files(
            stream_df,
            "parquet",
            f"{tmp_path}/out",
            f"{tmp_path}/c",
            TRIGGER_AVAILABLE_NOW,
        )
    )
    shutil.copytree(
        tmp_path / "c", tmp_path / "crashed", ignore=shutil.ignore_patterns("commits")
    )
    await_queries(
        write_to_files(
            stream_df,
            "parquet",
            f"{tmp_path}/out",
            f"{tmp_path}/crashed",
            TRIGGER_AVAILABLE_NOW,
        )
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def _crashes(start_query) -> bool:
    try:
        await_queries(start_query())
    except StreamingQueryException as error:
        if CRASH_MESSAGE not in str(error):
            raise
        return True
    return False
