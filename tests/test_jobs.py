"""Tests for job side outputs: published messages, quarantined rows and reports."""

import json
from collections import Counter
from contextlib import ExitStack
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from newsloom.jobs import archive, publishing
from newsloom.operators.messages import ARTICLES, HEADLINES, with_fields_or_fail
from newsloom.sources.collections import FolderCollection
from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import FolderTopic, to_messages
from newsloom.storage.set_aside import quarantine_folder
from newsloom.streaming import (
    chain,
    headline_sentiment,
    index_sync,
    polls,
    replay,
    reservoirs,
)
from newsloom.streaming.runner import (
    POLL_CONTINUOUSLY,
    TRIGGER_AVAILABLE_NOW,
    await_queries,
)
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, records, to_tuples
from tests.running import parametrize_queries

FAILED_RESPONSE_COUNTS = {
    "http_203": 1,
    "http_429": 1,
    "no_answer": 1,
    "bad_body": 5,
    "no_array": 3,
}


def count_quarantine_reasons(spark, folder) -> Counter:
    return Counter(
        row["reason"] for row in records(quarantine_folder(str(folder)).read(spark))
    )


def values(spark, topic: FolderTopic) -> list[dict]:
    return [json.loads(row["msg_value"]) for row in records(topic.read(spark))]


@parametrize_queries("article_json_messages", on=("odd", "medium", "empty"))
def test_replayed_records_round_trip_through_json(answer, folders, query, folder):
    published = sorted(to_tuples(answer(query, folder)))
    articles = brute_force.table(folders[folder], "articles")
    for (record_id, value, null_keys, *texts), row in zip(
        published, articles, strict=True
    ):
        expected = [(key, row[column]) for column, key in ARTICLES.keys.items()]
        assert list(json.loads(value).items()) == expected and "\n" not in value
        assert null_keys == [key for key, text in expected if text is None]
        assert [record_id, *texts] == [row["record_id"], row["title"], row["content"]]


@parametrize_queries("news_bulk_export", on=("odd", "medium", "empty"))
def test_bulk_export_matches_news_index(answer, query, folder):
    expected = []
    for document in answer("news_index_load", folder).to_pylist():
        doc_id = document.pop("doc_id")
        index_name = document.pop("index_name")
        action = {"index": {"_index": index_name, "_id": doc_id}}
        payload = {"articleID": document.pop("article_id"), **document}
        expected.append((doc_id, 1, action, ["index"], None, None))
        expected.append(
            (doc_id, 2, payload, list(payload), payload["title"], payload["sentiment"])
        )
    actual = [
        (*row[:2], json.loads(row[2]), *row[3:])
        for row in to_tuples(answer(query, folder))
    ]
    assert_same_rows(actual, expected)


def test_search_ingest_accounts_for_every_response_and_entry(spark, tmp_path):
    response_cases = odd_rows.tables()["search_responses"][:17]
    responses_df = odd_rows.make_df(spark, "search_responses", response_cases)
    quarantine_path = f"{tmp_path}/aside"
    topic = FolderTopic(f"{tmp_path}/topic")
    rules = publishing.TOPIC_SEARCHES
    report, rerun_report = (
        publishing.publish_search_results(
            responses_df, rules, [topic], quarantine_path, "load"
        )
        for _ in range(2)
    )
    assert (report.skipped, rerun_report.skipped, rerun_report.published) == (
        False,
        True,
        0,
    )
    assert count_quarantine_reasons(spark, quarantine_path) == {
        **FAILED_RESPONSE_COUNTS,
        "not_object": 8,
        "missing_title": 6,
    }
    assert (report.published, report.set_aside) == (50, 25)
    assert [(row["response_id"], row["entry_no"]) for row in report.first_two] == [
        (0, 0),
        (0, 1),
    ]
    assert [list(value) for value in values(spark, topic)] == [
        list(ARTICLES.keys.values())
    ] * 50
    assert topic.read(spark).filter("msg_key IS NOT NULL").isEmpty()


def test_quarantine_keeps_the_original_bytes(spark, tmp_path):
    messages_df = odd_rows.make_df(spark, "headline_messages")
    tables = publishing.quarantine_messages([(messages_df, HEADLINES)], str(tmp_path))
    rejected_df = messages_df.select("message_id", "msg_value").join(
        tables["usable"], "message_id", "anti"
    )
    assert_same_rows(
        tables["quarantine"].select(*rejected_df.columns), to_tuples(rejected_df)
    )
    verdicts = {row["verdict"] for row in records(tables["quarantine"])}
    assert verdicts == {
        "empty",
        "bad_encoding",
        "bad_json",
        "not_object",
        "missing_field",
    }


def test_strict_decoding_error_includes_message_id(spark):
    rows = [
        {"message_id": 1, "msg_value": b"{}"},
        {"message_id": 2, "msg_value": b"[]"},
    ]
    assert (
        with_fields_or_fail(
            odd_rows.make_df(spark, "article_messages", rows[:1])
        ).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="message 2 is unreadable: not_object"
    ):
        with_fields_or_fail(odd_rows.make_df(spark, "article_messages", rows)).collect()


def test_merge_is_order_independent_and_idempotent(spark, answer, tmp_path):
    articles_df = odd_rows.make_df(spark, "articles")
    table_path = f"{tmp_path}/table"
    for load_id in (2, 0, 2, 1):
        batch_df = articles_df.filter(f"pmod(record_id, 3) = {load_id}")
        archive.merge_deliveries(
            batch_df, table_path, f"{tmp_path}/aside", f"load{load_id}"
        )
    assert_same_rows(
        archive.read_current_articles(spark, table_path),
        to_tuples(answer("article_latest_upsert", "odd")),
    )
    missing_id_count = articles_df.filter("article_id IS NULL").count()
    assert count_quarantine_reasons(spark, tmp_path / "aside") == {
        "missing_id": missing_id_count
    }


def test_poll_jobs_report_failures_and_deliveries(spark, tmp_path):
    feed = replay.create_file_feed(
        odd_rows.make_df(spark, "headline_polls"), "headline_polls", 2, "country"
    )
    landing_path = feed.source.path
    output_path = str(tmp_path)
    topic = FolderTopic(f"{tmp_path}/topic")
    pages_path = f"{tmp_path}/pages"
    fetches = LandingFolder(f"{tmp_path}/in", "page_fetches")
    fetches.land(odd_rows.make_df(spark, "page_fetches"))
    await_queries(
        polls.follow_page_fetches(
            spark, fetches.path, pages_path, f"{tmp_path}/c0", TRIGGER_AVAILABLE_NOW
        )
    )
    replay.replay(
        lambda: [
            polls.list_headlines(
                spark,
                landing_path,
                output_path,
                f"{tmp_path}/c1",
                TRIGGER_AVAILABLE_NOW,
            ),
            polls.publish_headlines(
                spark,
                landing_path,
                pages_path,
                topic,
                output_path,
                f"{tmp_path}/c2",
                TRIGGER_AVAILABLE_NOW,
            ),
        ],
        feed,
    )
    failures = records(polls.failed_polls(output_path).read(spark))
    assert Counter(row["reason"] for row in failures) == {
        reason: 2 * count for reason, count in FAILED_RESPONSE_COUNTS.items()
    }
    assert {row["country"] for row in failures} == {"US", "GB", "JP"}

    published = values(spark, topic)
    reports = sorted(to_tuples(polls.delivery_reports(output_path).read(spark)))
    assert [list(value) for value in published] == [
        ["id", "headline", "url", "content"]
    ] * 94
    assert [report[3] for report in reports] == [reports[0][1], 94]
    assert (
        sum(report[2] for report in reports)
        == count_quarantine_reasons(spark, tmp_path / "set_aside").total()
    )


def test_late_arriving_fetch_or_poll_is_matched(spark, tmp_path):
    body = '{"articles": [{"url": "u"}]}'
    start = odd_rows.START_TIME + timedelta(minutes=9)
    tables = ("headline_polls", "page_fetches")
    folders = {name: LandingFolder(f"{tmp_path}/{name}", name) for name in tables}

    def ingest_and_match(table: str, row: dict) -> list[tuple]:
        folders[table].land(
            odd_rows.make_df(spark, table, [{"http_status": 200, **row}])
        )
        paths = [
            *(folder.path for folder in folders.values()),
            f"{tmp_path}/out",
            f"{tmp_path}/c",
        ]
        await_queries(
            polls.match_fetches(spark, *paths, poll_seconds=TRIGGER_AVAILABLE_NOW)
        )
        matches_df = polls.fetch_matches(f"{tmp_path}/out").read(spark)
        return sorted(to_tuples(matches_df.select("poll_id", "fetches", "fetch_id")))

    deadline = start + timedelta(minutes=10)
    assert (
        ingest_and_match(
            "page_fetches", {"fetch_id": 1, "url": "u", "fetched_at": deadline}
        )
        == []
    )
    assert ingest_and_match(
        "headline_polls", {"poll_id": 7, "polled_at": start, "body": body}
    ) == [(7, 1, 1)]
    assert ingest_and_match(
        "page_fetches", {"fetch_id": 2, "url": "u", "fetched_at": start}
    ) == [(7, 2, 2)]


def test_streaming_counts_ignore_stale_versions_and_retract_superseded_ones(
    spark, tmp_path
):
    exports = LandingFolder(f"{tmp_path}/in", "exports")
    output_path = f"{tmp_path}/out"

    def ingest_and_count(*versions: tuple) -> list[tuple]:
        keys = ("articleID", "source", "sentiment")
        rows = [
            {"export_id": v[0], "doc": json.dumps(dict(zip(keys, v[1:])))}
            for v in versions
        ]
        exports.land(odd_rows.make_df(spark, "news_docs", rows))
        paths = [exports.path, output_path, f"{tmp_path}/c"]
        await_queries(
            index_sync.count_indexed_news(
                spark, *paths, poll_seconds=TRIGGER_AVAILABLE_NOW
            )
        )
        counts_df = index_sync.class_counts(output_path).read_newest(spark)
        return sorted(
            to_tuples(
                counts_df.select("source", "docs", "mean_sentiment", "newest_export_id")
            )
        )

    assert ingest_and_count(
        (2, "x", "a", 0.5), (4, "y", "a", 1), (3, "z", "c", None)
    ) == [
        ("a", 2, 0.75, 4),
        ("c", 1, None, 3),
    ]
    assert ingest_and_count(
        (1, "x", "b", -1), (5, "y", "b", 0.25), (6, "z", "b", None)
    ) == [
        ("a", 1, 0.5, 2),
        ("b", 2, 0.25, 6),
    ]


def test_sampled_articles_are_published_and_their_hashes_stored(
    spark, lexicon, tmp_path
):
    feed = replay.create_topic_feed(
        odd_rows.make_df(spark, "article_messages"), waves=1
    )
    target = FolderTopic(f"{tmp_path}/topic")
    args = (spark, feed.source, lexicon, target, str(tmp_path), f"{tmp_path}/c")
    replay.replay(
        lambda: reservoirs.score_batch_samples(
            *args, poll_seconds=TRIGGER_AVAILABLE_NOW
        ),
        feed,
    )
    sample = records(reservoirs.get_batch_samples_folder(str(tmp_path)).read(spark))
    assert all(
        len(row["hashes"] or []) == 5 * bool(brute_force.tokens(row["content"]))
        for row in sample
    )
    keys = [
        "articleID",
        "source",
        "title",
        "content",
        "sentiment",
        "sentiment_feedback",
    ]
    assert [list(value) for value in values(spark, target)] == [keys] * len(sample)


def test_pipeline_reports_stage_counts_and_is_idempotent(spark, lexicon, tmp_path):
    responses_df = odd_rows.make_df(spark, "search_responses")
    landing_folder = LandingFolder(f"{tmp_path}/in", "search_responses").land(
        responses_df
    )
    report, rerun_report = (
        chain.search_to_index(
            spark, landing_folder.path, lexicon, f"{tmp_path}/out", f"{tmp_path}/c"
        )
        for _ in range(2)
    )
    stage_counts = dict.fromkeys(["article_topic", "scored_topic", "collection"], 141)
    assert report == rerun_report == {"set_aside": 84, **stage_counts, "index": 10}


def test_streaming_pipeline_indexes_responses_incrementally(
    spark, answer, lexicon, tmp_path
):
    feed = replay.create_file_feed(
        odd_rows.make_df(spark, "search_responses"), "search_responses", waves=2
    )
    pipeline = chain.SearchPipeline(
        spark, f"{tmp_path}/out", f"{tmp_path}/c", POLL_CONTINUOUSLY
    )
    with ExitStack() as stack:
        stages = pipeline.start(feed.source.path, lexicon)
        for stage in stages:
            stack.callback(stage.stop)
        for batch_index in range(feed.waves):
            feed.deliver(batch_index)
            for stage in stages:
                stage.processAllAvailable()
    expected = to_tuples(answer("search_to_index_end_to_end", "odd"))
    assert_same_rows(
        pipeline.index.read(spark).drop(*publishing.LINEAGE_HEADERS), expected
    )


def test_redelivered_message_gets_same_document_id(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    collection = FolderCollection(str(tmp_path), "a", "b")
    for label, headers in [("first", ["id"]), ("again", ["id"]), ("bare", [])]:
        topic.publish(to_messages(spark.range(2), lit("{}"), headers=headers), label)
    await_queries(
        chain.store_articles(
            spark, topic, collection, f"{tmp_path}/c", TRIGGER_AVAILABLE_NOW
        )
    )
    assert sorted(
        Counter(to_tuples(collection.read(spark, "_id string"))).values()
    ) == [1, 1, 2, 2]


def test_console_views_do_not_truncate_values(spark, lexicon, tmp_path, capsys):
    content = "great " * 100
    message = {"message_id": 1, "msg_value": json.dumps({"content": content}).encode()}
    feed = replay.create_topic_feed(
        odd_rows.make_df(spark, "headline_messages", [message]), waves=1
    )
    args = (spark, feed.source, lexicon, str(tmp_path))
    replay.replay(
        lambda: headline_sentiment.watch_sentiment(
            *args, poll_seconds=TRIGGER_AVAILABLE_NOW
        ),
        feed,
    )
    stdout = capsys.readouterr().out
    assert f"{content}|1.0" in stdout and f"{content}|Positive" in stdout


def test_rejects_checkpoint_inside_output_path(spark, lexicon, tmp_path):
    source = FolderTopic(f"{tmp_path}/topic")
    with pytest.raises(ValueError, match="apart"):
        headline_sentiment.write_scored_json(
            spark, source, lexicon, f"{tmp_path}/o", f"{tmp_path}/o/c"
        )
