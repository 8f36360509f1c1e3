"""Tests for physical plans and for query results with automatic broadcast joins disabled."""

import json
import re
from collections.abc import Iterator

import pytest

from newsloom.operators import copies, pages, responses, sampling
from newsloom.operators.messages import HEADLINES, with_verdict
from newsloom.plans import archive, catalog
from newsloom.sources.tables import read_table
from newsloom.streaming import alerts, replay
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW, await_queries
from tests import odd_rows
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.running import QueryRuns, parametrize_queries, get_physical_plan, setting


@pytest.fixture
def table(spark, folders):
    return lambda name: read_table(spark, folders["small"], name)


@pytest.fixture(scope="module")
def unbroadcast(spark, folders, request) -> Iterator[QueryRuns]:
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with QueryRuns(spark, folders) as runs:
            runs.start_for(request)
            yield runs


def test_scan_prunes_unused_columns(spark, folders):
    df = archive.article_publish_times(spark, folders["small"])
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        (read_schema,) = re.findall("ReadSchema: struct<(.*)>", get_physical_plan(df))
    assert re.findall(r"(\w+):", read_schema) == [
        "record_id",
        "ingested_at",
        "published_date",
    ]


def test_decoding_and_scoring_avoid_shuffles_and_python_udfs(table, lexicon):
    valid_df = with_verdict(table("headline_messages"), HEADLINES).filter(
        "verdict = 'ok'"
    )
    scored_df = lexicon.score(HEADLINES.decode(valid_df), "content").filter(
        "sentiment > 0"
    )
    for df in scored_df, responses.entries(table("search_responses")):
        assert not re.search("Exchange|Python", get_physical_plan(df))


def test_filter_does_not_recompute_scores(table, lexicon):
    scored_df = lexicon.score(table("articles"), "content").filter(
        "sentiment > 0 AND sentiment < 1"
    )
    assert get_physical_plan(scored_df).count("regexp_extract_all") == 1


def test_python_udfs_use_arrow_and_are_evaluated_once(table):
    signatures_df = copies.with_signature(table("articles"))
    for df in signatures_df.filter("size(signature) > 0"), pages.extract_text(
        table("page_fetches")
    ):
        plan = get_physical_plan(df)
        assert plan.count("ArrowEvalPython") == 1
        assert not re.search("Exchange|BatchEvalPython", plan)


def test_streamed_article_is_hashed_once_for_state_and_alerts(spark, tmp_path):
    rows = [
        {
            "message_id": i,
            "msg_value": json.dumps({"title": title, "content": "a b"}).encode(),
        }
        for i, title in enumerate(["Snow", "Snow", None])
    ]
    feed = replay.create_topic_feed(
        odd_rows.make_df(spark, "article_messages", rows), waves=1
    )
    feed.deliver(0)
    query = alerts.flag_repeated_stories(
        spark, feed.source, str(tmp_path), f"{tmp_path}/c", TRIGGER_AVAILABLE_NOW
    )
    await_queries(query)
    assert query.lastProgress.numInputRows == len(rows)
    alerts_df = (
        alerts.repeat_alerts(str(tmp_path))
        .read(spark)
        .select("message_id", "same_title")
    )
    assert_same_rows(alerts_df, [(1, True), (2, False)])


def test_uniform_sample_avoids_global_sort(table):
    plan = get_physical_plan(
        sampling.uniform_sample(table("articles"), 10, "record_id")
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@parametrize_queries(
    "article_keywords",
    "band_candidate_pairs",
    "news_inverted_index",
    "news_ranked_search",
    "news_search_facets",
    "related_articles",
    "request_article_match",
    "request_overlap",
    "stream_archive_matches",
    "stream_index_live_counts",
    "stream_phrase_alerts",
    "stream_repeat_story_alerts",
    "topic_search_ingest",
    on=("odd",),
)
def test_results_do_not_depend_on_broadcast_joins(unbroadcast, folders, query, folder):
    expected = run_sql(catalog.sql_statements()[query], folders[folder])
    assert_same_rows(to_tuples(unbroadcast.result(query, folder)), to_tuples(expected))
