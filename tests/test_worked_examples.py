"""Test queries on small synthetic datasets against hand-computed expected results."""

import hashlib
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from newsloom.operators.pages import NO_ARTICLE_TEXT
from tests import odd_rows
from tests.comparing import assert_same_rows, to_tuples
from tests.running import QueryRuns

MINUTES_PER_DAY = 24 * 60
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"


def at(minutes: int) -> datetime:
    return datetime(2025, 2, 1) + timedelta(minutes=minutes)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def body(*articles: dict) -> str:
    return json.dumps({"articles": articles})


def exports(*documents: dict) -> list[dict]:
    records = [(i, at(i), json.dumps(doc)) for i, doc in enumerate(documents, start=1)]
    return rows("export_id exported_at doc", *records)


def messages(*events: tuple) -> list[dict]:
    records = [
        (i, p, at(t), json.dumps(v).encode()) for i, (p, t, v) in enumerate(events, 1)
    ]
    return rows("message_id partition_no sent_at msg_value", *records)


PHRASE_QUERY_URL = 'x?q="big snow" OR "hail"&language=en'
ONE_REQUEST = rows("request_id job_name request_url", (1, "topic", 'x?q="big snow"'))
NULL_ARTICLE_FIELDS = dict.fromkeys(
    ["title", "description", "content", "pubDate", "url"]
)
SAMPLE_ARTICLE = {
    "articleId": "a",
    "title": "A",
    "url": "u",
    "content": "great",
    "source": {"domain": "d"},
}

SEARCH_INPUTS = {
    "search_requests": rows(
        "request_id job_name request_url",
        (1, "topic", PHRASE_QUERY_URL),
        (2, "topic", "x?q=snow good&from=2025-02-02&showReprints=false"),
        (3, "weekly", PHRASE_QUERY_URL),
    ),
    "search_responses": rows(
        "response_id request_id fetched_at http_status body",
        (
            10,
            1,
            at(0),
            200,
            body(
                SAMPLE_ARTICLE,
                {"articleId": "b", **NULL_ARTICLE_FIELDS},
                {"articleId": "c"},
            ),
        ),
        (
            11,
            2,
            at(1),
            200,
            body(SAMPLE_ARTICLE | {"content": "bad", "source": {"domain": None}}),
        ),
        (12, 2, at(2), 429, None),
        (
            13,
            3,
            at(3),
            203,
            body({"articleId": "e", **NULL_ARTICLE_FIELDS}, {"articleId": "f"}),
        ),
    ),
    "articles": rows(
        "record_id title description content lang published_date reprint",
        (1, "Big", "snow", "good", "en", "2025-02-01", None),
        (2, None, None, "good snowfall", "en", "2025-02-02T00:00:00", None),
        (3, "hail", None, "good snowfall", "de", "2025-02-03", True),
    ),
}
SEARCH_EXPECTED = {
    "topic_search_ingest": rows(
        "response_id entry_no article_id source_domain",
        *[(10, 0, "a", "d"), (10, 1, "b", "N/A"), (11, 0, "a", None)],
    ),
    "weekly_search_fanout": rows(
        "topic article_id", ("sampling", "e"), ("hashing", "e")
    ),
    "search_to_index_end_to_end": rows(
        "doc_id content sentiment deliveries",
        ("a", "bad", -0.5, 2),
        ("b", "No Content", 0.0, 1),
    ),
    "request_url_parameters": rows(
        "request_id phrases from_date show_reprints first_request_id",
        (1, ["big snow", "hail"], None, True, 1),
        (2, [], date(2025, 2, 2), False, 2),
        (3, ["big snow", "hail"], None, True, 1),
    ),
    "request_article_match": rows("request_id record_id", (1, 1), (2, 2), (3, 1)),
    "request_running_totals": rows(
        "request_id responses failed articles running_total",
        *[(1, 1, 0, 3, 3), (2, 2, 1, 1, 4), (3, 1, 1, 0, 0)],
    ),
    "request_overlap": rows("request_a request_b shared jaccard", (1, 2, 1, 1 / 3)),
    "failed_response_report": rows(
        "subject reason share", ("2", "http_429", 0.5), ("3", "http_203", 1.0)
    ),
    "sentiment_by_request": rows(
        "request_id articles positive mean_sentiment",
        *[(1, 3, 1, 1 / 3), (2, 1, 0, -0.5), (3, 0, 0, None)],
    ),
}

A, B = "http://A.example/1", "http://a.example/2"
GOOD_A, BAD_B, GREAT_B = rows("url title", (A, "good"), (B, "bad"), (B, "great"))

POLL_INPUTS = {
    "headline_polls": rows(
        "poll_id country polled_at http_status body",
        (1, "us", at(0), 200, body(GOOD_A, BAD_B)),
        (2, "us", at(10), 500, None),
        (3, "us", at(20), 200, body(GREAT_B)),
        (4, "us", at(30), 200, body(GOOD_A)),
        (5, "gb", at(5), 200, body(GOOD_A)),
    ),
    "page_fetches": rows(
        "fetch_id url fetched_at http_status html",
        *[(1, A, at(10), 200, "<article>")] * 2,
        (2, A, at(11), 404, "<article>"),
        (3, B, at(19), 200, "<p>"),
    ),
}
POLL_EXPECTED = {
    "headline_poll_listing": rows(
        "poll_id entry_no headline",
        *[
            (1, 0, "good"),
            (1, 1, "bad"),
            (3, 0, "great"),
            (4, 0, "good"),
            (5, 0, "good"),
        ],
    ),
    "stream_country_totals": rows(
        "country polls failed articles last_success_at",
        *[("US", 4, 1, 4, at(30)), ("GB", 1, 0, 1, at(5))],
    ),
    "stream_poll_fetch_join": rows(
        "poll_id entry_no fetches fetch_id",
        *[
            (1, 0, 1, 1),
            (1, 1, 0, None),
            (3, 0, 0, None),
            (4, 0, 0, None),
            (5, 0, 2, 1),
        ],
    ),
    "headline_lifetimes": rows(
        "country url polls best_place spells",
        *[("us", A, 2, 0, 2), ("us", B, 2, 0, 1), ("gb", A, 1, 0, 1)],
    ),
    "headline_country_spread": rows(
        "origin follower mean_delay_seconds", ("US", "GB", 300.0)
    ),
    "poll_outages": rows(
        "country started_at failed_polls recovered_at", ("US", at(10), 1, at(20))
    ),
    "scrape_outcomes_by_host": rows(
        "host fetches urls failed no_article success_rate",
        ("a.example", 3, 2, 1, 1, 1 / 3),
    ),
    "sentiment_by_country": rows(
        "country headlines mean_sentiment", ("US", 2, 0.75), ("GB", 1, 0.5)
    ),
}

TOPIC_INPUTS = {
    "article_messages": messages(
        (0, 60, {"title": "Big Snow", "content": "good news"}),
        (0, 0, {"title": 5, "content": "news good"}),
        (1, 0, {"title": "t", "content": NO_ARTICLE_TEXT}),
    ),
    "headline_messages": messages(
        (0, 0, {"id": "o", "headline": "one", "url": "u", "content": "good"}),
        (0, 30, {"id": "o", "Headline": "two", "url": "u", "content": "awful"}),
        (0, 7 * MINUTES_PER_DAY, []),
    ),
    "search_requests": ONE_REQUEST,
    "articles": rows("record_id content", (7, "good news"), (8, NO_ARTICLE_TEXT)),
}
TOPIC_EXPECTED = {
    "message_quarantine": rows(
        "topic message_id verdict",
        *[("articles", message_id, "ok") for message_id in (1, 2, 3)],
        ("headlines", 1, "ok"),
        ("headlines", 2, "missing_field"),
        ("headlines", 3, "not_object"),
    ),
    "message_field_profile": rows(
        "field_name json_type share",
        *[("title", "string", 2 / 3), ("title", "number", 1 / 3)],
        *[("headline", "string", 0.5), ("Headline", "string", 0.5)],
        *[(name, "string", 1.0) for name in ("content", "content", "id", "url")],
    ),
    "unified_article_records": rows(
        "outlet_id title",
        (None, "Big Snow"),
        (None, "5"),
        (None, "t"),
        ("o", "one"),
        ("o", "two"),
    ),
    "stream_from_latest": rows("message_id headline", (3, None)),
    "consumer_group_resume": rows(
        "partition_no messages first_message_id last_message_id",
        *[(0, 2, 1, 2), (1, 1, 3, 3)] * 2,
    ),
    "stream_first_seen_headlines": rows("url message_id headline", ("u", 1, "one")),
    "stream_phrase_alerts": rows(
        "message_id phrases sentiment", (1, ["big snow"], 0.5)
    ),
    "headline_sentiment_json_sink": rows(
        "sentiment_score sentiment_category",
        (0.5, POSITIVE),
        (-1.0, NEGATIVE),
        (0.0, NEUTRAL),
    ),
    "stream_hourly_sentiment": rows(
        "hour_start messages positive negative neutral mean_sentiment",
        *[(at(0), 2, 1, 1, 0, -0.25), (at(7 * MINUTES_PER_DAY), 1, 0, 0, 1, 0.0)],
    ),
    "stream_outlet_running_sentiment": rows(
        "outlet mean_sentiment flips last_message_id",
        ("o", -0.25, 1, 2),
        ("None", 0.0, 0, 3),
    ),
    "stream_repeat_story_alerts": rows(
        "message_id first_message_id same_content", (2, 1, False)
    ),
    "stream_archive_matches": rows(
        "message_id record_id stock_notice", (1, 7, False), (2, 7, False), (3, 8, True)
    ),
    "topic_partition_health": rows(
        "topic partition_no late worst_lateness_seconds share",
        ("articles", 0, 1, 3600.0, 2 / 3),
        ("articles", 1, 0, 0.0, 1 / 3),
        ("headlines", 0, 0, 0.0, 1.0),
    ),
}

SNOW_DOC = {
    "title": "Big snow",
    "content": "good, snow",
    "sentiment": {"$numberDouble": "0.9"},
}
BULK_INDEX_ACTION = '{"index": {"_index": "books", "_id": "1"}}'
PRE_EPOCH_DATE = {"$date": {"$numberLong": "-1000"}}
FILM_DOC = {"_id": "f", "runtime": {"$numberInt": "90"}, "released": PRE_EPOCH_DATE}

INDEX_INPUTS = {
    "film_docs": exports(*[{"_id": {"$oid": "f"}, "title": "A"}] * 2, FILM_DOC),
    "news_docs": exports(
        {"_id": "n", "articleID": "a", "title": "old snow"},
        {
            "_id": "n",
            "articleID": "a",
            "source": "s",
            "sentiment_feedback": POSITIVE,
            **SNOW_DOC,
        },
        *[{"_id": "m", "articleID": "b", "content": "bad rain", "sentiment": -0.9}] * 2,
    ),
    "bulk_lines": rows(
        "batch_id line_no line_text",
        *[
            (1, 1, BULK_INDEX_ACTION),
            (1, 2, '{"name": "Snow"}'),
            (1, 3, BULK_INDEX_ACTION),
            (1, 4, "{"),
            (2, 1, BULK_INDEX_ACTION),
        ],
        (
            2,
            2,
            '{"name": " Deep  snow ", "author": "Snow", "_reduce_whitespace": true}',
        ),
    ),
    "search_requests": ONE_REQUEST,
}
INDEX_EXPECTED = {
    "collection_mirror_sync": rows("doc_id export_id writes", ("f", 3, 3)),
    "film_index_load": rows(
        "title author release_date runtime", (None, [], "1969-12-31T23:59:59", 90)
    ),
    "news_index_load": rows(
        "doc_id title sentiment", ("a", "Big snow", 0.9), ("b", None, -0.9)
    ),
    "collection_change_feed": rows(
        "export_id change_type version_no previous_export_id",
        *[(1, "insert", 1, None), (2, "update", 2, 1), (3, "insert", 1, None)],
    ),
    "news_index_dashboard": rows(
        "source sentiment_feedback docs mean_sentiment",
        *[
            ("s", POSITIVE, 1, 0.9),
            ("s", "*", 1, 0.9),
            ("*", POSITIVE, 1, 0.9),
            ("*", "*", 2, 0.0),
        ],
        *[
            ("N/A", "Unscored", 1, -0.9),
            ("N/A", "*", 1, -0.9),
            ("*", "Unscored", 1, -0.9),
        ],
    ),
    "stream_index_live_counts": rows(
        "source docs newest_export_id", ("s", 1, 2), ("N/A", 1, 4)
    ),
    "news_inverted_index": rows(
        "term field_name positions",
        *[("big", "title", [0]), ("snow", "title", [1]), ("good", "content", [0])],
        *[("snow", "content", [1]), ("bad", "content", [0]), ("rain", "content", [1])],
    ),
    "news_ranked_search": rows(
        "place doc_id score", (1, "a", log(2) * (2.2 / 2.5 + 4.4 / 3.5))
    ),
    "news_search_facets": rows(
        "phrase sentiment_feedback title_docs", ("big snow", POSITIVE, 1)
    ),
    "news_phrase_lookup": rows(
        "doc_id field_name occurrences first_position", ("a", "title", 1, 0)
    ),
    "class_rule_agreement": rows(
        "stored_class sign_class strict_class",
        *[(POSITIVE, POSITIVE, NEUTRAL), ("Unscored", NEGATIVE, NEUTRAL)],
    ),
    "class_margin_calibration": rows(
        "margin accuracy", *[(m / 20, float(m < 10)) for m in range(20)]
    ),
    "lexicon_suggestions": rows(
        "direction word mean_gap", (POSITIVE, "snow", 0.4), (NEGATIVE, "rain", -0.4)
    ),
    "book_bulk_index_load": rows("doc_id name", ("1", "Deep snow")),
    "book_index_search": rows(
        "doc_id hits matched_fields", ("1", 2, ["author", "name"])
    ),
    "bulk_request_report": rows(
        "batch_id created updated failed", (1, 1, 0, 1), (2, 0, 1, 0)
    ),
}

ONE_FILM_INPUTS = {"film_docs": exports(FILM_DOC)}
ONE_FILM_EXPECTED = {
    "extended_json_normalise": rows(
        "field_name kind text_value number_value",
        ("_id", "string", "f", None),
        ("runtime", "int", None, 90.0),
        ("released", "date", "1969-12-31T23:59:59", None),
    ),
}

ARCHIVE_INPUTS = {
    "articles": rows(
        "record_id ingested_at category article_id published_date title content source_domain",
        (
            1,
            at(0),
            "c",
            "x",
            "2025-02-01T01:00:00+02:00",
            "Bad day",
            "great great",
            "a.example",
        ),
        (2, at(1), "c", "x", "2025-02-30", "Bad day", "bad", "a.example"),
        (3, at(MINUTES_PER_DAY), "c", "y", "2025-02-01"),
    ),
    "outlets": rows("source_domain outlet_name", ("a.example", "A")),
}
ARCHIVE_EXPECTED = {
    "article_publish_times": rows(
        "record_id delay_seconds", (1, 3_600), (2, None), (3, 86_400)
    ),
    "article_latest_upsert": rows(
        "record_id deliveries versions", (2, 2, 2), (3, 1, 1)
    ),
    "article_revisions": rows(
        "record_id title_changed content_changed sentiment_shift",
        (2, False, True, -1.5),
    ),
    "article_sentiment_backfill": rows(
        "matched_words sentiment sign_class strict_class",
        *[
            (2, 1.0, POSITIVE, POSITIVE),
            (1, -0.5, NEGATIVE, NEUTRAL),
            (0, 0.0, NEUTRAL, NEUTRAL),
        ],
    ),
    "sentiment_by_source": rows(
        "source outlet_name positive mean_sentiment sd_sentiment",
        *[("a.example", "A", 1, 0.25, 0.75), ("N/A", None, 0, 0.0, 0.0)],
    ),
    "sentiment_daily_trend": rows(
        "records mean_sentiment week_records week_sentiment",
        (2, 0.25, 2, 0.25),
        (1, 0.0, 3, 1 / 6),
    ),
    "sentiment_daily_shifts": rows(
        "past_sentiment z_score", (0.25, -0.25 / sqrt(7 / 18 * 1.5))
    ),
    "title_content_tone_gap": rows("record_id gap", (1, -1.5)),
    "sentiment_weightiest_words": rows(
        "direction word occurrences records",
        (POSITIVE, "great", 2, 1),
        (NEGATIVE, "bad", 1, 1),
    ),
    "sentiment_extremes": rows("direction record_id", (POSITIVE, 1)),
    "content_tokens": rows(
        "tokens distinct_tokens",
        (["great", "great"], 1),
        (["bad"], 1),
        (["no", "content"], 2),
    ),
    "article_keywords": rows(
        "record_id term weight", (1, "great", 2 * log(2)), (2, "bad", log(2))
    ),
    "minhash_signatures": rows(
        "distinct_words signature",
        *[
            (1, [hashlib.sha256(f"{word}_{i}".encode()).hexdigest() for i in range(10)])
            for word in ("great", "bad")
        ],
        (0, None),
    ),
}

TWO_DAY_INPUTS = {
    "articles": rows(
        "record_id ingested_at title",
        *[
            (i, at(i // 3 * MINUTES_PER_DAY), ["Usual", "Usual snow"][i // 3])
            for i in range(6)
        ],
    )
}
TWO_DAY_EXPECTED = {
    "trending_title_terms": rows(
        "term records expected surprise", ("snow", 3, 0.75, sqrt(6.75))
    ),
}

WORDS = [f"word{i}" for i in range(2_000)]

DUPLICATE_INPUTS = {
    "articles": rows(
        "record_id ingested_at content source_domain reprint category",
        (1, at(0), " ".join(WORDS[:20]), "A.example", False, "c"),
        (2, at(2), " ".join(reversed(WORDS[:20])), "b.example", True),
        (3, at(3), "word0 other", "b.example", True, "c"),
        *[(record_id, at(4), NO_ARTICLE_TEXT, "b.example") for record_id in (4, 5)],
    )
}
DUPLICATE_EXPECTED = {
    "signature_groups": rows(
        "first_record_id records contents sources", (1, 2, 2, 2), (4, 2, 1, 1)
    ),
    "syndication_links": rows(
        "origin follower mean_delay_seconds", ("a.example", "b.example", 120.0)
    ),
    "related_articles": rows("probe_id text_id jaccard", (3, 1, 1 / 21)),
    "story_clusters": rows(
        "record_id story_id", (1, 1), (2, 1), (3, 3), (4, 4), (5, 4)
    ),
    "reprint_flag_audit": rows(
        "source flagged repeats precision recall stock_repeats",
        *[("A.example", 0, 0, None, None, 0), ("b.example", 2, 2, 0.5, 0.5, 1)],
    ),
}

ONE_WORD_APART_INPUTS = {
    "articles": rows(
        "record_id content", (1, " ".join(WORDS)), (2, " ".join(WORDS[1:])), (3, "x")
    )
}
ONE_WORD_APART_EXPECTED = {
    "band_candidate_pairs": rows(
        "text_a text_b agreeing_hashes jaccard", (1, 2, 10, 0.9995)
    ),
    "banding_cost_profile": rows(
        "bands buckets largest_bucket pair_count",
        *[(n, 2 * n, 2, n) for n in (1, 2, 3, 5, 10)],
    ),
}

EXAMPLES = [
    (SEARCH_INPUTS, SEARCH_EXPECTED),
    (POLL_INPUTS, POLL_EXPECTED),
    (TOPIC_INPUTS, TOPIC_EXPECTED),
    (INDEX_INPUTS, INDEX_EXPECTED),
    (ONE_FILM_INPUTS, ONE_FILM_EXPECTED),
    (ARCHIVE_INPUTS, ARCHIVE_EXPECTED),
    (TWO_DAY_INPUTS, TWO_DAY_EXPECTED),
    (DUPLICATE_INPUTS, DUPLICATE_EXPECTED),
    (ONE_WORD_APART_INPUTS, ONE_WORD_APART_EXPECTED),
]
EXPECTED_BY_QUERY = {
    query: expected for _, cases in EXAMPLES for query, expected in cases.items()
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory, request) -> Iterator[QueryRuns]:
    base_tables, folders = odd_rows.tables(), {}
    defaults = dict.fromkeys(base_tables, []) | {
        "polarity_words": base_tables["polarity_words"]
    }
    for tables, cases in EXAMPLES:
        folder = odd_rows.write(defaults | tables, tmp_path_factory.mktemp("worked"))
        folders |= dict.fromkeys(cases, folder)
    with QueryRuns(spark, folders) as runs:
        runs.start_for(request)
        yield runs


@pytest.mark.parametrize(
    "query, folder",
    [(query, query) for query in EXPECTED_BY_QUERY],
    ids=list(EXPECTED_BY_QUERY),
)
def test_query_returns_expected_rows(worked, query, folder):
    actual = worked.result(query, folder).select(list(EXPECTED_BY_QUERY[query][0]))
    assert_same_rows(
        to_tuples(actual), [tuple(row.values()) for row in EXPECTED_BY_QUERY[query]]
    )
