"""Small raw tables of edge-case rows. All data, including the malformed text, is synthetic."""

import base64
import gzip
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.sources.tables import SCHEMAS

START_TIME = datetime(2025, 2, 7, 22)

POLARITIES = {
    "awful": "-1",
    "bad": "-0.5",
    "plain": "0",
    "fine": "0.1",
    "good": "0.5",
    "great": "1",
}
MODIFIER_FACTORS = {"not": "-0.5", "isn't": "-0.5", "very": "1.3", "très": "1.5"}

TEXTS = [
    None,
    "",
    " \t\n",
    "\u00a0\u2009",
    "  Good\tGOOD,good3bad  ",
    "good",
    "bad",
    "great great plain",
    "awful\u00a0awful\u2009bad snow-bound Snow  Squall",
    "plain",
    'A "snow squall" in C:\\temp\r\nwas fine 😀 かな Снег café',
    "snowplough snow squalls; hail\nseason",
    "No Content",
]


def stories() -> list[str]:
    """Return a chain of near duplicates, a reordered copy and an unrelated text.

    The ends of the chain are too dissimilar to match directly.
    """
    words = [f"word{i}" for i in range(60)] + ["great", "snow", "squall"]
    chain = [
        " ".join(words[2 * i :] + [f"new{j}" for j in range(2 * i)]) for i in range(8)
    ]
    return [*chain, " ".join(reversed(words)), " ".join(f"other{i}" for i in range(30))]


def tables() -> dict[str, list[dict]]:
    return {
        "articles": _make_articles(),
        "search_requests": _make_requests(),
        "search_responses": _make_responses(),
        "headline_polls": _make_polls(),
        "page_fetches": _make_fetches(),
        "article_messages": _make_messages("title", "articleID", "sourceDomain"),
        "headline_messages": _make_messages("headline", "url", "id"),
        "news_docs": _make_exports(_make_news_docs()),
        "film_docs": _make_exports(_make_film_docs()),
        "bulk_lines": _make_bulk_lines(),
        "attachment_lines": _make_attachment_lines(),
        "outlets": [
            {
                "source_domain": "hot.example",
                "outlet_name": "Hot",
                "source_group": "top100",
            },
            {"source_domain": "a.example", "outlet_name": "A"},
            {"source_domain": "N/A", "outlet_name": "Unknown"},
        ],
        "polarity_words": [
            {"word": w, "polarity": Decimal(p)} for w, p in POLARITIES.items()
        ],
        "sentiment_model": [
            *({"term": word, "polarity": Decimal(p)} for word, p in POLARITIES.items()),
            *(
                {"term": word, "factor": Decimal(factor)}
                for word, factor in MODIFIER_FACTORS.items()
            ),
        ],
        "embeddings": _make_embeddings(),
    }


def make_df(
    spark: SparkSession, table: str, rows: list[dict] | None = None
) -> DataFrame:
    """Build a raw table DataFrame, defaulting to its edge-case rows. Omitted columns are null."""
    rows = tables()[table] if rows is None else rows
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def write(rows_by_table: dict[str, list[dict]], output_dir: Path) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(_to_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def _cycle(values: list, i: int):
    return values[i % len(values)]


def _make_event_time(i: int, step: timedelta) -> datetime:
    """Return an event time that increases with ``i``; every seventh row arrives two days late."""
    return START_TIME + i * step - timedelta(days=2 * (i % 7 == 6), microseconds=i % 3)


def _make_articles() -> list[dict]:
    dates = [
        "2025-02-07T21:00:00Z",
        "2025-02-08T03:30:00.123456+05:30",
        "2025-02-07T20:00:00.5-08:00",
        "2025-02-09",
        "2025-02-30",
        "2025-02-07T24:00:00",
        "2025-02-07 10:00:00",
        "1969-12-31T23:59:59.9",
        "yesterday",
        "",
        None,
    ]
    contents = (TEXTS + stories()) * 2
    rows = [
        {
            "article_id": _cycle(["a", "A", None, "", f"id{i}"], i),
            "title": _cycle(TEXTS, 5 * i + 1),
            "description": _cycle([None, "hail", "dry spell"], i),
            "content": content,
            "published_date": _cycle(dates, i),
            "url": _cycle([None, "", f"https://a.example/{i}"], i),
            "source_domain": _cycle(
                ["a.example", "A.EXAMPLE", "N/A", None, "b.example"], i
            ),
            "lang": _cycle(["en", "EN", None], i),
            "category": _cycle(["Sport", "sport", None, "N/A"], i),
            "topics": _cycle([None, [], ["Weather", None, "Weather"]], i),
            "reprint": _cycle([True, False, None, False], i),
        }
        for i, content in enumerate(contents)
    ]
    hot_key_row = {
        **rows[0],
        "article_id": "hot",
        "source_domain": "hot.example",
        "content": stories()[3],
    }
    rows += [{**hot_key_row, "title": "Great snow squall"}] * (len(rows) // 2) + [{}]
    random.Random(1).shuffle(rows)
    return [
        {
            **row,
            "record_id": 100_003 * i - 7,
            "ingested_at": _make_event_time(i, timedelta(hours=4)),
        }
        for i, row in enumerate(rows)
    ]


def _make_requests() -> list[dict]:
    queries = [
        'q="Snow Squall" OR "hail season" OR "snow squall"&language=en&apiKey=none',
        "q=dry  SPELL&from=2025-02-07&to=2025-02-08",
        "category=Sport&showReprints=false",
        "topic=Weather&sourceGroup=top100&from=2025-02-30",
        'q=old&q=""&Language=en',
        'q="snow" "unclosed&note=a=b?c',
        'q="-"&category=',
        "category=Sport&showReprints=false",
        "",
    ]
    return [
        {
            "request_id": i,
            "job_name": _cycle(["topic", "topic", "weekly"], i),
            "request_url": f"https://search.example/find?{query}".rstrip("?"),
        }
        for i, query in enumerate(queries)
    ]


def _make_response_bodies(entries: list) -> list[tuple[int | None, str | None]]:
    full_body = json.dumps({"status": "ok", "articles": entries})
    objects = [entry for entry in entries if isinstance(entry, dict)]
    return [
        (200, full_body),
        (
            200,
            json.dumps(
                {"articles": objects[::-1]}, ensure_ascii=False, separators=",:"
            ),
        ),
        (200, json.dumps({"articles": objects[:2]})),
        (200, '{"articles": []}'),
        (203, full_body),
        (429, '{"status": "error"}'),
        (None, None),
        (200, None),
        (200, full_body[:-9]),
        (200, full_body + " trailing"),
        (200, "<html>Bad gateway</html>"),
        (200, f"[{full_body}]"),
        (200, '{"articles": null}'),
        (200, '{"articles": {"title": "t", "url": "u"}}'),
        (200, '{"Articles": [{"title": "t", "url": "u"}]}'),
        (200, json.dumps({"articles": objects[1:4]})),
        (200, full_body),
    ]


def _make_responses() -> list[dict]:
    base_entry = {
        "title": "t",
        "description": None,
        "pubDate": "2025-02-07",
        "url": "u",
    }
    sources = [{"domain": "a.example"}, {"domain": None}, {}, None, "a.example"]
    entries = [
        {
            **base_entry,
            "articleId": f"id{i % 9}",
            "content": text,
            "source": _cycle(sources, i),
        }
        for i, text in enumerate(TEXTS)
    ]
    entries += [None, 7, "text", [], {}]
    entries += [{"title": None, "url": None}, {"articleId": "x", "url": ""}]
    entries += [
        {**base_entry, "articleId": 12, "title": {"a": [1, True]}, "content": False}
    ]
    return [
        {
            "response_id": 3 * i,
            "request_id": _cycle([0, 2, 1, 99], i),
            "fetched_at": _make_event_time(i, timedelta(hours=1)),
            "http_status": status,
            "body": body,
        }
        for i, (status, body) in enumerate(_make_response_bodies(entries) * 3)
    ]


def _make_polls() -> list[dict]:
    sources = [{"id": "a", "name": "A"}, {"id": None, "name": None}, {}, None]
    entries = [
        {
            "title": text,
            "url": f"https://A.example/{i % 11}",
            "source": _cycle(sources, i),
        }
        for i, text in enumerate(TEXTS)
    ]
    entries += [None, 7, {"title": 5, "url": "no scheme"}]
    entries += [{"title": "t", "url": None}, {"url": "u"}]
    return [
        {
            "poll_id": 3 * i,
            "country": _cycle(["us", "us", "gb", "US", "jp"], i),
            "polled_at": _make_event_time(i, timedelta(minutes=5)),
            "http_status": status,
            "body": body,
        }
        for i, (status, body) in enumerate(_make_response_bodies(entries) * 2)
    ]


def _make_fetches() -> list[dict]:
    pages = [
        (
            200,
            None,
            "<article><p> One <b>two</b> &amp;amp; </p><P></P><p>three</article><p>no",
        ),
        (
            200,
            None,
            "<p>before</p><article><h1>Title</h1></article><article><p>second</article>",
        ),
        (200, None, "<!-- <article> --><script>'<article>'</script><p>none</p>"),
        (200, None, None),
        (
            399,
            None,
            "<ARTICLE class='x'><div><p>in\u00a0</div>out<p>&nbsp;😀</p></ARTICLE>",
        ),
        (404, "Not found", "<article><p>error page</p></article>"),
        (None, None, None),
    ]
    # Boundary cases: some fetch times exactly equal a poll's timestamp or its deadline.
    rows = [
        {
            "fetch_id": 2 * i,
            "url": f"https://A.example/{i % 9}" if i % 10 else "no scheme",
            "fetched_at": _make_event_time(i % 18, timedelta(minutes=5))
            + timedelta(minutes=10 * (i % 2)),
            **dict(zip(["http_status", "error_text", "html"], _cycle(pages, i))),
        }
        for i in range(40)
    ]
    return rows + rows[::5]


def _make_messages(title_field: str, id_field: str, outlet_field: str) -> list[dict]:
    outlets = ["hot", None, "hot", "None", "a"]
    records = [
        {
            title_field: f"Snow {i % 4}",
            id_field: f"u{i % 17}",
            outlet_field: _cycle(outlets, i),
            "content": text,
        }
        for i, text in enumerate((TEXTS + stories()[:3] + ["great", "awful"]) * 2)
    ]
    records += [
        {},
        {title_field: None, "content": "good"},
        {title_field: 12, "content": 34, "extra": [1, {"a": None}]},
        {title_field: {"a": 1}, "content": "bad", id_field: None, "flag": True},
        {"content": "good"},
        {"Headline": "Old", "URL": "old", "Full Content": "great", "url": None},
    ]
    payloads = [
        json.dumps(record, ensure_ascii=i % 2 == 0).encode()
        for i, record in enumerate(records)
    ]
    payloads += [
        None,
        b"",
        b" \n",
        b'{"content": "go',
        b"\xff\xfe{}",
        b'{"content": "\xe9"}',
        b"[]",
    ]
    payloads += [
        b'[{"content": "good"}]',
        b"null",
        b"12",
        b'"text"',
        b"{}{}",
        b"{'content': 'good'}",
    ]
    random.Random(2).shuffle(payloads)
    return [
        {
            "message_id": 50_021 * i,
            "partition_no": _cycle([0, 0, 1, 5], i),
            "sent_at": _make_event_time(i, timedelta(minutes=20)),
            "msg_key": _cycle([None, b"None", b"\xff"], i),
            "msg_value": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _make_news_docs() -> list[dict]:
    scores = [0.25, {"$numberDouble": "-0.75"}, {"$numberInt": "1"}, None, "0.5", 7]
    scores += [
        {"$numberDouble": "NaN"},
        {"$numberDouble": "-Infinity"},
        {"$numberInt": "x"},
    ]
    documents = [
        {
            "_id": _cycle([{"$oid": f"o{i % 5}"}, f"o{i % 5}", 7], i),
            "articleID": _cycle(
                [f"n{i % 16}", {"$oid": f"n{i % 16}"}, "hot", None, f"N{i}"], i
            ),
            "source": _cycle(["a.example", None, "N/A", "b.example"], i),
            "title": _cycle(TEXTS, i + 3),
            "content": text,
            "sentiment": _cycle(scores, i),
            "sentiment_feedback": _cycle(
                ["Positive", "Negative", "Neutral", None, "odd"], i // 2
            ),
        }
        for i, text in enumerate(TEXTS * 4)
    ]
    duplicate = {"_id": "again", "articleID": "again"}
    return [
        duplicate,
        *documents,
        duplicate,
        duplicate,
        {**duplicate, "title": 5},
        duplicate,
    ]


def _make_film_docs() -> list[dict]:
    dates = [
        {"$date": {"$numberLong": ms}}
        for ms in ("0", "-15868500001", "1738368000120", "x")
    ]
    runtimes = [90, {"$numberInt": "-5"}, {"$numberInt": "x"}, 2**31, 1.5, "90", None]
    documents = [
        {
            "_id": _cycle(
                [{"$oid": f"f{i % 7}"}, f"f{i % 7}", None, {"$oid": 1}, f"F{i}"], i
            ),
            "title": _cycle(TEXTS, i),
            "writers": _cycle([["A", "B"], [], None, "A"], i),
            "released": _cycle([*dates, "spring", None, 5], i),
            "runtime": _cycle(runtimes, i // 2),
            "genres": _cycle([["Drama"], None], i),
            "awards": {"wins": {"$numberInt": "1"}},
            "views": {"$numberLong": "12"},
            "restored": False,
        }
        for i in range(30)
    ]
    return [*documents, {"_id": "f0"}]


def _make_exports(documents: list[dict]) -> list[dict]:
    lines = [
        None,
        "",
        "[]",
        '{"_id": "cut", "articleID": "cut',
        *map(json.dumps, documents),
    ]
    return [
        {
            "export_id": 70_001 * i,
            "exported_at": _make_event_time(i, timedelta(hours=1)),
            "doc": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_bulk_lines() -> list[dict]:
    def make_action(doc_id, index="books") -> str:
        return json.dumps({"index": {"_index": index, "_id": doc_id}})

    def make_book(name, **extra_fields) -> str:
        return json.dumps({"name": name, **extra_fields})

    requests = [
        [
            make_action("1"),
            make_book("Snow"),
            make_action("2"),
            make_book(
                " Snow \t snow-bound\u00a0", author="Ann  SNOW", _reduce_whitespace=True
            ),
            make_action("1", "maps/old"),
            make_book(
                " snow ",
                release_date="2024-02-29",
                page_count=12,
                _reduce_whitespace="true",
            ),
            make_action("3")[:-2],
            make_book("spoiled"),
            make_action("4"),
            make_book("cut")[:-2],
            make_action(5),
            make_book("number as id"),
            make_action("6"),
        ],
        [
            make_action("1"),
            make_book("snow", page_count=2**31),
            make_action("1"),
            make_book(
                "Snowplough", release_date="2023-02-29", page_count="12", tags=["snow"]
            ),
            make_action("7"),
            make_book(None, page_count=1.5, note="snow"),
        ],
    ]
    rows = [
        {"batch_id": 10 * batch, "line_no": line_no, "line_text": text}
        for batch, lines in enumerate(requests)
        for line_no, text in enumerate(lines, start=1)
    ]
    return (
        rows
        + rows[::3]
        + [{"batch_id": 30, "line_no": 2, "line_text": make_book("no action")}]
    )


def _make_attachment_lines() -> list[dict]:
    encoded_attachment = base64.b64encode(
        gzip.compress(b"good  news", mtime=0)
    ).decode()
    action = {"index": {"_index": "reports", "_id": "1"}}
    report = {
        "name": "Q1",
        "_attachment": encoded_attachment,
        "_extract_binary_content": True,
    }
    lines = enumerate(map(json.dumps, [action, report]), start=1)
    return [
        {"batch_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def _make_embeddings() -> list[dict]:
    rng = random.Random(3)
    vectors = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(40)]
    invalid_vectors = [None, [], [1.0] * 63, [1.0] * 65]
    invalid_vectors += [
        [invalid_value] + [1.0] * 63
        for invalid_value in (None, float("nan"), float("inf"))
    ]
    rows = vectors + [vectors[0]] * 20 + invalid_vectors
    return [{"vec_id": 3 * i - 5, "embedding": vector} for i, vector in enumerate(rows)]
