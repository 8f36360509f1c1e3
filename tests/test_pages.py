"""Tests for extracting article text from HTML and publishing it with polled headlines."""

import html
import re

from newsloom.functions.markup import article_paragraphs
from tests import brute_force
from tests.comparing import assert_same_rows, evaluate_column, to_tuples
from tests.running import parametrize_queries

# Synthetic HTML pages mapped to the expected paragraphs of their first <article> element.
PAGES = {
    "<p>no article</p>": None,
    "<articles><p>another tag</p></articles>": None,
    "<!-- <article><p>x --><script>'<article>'</script>": None,
    "<article></article><article><p>second</p></article>": [],
    "<ARTICLE id=a><P class='>'> a <B>b</B> c<br>d</P><p></p></ARTICLE>": ["abcd", ""],
    "<article><p>a<p>b</article><p>c": ["a", "b"],
    "<article><div><p>a</div>b<ul><li><p>c</ul></article>": ["a", "c"],
    "<article><p>a <!-- x --> b<script>'</p>'</script><style>p{}</style>c</p></article>": [
        "abc"
    ],
    "<article><p>&amp;lt; &#x1F600;&mdash;&nbsp;</p></article>": ["&lt; 😀—"],
    "<article><p>1 < 2 & 3</article>": ["1 < 2 & 3"],
    "<article><article><p>inner</p></article><p>outer</p></article>": [
        "inner",
        "outer",
    ],
    "<p>open<article></p></span><p>a<b>b<p>c": ["ab", "c"],
    "<div><article><p>a<div><p>b</p></div><p>c</p></article></div>": ["a", "b", "c"],
    "<article><p>a<article><p>b</p></article><p>c</p></article><p>d": ["a", "b", "c"],
    "<article><p>a</p><![ endif]><p>b</p><![x y]><p>c<![endif]></p></article>": [
        "a",
        "b",
        "c",
    ],
}


def test_article_paragraphs_handles_html_edge_cases(spark):
    assert evaluate_column(spark, [*PAGES, None], article_paragraphs) == [
        *PAGES.values(),
        None,
    ]


def test_long_page_is_not_truncated(spark):
    page = "<article>" + "<div><p>word" * 20_000 + "<p>last</p></article>"
    assert evaluate_column(spark, [page], article_paragraphs) == [
        ["word"] * 20_000 + ["last"]
    ]


@parametrize_queries("page_article_text", on=("odd", "medium", "empty"))
def test_extracts_one_text_row_per_fetch(answer, folders, query, folder):
    fetches = {
        row["fetch_id"]: row
        for row in brute_force.table(folders[folder], "page_fetches")
    }
    expected = [
        (fetch_id, row["url"], *_parse_page(row)) for fetch_id, row in fetches.items()
    ]
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("headline_scrape_publish", on=("odd", "medium", "empty"))
def test_published_headlines_are_keyed_by_outlet(answer, folders, query, folder):
    expected = []
    for entry_key, source, text_fields in _expected_scraped_entries(folders[folder]):
        outlet = source.get("id")
        expected.append(
            (*entry_key, brute_force.or_default(outlet, "None"), outlet, *text_fields)
        )
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("scraped_article_publish")
def test_scraped_articles_get_unique_ids(answer, folders, query, folder):
    published = answer(query, folder)
    ids = published["article_id"].to_pylist()
    assert len(set(ids)) == len(ids) and all(
        re.fullmatch("[0-9a-f]{32}", i) for i in ids
    )
    expected = [
        (*entry_key, source.get("name", "N/A"), *text_fields)
        for entry_key, source, text_fields in _expected_scraped_entries(folders[folder])
    ]
    assert_same_rows(to_tuples(published.drop_columns("article_id")), expected)


def _parse_page(fetch: dict) -> tuple[str, int, str]:
    """Return the expected status, paragraph count and text for a page fetch.

    Regex parsing is sufficient for the test data, but not for arbitrary HTML.
    """
    if fetch["http_status"] is None or fetch["http_status"] > 399:
        error = fetch["error_text"] or ""
        return (
            "failed",
            0,
            f"Failed to retrieve article from {fetch['url']}. Error: {error}",
        )
    page = re.sub(
        r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "<x>", fetch["html"] or ""
    )
    article = re.search(r"(?is)<article\b[^>]*>(.*?)(?:</article>|\Z)", page)
    if not article:
        return "no_article", 0, "Article body not found."
    paragraphs = []
    for fragment in re.split(r"(?i)<p\b[^>]*>", article[1])[1:]:
        inner_html = re.split(r"(?i)</(?:p|div|section|blockquote)>", fragment)[0]
        nodes = re.split("<[^>]*>", inner_html)
        paragraphs.append("".join(html.unescape(node).strip() for node in nodes))
    return "ok", len(paragraphs), " ".join(paragraphs)


def _expected_scraped_entries(folder: str):
    latest_fetch_by_url = {
        row["url"]: row for row in brute_force.table(folder, "page_fetches")
    }
    for poll in brute_force.table(folder, "headline_polls"):
        body = (
            brute_force.parse_json_object(poll["body"])
            if poll["http_status"] == 200
            else None
        )
        entries = (body or {}).get("articles")
        for entry_no, entry in enumerate(entries if isinstance(entries, list) else []):
            if (
                isinstance(entry, dict)
                and "title" in entry
                and entry.get("url") is not None
            ):
                url = entry["url"]
                fetch = latest_fetch_by_url.get(
                    url, {"url": url, "http_status": None, "error_text": None}
                )
                text_fields = (
                    brute_force.as_text(entry["title"]),
                    url,
                    _parse_page(fetch)[2],
                )
                yield (poll["poll_id"], entry_no), entry.get(
                    "source"
                ) or {}, text_fields
