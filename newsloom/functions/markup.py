"""Extract article paragraphs from HTML pages.

Regular expressions cannot handle unclosed elements or the full set of HTML entities, so this module
runs the standard library's HTML parser on Arrow batches.
"""

from collections import Counter
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

# HTML elements that have no end tag, and those whose content is not visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(["script", "style"])

# Stack placeholder for a paragraph implicitly closed by the next one. Never matches a real tag.
_CLOSED_MARKER = ""


class _StopParsing(Exception):
    """Raised to stop parsing early when the rest of the page is not needed."""


class _FirstArticleParser(HTMLParser):
    """Collects the text nodes of each ``p`` inside the first ``article``."""

    def __init__(self) -> None:
        super().__init__()
        self.paragraphs: list[list[str]] | None = None
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._article_depth = 0
        self._paragraph_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_text_node()
        if tag in _VOID_TAGS:
            return
        if tag == "p" and self._paragraph_depth:
            # Close only the paragraph. Elements opened inside it stay open until their end tags.
            self._open[self._paragraph_depth - 1] = _CLOSED_MARKER
            self._open_counts.update({"p": -1, _CLOSED_MARKER: 1})
        self._open.append(tag)
        self._open_counts[tag] += 1
        if tag == "article" and self.paragraphs is None:
            self.paragraphs, self._article_depth = [], len(self._open)
        elif tag == "p" and self.paragraphs is not None:
            self.paragraphs.append([""])
            self._paragraph_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        self._end_text_node()
        if not self._open_counts[tag] or (tag == "p" and not self._paragraph_depth):
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
        if len(self._open) < self._paragraph_depth:
            self._paragraph_depth = 0
        if len(self._open) < self._article_depth:
            raise _StopParsing

    def handle_data(self, data: str) -> None:
        if self._paragraph_depth and self._open[-1] not in _NON_TEXT_TAGS:
            self.paragraphs[-1][-1] += data

    def parse_html_declaration(self, start: int) -> int:
        """Treat a malformed ``<![`` section as a comment, as browsers do; the base class raises."""
        try:
            return super().parse_html_declaration(start)
        except AssertionError:
            return self.parse_bogus_comment(start)

    def _end_text_node(self, markup: str = "") -> None:
        if self._paragraph_depth:
            self.paragraphs[-1].append("")

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_text_node


def _extract_paragraphs(html: str | None) -> list[str] | None:
    if html is None:
        return None
    parser = _FirstArticleParser()
    with suppress(_StopParsing):
        parser.feed(html)
        parser.close()
    if parser.paragraphs is None:
        return None
    return ["".join(node.strip() for node in nodes) for nodes in parser.paragraphs]


def _extract_paragraphs_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_paragraphs(html) for html in pages.to_pylist()], pa.list_(pa.string())
    )


def article_paragraphs(html: Column) -> Column:
    """Return the text of each ``p`` in the first ``article``, or null if there is no article.

    Each paragraph's text nodes are entity-decoded, stripped and concatenated. An unclosed paragraph
    ends at the next ``p`` or when its parent closes. Comments and scripts are ignored. Pages that
    do not contain ``<article`` are nulled in the JVM, so their HTML is never sent to Python.
    """
    candidate_html = when(html.rlike("(?i)<article"), html)
    return arrow_udf(_extract_paragraphs_batch, "array<string>")(candidate_html)
