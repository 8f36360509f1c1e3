"""Parse exported documents and build their search index payloads."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    lit,
    struct,
    when,
)

from newsloom.functions import extended_json, json_text
from newsloom.functions.columns import or_default
from newsloom.functions.ids import digest
from newsloom.functions.text import NOT_AVAILABLE, UNSCORED
from newsloom.operators.history import id_block, with_preceding_aggregates
from newsloom.operators.ranking import last_per_key
from newsloom.operators.stages import with_computed
from newsloom.storage.scratch import materialize
from newsloom.storage.set_aside import accepted

# Payload flags that enable processing steps at index time.
FLAGS = EXTRACT_BINARY, REDUCE_WHITESPACE, RUN_INFERENCE = (
    "_extract_binary_content",
    "_reduce_whitespace",
    "_run_ml_inference",
)
_FLAG_SCHEMA = ", ".join(f"{flag} boolean" for flag in FLAGS)

# Maps column names to payload keys where the two differ.
PAYLOAD_KEYS = {"article_id": "articleID"}


@dataclass(frozen=True)
class DocumentKind:
    """Defines how a collection's document ids and payloads are derived from ``fields``."""

    index_name: str
    doc_id: Callable[[], Column]
    payload: Callable[[], dict[str, Column]]
    payload_schema: str

    def check(self, exports: DataFrame) -> DataFrame:
        """Add ``fields``, ``doc_id`` and a rejection ``reason`` if the line cannot be indexed."""
        parsed = with_computed(exports, fields=json_text.typed_fields_of("doc"))
        reason = when(col("fields").isNull(), "unreadable").when(
            col("doc_id").isNull(), "missing_id"
        )
        return with_computed(parsed, doc_id=self.doc_id()).withColumn("reason", reason)

    def versions(self, validated: DataFrame, *columns: str) -> DataFrame:
        """Select ``doc_id``, ``export_id`` and payload columns (default: all) from valid lines."""
        payload = self.payload()
        payload_cols = [payload[name].alias(name) for name in columns or payload]
        return accepted(validated).select("doc_id", "export_id", *payload_cols)

    def current(self, exports: DataFrame, *columns: str) -> DataFrame:
        """Return the index state after all exports: the latest version of each document."""
        return get_latest_versions(self.versions(self.check(exports), *columns))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest ``export_id`` per document. Fields are not merged."""
    return last_per_key(versions, ["doc_id"], "export_id")


def _get_field(key: str) -> Column:
    return col("fields")[key]


@cache
def _document_id() -> Column:
    return extended_json.parse_id(_get_field("_id"))


@cache
def _article_id() -> Column:
    return coalesce(
        extended_json.parse_id(_get_field("articleID")), _get_field("articleID")["text"]
    )


def _default_flags() -> dict[str, Column]:
    return {flag: lit(True) for flag in FLAGS}


def _film_payload() -> dict[str, Column]:
    writers = _get_field("writers")
    return {
        "title": json_text.text_if_type(_get_field("title"), "string"),
        "author": when(writers.isNull(), array()).otherwise(
            extended_json.parse_string_array(writers)
        ),
        "release_date": extended_json.parse_date_string(_get_field("released")),
        "runtime": extended_json.parse_integer(_get_field("runtime")),
        "genres": extended_json.parse_string_array(_get_field("genres")),
        "plot": json_text.text_if_type(_get_field("plot"), "string"),
        "fullplot": json_text.text_if_type(_get_field("fullplot"), "string"),
        **_default_flags(),
    }


@cache
def _news_payload() -> dict[str, Column]:
    passthrough_keys = ("source", "title", "content", "sentiment_feedback")
    return {
        "article_id": col("doc_id"),
        **{key: _get_field(key)["text"] for key in passthrough_keys},
        "sentiment": extended_json.parse_finite_number(_get_field("sentiment")),
        **_default_flags(),
    }


FILMS = DocumentKind(
    "demo",
    _document_id,
    _film_payload,
    "title string, author array<string>, release_date string, runtime int, genres array<string>, "
    f"plot string, fullplot string, {_FLAG_SCHEMA}",
)
NEWS = DocumentKind(
    "news",
    _article_id,
    _news_payload,
    "article_id string, source string, title string, content string, sentiment_feedback string, "
    f"sentiment double, {_FLAG_SCHEMA}",
)
UNCHANGED = DocumentKind(
    "demo", _document_id, lambda: {"doc": col("doc")}, "doc string"
)
KINDS = {"news": NEWS, "films": FILMS, "unchanged": UNCHANGED}


def news_with_string_content(exports: DataFrame) -> DataFrame:
    """Return the labels and ``content`` (null unless a JSON string) of current news documents."""

    def build_payload() -> dict[str, Column]:
        return {
            **_news_payload(),
            "content": json_text.text_if_type(_get_field("content"), "string"),
        }

    kind = replace(NEWS, payload=build_payload)
    return kind.current(exports, "content", "sentiment_feedback", "sentiment")


def normalise_fields(exports: DataFrame) -> DataFrame:
    """Explode each parseable document into one row per top-level key, with its value normalised."""
    passthrough_cols = [name for name in exports.columns if name != "doc"]
    fields = explode(json_text.typed_fields_of("doc")).alias("field_name", "value")
    exploded = exports.select(*passthrough_cols, fields)
    normalised = with_computed(
        exploded, plain=extended_json.normalise_value(col("value"))
    )
    return normalised.select(*passthrough_cols, "field_name", "plain.*")


def changes(exports: DataFrame) -> DataFrame:
    """Build a versioned change log of exports that differ from the document's previous export.

    Exports are compared by digest and in blocks, so a frequently exported document is neither
    shuffled in full nor sorted in a single task.
    """
    lines = accepted(UNCHANGED.check(exports))
    lines = materialize(
        lines.select("export_id", "doc_id", digest("doc").alias("state")), "lines"
    )
    window_args = (["doc_id"], ["export_id"], id_block("export_id"))
    lagged = with_preceding_aggregates(
        lines, *window_args, before=(F.max, struct("export_id", "state"))
    )
    changed = lagged.filter(~col("state").eqNullSafe(col("before.state")))
    versioned = with_preceding_aggregates(
        changed.select("export_id", "doc_id"),
        *window_args,
        earlier=(F.sum, lit(1)),
        previous_export_id=(F.max, col("export_id")),
    )
    return versioned.join(exports.select("export_id", "doc"), "export_id").select(
        "export_id",
        "doc_id",
        when(col("earlier").isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        coalesce(col("earlier") + 1, lit(1)).cast("int").alias("version_no"),
        "previous_export_id",
        "doc",
    )


def fill_missing_report_groups(news: DataFrame) -> DataFrame:
    """Fill null ``source`` and ``sentiment_feedback`` values with placeholder labels."""
    return news.fillna({"source": NOT_AVAILABLE, "sentiment_feedback": UNSCORED})


def compute_dashboard_metrics(news: DataFrame) -> DataFrame:
    """Compute counts and sentiment statistics by source and class, by each alone, and overall."""
    grains = array(*map(lit, ["source_class", "source", "class", "total"]))
    metrics = (
        fill_missing_report_groups(news)
        .cube("source", "sentiment_feedback")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            count("*").alias("docs"),
            count("sentiment").alias("scored"),
            avg("sentiment").alias("mean_sentiment"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
        )
    )
    group_cols = [
        or_default(name, "*").alias(name) for name in ("source", "sentiment_feedback")
    ]
    return metrics.select("grain", *group_cols, *metrics.columns[3:])
