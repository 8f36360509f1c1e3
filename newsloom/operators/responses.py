"""Parse raw search and headline API responses and extract their article entries.

Both services return ``{"articles": [...]}``. An ``entry`` is one object from that array, parsed as
a map of strings to strings.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_contains_key,
    posexplode,
    posexplode_outer,
    size,
    to_json,
    when,
)

from newsloom.functions import json_text
from newsloom.functions.columns import let
from newsloom.functions.text import NOT_AVAILABLE
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import with_computed

# Maps each article column to its JSON key in a search entry.
SEARCH_KEYS = {
    "article_id": "articleId",
    "title": "title",
    "description": "description",
    "content": "content",
    "published_date": "pubDate",
    "url": "url",
}


def is_successful() -> Column:
    """Return whether the HTTP status is 200. The result is never null."""
    return col("http_status").eqNullSafe(200)


def with_entry_list(responses: DataFrame, any_status: bool = False) -> DataFrame:
    """Add ``entries``, the parsed articles array, with non-object elements replaced by null.

    The column is null if the body has no such array, or if the request failed and ``any_status``
    is false.
    """
    return with_computed(responses, entries=_entry_list(any_status))


def entry_count() -> Column:
    """Count the non-null elements of ``entries``."""
    return coalesce(array_size(array_compact("entries")), lit(0))


@cache
def failure_reason(any_status: bool = False) -> Column:
    """Return the reason ``entries`` is null or empty, or null if it has elements."""
    body_reason = when(size("entries") == 0, "empty").when(
        col("entries").isNull(),
        when(json_text.fields(col("body")).isNull(), "bad_body").otherwise("no_array"),
    )
    if any_status:
        return body_reason
    return (
        when(col("http_status").isNull(), "no_answer")
        .when(~is_successful(), concat(lit("http_"), col("http_status").cast("string")))
        .otherwise(body_reason)
    )


def entries(responses: DataFrame) -> DataFrame:
    """Return one row per ``entry`` in successful responses, with its array index ``entry_no``."""
    return explode_entries(with_entry_list(responses))


def explode_entries(parsed_responses: DataFrame) -> DataFrame:
    """Explode an already parsed ``entries`` column into one row per non-null entry."""
    passthrough_cols = parsed_responses.drop("body", "entries").columns
    exploded = parsed_responses.select(
        *passthrough_cols, posexplode("entries").alias("entry_no", "entry")
    )
    return exploded.filter(col("entry").isNotNull())


def validate_entries(
    responses: DataFrame,
    required_keys: Sequence[str] = (),
    filled: Sequence[str] = (),
    any_status: bool = False,
) -> DataFrame:
    """Explode responses like ``entries``, keeping invalid rows with a ``reason`` and ``raw`` text.

    An invalid row is emitted for each failed response, and for each element that is not an object,
    lacks one of ``required_keys`` or has a null or missing value for a key in ``filled``.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    is_failed = col("entries").isNull()
    exploded = (
        with_entry_list(responses, any_status)
        .filter(is_failed | (size("entries") > 0))
        .withColumns(
            {"reason": failure_reason(any_status), "raw": when(is_failed, col("body"))}
        )
        .select(
            *passthrough_cols,
            "reason",
            "raw",
            posexplode_outer("entries").alias("entry_no", "entry"),
        )
    )
    entry = col("entry")
    entry_error = coalesce(
        when(entry.isNull(), "not_object"),
        *[
            when(~map_contains_key(entry, key), f"missing_{key}")
            for key in required_keys
        ],
        *[when(entry[key].isNull(), f"missing_{key}") for key in filled],
    )
    return exploded.withColumns(
        {
            "reason": coalesce("reason", entry_error),
            "raw": coalesce("raw", when(entry_error.isNotNull(), to_json(entry))),
        }
    )


@cache
def source_field(key: str, default: str | None = NOT_AVAILABLE) -> Column:
    """Return a field of the entry's ``source``, or ``default`` if absent. Nulls are preserved."""
    return let(
        json_text.fields(col("entry")["source"]),
        lambda source: when(map_contains_key(source, key), source[key]).otherwise(
            default
        ),
    )


def article_columns() -> dict[str, Column]:
    """Return the expressions that extract the seven article columns from a search ``entry``."""
    mapped_cols = {column: col("entry")[key] for column, key in SEARCH_KEYS.items()}
    return {**mapped_cols, "source_domain": source_field("domain")}


def responses_for_job(
    responses: DataFrame, requests: DataFrame, job_name: str
) -> DataFrame:
    """Filter search responses to those requested by the given job."""
    job_requests = requests.filter(col("job_name") == job_name).select("request_id")
    return lookup_join(responses, job_requests, ["request_id"], "response_id")


def failure_report(
    responses: DataFrame, group_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Report the count, share and time range of responses without articles by group and reason."""
    outcomes = (
        with_computed(with_entry_list(responses), reason=failure_reason())
        .groupBy(*group_cols, "reason")
        .agg(
            count("*").alias("responses"),
            F.min(timestamp_col).alias("first_at"),
            F.max(timestamp_col).alias("last_at"),
        )
    )
    share = col("responses") / F.sum("responses").over(Window.partitionBy(*group_cols))
    return outcomes.select(
        *group_cols, "reason", "responses", share.alias("share"), "first_at", "last_at"
    ).filter(col("reason").isNotNull())


@cache
def _entry_list(any_status: bool) -> Column:
    body = col("body") if any_status else when(is_successful(), col("body"))
    return json_text.parse_object_array(body, "articles")
