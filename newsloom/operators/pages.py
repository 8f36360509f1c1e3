"""Extract article text from fetched web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from newsloom.functions import urls
from newsloom.functions.columns import or_default
from newsloom.functions.markup import article_paragraphs
from newsloom.operators.skew import lookup_join

# Placeholders used when an article's content is unavailable.
NO_ARTICLE_TEXT = "Article body not found."
FAILURE_TEXT = "Failed to retrieve article from %s. Error: %s"

OUTCOMES = FAILED, NO_ARTICLE, OK = "failed", "no_article", "ok"


def is_boilerplate(content: str) -> Column:
    """Check whether the content is placeholder text, which repeats across unrelated articles."""
    text = or_default(content, "")
    return (text == NO_ARTICLE_TEXT) | text.startswith(FAILURE_TEXT.partition("%")[0])


def extract_page_texts(fetches: DataFrame) -> DataFrame:
    """Return each distinct fetch with its ``outcome``, number of ``paragraphs`` and ``content``.

    Rows are deduplicated after extraction so the raw HTML is never shuffled.
    """
    return extract_text(fetches).distinct()


def outcomes_by_host(fetches: DataFrame) -> DataFrame:
    """Count fetches by outcome and compute the success rate for each host."""
    outcomes = extract_text(fetches).select("fetch_id", "url", "outcome").distinct()
    url_counts = outcomes.groupBy("url").agg(
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
    )
    total_fetches = F.sum(col(FAILED) + col(NO_ARTICLE) + col(OK))
    return url_counts.groupBy(urls.host("url").alias("host")).agg(
        total_fetches.alias("fetches"),
        count("*").alias("urls"),
        F.sum(FAILED).alias("failed"),
        F.sum(NO_ARTICLE).alias("no_article"),
        F.sum(OK).alias("with_article"),
        (F.sum(OK) / total_fetches).alias("success_rate"),
    )


def with_page_text(df: DataFrame, texts: DataFrame, salt_by: Column | str) -> DataFrame:
    """Left join ``content`` from ``texts`` on ``url``, defaulting to the failure placeholder."""
    joined = lookup_join(df, texts.select("url", "content"), ["url"], salt_by, "left")
    fallback_text = format_string(FAILURE_TEXT, "url", lit(""))
    return joined.withColumn("content", coalesce("content", fallback_text))


def extract_text(fetches: DataFrame) -> DataFrame:
    """Like ``extract_page_texts``, but without deduplication."""
    is_success = coalesce(col("http_status") < 400, lit(False))
    parsed = fetches.withColumn(
        "found", article_paragraphs(when(is_success, col("html")))
    )
    outcome = (
        when(~is_success, FAILED).when(col("found").isNull(), NO_ARTICLE).otherwise(OK)
    )
    failure_text = format_string(FAILURE_TEXT, "url", or_default("error_text", ""))
    article_text = or_default(array_join("found", " "), NO_ARTICLE_TEXT)
    return parsed.select(
        "fetch_id",
        "url",
        outcome.alias("outcome"),
        coalesce(array_size("found"), lit(0)).alias("paragraphs"),
        when(is_success, article_text).otherwise(failure_text).alias("content"),
    )
