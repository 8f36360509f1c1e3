"""Article archive queries: ingestion delays, versions, distinct counts and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from newsloom.functions.dates import seconds_between, utc_moment
from newsloom.jobs import archive
from newsloom.operators import keywords, summaries, tone
from newsloom.plans.inputs import read_article_texts, load_lexicon, with_report_columns
from newsloom.sources.tables import read_table
from newsloom.storage.scratch import new_output_folder, output_folder, write_table
from newsloom.streaming.replay import DEFAULT_NUM_WAVES, assign_wave_number


def article_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's publication time in UTC and its ingestion delay in whole seconds.

    Dates that are not strict ISO 8601 yield nulls rather than being parsed leniently. A negative
    delay indicates a future-dated record.
    """
    articles = read_table(spark, data_dir, "articles")
    parsed = articles.withColumn("published_at", utc_moment(col("published_date")))
    delay = floor(seconds_between(col("published_at"), col("ingested_at"))).cast("long")
    return parsed.select("record_id", "published_at", delay.alias("delay_seconds"))


def article_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = DEFAULT_NUM_WAVES,
    output: str | None = None,
) -> DataFrame:
    """Upsert the archive in batches and return the latest version of each article.

    The latest version has the highest ``record_id``. ``deliveries`` counts an article's records and
    ``versions`` its distinct title/content pairs. Records without an article ID are quarantined.
    """
    output = new_output_folder(spark, output, "current")
    articles = read_table(spark, data_dir, "articles")
    table_path = f"{output}/articles"
    batch_col = assign_wave_number(articles, num_batches)
    for batch_id in range(num_batches):
        batch = articles.filter(batch_col == batch_id)
        archive.merge_deliveries(
            batch, table_path, f"{output}/set_aside", f"load{batch_id}"
        )
    return archive.read_current_articles(spark, table_path)


def approx_distinct_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct articles and URLs per source from daily sketches.

    The sketches are persisted, so any date range can be counted later without rescanning the
    archive. The standard error is under 1%.
    """
    daily = summaries.daily_source_summaries(read_table(spark, data_dir, "articles"))
    stored = write_table(daily, f"{output_folder(spark, output, 'sketches')}/daily")
    return summaries.merge_source_summaries(stored)


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that changed an article's title or content, with the change in sentiment.

    Each record is compared with the previous record for the same ``article_id``.
    """
    articles = read_article_texts(spark, data_dir).filter(col("article_id").isNotNull())
    return tone.revisions(load_lexicon(spark, data_dir).score(articles, "content"))


def trending_title_terms(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each day's trending title terms relative to the preceding week.

    Terms are ranked by ``surprise``, which measures how far their title count exceeds the expected
    count, so consistently common words do not appear.
    """
    articles = with_report_columns(read_article_texts(spark, data_dir))
    return keywords.trending_terms(articles, "ingest_day", "title", top_n)
