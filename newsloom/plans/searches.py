"""Ingestion and reporting queries for saved searches and their landed responses."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from newsloom.jobs import publishing
from newsloom.operators import requests, responses
from newsloom.operators.messages import ARTICLES
from newsloom.plans.inputs import read_article_texts, landed, load_lexicon
from newsloom.sources.tables import tables_fingerprint, read_table, read_texts
from newsloom.sources.topics import FolderTopic, header
from newsloom.storage.scratch import new_output_folder, output_folder, scratch_folder
from newsloom.streaming.chain import SearchPipeline, search_to_index


def topic_search_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish topic search results as seven-field article records and return them.

    Only HTTP 200 responses are accepted, and each entry must have ``title`` and ``url`` keys, whose
    values may be null. Everything else is quarantined. Articles are not deduplicated across
    searches.
    """
    output = output_folder(spark, output, "ingest")
    topic = FolderTopic(f"{output}/articles")
    publishing.ingest_topic_searches(
        spark,
        responses=landed(spark, data_dir, "search_responses").path,
        requests=read_table(spark, data_dir, "search_requests"),
        target=topic,
        set_aside=f"{output}/set_aside",
        load_id=tables_fingerprint(
            spark, data_dir, "search_responses", "search_requests"
        ),
    )
    return _read_published(spark, topic, publishing.TOPIC_SEARCHES)


def weekly_search_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out complete weekly search records to two topics and return the contents of both.

    The sampling and hashing consumers each get their own copy. Any parseable body is accepted
    regardless of HTTP status, but entries missing any of the six required keys are quarantined.
    """
    output, config = output_folder(spark, output, "ingest"), publishing.WEEKLY_SEARCHES
    topics = {name: FolderTopic(f"{output}/{name}") for name in ("sampling", "hashing")}
    publishing.fan_out_weekly_searches(
        spark,
        responses=landed(spark, data_dir, "search_responses").path,
        requests=read_table(spark, data_dir, "search_requests"),
        set_aside=f"{output}/set_aside",
        load_id=tables_fingerprint(
            spark, data_dir, "search_responses", "search_requests"
        ),
        **topics,
    )
    published_dfs = (
        _read_published(spark, topic, config).select(lit(name).alias("topic"), "*")
        for name, topic in topics.items()
    )
    return reduce(DataFrame.union, published_dfs)


def search_to_index_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all search responses through the full pipeline and return the resulting news index.

    Responses become article messages, scored messages, documents and finally index entries. The
    index keeps the latest delivery of each article, with the delivery count in ``deliveries``.
    """
    output = new_output_folder(spark, output, "chain")
    pipeline = SearchPipeline(spark, output, scratch_folder(spark, "progress"))
    responses_path = landed(spark, data_dir, "search_responses").path
    search_to_index(
        spark,
        responses_path,
        load_lexicon(spark, data_dir),
        pipeline.output,
        pipeline.checkpoint,
    )
    return pipeline.index.read(spark).drop(*publishing.LINEAGE_HEADERS)


def request_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved search's URL into typed filters and find the first request with that URL.

    A request whose ``first_request_id`` differs from its own ID is a duplicate and can be dropped.
    """
    conditions_df = requests.request_conditions(
        read_table(spark, data_dir, "search_requests")
    )
    return requests.with_first_request(conditions_df).drop("job_name", "request_url")


def request_article_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved search against the article archive.

    There is one row per request and matching record, which previews a search's results without
    calling the API. A record must contain any one quoted phrase or, for an unquoted query, all of
    its words. Matching is case-insensitive.
    """
    return requests.match_articles(
        read_table(spark, data_dir, "search_requests"),
        read_article_texts(spark, data_dir),
        read_table(spark, data_dir, "outlets"),
    )


def request_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles returned by each saved search, with a running total per job.

    Requests with no responses are included with zero counts.
    """
    return requests.running_totals(
        read_table(spark, data_dir, "search_requests"),
        read_texts(spark, data_dir, "search_responses"),
    )


def request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of saved searches with overlapping results.

    ``jaccard`` is the Jaccard similarity of their article ID sets. A value near 1 means that one of
    the two searches is redundant.
    """
    return requests.request_overlaps(read_texts(spark, data_dir, "search_responses"))


def failed_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize searches and country polls that returned no articles, with counts and time ranges.

    The failure reasons are 'no_answer', 'http_<status>', 'bad_body', 'no_array' and 'empty'.
    ``share`` is each reason's fraction of all responses for the same search or country.
    """

    def read_responses(
        feed_name: str, table: str, subject_col, timestamp_col: str
    ) -> DataFrame:
        metadata_cols = [
            lit(feed_name).alias("feed"),
            subject_col.alias("subject"),
            col(timestamp_col).alias("at"),
        ]
        return read_texts(spark, data_dir, table).select(
            *metadata_cols, "http_status", "body"
        )

    searches_df = read_responses(
        "search", "search_responses", col("request_id").cast("string"), "fetched_at"
    )
    polls_df = read_responses(
        "headlines", "headline_polls", upper("country"), "polled_at"
    )
    return responses.failure_report(
        searches_df.union(polls_df), ["feed", "subject"], "at"
    )


def _read_published(
    spark: SparkSession, topic: FolderTopic, config: publishing.SearchIngestConfig
) -> DataFrame:
    lineage_cols = [header("response_id", "long"), header("entry_no", "int")]
    return ARTICLES.decode(topic.read(spark), *config.columns).select(
        *lineage_cols, *config.columns
    )
