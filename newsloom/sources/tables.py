"""Schemas and readers for the raw archive tables, stored as ``<data_dir>/<name>.parquet``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from newsloom.operators.stages import repartition_small_scan

_MESSAGES = "message_id bigint, partition_no int, sent_at timestamp_ntz, msg_key binary, msg_value binary"
_BULK_LINES = "batch_id bigint, line_no int, line_text string"
EXPORTS = "export_id bigint, exported_at timestamp_ntz, doc string"

# The first column of each table identifies a row and defines arrival order.
SCHEMAS = {
    "articles": (
        "record_id bigint, ingested_at timestamp_ntz, article_id string, title string, "
        "description string, content string, published_date string, url string, "
        "source_domain string, lang string, category string, topics array<string>, reprint boolean"
    ),
    "search_requests": "request_id bigint, job_name string, request_url string",
    "search_responses": (
        "response_id bigint, request_id bigint, fetched_at timestamp_ntz, http_status int, "
        "body string"
    ),
    "headline_polls": (
        "poll_id bigint, country string, polled_at timestamp_ntz, http_status int, body string"
    ),
    "page_fetches": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, "
        "error_text string, html string"
    ),
    "article_messages": _MESSAGES,
    "headline_messages": _MESSAGES,
    "news_docs": EXPORTS,
    "film_docs": EXPORTS,
    "bulk_lines": _BULK_LINES,
    "attachment_lines": _BULK_LINES,
    "outlets": "source_domain string, outlet_name string, country string, source_group string",
    "polarity_words": "word string, polarity decimal(3,2)",
    "sentiment_model": "term string, polarity decimal(3,2), factor decimal(3,2)",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small scans to parallelize expensive per-row processing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def tables_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the tables' file paths, sizes and modification times."""
    file_hash = xxhash64(
        *[f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")]
    )
    hash_dfs = [
        read_table(spark, data_dir, name).select(file_hash.alias("file"))
        for name in names
    ]
    (fingerprint,) = (
        reduce(DataFrame.union, hash_dfs).distinct().agg(bit_xor("file")).first()
    )
    return f"files-{(fingerprint or 0) % 2**64:016x}"
