"""Auxiliary tables for the archive: each article's current version and its LSH buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from newsloom.functions import json_text
from newsloom.functions.ids import digest
from newsloom.operators.copies import get_first_record_per_bucket
from newsloom.operators.ranking import last_per_key
from newsloom.storage.key_order import sort_by_key_hash
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder

_VERSION_SCHEMA = (
    "article_id string, version binary, record_id bigint, title string, content string, "
    "url string, source_domain string, deliveries bigint, first_ingested_at timestamp_ntz"
)


def merge_deliveries(
    records: DataFrame, table: str, set_aside: str, load_id: str
) -> None:
    """Upsert one load of records. Loads may arrive in any order; a repeated ``load_id`` is skipped."""
    validated_df = records.withColumn(
        "reason", when(col("article_id").isNull(), "missing_id")
    )
    record_json = json_text.encode({name: name for name in records.columns})
    quarantine_folder(set_aside).append(
        rejected(validated_df, "record_id", record_json), load_id
    )
    deliveries_df = accepted(validated_df).select(
        "article_id",
        digest(json_text.encode({"title": "title", "content": "content"})).alias(
            "version"
        ),
        "record_id",
        "title",
        "content",
        "url",
        "source_domain",
        lit(1).alias("deliveries"),
        col("ingested_at").alias("first_ingested_at"),
    )
    _version_table(table).upsert(deliveries_df, load_id)


def read_current_articles(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest record for each article, with its delivery and distinct version counts."""
    return last_per_key(
        _version_table(table).read(spark).drop("version"),
        ["article_id"],
        "record_id",
        deliveries=F.sum("deliveries"),
        versions=count("*"),
        first_ingested_at=F.min("first_ingested_at"),
    )


def write_bucket_table(articles: DataFrame, table: str) -> None:
    """Write the bucket lookup table used to match incoming articles to similar archived ones."""
    sort_by_key_hash(
        get_first_record_per_bucket(articles), ["bucket"], across_files=True
    ).write.parquet(table)


def _version_table(path: str) -> KeyedTable:
    """Return the table keyed by article and version, so no row stores a full version history."""

    def merge(deliveries_df: DataFrame) -> DataFrame:
        return last_per_key(
            deliveries_df,
            ["article_id", "version"],
            "record_id",
            deliveries=F.sum("deliveries"),
            first_ingested_at=F.min("first_ingested_at"),
        )

    return KeyedTable(path, _VERSION_SCHEMA, merge)
