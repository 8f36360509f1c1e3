"""Quarantine for invalid input records, so that none are dropped silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from newsloom.storage.batch_folder import BatchFolder

SCHEMA = "source_id bigint, place int, reason string, raw binary"


def quarantine_folder(path: str) -> BatchFolder:
    return BatchFolder(path, SCHEMA)


def rejected(
    df: DataFrame, source_id_col: str, raw: Column, position_col: str | None = None
):
    """Return rows with a rejection ``reason``, with their source record's id and position in it."""
    return df.filter(col("reason").isNotNull()).select(
        col(source_id_col).alias("source_id"),
        (col(position_col) if position_col else lit(None)).cast("int").alias("place"),
        "reason",
        raw.cast("binary").alias("raw"),
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return rows with no rejection ``reason``."""
    return df.filter(col("reason").isNull()).drop("reason")
