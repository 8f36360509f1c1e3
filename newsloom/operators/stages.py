"""Helpers for tuning parallelism and avoiding redundant evaluation of expensive per-row work."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

# Sorting this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def task_count_for_rows(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return ``task_count``, increased if needed to average at most ``rows_per_task`` rows."""
    return max(task_count(spark), math.ceil(rows / rows_per_task))


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core, skipping the shuffle if there are already enough."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    After ``withColumns``, Catalyst inlines a column's expression into every filter on it. A filter
    cannot be pushed below the generator that produces its column, so a generator is used as a
    predicate pushdown barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(F.struct(*columns)))
    )


def with_computed_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row as in ``with_computed``."""
    return rows.withColumn("_struct", struct).select(
        *rows.columns, inline(array("_struct"))
    )


def file_column() -> Column:
    """Return each row's source file path. Select it from a scan to enable ``prune_files``."""
    return col("_metadata.file_path").alias("_file")


def prune_files(filtered_rows: DataFrame) -> DataFrame:
    """Restrict a large scan with a selective filter to the files that contain matching rows.

    A first pass finds those files by reading only the filter columns. The collected list is no
    larger than the file index Spark already keeps for the table. Input without ``file_column`` is
    returned unchanged.
    """
    if "_file" not in filtered_rows.columns:
        return filtered_rows
    file_paths = [
        row["_file"] for row in filtered_rows.select("_file").distinct().collect()
    ]
    return filtered_rows.filter(col("_file").isin(file_paths)).drop("_file")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several outputs, and unpersist it on exit.

    Partitions lost to an executor failure are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
