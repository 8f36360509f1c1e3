"""Shared operator utilities for handling document ids and passing size-bounded batches to NumPy."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom.llm.ragged import find_runs
from newsloom.storage.scratch import materialize

BATCH_SLICE_BYTES = 2 << 20

# Rough estimate used only for partition sizing, which tolerates even texts of one-letter words.
_BYTES_PER_WORD = 6

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Deduplicate by ``id_col``, keeping the row with the greatest ``order_col``.

    All rows with a null id are kept. The ids are checked for duplicates first, to avoid shuffling
    the full table in the common case where there are none.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    struct_df = non_null_df.select(struct("*").alias("row"))
    sort_key = struct(col("row")[order_col], xxhash64(col("row").cast("string")))
    deduplicated_df = struct_df.groupBy(col("row")[id_col]).agg(
        max_by("row", sort_key).alias("row")
    )
    return deduplicated_df.select("row.*").union(df.filter(col(id_col).isNull()))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull())


def estimate_word_count(docs: DataFrame) -> int:
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash to use in place of large values when only equality matters."""
    return array(*[xxhash64(lit(seed), *cols) for seed in (1, 2)])


def sort_partitions(texts: DataFrame) -> DataFrame:
    """Sort each partition by ``doc_id`` so that a retried task produces identical batch slices.

    This is required when a record's target partition depends on the other records in its slice.
    """
    return texts.sortWithinPartitions("doc_id")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def materialize_and_free_shuffles(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, purpose)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package."""

    class PickleByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(PickleByValue())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = BATCH_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``size`` bytes, or list elements, of ``column``.

    Processing a text takes many times its size in memory, so a row limit does not bound memory use.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_fn(values).fill_null(0).to_numpy()
        for start, num_rows in zip(
            *find_runs(np.cumsum(lengths, dtype=np.int64) // size)
        ):
            yield batch.slice(start, num_rows)


def with_derived_columns(
    df: DataFrame,
    source_cols: Sequence[Column | str],
    derive_fn: Callable[..., Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``derive_fn`` to ``source_cols``.

    ``derive_fn`` is called on batch slices sized by the first source column. Its outputs replace
    input columns of the same names. No shuffle is required.
    """
    derived_schema = StructType.fromDDL(schema)
    source_exprs = {
        unique_column_name(df, f"_source{i}"): (
            col(source) if isinstance(source, str) else source
        )
        for i, source in enumerate(source_cols)
    }
    input_df = df.withColumns(source_exprs).drop(*derived_schema.names)
    num_sources = len(source_cols)
    # Rename columns by position, because mapInArrow does not support names that contain dots.
    renamed_df = input_df.toDF(*[f"_{i}" for i in range(len(input_df.columns))])
    output_schema = StructType(
        renamed_df.schema.fields[:-num_sources] + derived_schema.fields
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, -num_sources):
            passthrough_arrays = batch.columns[:-num_sources]
            source_arrays = batch.columns[-num_sources:]
            yield pa.record_batch(
                [*passthrough_arrays, *derive_fn(*source_arrays)], output_schema.names
            )

    return renamed_df.mapInArrow(append_columns, output_schema).toDF(
        *input_df.columns[:-num_sources], *derived_schema.names
    )
