"""Row numbering and running aggregates over ordered data that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from newsloom.operators.skew import Aggregate
from newsloom.storage.scratch import materialize

_ID_BLOCK_BITS = 18


def id_block(id_col: Column | str) -> Column:
    """Map a unique id to an order-preserving block number, with at most 262,144 rows per block."""
    return shiftright(id_col, _ID_BLOCK_BITS)


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size, regardless of gaps in ``order``.

    ``block`` increases with the sort order. The input is read twice, and each query recomputes the
    block boundaries.
    """
    return df.repartitionByRange(*order).withColumn("block", spark_partition_id())


def numbered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``turn``, the zero-based row number by ``order``, and ``age``, the count of later rows."""
    partitioned = assign_range_blocks(df, order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumn("turn", monotonically_increasing_id()), "numbered"
    )
    block_stats = partitioned.groupBy("block").agg(
        count("*").alias("rows"), F.max("turn").alias("last")
    )
    # These global windows process only one row per input partition.
    offsets = block_stats.select(
        "block",
        (F.sum("rows").over(Window.orderBy("block")) - 1 - col("last")).alias("shift"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    row_number = col("turn") + col("shift")
    return partitioned.join(broadcast(offsets), "block").select(
        *df.columns,
        row_number.alias("turn"),
        (col("total") - 1 - row_number).alias("age"),
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregations: tuple[Aggregate, Column],
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key, or null if there are none.

    Each aggregation pairs ``F.sum``, ``F.min`` or ``F.max`` with a column. The maximum of a struct
    that starts with the order columns is the previous row, so this can also emulate ``lag``.

    ``block`` splits each key's rows into contiguous blocks and must be non-decreasing in ``order``.
    Rows are sorted only within their block; the per-key window processes one row per block. Keys
    must not be null. The input is read twice.
    """
    block_keys = [*keys, "_block"]
    blocked = df.withColumn("_block", block)
    block_window = _preceding_rows_window(keys, ["_block"])
    row_window = _preceding_rows_window(block_keys, order)

    block_aggs = blocked.groupBy(*block_keys).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    block_aggs = block_aggs.withColumns(
        {
            name: agg_fn(name).over(block_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return (
        blocked.join(block_aggs, block_keys)
        .withColumns(
            {
                name: _merge_aggregates(
                    agg_fn, col(name), agg_fn(value).over(row_window)
                )
                for name, (agg_fn, value) in aggregations.items()
            }
        )
        .drop("_block")
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_aggregates(
    agg_fn: Aggregate, before_block: Column, in_block: Column
) -> Column:
    if agg_fn is F.max:
        return greatest(before_block, in_block)
    if agg_fn is F.min:
        return least(before_block, in_block)
    if agg_fn is F.sum:
        return coalesce(before_block + in_block, before_block, in_block)
    raise ValueError("a summary of earlier rows is F.sum, F.min or F.max")
