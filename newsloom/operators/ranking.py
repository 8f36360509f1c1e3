"""Select the first, last or top-N rows per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

# Each group's candidates are spread over this many salt buckets before the final ranking.
_SALT_BUCKETS = 256


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggs: Column
):
    """Return the row with the highest ``order_by`` per key, plus aggregates over the key's rows."""
    return _select_per_key(max_by, df, keys, order_by, aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggs: Column
):
    """Return the row with the lowest ``order_by`` per key, plus aggregates over the key's rows."""
    return _select_per_key(min_by, df, keys, order_by, aggs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group of any size, with a 1-based rank in ``place``.

    Each input task keeps only its local top rows. These are reduced within a few hundred salt
    buckets before the final ranking. ``order_by`` must not produce ties.
    """
    salted = df.withColumn("_heat", spark_partition_id() % _SALT_BUCKETS)
    candidates = top_per_small_group(salted, [*keys, "_heat"], order_by, n).drop(
        "_heat", "place"
    )
    return top_per_small_group(candidates, keys, order_by, n)


def top_per_small_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Like ``top_per_group``, but with a single shuffle, for groups of known bounded size."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _select_per_key(
    selector, df: DataFrame, keys: Sequence[str], order_by: Column | str, aggs
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    aggregated = df.groupBy(*keys).agg(
        selector(struct(*value_cols), order_by).alias("_row"),
        *[agg.alias(name) for name, agg in aggs.items()],
    )
    return aggregated.select(*keys, "_row.*", *aggs)
