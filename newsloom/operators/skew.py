"""Joins and group aggregations that handle data skew through broadcasting and key salting."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from newsloom.functions.ids import random_int_below
from newsloom.operators.stages import task_count
from newsloom.storage.scratch import materialize

Aggregate = Callable[[Column | str], Column]

_BYTES_PER_VALUE = 16
_MAX_HOT_KEYS = 10_000


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated uncompressed size against the broadcast threshold. Runs a Spark job."""
    limit = broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Inner or left join to a lookup table that has few rows per join key.

    A small lookup is broadcast. Otherwise, hot keys are salted using ``salt_by``, which must vary
    within a key, and only their lookup rows are replicated. Both sides are read twice, so they
    should be materialized or cheap to compute. If set, ``tasks`` is the partition count for a
    shuffle join, overriding the session's settings.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    hot_keys = _hot_keys(df, keys, tasks or task_count(df.sparkSession))
    if not hot_keys:
        return shuffle_join(df, lookup, keys)
    salt_counts = broadcast(
        df.sparkSession.createDataFrame(hot_keys, "_key long, _shares int")
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.withColumn("_key", xxhash64(*keys)).join(
            salt_counts, "_key", "left"
        )

    num_salts = coalesce("_shares", lit(1))
    salted = with_salt_counts(df).select(
        *df.columns, random_int_below(num_salts, salt_by).alias("_share")
    )
    replicated_lookup = with_salt_counts(lookup).select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_share")
    )
    return shuffle_join(salted, replicated_lookup, [*keys, "_share"]).drop("_share")


def join_in_one_pass(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join`` when ``df`` is too expensive to compute twice.

    A lookup too large to broadcast is materialized first. Both sides are then plain shuffles, so
    adaptive query execution (AQE) can split skewed partitions.
    """
    right = (
        broadcast(lookup) if fits_broadcast(lookup) else materialize(lookup, "lookup")
    )
    return df.join(right, list(keys), how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    **aggregations: tuple[Aggregate, Column],
) -> DataFrame:
    """Add ``aggregate(value) OVER (PARTITION BY keys)`` without shuffling a group to one task.

    Each aggregation is an ``(aggregate, value)`` pair whose function can be reapplied to its own
    partial results: sum, min or max. Groups are salted using ``salt_by`` and pre-aggregated, so the
    window sees one row per salt. Keys must not be null. The input is read twice.
    """
    salted_keys = [*keys, "_share"]
    salted = df.withColumn(
        "_share", random_int_below(4 * task_count(df.sparkSession), salt_by)
    )
    partial_totals = salted.groupBy(*salted_keys).agg(
        *[
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregations.items()
        ]
    )
    window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: aggregate(name).over(window)
            for name, (aggregate, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, salted_keys).drop("_share")


def _hot_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key that has too many rows for one task.

    Approximate counts are sufficient: they only affect load balancing, never the join result.
    """
    top_k = min(2 * tasks, _MAX_HOT_KEYS)
    row_count, frequent_keys = (
        df.select(xxhash64(*keys).alias("key"))
        .agg(count("*"), expr(f"approx_top_k(key, {top_k}, {max(10 * top_k, 1000)})"))
        .first()
    )
    loads = [(key["item"], key["count"] * tasks / row_count) for key in frequent_keys]
    return [(key, math.ceil(4 * load)) for key, load in loads if load > 0.5]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(base_size + octet_length(value), base_size)
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return coalesce(
            F.aggregate(
                value, base_size, lambda acc, x: acc + _estimate_bytes(x, element_type)
            ),
            base_size,
        )
    if isinstance(data_type, (MapType, UserDefinedType)):
        return _estimate_bytes(value.cast("string"), StringType())
    return base_size
