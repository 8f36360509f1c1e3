"""Self-joins within buckets, for jobs that need explicit pairs as output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from newsloom.functions.ids import random_int_below
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import task_count
from newsloom.storage.scratch import materialize

TILE_SIZE = 512


def bucket_pairs(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all row pairs in each bucket, aliased ``a`` and ``b``, where ``a`` has the lower id.

    Buckets are never skipped or truncated. Those larger than ``tile_size`` are salted into tiles,
    and each pair of tiles gets its own join key to distribute the work across the cluster. Callers
    should remove exact duplicates first. The input is scanned several times.
    """
    oversized = oversized_buckets(df, bucket_cols, tile_size)
    return tiled_pairs(df, bucket_cols, id_col, oversized)


def oversized_buckets(
    df: DataFrame, bucket_cols: Sequence[str], tile_size: int
) -> DataFrame | None:
    """Return the ``size`` and ``tiles`` of buckets over ``tile_size``, or None if there are none."""
    sizes = df.groupBy(*bucket_cols).agg(count("*").alias("size"))
    oversized = sizes.filter(col("size") > tile_size)
    num_tiles = ceil(col("size") / tile_size).cast("int")
    return (
        None
        if oversized.isEmpty()
        else materialize(oversized.withColumn("tiles", num_tiles), "crowded")
    )


def tiled_pairs(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, oversized: DataFrame | None
) -> DataFrame:
    """Like ``bucket_pairs``, but with a precomputed ``oversized_buckets`` result."""
    # AQE would size the partitions for the join's small input rather than its large output.
    num_partitions = task_count(df.sparkSession)
    if oversized is None:
        keys = list(bucket_cols)
        left = right = df.repartition(num_partitions, *keys)
    else:
        keys = [*bucket_cols, "_row", "_column"]
        tiled = lookup_join(df, oversized.drop("size"), bucket_cols, id_col, "left")
        num_tiles = coalesce("tiles", lit(1))
        salt = random_int_below(num_tiles, id_col)
        all_salts = explode(sequence(lit(0), num_tiles - 1))
        left = tiled.select(*df.columns, salt.alias("_row"), all_salts.alias("_column"))
        right = tiled.select(
            *df.columns, all_salts.alias("_row"), salt.alias("_column")
        )
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    joined = left.alias("a").join(right.alias("b").hint("merge"), keys)
    return joined.filter(col(f"a.{id_col}") < col(f"b.{id_col}"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate the text id pairs of ``a`` and ``b`` as ``text_a`` (lower id) and ``text_b``."""
    ids = ["a.text_id", "b.text_id"]
    return pairs.select(
        least(*ids).alias("text_a"), greatest(*ids).alias("text_b")
    ).distinct()


def with_both_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the columns of ``texts`` for ``text_a`` and ``text_b``, as structs ``a`` and ``b``.

    Both sides of each join are plain shuffles, so AQE can split the skewed partitions when a text
    appears in many pairs.
    """
    details = struct(*[name for name in texts.columns if name != "text_id"])
    for side in "ab":
        lookup = texts.select(col("text_id").alias(f"text_{side}"), details.alias(side))
        pairs = pairs.join(lookup.hint("merge"), f"text_{side}")
    return pairs
