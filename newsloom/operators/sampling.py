"""Deterministic sampling.

Uniform samples use bottom-k sampling: each row gets a pseudorandom key from its unique id and a
seed, and the rows with the smallest keys are selected. As in reservoir sampling, every subset is
equally likely, but the result is independent of row order and partitioning. Samples are also
mergeable: sampling a union of samples is the same as sampling the union of their populations. If
the input includes ``file_column``, only files containing candidate rows are read in full.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, when

from newsloom.functions.ids import DEFAULT_SEED, random_int_below, random_fraction
from newsloom.operators.history import numbered
from newsloom.operators.ranking import first_per_key, top_per_small_group
from newsloom.operators.skew import broadcast_limit, lookup_join
from newsloom.operators.stages import prune_files
from newsloom.storage.scratch import materialize

_BYTES_PER_SLOT = 48


def uniform_sample(
    df: DataFrame,
    size: int,
    id_col: str,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer. Pass ``row_count`` to skip the count."""
    row_count = df.count() if row_count is None else row_count
    random_key = random_fraction(id_col, seed)
    candidates = df.filter(random_key * row_count < _oversample_size(size))
    return prune_files(candidates).orderBy(random_key, id_col).limit(size)


def merge_samples(samples: DataFrame, size: int, id_col: str, seed: int = DEFAULT_SEED):
    """Merge samples of the same size and seed into a uniform sample of the combined population."""
    return samples.orderBy(random_fraction(id_col, seed), id_col).limit(size)


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    size: int,
    id_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each group uniformly and add its ``population``. Group columns must not be null.

    Rows are prefiltered by random key, so only a few candidates are ranked even in large groups.
    """
    group_sizes = materialize(
        df.groupBy(*group_cols).agg(count("*").alias("population")), "populations"
    )
    random_key = random_fraction(id_col, seed)
    candidates = lookup_join(df, group_sizes, group_cols, id_col).filter(
        random_key * col("population") < _oversample_size(size)
    )
    sampled = top_per_small_group(
        prune_files(candidates), group_cols, [random_key, id_col], size
    )
    return sampled.drop("place")


def latest_per_slot(
    new_rows: DataFrame,
    size: int,
    num_filled: int,
    order_by: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, int]:
    """Return the new rows retained in a recency-biased reservoir, and the count of all new rows.

    Rows are ordered by ``order_by``, whose last column must be the row id. They first fill the free
    slots after the ``num_filled`` occupied ones. Each subsequent row overwrites a random slot, so
    it survives n later rows with probability (1 - 1/size)^n. Only the last row per slot matters, so
    this sequential algorithm can run as an aggregation. Retained rows include their ``slot`` and
    ``age``, the number of rows that arrived after them.
    """
    if size < 1:
        raise ValueError("a recency-biased sample needs at least one slot")
    id_col = order_by[-1]
    free_slot = col("turn") + num_filled
    slot = when(free_slot < size, free_slot).otherwise(
        random_int_below(size, id_col, seed)
    )
    assignments = numbered(new_rows.select(*order_by), order_by).withColumn(
        "slot", slot.cast("int")
    )
    latest = first_per_key(assignments.select("slot", id_col, "age"), ["slot"], "age")
    if size * _BYTES_PER_SLOT <= broadcast_limit(new_rows.sparkSession):
        latest = broadcast(latest)
    return new_rows.join(latest, id_col), new_rows.count()


def replace_slots(
    sample: DataFrame, updates: DataFrame, num_new_rows: int
) -> DataFrame:
    """Age a recency-biased sample by ``num_new_rows`` and upsert ``updates`` by slot."""
    aged_sample = sample.withColumn("age", col("age") + num_new_rows)
    return first_per_key(aged_sample.unionByName(updates), ["slot"], "age")


def _oversample_size(size: int) -> float:
    """Return the expected candidate count needed for at least ``size`` rows to pass the prefilter.

    By the Chernoff bound, the probability of getting fewer is below 1e-30.
    """
    if size < 0:
        raise ValueError("a sample size cannot be negative")
    return size + 12 * math.sqrt(size) + 144
