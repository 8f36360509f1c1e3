"""Sort tables by key hash to enable data skipping for point lookups.

Parquet stores min/max statistics for every row group and page. When rows are sorted by key hash,
a scan can skip all but those that may contain a requested key, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

KEY_HASH = "key_hash"

# Pushing down one key costs about as much as reading this many bytes, so small tables are scanned
# in full. Above a thousand keys, the filter takes too long to plan.
_BYTES_PER_KEY = 1 << 18
_FEWEST_PUSHED_KEYS, _MOST_PUSHED_KEYS = 30, 1_000

# Longer IN lists would be pushed down to Parquet as a min/max range filter.
_MAX_IN_LIST_SIZE = 10


def sort_by_key_hash(
    df: DataFrame, key_cols: Sequence[str], across_files: bool
) -> DataFrame:
    """Add ``key_hash`` and sort each partition by it.

    If ``across_files`` is set, range-partition first so that files cover disjoint hash ranges.
    """
    hashed = df.withColumn(KEY_HASH, xxhash64(*key_cols))
    partitioned = hashed.repartitionByRange(KEY_HASH) if across_files else hashed
    return partitioned.sortWithinPartitions(KEY_HASH)


def key_filter(keys: DataFrame, table: DataFrame) -> Column | None:
    """Build a pushdown predicate for ``keys``, or return None if there are too many.

    The predicate keeps every row with a matching key, but may also keep other rows.
    """
    table_bytes = int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
    max_keys = min(
        max(table_bytes // _BYTES_PER_KEY, _FEWEST_PUSHED_KEYS), _MOST_PUSHED_KEYS
    )
    hashes = keys.select(xxhash64(*keys.columns)).distinct().take(max_keys + 1)
    if len(hashes) > max_keys:
        return None
    values = [f"{value}L" for (value,) in hashes]
    chunks = [
        values[i : i + _MAX_IN_LIST_SIZE]
        for i in range(0, len(values), _MAX_IN_LIST_SIZE)
    ]
    predicates = [
        f"{KEY_HASH} IS NULL",
        *(f"{KEY_HASH} IN ({', '.join(chunk)})" for chunk in chunks),
    ]
    return expr(" OR ".join(predicates))
