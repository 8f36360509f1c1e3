"""Deterministic ids and pseudo-random numbers derived from row values.

Results are stable across task retries and batch replays, which ``uuid()`` and ``rand()`` do not
guarantee.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

DEFAULT_SEED = 42


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, a compact key for equality checks on long values."""
    return unhex(sha2(value, 256))


def hex_id(length: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a deterministic lower-case hex id by hashing ``namespace`` and ``key_cols``."""
    return substring(sha2(concat_ws(":", lit(namespace), *key_cols), 256), 1, length)


def random_fraction(key: Column | str, seed: int) -> Column:
    """Hash each key to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def random_int_below(
    upper_bound: Column | int, key: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash each key to a uniformly distributed integer from 0 to ``upper_bound - 1``."""
    return pmod(xxhash64(lit(seed), key), lit(upper_bound)).cast("int")
