"""Deterministic, hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

HASH_BITS = 64


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed signed 64-bit hash of the seed and key columns.

    Unlike ``rand``, the result is stable across task retries, partitioning and row order. The hash
    is one-to-one on a single 64-bit id, so distinct ids never collide.
    """
    return xxhash64(lit(seed).cast("long"), *key_cols)
