"""Helpers for broadcast, skewed and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from newsdesk.cluster import collect_if_small, estimate_size_bytes, materialize

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 200_000
N_SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly compute an aggregate that should be small, and add a broadcast hint if it is.

    Otherwise Spark only learns its size after it has started shuffling the other side of the join.
    """
    collected = collect_if_small(df, MAX_BROADCAST_ROWS)
    return (
        df
        if collected is None
        else broadcast(df.sparkSession.createDataFrame(collected))
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the keys in ``keys_df`` with a broadcast semi-join, ahead of expensive work.

    If the keys are too large to broadcast, nothing is filtered, so the actual join must follow.
    """
    distinct_keys_df = materialize(keys_df.select(key).distinct())
    if estimate_size_bytes(distinct_keys_df) > MAX_BROADCAST_BYTES:
        return df
    return df.join(broadcast(distinct_keys_df), key, "left_semi")


def join_skewed_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a DataFrame with a skewed join key to a lookup table with one row per key.

    A small lookup table is broadcast. A larger one is replicated per salt bucket and the join key
    is salted, so that a hot key such as a common token is spread across tasks.
    """
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, "left")
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(N_SALT_BUCKETS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(N_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join on ``keys`` with null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )
