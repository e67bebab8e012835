"""Intermediate tables and skew-aware joins for operators with multiple shuffles."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsdesk.cluster import estimate_size_bytes, staged
from newsdesk.operators.joins import MAX_BROADCAST_BYTES

HOT_KEYS = 10_000
ROWS_PER_SALT = 2_000
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def intermediate_tables(rows: DataFrame) -> Iterator[Store]:
    """Yield a function that stages DataFrames in shared storage until the context exits.

    Staged tables truncate lineage and survive executor loss. Later steps never need earlier shuffle
    files, so eager shuffle cleanup is enabled on the session of ``rows`` within the context.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        stack.callback(
            conf.set, SHUFFLE_CLEANUP_SETTING, conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        yield lambda df: stack.enter_context(staged(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if its files are small; larger tables are shuffled."""
    return broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join staged ``rows`` to a staged lookup with one small row per key and its count ``n_rows``.

    The ``HOT_KEYS`` most frequent keys use a broadcast join, so their rows are not shuffled. Each
    key left for the shuffle join accounts for at most ``1 / HOT_KEYS`` of the rows.
    """
    hot_lookup = lookup.orderBy(desc("n_rows"), key).limit(HOT_KEYS).drop("n_rows")
    hot_joined = rows.join(broadcast(hot_lookup), key)
    remaining_rows = rows.join(broadcast(hot_lookup.select(key)), key, "left_anti")
    return hot_joined.unionByName(remaining_rows.join(lookup.drop("n_rows"), key, how))


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, store: Store
) -> DataFrame:
    """Join staged ``rows`` to a lookup whose single row per key may be too large to broadcast.

    The ``HOT_KEYS`` most frequent keys get one salt per ``ROWS_PER_SALT`` rows, and their lookup
    row is replicated for each salt. Adaptive query execution would miss this skew because it
    measures the join's small input rows rather than its large output rows.
    """
    salt_counts = rows.groupBy(key).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("n_salts")
    )
    hot_keys = store(
        salt_counts.filter("n_salts > 1").orderBy(desc("n_salts"), key).limit(HOT_KEYS)
    )
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    # Force a sort-merge join: broadcasting the small rows would put all salts of a key back in the
    # task that holds its large lookup row.
    return salted_rows.join(replicated_lookup.hint("merge"), [key, "salt"]).drop("salt")
