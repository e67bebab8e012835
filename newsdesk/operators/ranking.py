"""Ranking and row numbering that stay parallel when groups are skewed.

A plain ``row_number`` window sorts each group in a single task. Here a group is split into
consecutive slices, rows are numbered within their slice, and each slice is offset by the total size
of the preceding slices. Only the table of slice sizes is ever sorted as a whole.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
)

from newsdesk.cluster import collect_bounded, collect_if_small, materialize
from newsdesk.functions.draws import HASH_BITS
from newsdesk.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_null_safe,
)

# Randomly ordered rows are numbered in at least 2**8 slices, of at most about 2**18 rows each.
MIN_SLICE_BITS, SLICE_ROW_BITS = 8, 18

# Up to this threshold, Spark applies a window's per-group limit in each partition before shuffling.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
N_SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit in every partition before the shuffle, so large groups cost no more.
    If ``k`` exceeds the threshold for that optimization, groups are first limited per salt bucket.
    """
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        salted_window = Window.partitionBy(
            *group_cols, pmod(F.hash(*df.columns), lit(N_SALT_BUCKETS))
        )
        df = df.withColumn(name, F.row_number().over(salted_window.orderBy(*order)))
        df = df.filter(col(name) <= k)
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= k)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Hot keys are reduced before the shuffle."""
    value_cols = [column for column in df.columns if column not in key]
    latest = max_by(struct(*value_cols), struct(*order))
    return df.groupBy(*key).agg(latest.alias("_last")).select(*key, "_last.*")


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add each row's exact 0-based position in its group. ``order`` must have no ties.

    Slices are sampled range partitions, so they are balanced for any distribution of values.
    """
    return number_range_partitioned_rows(
        df.repartitionByRange(*group_cols, *order), order, group_cols, name
    )


def get_key_positions(keys_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return the integer ``key`` and its 0-based ``pos`` in ``df``, covering at least ``keys_df``.

    For a small key set, one scan counts the rows between the keys; otherwise all rows are numbered.
    """
    collected = collect_if_small(keys_df.select(key), MAX_BROADCAST_ROWS)
    if collected is None:
        return number_rows(df.select(key), [key])
    boundaries = np.unique(collected[key].to_numpy())

    @arrow_udf("long")
    def bucketize(keys: pa.Array) -> pa.Array:
        """Return bucket indices: odd for the boundary keys, even for the gaps between them."""
        return pa.array(
            boundaries.searchsorted(keys, "left")
            + boundaries.searchsorted(keys, "right")
        )

    bucket_sizes = df.select(bucketize(key).alias("slot")).groupBy("slot").count()
    bucket_sizes = collect_bounded(
        bucket_sizes, 2 * len(boundaries) + 1, "gaps"
    ).sort_by("slot")
    buckets = bucket_sizes["slot"].to_numpy()
    counts = bucket_sizes["count"].to_numpy()
    is_boundary = buckets % 2 == 1
    positions = {
        key: boundaries[buckets[is_boundary] // 2],
        "pos": (np.cumsum(counts) - counts)[is_boundary],
    }
    return df.sparkSession.createDataFrame(pa.table(positions))


def number_range_partitioned_rows(
    df: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Like :func:`number_rows`, for input that is already range-partitioned in ascending order.

    The rows are materialized first, because recomputing them could change the range bounds.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sliced_df = df.sortWithinPartitions(*group_cols, *order).withColumns(position_cols)
    return number_sliced_rows(sliced_df, group_cols, name)


def with_file_place(scan: DataFrame) -> DataFrame:
    """Add each row's file block (``_slice``) and its order in it (``_serial``) to a file scan."""
    file_block = struct("_metadata.file_path", "_metadata.file_block_start")
    return scan.withColumns(
        {"_slice": file_block, "_serial": monotonically_increasing_id()}
    )


def number_rows_randomly(
    df: DataFrame,
    random_key: Column,
    n_rows: int,
    group_cols: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add positions ordered by a seeded ``random_key``, and ``group_rows``, the size of the group.

    The key's leading bits split a group of up to ``n_rows`` into balanced slices, so no sampling
    or materialization is needed.
    """
    slice_bits = max(n_rows.bit_length() - SLICE_ROW_BITS, MIN_SLICE_BITS)
    slice_keys = [*group_cols, "_slice"]
    sliced_df = df.withColumn("_slice", shiftright(random_key, HASH_BITS - slice_bits))
    row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(random_key)
    )
    position = (col("_start") + col("_serial") - 1).alias(name)
    numbered_df = sliced_df.withColumn("_serial", row_number).join(
        _compute_slice_offsets(sliced_df, group_cols), slice_keys
    )
    return numbered_df.select(*df.columns, position, "group_rows")


def number_sliced_rows(
    sliced_df: DataFrame, group_cols: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Materialize rows and convert each ``_slice``'s consecutive ``_serial`` values to positions.

    The rows are not shuffled. Output of :func:`with_file_place` is numbered by file path, then by
    position in the file.
    """
    sliced_df = materialize(sliced_df)
    offsets_df = broadcast_if_small(
        _compute_slice_offsets(sliced_df, group_cols, F.min("_serial").alias("_first"))
    )
    position = (col("_start") + (col("_serial") - col("_first"))).alias(name)
    output_cols = sliced_df.drop("_slice", "_serial").columns
    return join_null_safe(sliced_df, offsets_df, [*group_cols, "_slice"]).select(
        *output_cols, position
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_size"), *extra_aggs)
        .withColumn("_start", F.sum("_size").over(cumulative_window) - col("_size"))
        .withColumn("group_rows", F.sum("_size").over(group_window))
    )
