"""Bounded-memory sketches for choosing the vocabulary size and the sequence length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from newsdesk.defaults import N_RESERVED

# HyperLogLog with 2^16 registers has a standard error of 0.4%.
HLL_REGISTER_BITS = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters per task, the undercount is at most a millionth of the total token count.
FREQUENT_TOKEN_COUNTERS = 1_000_000


def distinct_tokens(documents: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Return exact total and approximate distinct token counts for each split given and overall."""
    sketches_df = (
        documents.select("split", explode_outer("tokens").alias("token"))
        .groupBy("split")
        .agg(
            count("token").alias("n"),
            hll_sketch_agg("token", HLL_REGISTER_BITS).alias("hll"),
        )
    )

    def aggregate_scope(name: str, condition: Column) -> Column:
        merged_sketch = hll_union_agg(when(condition, col("hll")), True)
        return struct(
            lit(name).alias("scope"),
            zeroifnull(F.sum(when(condition, col("n")))).alias("n_tokens"),
            zeroifnull(hll_sketch_estimate(merged_sketch)).alias("n_distinct"),
        )

    scopes = [aggregate_scope(split, col("split") == split) for split in splits]
    summary_df = sketches_df.agg(
        array(*scopes, aggregate_scope("all", lit(True))).alias("scopes")
    )
    return summary_df.select(inline_outer("scopes"))


def estimate_length_quantiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles of document length, in tokens, for each split."""
    quantiles = [percentile / 100 for percentile in percentiles]
    length_by_percentile = map_from_arrays(lit(list(percentiles)), "lengths")
    return (
        documents.groupBy("split")
        .agg(
            count("*").alias("n_articles"),
            percentile_approx(size("tokens"), quantiles, QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
        .select("*", explode(length_by_percentile).alias("percentile", "n_tokens"))
        .select("split", "percentile", "n_articles", "n_tokens")
    )


def find_frequent_tokens(
    documents: DataFrame, max_tokens: int, n_counters: int = FREQUENT_TOKEN_COUNTERS
) -> DataFrame:
    """Return the approximate top tokens, with ``n_estimate`` and the exact total ``n_tokens``.

    Each task builds a Misra-Gries summary, and the summaries are merged (Agarwal et al., 2012).
    Estimates never overcount, and undercount by at most ``n_tokens / (n_counters + 1)``.
    """
    n_words = max(max_tokens - N_RESERVED, 0)
    if n_counters < n_words:
        raise ValueError(f"{n_counters} counters cannot hold {n_words} words.")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries, n_tokens = [], 0
        for batch in batches:
            tokens = batch["tokens"].flatten()
            n_tokens += len(tokens)
            summaries.append(pa.table(tokens.value_counts().flatten(), ["token", "n"]))
            if sum(map(len, summaries)) > 2 * n_counters:
                summaries = [_merge_summaries(summaries, n_counters)]
        if summaries:
            summary = _merge_summaries(summaries, n_counters)
            yield from summary.to_batches()
            yield pa.record_batch([[None], [n_tokens]], summary.schema)

    # The null token holds the total count. No token's count can exceed it, so it ranks first.
    order = [desc("n_estimate"), asc_nulls_first("token")]
    window = Window.orderBy(*order)
    return (
        documents.select("tokens")
        .mapInArrow(summarize_partition, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n_estimate"))
        .orderBy(*order)
        .limit(n_words + 1)
        .select(
            (count("token").over(window) + (N_RESERVED - 1))
            .cast("int")
            .alias("token_id"),
            "token",
            "n_estimate",
            first("n_estimate").over(window).alias("n_tokens"),
        )
        .filter(col("token").isNotNull())
    )


def _merge_summaries(summaries: list[pa.Table], n_counters: int) -> pa.Table:
    """Merge counts and keep the top ``n_counters``, each reduced by the largest evicted count."""
    merged = pa.concat_tables(summaries).group_by("token", use_threads=False)
    merged = merged.aggregate([("n", "sum")])
    tokens = merged["token"]
    counts = merged["n_sum"].to_numpy()
    if len(counts) > n_counters:
        order = np.argpartition(-counts, n_counters)
        top_indices = order[:n_counters]
        tokens = tokens.take(top_indices)
        counts = counts[top_indices] - counts[order[n_counters]]
    return pa.table({"token": tokens, "n": counts})
