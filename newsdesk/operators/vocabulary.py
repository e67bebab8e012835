"""Counting tokens and ranking them into a vocabulary.

Documents are rows with a unique ``row_id`` and a ``tokens`` array. All counts use map-side partial
aggregation, so even a heavily skewed token shuffles only one row per task.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    row_number,
    try_divide,
    when,
)

from newsdesk.defaults import (
    MAX_TOKENS,
    N_CLASSES,
    N_RESERVED,
    PAD,
    PAD_ID,
    UNKNOWN,
    UNKNOWN_ID,
)
from newsdesk.operators.joins import join_null_safe, join_skewed_lookup
from newsdesk.operators.ranking import top_k_per_group

# A corpus position is packed into one exact number, row_id * POSITION_RADIX + position. Spark can
# take the minimum of a number in a hash aggregate; for a struct it would have to sort every token.
POSITION_RADIX = 2**31

# Maximum vocabulary size to broadcast to tasks.
MAX_BROADCAST_TOKENS = 2_000_000


def explode_tokens(documents: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per token occurrence, with ``pos``, ``token`` and ``keep_cols``."""
    # A plain explode adds an emptiness filter, which would tokenize every text a second time.
    exploded = documents.select(
        *keep_cols, posexplode_outer("tokens").alias("pos", "token")
    )
    return exploded.filter(col("token").isNotNull())


def count_term_and_document_frequencies(
    documents: DataFrame, doc_freq_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each token's count ``n``, document frequency ``doc_freq_col`` and ``extra_aggs``.

    Each document's distinct tokens are appended to its array and counted separately, which avoids
    shuffling every (document, token) pair.
    """
    extended = documents.withColumns(
        {
            "length": F.size("tokens"),
            "tokens": concat("tokens", array_distinct("tokens")),
        }
    )
    in_text = col("pos") < col("length")
    return (
        explode_tokens(extended, *extended.drop("tokens").columns)
        .groupBy("token")
        .agg(
            count_if(in_text).alias("n"),
            count_if(~in_text).alias(doc_freq_col),
            *extra_aggs,
        )
    )


def count_tokens(documents: DataFrame, with_articles: bool = False) -> DataFrame:
    """Compute each token's count ``n`` and packed first position ``first_seen``.

    If ``with_articles`` is set, also include its document frequency ``n_articles``.
    """
    start = col("row_id").cast("decimal(19,0)") * POSITION_RADIX
    indexed = documents.select(start.alias("start"), "tokens")
    first_seen = F.min(col("start") + col("pos")).alias("first_seen")
    if with_articles:
        return count_term_and_document_frequencies(indexed, "n_articles", first_seen)
    return (
        explode_tokens(indexed, "start")
        .groupBy("token")
        .agg(count("*").alias("n"), first_seen)
    )


def unpack_first_seen(counts: DataFrame) -> DataFrame:
    """Unpack ``first_seen`` into ``first_row_id`` and ``first_pos``."""
    position = f"pmod(first_seen, {POSITION_RADIX})"
    return counts.withColumns(
        {
            "first_row_id": expr(f"(first_seen - {position}) div {POSITION_RADIX}"),
            "first_pos": expr(position).cast("int"),
        }
    ).drop("first_seen")


def rank_tokens(
    counts: DataFrame, max_tokens: int, tie_breaker: str = "first_seen"
) -> DataFrame:
    """Return the ``max_tokens - N_RESERVED`` most frequent tokens, with ``token_id`` from 2.

    Each task emits only its local top tokens, and ids are assigned after the limit is applied.
    """
    order = [desc("n"), tie_breaker]
    token_id = row_number().over(Window.orderBy(*order)) + (N_RESERVED - 1)
    top_tokens = counts.orderBy(*order).limit(max(max_tokens - N_RESERVED, 0))
    return top_tokens.withColumn("token_id", token_id)


def with_reserved_entries(ranked: DataFrame) -> DataFrame:
    """Add the padding and unknown entries to ranked tokens, returning ``token, token_id, n``."""
    reserved = pa.table(
        {
            "token": [PAD, UNKNOWN],
            "token_id": pa.array([PAD_ID, UNKNOWN_ID], "int32"),
            "n": [0, 0],
        }
    )
    tokens = ranked.select(*reserved.column_names)
    return ranked.sparkSession.createDataFrame(reserved).unionByName(tokens)


def fit_vocabulary(documents: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Build a frequency-ranked vocabulary, breaking ties by first occurrence."""
    return with_reserved_entries(rank_tokens(count_tokens(documents), max_tokens))


def compare_vocabularies(
    old: DataFrame, new: DataFrame, counts: DataFrame
) -> DataFrame:
    """Diff two vocabularies, giving each token's ids, count and added/dropped/kept status."""

    def select_unreserved_tokens(vocabulary: DataFrame, id_col: str) -> DataFrame:
        renamed = vocabulary.select("token", col("token_id").cast("long").alias(id_col))
        return renamed.filter(~col("token").isin(PAD, UNKNOWN))

    status = (
        when(col("old_id").isNull(), "added")
        .when(col("new_id").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        select_unreserved_tokens(old, "old_id")
        .join(select_unreserved_tokens(new, "new_id"), "token", "full")
        .join(counts.select("token", "n"), "token", "left")
        .fillna({"n": 0})
        .withColumn("status", status)
    )


def compute_coverage(
    documents: DataFrame, counts: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count out-of-vocabulary tokens and affected documents per split and vocabulary size.

    A smaller vocabulary is a prefix of a larger one, so a single lookup covers all sizes.
    """
    ranks = rank_tokens(counts, max(sizes)).select("token", "token_id")
    tokens = documents.select("row_id", "split", explode_outer("tokens").alias("token"))
    per_document = (
        join_skewed_lookup(tokens, ranks, "token")
        .groupBy("row_id", "split")
        .agg(
            count("token").alias("length"),
            array(*(count_if(col("token_id") < size) for size in sizes)).alias("known"),
        )
    )
    by_size = explode(map_from_arrays(lit(list(sizes)), "known")).alias(
        "max_tokens", "known"
    )
    n_unknown = col("length") - col("known")
    return (
        per_document.select("split", "length", by_size)
        .groupBy("split", "max_tokens")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sum(n_unknown).alias("n_unknown"),
            try_divide(F.sum(n_unknown), F.sum("length")).alias("unknown_share"),
            count_if(n_unknown > 0).alias("n_articles_hit"),
        )
    )


def top_unknown_tokens(
    documents: DataFrame, vocabulary: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Return each group's ``k`` most frequent unknown tokens and its ``unknown_share``."""
    # All known tokens are counted together under a null token, which is ranked last.
    counts = (
        join_skewed_lookup(
            explode_tokens(documents, "row_id", group_col), vocabulary, "token"
        )
        .groupBy(group_col, when(col("token_id").isNull(), col("token")).alias("token"))
        .agg(count("*").alias("n"))
    )
    is_known = col("token").isNull()
    unknown_shares = counts.groupBy(group_col).agg(
        (F.sum(when(~is_known, col("n"))) / F.sum("n")).alias("unknown_share")
    )
    top = top_k_per_group(
        counts, [group_col], [is_known, desc("n"), "token"], k
    ).filter(~is_known)
    return join_null_safe(top, unknown_shares, [group_col])


def top_distinctive_tokens(
    documents: DataFrame, k: int, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return each class's top ``k`` tokens by in-class count minus count in all other classes."""
    class_counts = array(
        *(count_if(col("label") == label) for label in range(n_classes))
    )
    counts = (
        explode_tokens(documents, "label")
        .groupBy("token")
        .agg(count("*").alias("n"), class_counts.alias("per_class"))
        .select("token", "n", posexplode_outer("per_class").alias("label", "n_class"))
        .filter(col("n_class") > 0)
        .withColumn("n_other", col("n") - col("n_class"))
    )
    margin = col("n_class") - col("n_other")
    return top_k_per_group(counts, ["label"], [margin.desc(), "token"], k).select(
        "label", "place", "token", "n_class", "n_other"
    )
