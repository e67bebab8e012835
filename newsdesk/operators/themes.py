"""Clustering documents into themes by TF-IDF similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    get,
    lit,
    rank,
    unwrap_udt,
    when,
)

from newsdesk.cluster import materialize
from newsdesk.defaults import SEED
from newsdesk.operators.convergence import MAX_ITERATIONS
from newsdesk.operators.k_means import assign_clusters, fit_centers
from newsdesk.operators.tfidf import TfIdf
from newsdesk.operators.vocabulary import MAX_BROADCAST_TOKENS

NO_THEME = -1


def find_themes(
    documents: DataFrame,
    n_themes: int,
    n_words: int = 8,
    seed: int = SEED,
    max_tokens: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster documents by the cosine similarity of their TF-IDF vectors.

    Replaces ``tokens`` with ``theme`` (numbered by descending size), ``theme_articles`` (its size)
    and ``theme_words`` (its highest-weighted words relative to the other themes). Documents with
    an all-zero vector get theme -1. Uses the full vocabulary unless ``max_tokens`` is set; the job
    fails if the vocabulary is too large to broadcast.
    """
    documents = materialize(documents)
    tfidf = TfIdf.fit(documents, max_tokens or 2 * MAX_BROADCAST_TOKENS)
    vectors = materialize(
        documents.withColumn("features", tfidf.vectors()).drop("tokens")
    )
    is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    nonzero_vectors = vectors.filter(is_nonzero)
    clustered = vectors.filter(~is_nonzero).withColumn("cluster", lit(NO_THEME))
    top_words = []
    if not nonzero_vectors.isEmpty():
        centers = fit_centers(nonzero_vectors, n_themes, seed, max_iterations)
        clustered = clustered.unionByName(assign_clusters(nonzero_vectors, centers))
        top_words = _get_distinctive_words(centers, tfidf.tokens, n_words)

    clustered = materialize(clustered.drop("features"))
    has_theme = col("cluster") != NO_THEME
    size_window = Window.partitionBy(has_theme).orderBy(
        desc("theme_articles"), "cluster"
    )
    words_by_cluster = lit(top_words).cast("array<array<string>>")
    themes = (
        clustered.groupBy("cluster")
        .agg(count("*").alias("theme_articles"))
        .withColumn(
            "theme", when(has_theme, rank().over(size_window) - 1).otherwise(NO_THEME)
        )
        .withColumn("theme_words", coalesce(get(words_by_cluster, "cluster"), array()))
    )
    # There are at most n_themes + 1 rows to broadcast.
    return clustered.join(broadcast(themes), "cluster").drop("cluster")


def _get_distinctive_words(
    centers: np.ndarray, tokens: pa.Array, n_words: int
) -> list[list[str]]:
    other_centers_mean = (centers.sum(axis=0) - centers) / max(len(centers) - 1, 1)
    return [
        [
            tokens[index].as_py()
            for index in np.argsort(-margins)[:n_words]
            if margins[index] > 0
        ]
        for margins in centers - other_centers_mean
    ]
