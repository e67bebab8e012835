"""L2-normalized TF-IDF features over a frequency-ranked vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from newsdesk.cluster import collect_bounded, run_concurrently
from newsdesk.defaults import EXPERIMENT_MAX_TOKENS
from newsdesk.kernels.linear import compute_tfidf
from newsdesk.operators.vocabulary import (
    MAX_BROADCAST_TOKENS,
    count_tokens,
    rank_tokens,
)


@dataclass(frozen=True)
class TfIdf:
    """A fitted vocabulary and its IDF weights. Features are computed per row, without a shuffle."""

    tokens: pa.Array
    idf: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, max_tokens: int = EXPERIMENT_MAX_TOKENS
    ) -> "TfIdf":
        """Fit a vocabulary capped at ``max_tokens``, with IDF = ln((N + 1) / (df + 1))."""
        ranked = rank_tokens(count_tokens(documents, with_articles=True), max_tokens)
        vocabulary, n_documents = run_concurrently(
            documents.sparkSession,
            lambda: collect_bounded(ranked, MAX_BROADCAST_TOKENS, "tokens").sort_by(
                "token_id"
            ),
            documents.count,
        )
        idf = np.log((n_documents + 1) / (vocabulary["n_articles"].to_numpy() + 1))
        return cls(vocabulary["token"].combine_chunks(), idf)

    def terms(self) -> Column:
        """Map ``tokens`` to an array of in-vocabulary terms with their frequency and weight."""
        vocabulary, idf = self.tokens, self.idf

        @arrow_udf("array<struct<token: string, tf: int, weight: double>>")
        def tfidf_terms(tokens: pa.Array) -> pa.Array:
            terms = compute_tfidf(tokens, vocabulary, idf)
            fields = [vocabulary.take(terms.columns), terms.counts, terms.weights]
            return terms.by_row(
                pa.StructArray.from_arrays(fields, ["token", "tf", "weight"])
            )

        return tfidf_terms("tokens")

    def vectors(self) -> Column:
        """Map ``tokens`` to a sparse MLlib vector of TF-IDF weights."""
        vocabulary, idf = self.tokens, self.idf

        @arrow_udf(VectorUDT())
        def tfidf_vectors(tokens: pa.Array) -> pa.Array:
            terms = compute_tfidf(tokens, vocabulary, idf)
            fields = {
                "type": np.zeros(terms.n_rows, np.int8),
                "size": np.full(terms.n_rows, len(vocabulary), np.int32),
                "indices": terms.by_row(terms.columns),
                "values": terms.by_row(terms.weights),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return tfidf_vectors("tokens")
