"""Encoding token lists as fixed-length id sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from newsdesk.cluster import collect_bounded, collect_if_small, materialize
from newsdesk.defaults import MAX_LENGTH, MAX_TOKENS, N_RESERVED, PAD, UNKNOWN
from newsdesk.functions.text import truncate_and_pad
from newsdesk.kernels.lookup import TokenLookup, find_tokens, list_sizes, to_lists
from newsdesk.operators.joins import join_skewed_lookup
from newsdesk.operators.vocabulary import (
    MAX_BROADCAST_TOKENS,
    fit_vocabulary,
    explode_tokens,
)


class Encoder:
    """Encodes documents with a vocabulary table of ``token`` and ``token_id``.

    Spark has no hash lookup inside an array, and a join has to shuffle every token to reassemble
    the sequences. A vocabulary of up to ``max_broadcast`` entries is therefore broadcast to the
    tasks, which encode Arrow batches locally; a larger one falls back to a join.
    """

    def __init__(
        self, vocabulary: DataFrame, max_broadcast: int = MAX_BROADCAST_TOKENS
    ):
        entries = collect_if_small(vocabulary, max_broadcast)
        if entries is None:
            self.lookup = None
            self.vocabulary = materialize(vocabulary)
            reserved_df = self.vocabulary.filter(col("token").isin(PAD, UNKNOWN))
            entries = collect_bounded(reserved_df, N_RESERVED, "reserved entries")
        else:
            self.lookup = build_lookup(entries)
            self.vocabulary = vocabulary.sparkSession.createDataFrame(entries).coalesce(
                1
            )
        self.pad_id, self.unknown_id = _reserved_ids(entries)

    @classmethod
    def fit(cls, documents: DataFrame, max_tokens: int = MAX_TOKENS) -> "Encoder":
        return cls(fit_vocabulary(documents, max_tokens))

    def transform(
        self, documents: DataFrame, max_length: int = MAX_LENGTH
    ) -> DataFrame:
        """Add ``token_ids``: the ids of the first ``max_length`` tokens, padded on the right."""
        if self.lookup is None:
            return self._join_ids(documents, max_length)
        return documents.withColumn("token_ids", encode_tokens(self.lookup, max_length))

    def _join_ids(self, documents: DataFrame, max_length: int) -> DataFrame:
        truncated_df = documents.select(
            "row_id", F.slice("tokens", 1, max_length).alias("tokens")
        )
        token_id = coalesce("token_id", lit(self.unknown_id)).alias("id")
        sequences_df = (
            join_skewed_lookup(
                explode_tokens(truncated_df, "row_id"), self.vocabulary, "token"
            )
            .groupBy("row_id")
            .agg(
                sort_array(collect_list(struct("pos", token_id)))["id"].alias(
                    "token_ids"
                )
            )
        )
        padded_ids = truncate_and_pad(
            coalesce("token_ids", array()), max_length, self.pad_id
        )
        return documents.join(sequences_df, "row_id", "left").withColumn(
            "token_ids", padded_ids
        )


def featurize(
    documents: DataFrame,
    fit_on: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
    max_tokens: int = MAX_TOKENS,
    max_length: int = MAX_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded ``documents`` and the vocabulary used.

    If no ``vocabulary`` is given, one is fitted on ``fit_on``, which defaults to ``documents``.
    """
    if vocabulary is None:
        vocabulary = fit_vocabulary(documents if fit_on is None else fit_on, max_tokens)
    encoder = Encoder(vocabulary)
    return encoder.transform(documents, max_length), encoder.vocabulary


def encode_tokens(lookup: TokenLookup, max_length: int) -> Column:
    """Encode the ``tokens`` column as a padded id sequence."""

    @arrow_udf("array<int>" if lookup.ids.itemsize == 4 else "array<bigint>")
    def token_ids(tokens: pa.Array) -> pa.Array:
        return to_lists(lookup.encode(tokens, max_length))

    return token_ids(F.slice("tokens", 1, max_length))


def count_unknown(lookup: TokenLookup) -> Column:
    """Count each row's out-of-vocabulary tokens in the untruncated ``tokens`` column."""

    @arrow_udf("bigint")
    def n_unknown(tokens: pa.Array) -> pa.Array:
        row_indices = np.repeat(np.arange(len(tokens)), list_sizes(tokens))
        is_unknown = find_tokens(tokens, lookup.tokens) < 0
        return pa.array(np.bincount(row_indices[is_unknown], minlength=len(tokens)))

    return n_unknown("tokens")


def build_lookup(entries: pa.Table) -> TokenLookup:
    tokens = entries["token"].combine_chunks()
    ids = entries["token_id"].to_numpy()
    return TokenLookup(tokens, ids, *_reserved_ids(entries))


def _reserved_ids(entries: pa.Table) -> tuple[int, int]:
    indices = {
        token: pc.index(entries["token"], token).as_py() for token in (PAD, UNKNOWN)
    }
    missing = [token for token, index in indices.items() if index < 0]
    if missing:
        raise ValueError(f"The vocabulary lacks the reserved entries {missing}.")
    return (
        entries["token_id"][indices[PAD]].as_py(),
        entries["token_id"][indices[UNKNOWN]].as_py(),
    )
