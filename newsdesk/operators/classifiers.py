"""Fitted models as column expressions over ``tokens``.

Scoring broadcasts the weights, whose size is fixed by the architecture, and requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
)

from newsdesk.functions.labels import default_class_names
from newsdesk.functions.scores import argmax
from newsdesk.kernels import cnn, linear
from newsdesk.kernels.lookup import TokenLookup, to_lists, to_matrix
from newsdesk.kernels.network import Network
from newsdesk.operators.tfidf import TfIdf


class Classifier(Protocol):
    def logits(self, spark: SparkSession) -> Column:
        """Return one raw score per class for the ``tokens`` column."""


@dataclass(frozen=True)
class SequenceClassifier:
    """A CNN or an LSTM with its vocabulary.

    ``lookup`` maps each token to its embedding row. ``row_token_ids`` are the ids under which
    those rows are stored; they are ascending but need not be contiguous.
    """

    network: Network
    weights: np.ndarray
    lookup: TokenLookup
    row_token_ids: np.ndarray
    class_names: tuple[str, ...]

    def logits(self, spark: SparkSession) -> Column:
        network, lookup = self.network, self.lookup
        weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("array<double>")
        def network_logits(tokens: pa.Array) -> pa.Array:
            token_ids = lookup.encode(tokens, network.max_length)
            return to_lists(network.logits(weights.value, token_ids))

        return network_logits(F.slice("tokens", 1, network.max_length))

    def with_masking(self, masked: bool) -> "SequenceClassifier":
        return replace(self, network=replace(self.network, masked=masked))


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model over TF-IDF features, with one row of ``coefficients`` per token."""

    tfidf: TfIdf
    coefficients: np.ndarray
    bias: np.ndarray

    @property
    def class_names(self) -> tuple[str, ...]:
        return default_class_names(len(self.bias))

    def logits(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(
            (self.tfidf.tokens, self.tfidf.idf, self.coefficients, self.bias)
        )

        @arrow_udf("array<double>")
        def linear_logits(tokens: pa.Array) -> pa.Array:
            vocabulary, idf, coefficients, bias = model.value
            features = linear.compute_tfidf(tokens, vocabulary, idf)
            return to_lists(linear.logits(features, coefficients, bias))

        return linear_logits("tokens")


def predict(df: DataFrame, model: object, features: str = "token_ids") -> DataFrame:
    """Add a 0-based ``prediction`` column using any supported model type.

    This package's classifiers read ``tokens`` and also add ``logits``. An MLlib model reads its
    own input column. Any other object with ``predict(matrix)``, such as a scikit-learn model,
    is called on the executors with batches of equal-length arrays from the ``features`` column.
    """
    if isinstance(model, (SequenceClassifier, LinearClassifier)):
        scored = df.withColumn("logits", model.logits(df.sparkSession))
        return scored.withColumn("prediction", argmax("logits"))
    if isinstance(model, Transformer):
        return model.transform(df).withColumn(
            "prediction", col("prediction").cast("int")
        )
    if not hasattr(model, "predict"):
        raise TypeError(f"Cannot predict with a {type(model).__name__}.")

    @arrow_udf("int")
    def predict_batch(arrays: pa.Array) -> pa.Array:
        matrix = to_matrix(arrays, len(arrays[0]))
        return pa.array(np.asarray(model.predict(matrix), np.int32))

    return df.withColumn("prediction", predict_batch(features))


def predict_encoded(df: DataFrame, model: SequenceClassifier) -> DataFrame:
    """Like :func:`predict`, but for rows whose ``token_ids`` are already embedding indices."""
    network = model.network
    weights = df.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("array<double>")
    def network_logits(token_ids: pa.Array) -> pa.Array:
        return to_lists(
            network.logits(weights.value, to_matrix(token_ids, network.max_length))
        )

    scored = df.withColumn("logits", network_logits("token_ids"))
    return scored.withColumn("prediction", argmax("logits"))


def explain_errors(errors: DataFrame, model: SequenceClassifier) -> DataFrame:
    """Add a CNN's ``margin`` of ``prediction`` over ``label``, and the top contributing phrase.

    ``phrase`` starts at ``start_pos`` in ``tokens``, and ``push`` is its contribution to the margin.
    """
    network, lookup = model.network, model.lookup
    weights = errors.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("margin double, start_pos int, push double")
    def find_top_window(
        tokens: pa.Array, predictions: pa.Array, labels: pa.Array
    ) -> pa.Array:
        token_ids = lookup.encode(tokens, network.max_length)
        attributions = network.explain(
            weights.value, token_ids, predictions.to_numpy(), labels.to_numpy()
        )
        return pa.StructArray.from_arrays(attributions, ["margin", "start_pos", "push"])

    window = find_top_window(
        F.slice("tokens", 1, network.max_length), "prediction", "label"
    )
    phrase = array_join(
        F.slice("tokens", col("_window.start_pos") + 1, cnn.FILTER_WIDTH), " "
    )
    explained = errors.withColumn("_window", window)
    return explained.select(*errors.columns, "_window.*", phrase.alias("phrase"))


def predict_with_each(
    documents: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    """Return ``model, row_id, label, prediction`` for every model in one pass over the documents."""
    spark = documents.sparkSession
    scored = documents.select(
        "row_id",
        "label",
        array(*(model.logits(spark) for model in models.values())).alias("scores"),
    )
    model_logits = explode(map_from_arrays(lit(list(models)), "scores")).alias(
        "model", "logits"
    )
    return scored.select("row_id", "label", model_logits).select(
        "model", "row_id", "label", argmax("logits").alias("prediction")
    )
