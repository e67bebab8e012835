"""Statistical comparison of models: confidence intervals and pairwise agreement."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from newsdesk.defaults import SEED

BOOTSTRAP_DRAWS = 10_000
INTERVAL_COLUMNS = ("accuracy_low", "accuracy_high", "macro_f1_low", "macro_f1_high")


def with_confidence_intervals(
    metrics: DataFrame, level: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Add bootstrap bounds ``accuracy_low/high`` and ``macro_f1_low/high`` to model metrics.

    Resampling rows with replacement is equivalent to sampling the confusion matrix from a
    multinomial distribution, so no rescan is needed and the cost is independent of the row count.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def compute_bounds(confusion_matrix: list[list[int]]) -> np.ndarray:
        counts = np.array(confusion_matrix)
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), counts.ravel() / counts.sum(), BOOTSTRAP_DRAWS
        )
        samples = samples.reshape(-1, *counts.shape)
        correct = samples.diagonal(axis1=1, axis2=2)
        support = samples.sum(axis=1) + samples.sum(axis=2)
        accuracy = correct.sum(axis=1) / counts.sum()
        macro_f1 = np.mean(
            2 * correct / np.maximum(support, 1), axis=1, where=support > 0
        )
        return np.quantile(
            [accuracy, macro_f1], quantiles, axis=1, method="inverted_cdf"
        ).T.ravel()

    def append_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.array(
                [
                    compute_bounds(matrix)
                    for matrix in batch["confusion_matrix"].to_pylist()
                ]
            )
            yield pa.record_batch(
                [*batch.columns, *bounds.T], [*batch.column_names, *INTERVAL_COLUMNS]
            )

    interval_fields = [StructField(name, DoubleType()) for name in INTERVAL_COLUMNS]
    return metrics.mapInArrow(
        append_bounds, StructType([*metrics.schema, *interval_fields])
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Return a contingency table and agreement rate per model pair, over articles both scored.

    Expects at most one prediction per article and model. Instead of exploding articles into model
    pairs, each task builds indicator matrices with one column per model and multiplies them.
    """
    is_correct = (col("prediction") == col("label")).alias("right")
    outcomes = collect_list(struct("model", "prediction", is_correct)).alias("outcomes")
    count_cols = [
        "n_shared",
        "both_right",
        "only_a_right",
        "only_b_right",
        "both_wrong",
        "n_agreed",
    ]
    schema = ", ".join(
        ["model_a string", "model_b string", *(f"{name} long" for name in count_cols)]
    )
    return (
        predictions.groupBy("row_id")
        .agg(outcomes)
        .select("outcomes")
        .mapInArrow(_count_pairs, schema)
        .groupBy("model_a", "model_b")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("agreement", col("n_agreed") / col("n_shared"))
        .drop("n_agreed")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = batch["outcomes"].flatten()
        models = outcomes.field("model").unique().sort()
        indices = (
            pc.list_parent_indices(batch["outcomes"]).to_numpy(),
            pc.index_in(outcomes.field("model"), models).to_numpy(),
        )
        predicted = np.full((len(batch), len(models)), -1)
        predicted[indices] = outcomes.field("prediction")
        correct = np.zeros(predicted.shape)
        correct[indices] = outcomes.field("right").to_numpy(zero_copy_only=False)
        scored = (predicted >= 0).astype(float)
        incorrect = scored - correct
        class_masks = [
            (predicted == label).astype(float) for label in range(predicted.max() + 1)
        ]
        counts = {
            "n_shared": scored.T @ scored,
            "both_right": correct.T @ correct,
            "only_a_right": correct.T @ incorrect,
            "only_b_right": incorrect.T @ correct,
            "both_wrong": incorrect.T @ incorrect,
            "n_agreed": sum(mask.T @ mask for mask in class_masks),
        }
        a, b = np.nonzero(np.triu(counts["n_shared"], 1))
        yield pa.record_batch(
            {"model_a": models.take(a), "model_b": models.take(b)}
            | {name: matrix[a, b].astype(np.int64) for name, matrix in counts.items()}
        )
