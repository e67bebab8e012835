"""Online logistic regression, trained incrementally without revisiting earlier batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsdesk.defaults import N_CLASSES
from newsdesk.kernels import linear
from newsdesk.kernels.layers import softmax_loss
from newsdesk.operators.classifiers import LinearClassifier
from newsdesk.operators.summation import Arrays, choose_task_count, sum_over_tasks
from newsdesk.operators.tfidf import TfIdf

STEPS_PER_BATCH = 4

# Precision of the zero-mean prior that regularizes every coefficient.
PRIOR_PRECISION = 1.0


@dataclass
class OnlineLogisticRegression:
    """Per-token coefficients and posterior precision (``evidence``); the last row is the bias.

    Each update fits the new batch, regularized towards the previous coefficients by the accumulated
    precision (the diagonal Laplace approximation of Chapelle and Li, 2011). Larger batches thus
    carry more weight, and there is no learning rate to tune to the batch size.
    """

    tfidf: TfIdf
    weights: np.ndarray
    evidence: np.ndarray
    n_learned: int

    @classmethod
    def from_zero(
        cls, tfidf: TfIdf, n_classes: int = N_CLASSES
    ) -> "OnlineLogisticRegression":
        n_rows = len(tfidf.tokens) + 1
        return cls(
            tfidf,
            np.zeros((n_rows, n_classes)),
            np.full((n_rows, 1), PRIOR_PRECISION),
            0,
        )

    def classifier(self) -> LinearClassifier:
        weights = self.weights.astype(np.float32)
        return LinearClassifier(self.tfidf, weights[:-1], weights[-1])

    def learn(self, documents: DataFrame, steps: int = STEPS_PER_BATCH) -> None:
        """Train on a materialized batch of ``tokens`` and 0-based ``label``; each step scans it."""
        vocabulary = self.tfidf.tokens
        idf = self.tfidf.idf

        def compute_derivatives(
            weights: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> Arrays:
            gradient = np.zeros_like(weights)
            curvature = np.zeros((2, len(weights)))
            for batch in batches:
                terms = linear.compute_tfidf(batch["tokens"], vocabulary, idf)
                logits = linear.logits(terms, weights[:-1], weights[-1])
                _, logit_gradient = softmax_loss(logits, batch["label"].to_numpy())
                gradient[:-1] += linear.coefficient_gradient(
                    terms, logit_gradient, len(vocabulary)
                )
                gradient[-1] += logit_gradient.sum(axis=0)
                curvature[:, :-1] += linear.compute_curvatures(terms, len(vocabulary))
                curvature[:, -1] += terms.n_rows
            return {"gradient": gradient, "curvature": curvature}

        train_df = documents.select("tokens", "label")
        n_tasks = choose_task_count(train_df)
        prior_weights = self.weights
        for _ in range(steps):
            sums = sum_over_tasks(
                train_df,
                n_tasks,
                self.weights,
                compute_derivatives,
                2 * prior_weights.nbytes,
            )
            if not sums:
                return
            diagonal_curvature, curvature_bound = sums["curvature"].reshape(2, -1, 1)
            total_gradient = sums["gradient"].reshape(
                prior_weights.shape
            ) + self.evidence * (self.weights - prior_weights)
            # The loss curvature along a logit is at most 1/2, so this step cannot overshoot.
            self.weights = self.weights - total_gradient / (
                self.evidence + curvature_bound / 2
            )
        self.evidence = self.evidence + diagonal_curvature / prior_weights.shape[1]
        self.n_learned += int(diagonal_curvature[-1, 0])
