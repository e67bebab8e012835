"""TF-IDF features for an Arrow batch, and a linear layer over them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsdesk.kernels.lookup import find_tokens, list_sizes


class DocumentTermMatrix(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by row and then by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def by_row(self, values: pa.Array | np.ndarray) -> pa.ListArray:
        """Group ``values``, one per matrix entry, into one list per document."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)


def compute_tfidf(
    token_lists: pa.ListArray, vocabulary: pa.Array, idf: np.ndarray
) -> DocumentTermMatrix:
    """Compute TF-IDF (count * idf) for in-vocabulary tokens, L2-normalized per document."""
    n_rows = len(token_lists)
    columns = find_tokens(token_lists, vocabulary)
    flat_indices = (
        np.repeat(np.arange(n_rows), list_sizes(token_lists)) * len(vocabulary)
        + columns
    )
    flat_indices, counts = np.unique(flat_indices[columns >= 0], return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    weights = counts * idf[columns]
    norms = np.sqrt(np.bincount(rows, weights * weights, n_rows))[rows]
    np.divide(weights, norms, out=weights, where=norms > 0)
    return DocumentTermMatrix(
        n_rows, rows, columns.astype(np.int32), counts.astype(np.int32), weights
    )


def logits(
    matrix: DocumentTermMatrix, coefficients: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Compute per-document logits. ``coefficients`` has shape (n_tokens, n_classes)."""
    products = coefficients[matrix.columns] * matrix.weights[:, None]
    return _sum_by(matrix.rows, products, matrix.n_rows) + bias


def coefficient_gradient(
    matrix: DocumentTermMatrix, logit_grad: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Compute the coefficient gradient from the logit gradient."""
    return _sum_by(
        matrix.columns, logit_grad[matrix.rows] * matrix.weights[:, None], n_tokens
    )


def compute_curvatures(matrix: DocumentTermMatrix, n_tokens: int) -> np.ndarray:
    """Return the diagonal and row sums of X'X, where X is the document-term matrix."""
    document_sums = np.bincount(matrix.rows, matrix.weights, matrix.n_rows)[matrix.rows]
    products = (
        np.stack([matrix.weights, document_sums], axis=1) * matrix.weights[:, None]
    )
    return _sum_by(matrix.columns, products, n_tokens).T


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    sums = [np.bincount(group_ids, column, n_groups) for column in values.T]
    return np.stack(sums, axis=1, dtype=np.float64)
