"""Compute minimum covariance determinant (MCD) estimates per group, without sampling.

The estimate is the mean and covariance of the most concentrated fraction of a group's rows. It is
computed with concentration steps (Rousseeuw and Van Driessen, 1999): compute each row's distance
under the current estimate and refit on the closest rows until the determinant stops decreasing.

Each step is one aggregation. Row moments are summed into narrow distance bins, and a group's bins
are accumulated in order up to the support fraction, with the last bin partially weighted. This
reduces a group of any size to a bounded number of rows before the shuffle.
"""

from collections.abc import Sequence
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log2,
    percentile,
    sort_array,
    struct,
)

from newsdesk.llm.columns import add_columns, vectorize_row_function
from newsdesk.llm.shuffles import Store
from newsdesk.operators.joins import join_skewed_lookup

SUPPORT_FRACTION = 0.75
BINS_PER_DOUBLING = 16

# A group has converged once a step reduces its log determinant by less than this.
TOLERANCE = 0.005

ESTIMATE_SCHEMA = "center array<double>, whitening array<double>, log_det double"


def fit_groups(
    vectors: DataFrame,
    std_floors: Sequence[float],
    store: Store,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Fit ``center`` and ``whitening`` per ``group`` from a staged table's ``vector`` arrays.

    The whitening matrix is the inverse Cholesky factor of the covariance, in row-major order. The
    squared ``std_floors`` are added to the variances so that tiny groups and constant features
    still get an estimate. Iteration starts from the feature medians, which are robust to outliers.
    """
    n_features = len(std_floors)
    medians = (percentile(F.round(col("vector")[i], 2), 0.5) for i in range(n_features))
    unconverged = store(
        vectors.groupBy("group").agg(
            array(*medians).alias("center"),
            lit(np.diag(np.reciprocal(std_floors)).ravel().tolist()).alias("whitening"),
            lit(float("inf")).alias("log_det"),
        )
    )
    refit = partial(_refit, np.square(std_floors), support)
    converged = []
    while True:
        histograms = _build_distance_histograms(vectors, unconverged, n_features)
        refitted = add_columns(
            histograms,
            [col("bins")],
            ESTIMATE_SCHEMA,
            lambda: vectorize_row_function(refit),
        )
        estimates = store(refitted.drop("bins"))
        is_improving = col("log_det") < col("last_log_det") - TOLERANCE
        converged.append(
            estimates.filter(~is_improving).select("group", "center", "whitening")
        )
        unconverged = estimates.filter(is_improving)
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged)


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``center`` and ``whitening``."""
    whitened = (
        " + ".join(
            f"whitening[{i * n_features + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Approximate the cube root of chi-square / ``dof`` as normal (Wilson and Hilferty, 1931)."""
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _build_distance_histograms(
    vectors: DataFrame, estimates: DataFrame, n_features: int
) -> DataFrame:
    """Return sorted distance bins per group, with summed pairwise products of ``(1, *vector)``."""
    terms = ["1D", *(f"vector[{i}]" for i in range(n_features))]
    moments_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})"
        for i, j in zip(*np.tril_indices(n_features + 1))
    )
    bin_number = floor(log2(1 + squared_distance(n_features)) * BINS_PER_DOUBLING)
    return (
        join_skewed_lookup(vectors, estimates, "group")
        .filter("center IS NOT NULL")
        .groupBy("group", "log_det", bin_number.alias("bin"))
        .agg(expr(f"array({moments_sql})").alias("moments"))
        .groupBy("group", col("log_det").alias("last_log_det"))
        .agg(
            sort_array(collect_list(struct("bin", "moments")))["moments"].alias("bins")
        )
    )


def _refit(
    least_variances: np.ndarray, support: float, bins: list[list[float]]
) -> tuple:
    n_features = len(least_variances)
    moments = np.array(bins)
    counts = moments[:, 0]
    remaining_support = np.ceil(support * counts.sum()) - (np.cumsum(counts) - counts)
    moment_matrix = np.zeros((n_features + 1, n_features + 1))
    moment_matrix[np.tril_indices(n_features + 1)] = (remaining_support / counts).clip(
        0, 1
    ) @ moments
    moment_matrix = (moment_matrix + np.tril(moment_matrix, -1).T) / moment_matrix[0, 0]

    center = moment_matrix[1:, 0]
    raw_covariance = moment_matrix[1:, 1:] - np.outer(center, center)
    cholesky_factor = np.linalg.cholesky(
        _consistency_factor(support, n_features) * raw_covariance
        + np.diag(least_variances)
    )
    return (
        center,
        np.linalg.inv(cholesky_factor).ravel(),
        2 * np.log(cholesky_factor.diagonal()).sum(),
    )


def _consistency_factor(support: float, n_features: int) -> float:
    """Return the covariance correction for a normal truncated to its central ``support`` fraction."""
    squared_radius = chi_square_quantile(support, n_features)
    return support / _wilson_hilferty_distribution(n_features + 2).cdf(
        (squared_radius / (n_features + 2)) ** (1 / 3)
    )
