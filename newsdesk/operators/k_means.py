"""Spherical k-means (cosine distance) for sparse vectors over a large vocabulary.

MLlib only initializes the centers, because its iterations would each collect the dense centers
(clusters x vocabulary size values). Here tasks emit only the deltas to the cluster sums from
reassigned rows, so nothing is collected for a token once its rows stop changing cluster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, unwrap_udt

from newsdesk.kernels.lookup import list_sizes
from newsdesk.operators.convergence import report_if_cut

# The (indices, values) of each cluster center's nonzero entries.
SparseCenters = list[tuple[np.ndarray, np.ndarray]]


class _Entries(NamedTuple):
    """A batch of L2-normalized sparse vectors in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "_Entries":
        columns = vectors.field("indices")
        values = vectors.field("values").flatten().to_numpy()
        rows = np.repeat(np.arange(len(vectors)), list_sizes(columns))
        norms = np.sqrt(np.bincount(rows, values * values))[rows]
        return cls(
            len(vectors), rows, columns.flatten().to_numpy().astype(int), values / norms
        )

    def nearest(self, centers: SparseCenters, n_features: int) -> np.ndarray:
        """Return the index of each row's nearest center. Ties go to the lowest index."""
        center, distances = np.zeros(n_features), []
        for columns, values in centers:
            center[columns] = values
            products = center[self.columns] * self.values
            distances.append(1 - np.bincount(self.rows, products, self.n_rows))
            center[columns] = 0
        return np.argmin(distances, axis=0)


def fit_centers(
    vectors: DataFrame, k: int, seed: int, max_iterations: int
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centers to materialized, nonzero sparse ``features`` vectors."""
    initializer = KMeans(k=k, seed=seed, maxIter=0, distanceMeasure="cosine")
    centers = np.array(initializer.fit(vectors.select("features")).clusterCenters())
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    # Each cluster's vector sum, with its row count in the last column.
    sums = np.zeros((len(centers), centers.shape[1] + 1))
    previous, n_iterations, shift = None, 0, np.inf
    while n_iterations < max_iterations and shift > initializer.getTol():
        current, shift = _to_sparse_centers(centers), 0
        deltas = _compute_cluster_sum_deltas(
            vectors, previous, current, centers.shape[1]
        )
        sums.ravel()[deltas["cell"].to_numpy()] += deltas["change"].to_numpy()
        for cluster in np.flatnonzero(sums[:, -1]):
            # Clear the floating-point residue left when all rows with a token leave the cluster.
            cluster_sum = sums[cluster, :-1]
            cluster_sum[np.abs(cluster_sum) < 1e-12] = 0
            center = cluster_sum / np.linalg.norm(cluster_sum)
            shift, centers[cluster] = max(shift, 1 - center @ centers[cluster]), center
        previous, n_iterations = current, n_iterations + 1
    report_if_cut("K-means", n_iterations, max_iterations)
    return centers


def assign_clusters(vectors: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``cluster``, the index of the center nearest to each row's ``features``."""
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast(
        _to_sparse_centers(centers)
    )
    n_features = centers.shape[1]

    @arrow_udf("int")
    def nearest_center(features: pa.Array) -> pa.Array:
        return pa.array(
            _Entries.of(features).nearest(broadcast_centers.value, n_features),
            pa.int32(),
        )

    return vectors.withColumn("cluster", nearest_center(unwrap_udt("features")))


def _to_sparse_centers(centers: np.ndarray) -> SparseCenters:
    return [(np.flatnonzero(center), center[center != 0]) for center in centers]


def _compute_cluster_sum_deltas(
    vectors: DataFrame,
    previous: SparseCenters | None,
    current: SparseCenters,
    n_features: int,
) -> pa.Table:
    """Return the ``change`` to each ``cell`` of the flattened cluster sums from reassigned rows."""
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast((previous, current))

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old_centers, new_centers = broadcast_centers.value
        for batch in batches:
            entries = _Entries.of(batch["features"])
            new_clusters = entries.nearest(new_centers, n_features)
            old_clusters = (
                entries.nearest(old_centers, n_features)
                if old_centers
                else np.full_like(new_clusters, -1)
            )
            is_reassigned = new_clusters != old_clusters
            cells = []
            deltas = []
            for clusters, sign in ((new_clusters, 1.0), (old_clusters, -1.0)):
                row_mask = is_reassigned & (clusters >= 0)
                offsets = clusters * (n_features + 1)
                entry_mask = row_mask[entries.rows]
                cells += [
                    offsets[entries.rows[entry_mask]] + entries.columns[entry_mask],
                    offsets[row_mask] + n_features,
                ]
                deltas += [
                    sign * entries.values[entry_mask],
                    np.full(row_mask.sum(), sign),
                ]
            unique_cells, inverse = np.unique(
                np.concatenate(cells), return_inverse=True
            )
            if len(unique_cells):
                cell_deltas = np.bincount(inverse, np.concatenate(deltas))
                yield pa.record_batch({"cell": unique_cells, "change": cell_deltas})

    features_df = vectors.select(unwrap_udt("features").alias("features"))
    deltas_df = features_df.mapInArrow(compute_deltas, "cell long, change double")
    try:
        return deltas_df.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    finally:
        broadcast_centers.destroy()
