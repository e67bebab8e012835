"""Distributed summation of arrays computed per task, such as gradients and weights.

Named arrays are serialized as chunks, one per row of ``CHUNK_SCHEMA``. Chunks with the same name
and chunk index (the ``piece`` column) are partial results to be summed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

Arrays = dict[str, np.ndarray]

# No process receives more than this many bytes of partial results at once.
MAX_INBOX_BYTES = 128 * 2**20
MAX_CHUNK_BYTES = 2**20
MAX_TASKS = 16_384

CHUNK_SCHEMA = "name string, piece long, task long, dtype string, data binary"


def choose_task_count(df: DataFrame) -> int:
    """Return the task count for running :func:`sum_over_tasks` on already partitioned data."""
    return min(max(df.rdd.getNumPartitions(), 1), MAX_TASKS)


def sum_over_tasks(
    df: DataFrame,
    n_tasks: int,
    shared_array: np.ndarray,
    aggregate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], Arrays],
    result_bytes: int,
) -> Arrays:
    """Run ``aggregate(shared_array, batches)`` per task and sum the flattened results.

    Uses at most ``n_tasks`` tasks. With many tasks, the results are reduced chunk by chunk on the
    executors, so the driver receives about ``result_bytes`` regardless of cluster size. Chunks are
    summed in task order to keep the result deterministic.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(shared_array)

    def compute(batches: Iterator[pa.RecordBatch]) -> Arrays:
        return aggregate(broadcast.value, batches)

    try:
        return collect_chunks(
            _compute_chunks(df.coalesce(n_tasks), n_tasks, compute, result_bytes)
        )
    finally:
        broadcast.destroy()


@contextmanager
def as_pieces(spark: SparkSession, arrays: Arrays) -> Iterator[DataFrame]:
    """Yield ``arrays`` as a DataFrame of chunks that is valid until the context exits."""
    broadcast = spark.sparkContext.broadcast(arrays)

    def compute(batches: Iterator[pa.RecordBatch]) -> Arrays:
        # Drain the iterator: Spark does not reuse a Python worker that leaves input unread.
        list(batches)
        return broadcast.value

    try:
        yield _compute_chunks(spark.range(0, 1, 1, 1), 1, compute, 0)
    finally:
        broadcast.destroy()


def map_chunks(
    chunks_and_rows: DataFrame,
    n_tasks: int,
    func: Callable[[Arrays, pa.Table], Arrays],
    result_bytes: int,
) -> DataFrame:
    """Aggregate like :func:`sum_over_tasks`, but keep the arrays on the executors.

    Each of the ``n_tasks`` input partitions contains both chunks and data rows. ``func`` receives
    the summed chunks as flat arrays and the data rows as a table. Returns its results as chunks.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Arrays:
        return func(*_split_arrays_and_rows(pa.Table.from_batches(batches)))

    return _compute_chunks(chunks_and_rows, n_tasks, compute, result_bytes)


def collect_chunks(pieces: DataFrame) -> Arrays:
    """Collect chunks to the driver and sum them into flat arrays keyed by name."""
    return _sum_chunks(pieces.toArrow())


def _split_arrays_and_rows(table: pa.Table) -> tuple[Arrays, pa.Table]:
    return _sum_chunks(table), table.drop_columns("data").filter(
        table["name"].is_null()
    )


def _compute_chunks(
    df: DataFrame,
    n_tasks: int,
    compute: Callable[[Iterator[pa.RecordBatch]], Arrays],
    result_bytes: int,
) -> DataFrame:
    chunk_bytes = min(MAX_INBOX_BYTES // n_tasks, MAX_CHUNK_BYTES)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for name, values in compute(batches).items():
            flat = values.ravel()
            chunk_size = chunk_bytes // values.itemsize
            for start in range(0, flat.size, chunk_size):
                chunk = {
                    "name": name,
                    "piece": start // chunk_size,
                    "task": partition_id,
                    "dtype": flat.dtype.str,
                    "data": flat[start : start + chunk_size].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([chunk])

    chunks = df.mapInArrow(split_into_chunks, CHUNK_SCHEMA)
    if n_tasks > 1 and n_tasks * result_bytes > MAX_INBOX_BYTES:
        chunks = chunks.groupBy("name", "piece").applyInArrow(
            _merge_chunk, CHUNK_SCHEMA
        )
    return chunks


def _merge_chunk(pieces: pa.Table) -> pa.Table:
    (total,) = _sum_chunks(pieces).values()
    return (
        pieces.slice(0, 1)
        .drop_columns("data")
        .append_column("data", [[total.tobytes()]])
    )


def _sum_chunks(pieces: pa.Table) -> Arrays:
    row_indices = np.flatnonzero(pieces["name"].is_valid())
    keys = (
        pieces.select(["name", "piece", "task", "dtype"])
        .take(row_indices)
        .to_pydict()
        .values()
    )
    sums: dict[str, dict[int, np.ndarray]] = {}
    for name, chunk_index, _, dtype, row_index in sorted(
        zip(*keys, row_indices.tolist())
    ):
        chunks, data = sums.setdefault(name, {}), pieces["data"][row_index]
        chunks[chunk_index] = chunks.get(chunk_index, 0) + np.frombuffer(
            data.as_buffer(), dtype
        )
    return {
        name: np.concatenate(list(chunks.values())) for name, chunks in sums.items()
    }
