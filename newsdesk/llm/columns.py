"""Helpers for adding columns with Arrow UDFs that process rows in size-bounded slices."""

import ctypes
import gc
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the text, and are fastest when they fit in CPU cache.
SLICE_BYTES = 2**20

BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
SliceFunction = Callable[..., Sequence]


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def sanitize_utf8(name: str) -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, preserving nulls."""
    return make_valid_utf8(col(name).cast("string"))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default allows 64 MB of text per batch, and each task holds several off-heap copies.
    The setting is not restored, because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slices(batch: Rows) -> Iterator[Rows]:
    """Recursively halve ``batch`` until each slice is a single row or at most ``SLICE_BYTES``."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from slices(batch.slice(0, len(batch) // 2))
        yield from slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding their last item, is at most ``limit``."""
    bucket_ids = (np.cumsum(weights) - weights) // limit
    bounds = [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(weights)]
    return (slice(start, end) for start, end in pairwise(bounds))


def vectorize_row_function(row_fn: Callable[..., tuple]) -> SliceFunction:
    """Wrap a tuple-returning row function so that it takes Arrow arrays and returns columns."""
    return lambda *arrays: list(
        zip(*map(row_fn, *(array.to_pylist() for array in arrays)))
    )


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    start: Callable[[], SliceFunction],
) -> DataFrame:
    """Add the columns of ``schema`` without a shuffle. Only ``inputs`` are serialized to Python.

    ``start`` is a factory called once per task. The function it returns takes a slice of each input
    as an Arrow array and returns a sequence of values for each new column.
    """
    set_default_arrow_batch_size(df.sparkSession)
    fields = list(arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gc.collect()
        slice_fn = start()
        for batch in batches:
            for chunk in slices(batch):
                results = zip(slice_fn(*chunk.flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_unused_memory()

    # Mark the UDF nondeterministic so a downstream filter on a new column does not evaluate it twice.
    compute_udf = arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({field.name: col(result_col)[field.name] for field in fields})
        .drop(result_col)
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``build(*arguments)`` and caches it per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def stash_columns(
    df: DataFrame, *exclude: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Give all columns not in ``exclude`` temporary names, so operators cannot overwrite them.

    Return the renamed DataFrame and a function that projects a result back to the original columns.
    """
    aliases = [name if name in exclude else temp_column_name() for name in df.columns]
    return df.toDF(*aliases), lambda result_df: result_df.select(aliases).toDF(
        *df.columns
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers outlive their tasks, and their allocators would otherwise retain each stage's peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
