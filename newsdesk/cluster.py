"""Cluster utilities: sessions, shared storage, parallelism and size limits."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsdesk import files

SESSION_SETTINGS = {
    "spark.app.name": "newsdesk",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default maximum and minimum file split sizes, and the minimum input to justify a task.
SPLIT_BYTES = 128 * 2**20
SMALLEST_SPLIT_BYTES = 4 * 2**20
MIN_TASK_BYTES = 32 * 2**10

_checkpoint_dir_lock = threading.Lock()
_running_job: ContextVar[ExitStack | None] = ContextVar("running_job", default=None)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``spark-submit``, if used, sets the master and resources."""
    builder = SparkSession.builder.config(map=SESSION_SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsdesk-"))
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return files.join(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the context exits."""
    folder = files.ManagedFolder(spark, new_shared_path(spark, "scratch"))
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and checkpoint the result as a table on shared storage.

    The table survives executor loss and gives Spark accurate size statistics, so downstream joins
    broadcast it only if it really is small. It is deleted when the enclosing :func:`frees_scratch`
    job ends. Otherwise it stays until application exit, since the caller's result still reads it.
    """
    if cleanup_stack := _running_job.get():
        return cleanup_stack.enter_context(staged(rows))
    folder = files.ManagedFolder(
        rows.sparkSession, new_shared_path(rows.sparkSession, "scratch")
    )
    folder.remove_at_exit()
    return _checkpoint_to_parquet(rows, folder.path)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to delete its intermediate tables when it ends.

    The job's result must depend only on its published output.
    """

    @wraps(job)
    def wrapper(*args, **settings):
        with ExitStack() as cleanup_stack:
            cleanup_stack.callback(_running_job.reset, _running_job.set(cleanup_stack))
            return job(*args, **settings)

    return wrapper


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table as soon as the context exits."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _checkpoint_to_parquet(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count for a shuffle that precedes compute-heavy work.

    Without one, Spark would coalesce the partitions based on byte size alone.
    """
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and limits, without a scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_full_parallelism(df: DataFrame) -> bool:
    """Return whether a stored table is large enough for at least one task per core."""
    return estimate_size_bytes(df) >= parallelism(df.sparkSession) * SPLIT_BYTES


def repartition_if_needed(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a Parquet table by a unique key to spread expensive per-row work across cores.

    Skip the shuffle if the table has enough bytes, files or row groups to keep the cluster busy.
    """
    if has_full_parallelism(df):
        return df
    max_tasks = math.ceil(estimate_size_bytes(df) / MIN_TASK_BYTES)
    n_partitions = min(parallelism(df.sparkSession), max_tasks)
    return (
        df
        if _estimate_scan_tasks(df) >= n_partitions
        else df.repartition(n_partitions, *key)
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table, raising above ``max_rows`` to protect driver memory."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise ValueError(f"Expected at most {max_rows:,} rows of {description}.")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark steps concurrently and return their results in input order.

    ``at_once`` limits concurrency; by default every step gets its own thread.
    """
    with ThreadPoolExecutor(max(len(steps) if at_once is None else at_once, 1)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of non-empty scan tasks. Files split only at row group boundaries."""
    paths = df.inputFiles()
    splits_per_file = math.ceil(
        estimate_size_bytes(df) / max(len(paths), 1) / SMALLEST_SPLIT_BYTES
    )
    if not paths or splits_per_file <= 1:
        return len(paths)
    return len(paths) * min(
        splits_per_file, files.count_row_groups(df.sparkSession, paths[0])
    )


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = files.join(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
