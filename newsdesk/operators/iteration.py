"""Helpers for running thousands of iterations without accumulating shuffle and staging files."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsdesk.cluster import staged

ITERATION_SETTINGS = {
    # Otherwise an iteration's shuffle files remain until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, because a task holds several copies of each in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def create_iteration_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``ITERATION_SETTINGS``.

    The original session is not modified.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | ITERATION_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def latest_table() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame as a shared table, then deletes the previous one."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(df))

        yield checkpoint
