"""Helpers for running jobs in the shared test SparkSession."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch


def run_jobs_concurrently(
    action: Callable, jobs: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run ``action(job)`` for each job in a thread pool and return the completed futures.

    Jobs run concurrently because one small job leaves most cores idle. Exceptions are raised by
    the future's ``result()``, so a failed job only fails the tests that depend on it.
    """
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(action, job) for job in jobs}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override config values on the shared SparkSession."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def collected_bytes(spark):
    """Record the size in bytes of each Arrow table collected within the context."""
    df_class, sizes = type(spark.range(0)), []

    def collect_and_record_size(df, to_arrow=df_class.toArrow):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    with patch.object(df_class, "toArrow", collect_and_record_size):
        yield sizes
