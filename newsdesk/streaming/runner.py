"""Shared sources, sinks and deduplication helpers for the streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct
from pyspark.sql.streaming import DataStreamWriter

from newsdesk import files
from newsdesk.sources.keyed_table import KeyedTable
from newsdesk.sources.tables import FEED_SCHEMA, SCHEMAS

MAX_FILES_PER_BATCH = 10_000

# Without a watermark, state grows by one key per record, so store it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream with an explicit schema."""
    reader = spark.readStream.schema(
        FEED_SCHEMA if name == "news_feed" else SCHEMAS[name]
    )
    # Use a glob pattern so the path can match either a single file or a folder.
    pattern = files.join(data_dir, f"{{{name}.parquet}}")
    reader = reader.option("maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH)
    return reader.parquet(pattern)


def deduplicate_within_batches(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, assuming rows with equal keys are identical.

    Streaming deduplication shuffles all rows with the same key to one task. Running this first
    prevents a record delivered millions of times from turning that task into a straggler.
    """

    @pandas_udf("boolean")
    def is_first_occurrence(keys: pd.DataFrame) -> pd.Series:
        return ~keys.duplicated()

    return stream.where(is_first_occurrence(struct(*key)))


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first record for each key, no matter how late its duplicates arrive."""
    return deduplicate_within_batches(stream, key).dropDuplicates(list(key))


def append_to_table(
    stream: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet table. The sink's commit log ensures exactly-once output."""
    path = files.join(root, name)
    writer = stream.writeStream.format("parquet").option("path", path)
    _run_until_caught_up(stream.sparkSession, writer.partitionBy(*partition_by), root)
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(*stream.columns)
    )


def upsert_into_table(
    stream: DataFrame, root: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Keep a table in sync with a streaming aggregate by upserting the changed groups."""
    table = KeyedTable(stream.sparkSession, files.join(root, name), key, stream.schema)
    for_each_batch(stream, root, lambda updates_df, _: table.upsert(updates_df))
    return table.read()


def for_each_batch(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows.

    The last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_until_caught_up(stream.sparkSession, writer, root)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, root: str
) -> None:
    writer = writer.option("checkpointLocation", files.join(root, "checkpoint"))
    with _settings_lock, _apply_default_settings(spark, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)
