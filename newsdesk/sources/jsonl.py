"""Read and write corpora in JSON Lines format."""

import gzip
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    rtrim,
    when,
)

from newsdesk import files
from newsdesk.cluster import run_concurrently, get_shuffle_partitions, create_local_df
from newsdesk.operators.ranking import number_sliced_rows, with_file_place
from newsdesk.operators.records import parse_records

RENAMING_THREADS = 16

# Concatenated gzip members form a valid gzip file. A member with under 2**24 uncompressed bytes
# ends in a NUL byte, so Spark's text writer can concatenate members by writing them as rows with
# that byte as the line separator.
MEMBER_BYTES = 2**23


def read_numbered_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``file_name``, 1-based ``line_no`` and ``line`` from one file or folder per split.

    Files are scanned once and lines are numbered in place, avoiding a shuffle to a single task.
    """
    lines = _read_lines(spark, paths, with_file_place)
    with_file_name = lines.withColumn(
        "file_name", concat_ws("/", "split", "_slice.file_path")
    )
    numbered = number_sliced_rows(with_file_name.drop("split"), ["file_name"])
    return numbered.select("file_name", (col("pos") + 1).alias("line_no"), "line")


def read_jsonl(
    spark: SparkSession, paths: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Read ``split, label, title, description`` from one file or folder per split.

    Lines that aren't a single JSON object are dropped; with ``strict`` they fail the job unless
    they are blank. Gzip files are not splittable, so their lines are repartitioned before parsing.
    """

    def repartition_gzipped(scan: DataFrame) -> DataFrame:
        is_gzipped = col("_metadata.file_name").endswith(".gz")
        return (
            scan.filter(is_gzipped)
            .repartition(get_shuffle_partitions(spark))
            .union(scan.filter(~is_gzipped))
        )

    empty_df = create_local_df(spark, [], "split string, line string")
    lines = _read_lines(spark, paths, repartition_gzipped) if paths else empty_df
    is_valid = col("is_object")
    if strict:
        error_message = format_string(
            "Malformed JSON line in split %s: %s", "split", "line"
        )
        is_valid = when(is_valid | col("is_blank"), is_valid).otherwise(
            raise_error(error_message)
        )
    return (
        parse_records(lines)
        .filter(is_valid)
        .select("split", "label", "title", "description")
    )


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write ``file_name, line_no, line`` rows to the named files, compressing ``*.gz`` files.

    Lines are range-partitioned, then sorted and compressed in parallel regardless of file size.
    The final task for each file only concatenates the chunks. Files are then moved from staging
    to their destination.
    """
    spark = lines.sparkSession
    staging = files.ManagedFolder(spark, files.join(folder, "_unpacking"))
    is_gzipped = col("file_name").endswith(".gz")

    def write_files(df: DataFrame, subdir: str, line_sep: str) -> None:
        staging_path = files.join(staging.path, subdir)
        sort_keys = ("file_name", "line_no")
        (
            df.select(*sort_keys, col("line").cast("binary"))
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                _serialize_lines, "file string, line_no long, start long, data binary"
            )
            .repartition("file")
            .sortWithinPartitions("file", "line_no", "start")
            .select("file", col("data").cast("string"))
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file")
            .text(staging_path, lineSep=line_sep)
        )

        def move_part_file(partition: str) -> None:
            (part_file,) = files.list_names(spark, files.join(staging_path, partition))
            name = _escape_file_name(unquote(partition.removeprefix("file=")))
            files.move(
                spark,
                files.join(staging_path, partition, part_file),
                files.join(folder, name),
            )

        partitions = [
            name
            for name in files.list_names(spark, staging_path)
            if name.startswith("file=")
        ]
        with ThreadPoolExecutor(RENAMING_THREADS) as pool:
            list(pool.map(move_part_file, partitions))

    run_concurrently(
        spark,
        lambda: write_files(lines.filter(is_gzipped), "gzipped", "\0"),
        lambda: write_files(lines.filter(~is_gzipped), "plain", "\n"),
    )
    staging.remove()


def _read_lines(
    spark: SparkSession,
    paths: Mapping[str, str],
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    scans = (
        prepare(reader.text(paths[name])).withColumn("split", lit(name))
        for name in paths
    )
    lines = reduce(DataFrame.unionByName, scans)
    return lines.withColumn("line", rtrim("value", lit("\r"))).drop("value")


def _serialize_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize sorted lines into byte chunks per file, compressing those for ``*.gz`` files.

    Each chunk omits its last byte, which the text writer restores as the line separator.
    """
    for batch in batches:
        for name, rows in groupby(batch.to_pylist(), itemgetter("file_name")):
            rows = list(rows)
            content = b"".join(row["line"] + b"\n" for row in rows)
            offsets, chunks = [0], [content]
            if name.endswith(".gz"):
                offsets = list(range(0, len(content), MEMBER_BYTES))
                chunks = [
                    gzip.compress(content[i : i + MEMBER_BYTES], 6, mtime=0)
                    for i in offsets
                ]
            position = {"file": name, "line_no": rows[0]["line_no"]}
            yield pa.RecordBatch.from_pylist(
                [
                    position | {"start": offset, "data": chunk[:-1]}
                    for offset, chunk in zip(offsets, chunks)
                ]
            )


def _escape_file_name(name: str) -> str:
    """Percent-encode characters that hide a file from Spark, break its path or allow traversal."""
    return re.sub(r"(?<![^/])[._]|:", lambda match: f"%{ord(match[0]):02X}", name)
