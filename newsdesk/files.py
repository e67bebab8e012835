"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

from contextlib import closing

from pyspark.sql import SparkSession

# Write in chunks: Py4J sends bytes to the JVM as text, which both sides copy several times.
WRITE_CHUNK_BYTES = 2**20


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subfolder of ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    paths = (
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return {path.getName(): fs.getContentSummary(path).getLength() for path in paths}


def fingerprint(spark: SparkSession, path: str) -> dict:
    """Return file metadata for cheaply detecting that a table was overwritten or appended to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return {
        "path": status.getPath().toString(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "modified": status.getModificationTime(),
    }


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return a Parquet file's row group count, which limits its read parallelism."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    parquet = jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.unfinished"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        for start in range(0, len(content), WRITE_CHUNK_BYTES):
            stream.write(content[start : start + WRITE_CHUNK_BYTES])
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` rather than overwriting the target."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


class ManagedFolder:
    """A folder created and owned by this object. This module cannot delete any other path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
