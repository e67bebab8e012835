"""Versioned output folders with atomic commits.

A job never overwrites its previous output. It writes to the next numbered folder and commits it by
adding a marker file; readers use the latest committed folder. If a job fails partway, the previous
output remains current, and a rerun replaces all files of a result atomically.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from newsdesk import files
from newsdesk.cluster import new_shared_path

COMMIT_MARKER = "_COMMITTED"
RESULTS = "results"


class Version(NamedTuple):
    path: str
    notes: dict

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class VersionStore:
    """Manage the numbered versions under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, files.ManagedFolder] = {}

    def committed(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping incomplete writes."""
        for name in reversed(self._names()):
            marker_path = files.join(self.root, name, COMMIT_MARKER)
            if files.exists(self.spark, marker_path):
                metadata = json.loads(files.read_bytes(self.spark, marker_path))
                yield Version(files.join(self.root, name), metadata)

    def latest(self) -> Version | None:
        return next(self.committed(), None)

    def begin(self) -> str:
        """Create the next version folder under ``root`` and return its name."""
        name = f"v{max((int(name[1:]) for name in self._names()), default=0) + 1:06d}"
        self._written[name] = files.ManagedFolder(
            self.spark, files.join(self.root, name)
        )
        return name

    def commit(self, name: str, metadata: dict) -> None:
        marker_path = files.join(self.root, name, COMMIT_MARKER)
        files.write_bytes(self.spark, marker_path, json.dumps(metadata).encode())

    @contextmanager
    def publish(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield a new version folder and commit it with ``metadata`` if the block succeeds."""
        name = self.begin()
        yield files.join(self.root, name)
        self.commit(name, metadata or {})

    def reuse_or_build(self, build_config: dict, build: Callable[[str], None]) -> str:
        """Return the latest version's path if it matches ``build_config``, else build a new one."""
        latest = self.latest()
        if latest and is_same_build_config(latest.notes, build_config):
            return latest.path
        with self.publish(build_config) as folder:
            build(folder)
        return folder

    def discard_own(self, keep: Collection[str]) -> None:
        """Delete the versions written by this instance, except those named in ``keep``."""
        for name in self._written.keys() - set(keep):
            self._written.pop(name).remove()

    def _names(self) -> list[str]:
        names = (
            n
            for n in files.list_names(self.spark, self.root)
            if re.fullmatch(r"v\d+", n)
        )
        return sorted(names, key=lambda name: int(name[1:]))


def is_same_build_config(stored_config: dict | None, requested_config: dict) -> bool:
    return stored_config == json.loads(json.dumps(requested_config))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in shared storage."""
    return str(output_dir) if output_dir else new_shared_path(spark, "job")


def publishing(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[str]:
    """Open a new results folder that supersedes the previous results if the block succeeds."""
    return VersionStore(
        spark, files.join(resolve_output_folder(spark, output_dir), RESULTS)
    ).publish()


def get_current_folder(
    spark: SparkSession, output_dir: str, name: str = RESULTS
) -> str:
    """Return the latest committed folder of a job's results or another versioned output."""
    latest = VersionStore(spark, files.join(output_dir, name)).latest()
    if latest is None:
        raise FileNotFoundError(
            f"No committed version in {files.join(output_dir, name)}."
        )
    return latest.path
