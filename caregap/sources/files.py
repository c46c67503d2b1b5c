"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"

# Archive directory for replaced outputs. Spark's readers skip names that start with an underscore.
SUPERSEDED_MARKER = "_superseded"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def is_committed(self, name: str) -> bool:
        """Return whether the subdirectory has a commit marker."""
        return self.has(f"{name}/{COMMIT_MARKER}")

    def committed(self) -> list[str]:
        """Return the sorted names of the committed subdirectories."""
        pattern = self._hadoop_path(f"{escape_glob(self.path)}/[^_]*/{COMMIT_MARKER}")
        markers = self._files.globStatus(pattern) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def mark_committed(self, name: str) -> None:
        """Write a commit marker to the subdirectory."""
        self.write_text(f"{name}/{COMMIT_MARKER}", "")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._files.create(self._hadoop_path(self / name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to ``new_name``, which must not already exist."""
        target = self._hadoop_path(self / new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self / name), target):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def vacate(self, name: str) -> str:
        """Archive any existing data at ``name`` and return the path, ready for a new write.

        Existing data is moved under ``_superseded``, so that a run with the wrong directory or
        bad inputs cannot cause data loss.
        """
        if self.has(name):
            archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
            self.move(name, f"{SUPERSEDED_MARKER}/{name}/{archive_id}")
        return self / name

    def write(self, name: str, writer: Callable[[str], object]) -> str:
        """Write a subdirectory with ``writer``, archiving any previous one, and return its path.

        A commit marker is added even if Spark is configured not to write one.
        """
        writer(self.vacate(name))
        if not self.is_committed(name):
            self.mark_committed(name)
        return self / name

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        path = self._hadoop_path(self.path)
        if self._files.exists(path):
            raise FileExistsError(self.path)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    def remove(self, name: str) -> None:
        """Delete a subdirectory. Callers must only delete data they wrote in the current run."""
        self._files.delete(self._hadoop_path(self / name), True)
