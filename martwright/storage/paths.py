"""Paths on any file system that Spark supports: local, HDFS or an object store."""

import hashlib
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    def absolute(self) -> "SharedPath":
        """Return the fully qualified path, including its scheme."""
        return SharedPath(self._spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._files.getFileStatus(self._path).isFile()

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths under this directory that match the pattern, sorted by name."""
        return [self._path_of(match) for match in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the :meth:`glob` matches without fetching each path from the JVM."""
        return len(self._matches(pattern))

    def last(self, pattern: str) -> "SharedPath | None":
        """Return the last :meth:`glob` match, if any, without fetching each path from the JVM."""
        matches = self._matches(pattern)
        return self._path_of(matches[-1]) if matches else None

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Count the files under the directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def read_text(self) -> str:
        """Return the content of a small file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def make_temporary(self) -> Callable[[], None]:
        """Create a directory that is deleted on exit, and return a callback to delete it sooner.

        This is the only way the library deletes files.
        """
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(str(self))
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def move_to(self, target: "SharedPath") -> None:
        """Rename a file or directory. The target must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def fingerprint(self) -> str:
        """Return a short hash of the path, size and modification time, for change detection."""
        status = self._files.getFileStatus(self._path)
        metadata = f"{status.getPath().toString()} {self.size()} {status.getModificationTime()}"
        return hashlib.sha256(metadata.encode()).hexdigest()[:16]

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def _path_of(self, status) -> "SharedPath":
        return SharedPath(self._spark, status.getPath().toString())
