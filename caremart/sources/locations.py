"""Path operations for any file system available to the session: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through Hadoop's ``FileSystem`` with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def size(self, pattern: str) -> int:
        """Return the total recursive size in bytes of the children that match a glob pattern."""
        matches = self._matches(pattern)
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def paths(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. It must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def make_folder(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._path)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/caremart-{purpose}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
