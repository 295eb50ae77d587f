"""File utilities for any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

from shelfcast.errors import OutputConflictError

_TABLE_FILE_PREFIXES = ("part-", "_", ".")


class SparkPath:
    """A path handled by the session's Hadoop file systems: local, HDFS or an object store.

    Intended for marker files and folders only. Data always goes through Spark's readers and writers.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def has_entries(self) -> bool:
        """Return whether this is a non-empty folder."""
        return self.exists() and self._files.listStatusIterator(self._path).hasNext()

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the URI and size of every file under this path or glob, including hidden files."""
        entries = list(self._files.globStatus(self._path) or [])
        while entries:
            entry = entries.pop()
            if entry.isDirectory():
                entries += self._files.listStatus(entry.getPath())
            else:
                yield entry.getPath().toUri().toString(), entry.getLen()

    def has_other_than_parts(self) -> bool:
        """Return whether this folder has files other than part files and hidden metadata files."""
        names = (uri.rpartition("/")[2] for uri, _ in self.files())
        return self.has_entries() and not all(
            name.startswith(_TABLE_FILE_PREFIXES) for name in names
        )

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def reserve_outputs(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    marker: str,
    is_in_use: Callable[[SparkPath], bool] = SparkPath.has_entries,
) -> None:
    """Reserve `names` in `folder` for a job's tables, and write a `marker` file for its next run.

    Raises:
        OutputConflictError: if there is no marker yet and one of the names is in use.
    """
    marker_path = SparkPath(spark, f"{folder}/{marker}")
    if marker_path.exists():
        return
    if conflicts := [
        name for name in names if is_in_use(SparkPath(spark, f"{folder}/{name}"))
    ]:
        raise OutputConflictError(
            f"{folder} holds {', '.join(conflicts)}, which this job did not write. Use another folder."
        )
    marker_path.write_text("")


class ManagedFolder(SparkPath):
    """A newly created, uniquely named folder. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the Spark application's JVM exits."""
        self._files.deleteOnExit(self._path)
