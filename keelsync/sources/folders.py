"""Small-file I/O and directory listing on any file system accessible to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Hadoop treats these characters as glob syntax, so reads would miss files stored here.
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"a folder's path may not hold wildcard characters: {self.path}"
            )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def for_job(self, job_name: str) -> Folder:
        """Return the job's subfolder, URL-encoding any special characters in its name."""
        return self / f"job-{quote(job_name, safe='')}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers with a different working directory."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        return [_relative_path(status, pattern) for status in self._matches(pattern)]

    def matches_from_last(self, pattern: str) -> Iterator[str]:
        """Iterate over the `glob` results in reverse, fetching each lazily from the JVM."""
        matches = self._matches(pattern)
        return (
            _relative_path(matches[index], pattern)
            for index in reversed(range(len(matches)))
        )

    def last_match(self, pattern: str) -> str | None:
        return next(self.matches_from_last(pattern), None)

    def has(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def read_text(self, name: str) -> str:
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            file_system.delete(temp_path, False)
            raise FileExistsError(
                f"{self.path}/{name} exists; is a second writer running?"
            )

    def _matches(self, pattern: str):
        file_system, path = self._locate(pattern)
        return file_system.globStatus(path) or []

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit at the latest.

    These are the only folders the library ever deletes.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()
        file_system, path = self._locate()
        file_system.deleteOnExit(path)

    def discard(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def stamp(self, name: str, new_name: str, mtime_ms: int) -> None:
        """Rename a file in this folder and set its modification time."""
        file_system, path = self._locate(new_name)
        self._move(name, path)
        file_system.setTimes(path, mtime_ms, -1)

    def keep_as(self, target: Folder) -> None:
        """Move the folder to `target` and cancel its deletion on exit."""
        file_system, path = self._locate()
        self._move("", target._locate()[1])
        file_system.cancelDeleteOnExit(path)

    def _move(self, name: str, target) -> None:
        file_system, path = self._locate(name)
        if file_system.exists(target) or not file_system.rename(path, target):
            raise FileExistsError(f"{target} exists; is a second writer running?")


def _relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
