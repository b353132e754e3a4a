"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._location = self._path(str(location))
        self._system = self._location.getFileSystem(hadoop_conf)

    def location(self) -> str:
        """Return the normalized, fully qualified location."""
        return self._system.makeQualified(self._location).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def encoded_path(self, path: str) -> str:
        """Return the absolute path without scheme or host, percent-encoded as in Spark metadata."""
        return (
            self._system.makeQualified(self._path(path))
            .toUri()
            .getRawPath()
            .rstrip("/")
        )

    def holds_data(self, path: str) -> bool:
        """Return whether ``path`` is, or recursively contains, a non-empty, non-hidden file."""
        entries = self._system.listFiles(self._path(path), True)
        while entries.hasNext():
            entry = entries.next()
            if entry.getLen() > 0 and not entry.getPath().getName().startswith(
                ("_", ".")
            ):
                return True
        return False

    def visible_names(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names directly in ``folder`` (empty if it is missing)."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def names_matching(self, pattern: str) -> Iterator[str]:
        """Return the file names that match a glob pattern, in reverse sorted order."""
        entries = self._system.globStatus(self._path(pattern)) or []
        return (entry.getPath().getName() for entry in reversed(entries))

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"cannot create {path}")
            )


class TemporaryFolder(FileSystem):
    """A uniquely named temporary folder under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.path = child(parent, f"shelflift-{uuid.uuid4().hex}")
        self._created = self._path(self.path)
        self._system.mkdirs(self._created)
        self._system.deleteOnExit(self._created)

    def close(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._created, True)
        self._system.cancelDeleteOnExit(self._created)
