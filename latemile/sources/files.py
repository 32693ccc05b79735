"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def files(self) -> list[FileInfo]:
        """Return metadata for each directory entry, or for the path itself if it is a file."""
        return sorted(
            FileInfo(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._statuses()
        )

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def create(self, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def rename_entry(self, name: str, new_name: str) -> None:
        if not self._system.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self._path}.")

    def _statuses(self) -> list:
        return list(self._system.listStatus(self._path)) if self.exists() else []


class ManagedFolder(Location):
    """A temporary directory created by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        self.path = path

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
