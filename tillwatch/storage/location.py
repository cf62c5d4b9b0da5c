"""Paths on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Directories allocated and written by this process. Nothing else is ever deleted.
_own_folders: set[str] = set()


class Location:
    """A file or directory path, for listings and small text files. Data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    def contains(self, uri: str) -> bool:
        """Return whether a path is under this directory, comparing fully qualified URIs."""
        return Location(self.spark, uri).uri.startswith(f"{self.uri.rstrip('/')}/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime:
        milliseconds = self._files.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, timezone.utc)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(bytearray(content))
        if not self._files.rename(temp_file._path, self._path):
            raise OSError(f"could not publish {self.uri}")

    def move_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subdirectory path and register it as owned by this process."""
        subdir = self / f"{prefix}{uuid.uuid4().hex}"
        _own_folders.add(subdir.uri)
        return subdir

    def discard_if_own(self) -> None:
        """Delete this directory only if this process allocated it with ``new_folder``."""
        if self.uri in _own_folders:
            self._files.delete(self._path, True)
            _own_folders.remove(self.uri)
