"""Access small files and folders on shared cluster storage through the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from functools import cached_property
from pathlib import PurePath, PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or folder that can be read and created, but not overwritten or deleted.

    Only the library-managed ``UniqueFolder`` and ``OwnedFolder`` support deletion, so a path taken
    from an argument, a setting or the data is never deleted.
    """

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def url(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the entries in this folder that match a glob pattern."""
        glob = Location(
            self.spark, f"{escape_glob_path(self.path)}/{pattern}"
        )._hadoop_path
        return [
            status.getPath().getName()
            for status in self._file_system.globStatus(glob) or []
        ]

    def read_text(self) -> str:
        """Read this file as UTF-8 text. Intended for small files."""
        return self.read_bytes().decode("utf-8")

    def read_bytes(self) -> bytes:
        """Read this file as bytes. Intended for small files."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file with UTF-8 text. See ``create_bytes``."""
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        parent, _, name = self.path.rpartition("/")
        temp_path = Location(
            self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def read_rows(self, schema: StructType | None = None) -> DataFrame:
        """Read this Parquet folder. Passing a schema skips schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(escape_glob_path(self.path))

    def create_rows(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new Parquet folder here and return a DataFrame that reads it."""
        df.write.parquet(self.path)
        return self.read_rows(df.schema)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


# The types accepted for any file or folder argument. Strings may also be URLs.
AnyPath = str | PurePath | Location


class UniqueFolder(Location):
    """A new folder with a random name, so it cannot collide with another writer's data."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)


class OwnedFolder(Location):
    """A library-managed folder for a single run or result, reused across reruns.

    A marker file written on creation records the owner. An existing non-empty folder without a
    matching marker is never used or deleted. ``completion_marker`` names a sibling file that marks
    the folder as complete, so it is deleted before any of the folder's contents.
    """

    MARKER = "_OWNER"

    def __init__(
        self,
        parent: Location,
        name: str,
        owner: str,
        completion_marker: str | None = None,
    ):
        super().__init__(parent.spark, parent / name)
        self.owner = owner
        self._seal = parent / completion_marker if completion_marker else None

    def claim(self) -> OwnedFolder:
        """Create the folder, or reuse it if the same owner created it in an earlier run."""
        if not self._is_owned():
            if any(not name.startswith(f".{self.MARKER}") for name in self.names()):
                raise FileExistsError(
                    f"{self} exists, but was not made for {self.owner}"
                )
            (self / self.MARKER).create_text(self.owner)
        return self

    def start_afresh(self) -> OwnedFolder:
        """Recreate the folder, discarding any previous output from the same owner."""
        self.remove()
        return self.claim()

    def remove(self) -> None:
        """Delete the folder if it belongs to this owner.

        The owner marker is deleted last, so ownership survives an interrupted delete.
        """
        if self._is_owned():
            if self._seal is not None:
                self._file_system.delete(self._seal._hadoop_path, False)
            self.keep_only(set())
            self._file_system.delete(self._hadoop_path, True)

    def discard(self, name: str) -> None:
        """Delete a file or subfolder from this folder."""
        self._file_system.delete((self.claim() / name)._hadoop_path, True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder."""
        source, target = (
            (self.claim() / entry)._hadoop_path for entry in (name, new_name)
        )
        if not self._file_system.rename(source, target):
            raise OSError(f"{self / name} could not be renamed to {new_name}")

    def keep_only(self, paths: set[str]) -> None:
        """Delete everything in the folder except the relative ``paths`` and the owner marker."""
        retained = {*paths, self.claim().MARKER}
        ancestors = {
            str(parent) for path in retained for parent in PurePosixPath(path).parents
        }
        pending = self.names()
        while pending:
            path = pending.pop()
            if path in ancestors:
                pending += [f"{path}/{name}" for name in (self / path).names()]
            elif path not in retained:
                self._file_system.delete((self / path)._hadoop_path, True)

    def _is_owned(self) -> bool:
        marker = self / self.MARKER
        return marker.exists() and marker.read_text() == self.owner
