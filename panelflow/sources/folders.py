"""Directory operations on the session's configured Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._resolved
        fs.mkdirs(path)

    def temporary_child(self) -> Self:
        """Create a temporary subdirectory that is deleted on application exit."""
        child = self / f"temporary-{uuid.uuid4().hex}"
        fs, path = child._resolved
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def child_for_block(self) -> Iterator[Self]:
        """Yield a temporary subdirectory that is deleted when the ``with`` block exits."""
        child = self.temporary_child()
        try:
            yield child
        finally:
            fs, path = child._resolved
            fs.delete(path, True)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolved
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        fs, path = (self / name)._resolved
        fs.createNewFile(path)

    def rename(self, target: Self) -> None:
        """Rename the directory to `target`, which must not already exist."""
        fs, path = self._resolved
        if target.exists() or not fs.rename(path, target._resolved[1]):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolved
        return fs.makeQualified(path).toString()

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, _HADOOP_PATH)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
