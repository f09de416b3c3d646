"""Read and write small files through the session's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Provides access to the direct children of the directory ``path``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._path_of(self._root, name))

    def names(self) -> list[str]:
        """List all entry names, sorted. This is the only method whose cost grows with the number of entries."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def read(self, name: str) -> str:
        """Return the contents of a file as text."""
        with closing(self._system.open(self._path_of(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` rather than overwriting an existing one."""
        temp_path = self._path_of(self._root, f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._system.rename(
            temp_path, self._path_of(self._root, name)
        ):
            raise FileExistsError(
                f"Another writer has already published {self._root}/{name}"
            )
