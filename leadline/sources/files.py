"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CLAIM_PREFIX = "_bid-"


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist. This is atomic on every file system."""
        path = self._to_path(self._path, name)
        try:
            self._file_system.create(path, False).close()
        except Py4JJavaError:
            if not self._file_system.exists(path):
                raise

    def claim(self, name: str, token: str) -> str:
        """Try to acquire exclusive ownership of ``name`` and return the token of whichever caller owns it.

        A staging folder containing the token is renamed to ``name``. If the target exists, the staging folder is moved
        inside it instead. This requires atomic folder renames, as on HDFS, POSIX file systems and hierarchical
        object stores.
        """
        staging_name = f"{_CLAIM_PREFIX}{uuid.uuid4().hex}"
        target = self._to_path(self._path, name)
        self.touch(f"{staging_name}/{token}")
        self._file_system.rename(self._to_path(self._path, staging_name), target)
        tokens = [
            entry
            for entry in Folder(self._spark, target.toString()).names()
            if not entry.startswith(_CLAIM_PREFIX)
        ]
        if len(tokens) != 1:
            raise OSError(
                f"{target.toString()} has {len(tokens)} owners; its store does not rename folders atomically"
            )
        return tokens[0]

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._file_system.create(self._to_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the folder now if ``create_temporary`` created it in this application; otherwise do nothing."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)
