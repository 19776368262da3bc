"""Path operations on any Hadoop-compatible file system, using the session's credentials."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder path that supports reading, listing and creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob pattern."""
        return len(self._file_system.globStatus((self / pattern)._hadoop_path) or ())

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def copy_to(self, target: Location) -> None:
        """Copy this file or folder to a path that does not exist yet."""
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        file_util = self.spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(*copy_args, False, False, self._file_system.getConf())

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A uniquely named folder created by this process.

    It is the only kind of path that the library ever moves or removes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}", parent
        )

    def publish(self, target: Location) -> None:
        """Move the folder and its contents to ``target`` in a single rename."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def remove(self, name: str = "") -> None:
        """Remove the folder, or only the entry ``name`` inside it if given."""
        if ".." in name.split("/"):
            raise ValueError(f"{name} leads out of {self.path}")
        self._file_system.delete((self / name)._hadoop_path, True)

    def remove_path(self, path: str) -> None:
        """Remove an entry inside the folder by its full path."""
        if not path.startswith(f"{self.path}/"):
            raise ValueError(f"{path} is not in {self.path}")
        self.remove(path.removeprefix(f"{self.path}/"))

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)
