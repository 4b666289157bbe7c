"""Driver-side file operations for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and any additional ``options``."""

    def __init__(
        self, spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
    ):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in (options or {}).items():
            hadoop_conf.set(name, value)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._new_path(uri).getFileSystem(hadoop_conf)
        self.uri: str = (
            self._file_system.makeQualified(self._new_path(uri)).toString().rstrip("/")
        )

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def matches(self) -> list[str]:
        """Expand this directory's URI as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._new_path(self.uri)) or ()
        ]

    def read(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists. The check isn't atomic on object stores."""
        if self.has(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        self._file_system.mkdirs(self._path(new_name).getParent())
        if not self._file_system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically, so readers never see a partial write. The file must not already exist."""
        staging_path = f"_staged/{uuid.uuid4().hex}"
        stream = self._file_system.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, name)

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary directory. Only this type supports deletion, since it holds no external files."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._new_path(self.uri), True)


class Journal:
    """An append-only log of JSON files in a subdirectory, numbered from 1 without gaps. The latest is current."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        self.length = self._find_length()

    def newest(self) -> str | None:
        return self._folder.read(self._entry(self.length)) if self.length else None

    def append(self, text: str) -> None:
        """Append the next entry; raise ``FileExistsError`` if another writer has already written it."""
        self._folder.publish(self._entry(self.length + 1), text)
        self.length += 1

    def _entry(self, version: int) -> str:
        return f"{self._name}/{version:010d}.json"

    def _find_length(self) -> int:
        """Find the number of entries by binary search to avoid a directory listing."""
        stride = 1
        while self._folder.has(self._entry(stride)):
            stride *= 2
        length = stride = stride // 2
        while stride := stride // 2:
            if self._folder.has(self._entry(length + stride)):
                length += stride
        return length
