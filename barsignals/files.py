"""Hadoop file system utilities for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on a Hadoop-compatible file system. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = root_path.getFileSystem(self._settings)
        self.path: str = self._fs.makeQualified(root_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def mounted_at(self) -> str | None:
        """The local file system path, or None if the directory is only accessible through Hadoop."""
        return (
            self._hadoop_path(self.path).toUri().getPath()
            if self.path.startswith("file:")
            else None
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entries in ``name``, excluding marker and hidden files; empty if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(self / name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError rather than overwrite an existing file."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f"_{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self / name)

    def put_in_place(self, staged_path: str, name: str) -> None:
        """Move the fully written file at ``staged_path`` to ``name``, overwriting any existing file."""
        source = self._hadoop_path(staged_path)
        target = self._hadoop_path(self / name)
        if self._fs.exists(target):
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.FileContext"
            )
            file_context_cls.getFileContext(self._fs.getUri(), self._settings).rename(
                source, target, rename_options
            )
        elif not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(source, target)
        ):
            raise OSError(f"can't write {self / name}")

    @contextmanager
    def temporary(self, prefix: str = "scratch") -> Iterator[str]:
        """Yield the path of a uniquely named temporary subdirectory, and delete it on exit."""
        temp_dir = self._hadoop_path(self / f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)
