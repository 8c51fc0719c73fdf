"""Hadoop file system operations that Spark's DataFrame API does not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._paths_of = self._hadoop.FileUtil.stat2Paths
        self._as_text = self._jvm.org.apache.commons.lang3.ArrayUtils.toString

    def listing(self) -> str:
        """Return all entry paths as a single string to avoid one Py4J call per entry."""
        if not self._files.exists(self._path):
            return ""
        return self._as_text(self._paths_of(self._files.listStatus(self._path)))

    def publish(self, name: str, text: str) -> None:
        """Atomically create the file ``name`` containing ``text``, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        uri = self._files.getUri()
        hadoop_conf = self._files.getConf()
        context = self._hadoop.FileContext.getFileContext(uri, hadoop_conf)
        context.rename(
            temp_path,
            self._child(name),
            self._new_array(self._hadoop.Options.Rename, 0),
        )

    def read(self, name: str) -> str:
        """Read the entire file ``name`` as text. Intended for small files."""
        with closing(self._files.open(self._child(name))) as file:
            return file.readAllBytes().decode()

    def make(self, name: str) -> None:
        """Create the subdirectory ``name`` if it does not exist."""
        self._files.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Move the entry ``name`` to ``new_name`` within this directory."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self._path}")

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._child(name))

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
