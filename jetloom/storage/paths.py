"""Path utilities for any file system accessible to the cluster.

This module never overwrites files, and only deletes the folders created by
``SharedPath.temporary_folder``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

import pyarrow.fs
from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path accessed through the same Hadoop connectors and credentials as Spark's own I/O."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def with_name(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self._text.removesuffix(self.name) + name)

    def beside(self, suffix: str) -> SharedPath:
        """Return the sibling path formed by appending ``suffix`` to this path's name."""
        qualified_path = self._filesystem.makeQualified(self._path).toString()
        return SharedPath(self.spark, qualified_path + suffix)

    @property
    def uri(self) -> str:
        """The fully qualified URI, suitable for ``get_task_filesystem``."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _checked_filesystem(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _filesystem(self):
        """The Hadoop file system, unwrapped to the raw one for local paths. The checksummed default
        would write ``.crc`` files into a record and reject a manually edited dataset card.
        """
        fs = self._checked_filesystem
        gateway = self.spark.sparkContext._gateway
        is_local = is_instance_of(gateway, fs, "org.apache.hadoop.fs.LocalFileSystem")
        return fs.getRawFileSystem() if is_local else fs

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, fetched in one call, or [] if it is missing."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        entries = self._filesystem.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def footprint(self) -> list[int]:
        """Return the recursive file count and total size in bytes for this path."""
        if not self.exists():
            return [0, 0]
        summary = self._checked_filesystem.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength()]

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file to a temporary path, then rename it once it is complete."""
        temp_path = self.with_name(f"_{generate_unique_token()}")
        stream = self._filesystem.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value, indent=1) + "\n")

    def move_to(self, target: SharedPath) -> None:
        """Move this file to ``target``, which must be on the same file system and not yet exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._filesystem.mkdirs(target._path.getParent())
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Create a temporary subfolder and delete it on exit."""
        folder = self / f"_staging-{generate_unique_token()}"
        self._filesystem.mkdirs(folder._path)
        try:
            yield folder
        finally:
            self._filesystem.delete(folder._path, True)


def generate_unique_token() -> str:
    return uuid.uuid4().hex


def get_task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``SharedPath.uri``, for use in Python tasks."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_first_file_columns(df: DataFrame) -> set[str] | None:
    """Read column names from the first Parquet file's footer, if any, without running a job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return set(re.findall(r"^  \w+ \S+ (\w+)", schema.toString(), re.MULTILINE))
