"""Helpers for directories on the cluster's shared file system and for checkpointing and caching DataFrames."""

from __future__ import annotations

import atexit
import copy
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Handles only paths and metadata, never table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_location(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.is_own = False

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._new_location(child.path)
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for readers unaware of Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those starting with '_' or '.', which Spark ignores."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in this directory and its subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory. Only these and their descendants can be deleted with `discard`."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.is_own = True
        return folder

    def move_to(self, target: Folder) -> Folder:
        """Move this directory to `target` with a single rename and return the moved `Folder`."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")
        moved = copy.copy(target)
        moved.is_own = self.is_own
        return moved

    def discard(self) -> None:
        if not self.is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._location, True)

    def write_file(self, name: str, content: str | bytes) -> None:
        """Write a small new file, such as a marker or a metrics record."""
        stream = self._files.create(self._new_location(self._location, name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on one that ends with it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="txnsieve-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for one run's outputs."""
    return Folder(spark, shared_root(spark)).fresh(name).path


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Folder]:
    """Yield a temporary `Folder` under the shared directory and delete it on exit."""
    folder = Folder(spark, shared_root(spark)).fresh(name)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once for repeated reads and survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
