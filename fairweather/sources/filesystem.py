"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark is configured for."""

import threading
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_first_write_lock = threading.Lock()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it in file listings."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the subdirectories exactly ``depth`` levels below ``path``, as suffixes to append to it."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not depth:
        return [""] if fs.exists(hadoop_path) else []
    names = [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return [
        f"/{name}{suffix}"
        for name in names
        for suffix in list_subfolders(spark, f"{path}/{name}", depth - 1)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")


@dataclass(frozen=True)
class MarkerFile:
    """A small text file that records job state."""

    spark: SparkSession
    path: str

    def read(self) -> str:
        """Return the file contents, or an empty string if the file does not exist."""
        fs, hadoop_path = _resolve_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return ""
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, text: str) -> None:
        fs, hadoop_path = _resolve_path(self.spark, self.path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def write_once(self, text: str) -> str:
        """Write ``text`` only if the file is missing or empty, and return the stored value."""
        with _first_write_lock:
            if not self.read():
                self.write(text)
            return self.read()
