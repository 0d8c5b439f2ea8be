"""Path utilities that use the Hadoop FileSystem API, so they work with any URI scheme."""

import os
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a folder or glob pattern."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def _resolve_symlinks(qualified_path: str) -> str:
    if qualified_path.startswith("file:"):
        return "file:" + os.path.realpath(
            "/" + qualified_path.removeprefix("file:").lstrip("/")
        )
    return qualified_path


def _contains_any_path(
    spark: SparkSession, folder: str, qualified_paths: Iterable[str]
) -> bool:
    prefix = (
        _resolve_symlinks(resolve_path(spark, folder)[1].toString()).rstrip("/") + "/"
    )
    return any(
        f"{_resolve_symlinks(path)}/".startswith(prefix) for path in qualified_paths
    )


def holds(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether `path` equals or is nested under `folder`, after normalizing both."""
    return _contains_any_path(spark, folder, [resolve_path(spark, path)[1].toString()])


def check_no_input_overlap(source: DataFrame, target_path: str) -> None:
    """Raise `ValueError` if the target contains an input file of `source`, as Spark would delete it before reading."""
    if _contains_any_path(
        source.sparkSession, target_path, map(unquote, source.inputFiles())
    ):
        raise ValueError(f"refusing to write to {target_path}: it holds the input")
