"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, ends a long lineage and tells Spark its true size. Results may be
read lazily from here, so tables stay under `tabulon-<application id>` unless a `scratch_scope` ends them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tabulon.sources import paths

_paths_in_scope: ContextVar[list[str]] = ContextVar("paths_in_scope")


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tabulon-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_root(spark).rstrip('/')}/tabulon-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _paths_in_scope.get([]).append(path)
    return path


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder. Only pass paths returned by `new_scratch_path` in this run."""
    file_system, hadoop_path = paths.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Write results out before exiting."""
    created_paths: list[str] = []
    token = _paths_in_scope.set(created_paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in created_paths:
            _delete_scratch_path(spark, path)


def _save(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), (
        observation.get if metrics else {}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch table, and return a DataFrame that reads it back."""
    return _save(df, new_scratch_path(df.sparkSession, "table"), {})[0]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregate metrics over all rows in the same pass."""
    return _save(df, new_scratch_path(df.sparkSession, "table"), metrics)


class LoopState:
    """Checkpointed state of an iterative job. Only the latest checkpoint is kept, to bound disk usage."""

    def __init__(self) -> None:
        self._path: str | None = None

    def save(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and compute its metrics, then delete this instance's previous checkpoint."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "state")
        result = _save(df, path, metrics)
        if self._path:
            _delete_scratch_path(spark, self._path)
        self._path = path
        return result
