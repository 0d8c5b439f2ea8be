"""Keeping the disk use of a job of many steps close to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tabulon.sources.scratch import new_scratch_path, scratch_scope
from tabulon.sources.tables import read_parquet

# Every step ends in a table in the shared folder, so nothing needs its shuffle files afterwards.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    unset = [name for name in _STAGING_CONF if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, _STAGING_CONF[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write a function's result to the shared folder, then remove the tables that it made on the way."""

    @wraps(build)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, build.__name__.strip("_"))
        with scratch_scope(spark), _use_staging_conf(spark):
            result = build(df, *args, **kwargs)
            result.write.parquet(path)
        return read_parquet(spark, path, result.schema)

    return run
