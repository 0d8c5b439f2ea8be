"""SparkSession defaults tuned for the jobs, and configuration helpers that work with any session."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tabulon.rowsPerTask"
MAX_ROWS_PER_TASK = "spark.tabulon.maxRowsPerTask"
BROADCAST_ROWS = "spark.tabulon.broadcastRows"

# A single-job application does not need the Spark UI, per-session class loaders or per-expression call site capture.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Streaming aggregation state never expires, so store it off-heap in RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tabulon", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for unattended runs. The Spark UI is disabled unless enabled in `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )
    for key, value in _STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows per key always allowed in a single task. Only keys above this threshold are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the limit on average rows per task for stages that hold a whole partition in memory."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK, "1000000"))


def get_broadcast_row_threshold(spark: SparkSession) -> int:
    """Return the maximum entry count at which matrix multiplication broadcasts the right matrix."""
    return int(spark.conf.get(BROADCAST_ROWS, "400000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate a partition count for `n_rows`: at least one per core, capped at the shuffle partition count."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, int(n_rows) // get_rows_per_task(spark)
    )
    return min(n_partitions, get_shuffle_partitions(spark))


def estimate_size_bounded_partitions(spark: SparkSession, n_rows: float) -> int:
    """Like `estimate_partitions`, but add partitions as needed to keep their average size bounded."""
    return max(
        estimate_partitions(spark, n_rows),
        math.ceil(n_rows / get_max_rows_per_task(spark)),
    )
