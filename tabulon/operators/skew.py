"""Salted joins that keep partitions balanced under key skew.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and it
detects skew by input bytes. That misses joins against an aggregate and keys whose output is far larger than
their input. These operators count the keys in a separate pass and salt the hot ones.

Salts derive from a row's exact values and its input partition, never from random numbers, row order or
floating-point results, so a retried task sends every row to the same partition.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tabulon.session import (
    get_rows_per_task,
    get_shuffle_partitions,
    estimate_partitions,
)

_SALT_COLUMN = "_salt"
# Expected number of sampled rows for the smallest key worth salting.
_TARGET_SAMPLE_COUNT = 2000
# Buckets much smaller than a task keep the load balanced even when two hash to the same partition.
_SALT_BUCKETS_PER_TASK = 4


def _compute_salt(df: DataFrame, n_buckets: Column) -> Column:
    hash_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, IntegralType | StringType | DateType)
    ]
    return pmod(xxhash64(spark_partition_id(), *hash_columns), n_buckets).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """Key values too frequent for one task, the salt buckets per key (`parts`), and the estimated total row count."""

    values: tuple = ()
    parts: int = 1
    n_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    def _parts_of(self, key: str) -> Column:
        is_hot = col(key).isin(*(value for value in self.values if value is not None))
        return when(is_hot | isnull(key), self.parts).otherwise(1)

    def join_keys(self, key: str) -> list[str]:
        """Return the join keys for the outputs of `split` and `repeat`."""
        return [key, _SALT_COLUMN] if self else [key]

    def split(self, rows: DataFrame, key: str) -> DataFrame:
        """Assign each row of a hot key to a salt bucket."""
        return (
            rows.withColumn(_SALT_COLUMN, _compute_salt(rows, self._parts_of(key)))
            if self
            else rows
        )

    def gather(self, rows: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
        """Repartition the rows by key into `tasks` partitions, salting hot keys."""
        tasks = tasks or estimate_partitions(rows.sparkSession, self.n_rows)
        return self.split(rows, key).repartition(tasks, *self.join_keys(key))

    def group_by(
        self, rows: DataFrame, key: str, secondary_key: str, tasks: int
    ) -> GroupedData:
        """Group by `key` and `secondary_key` without map-side aggregation. Only hot keys span multiple partitions."""
        if self:
            rows = rows.withColumn(
                _SALT_COLUMN, pmod(xxhash64(secondary_key), self._parts_of(key))
            )
        return rows.repartition(tasks, *self.join_keys(key)).groupBy(
            *self.join_keys(key), secondary_key
        )

    def repeat(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate the lookup rows of each hot key across all of its salt buckets."""
        if not self:
            return lookup
        salts = sequence(lit(0), self._parts_of(key) - 1)
        return lookup.filter(isnotnull(key)).withColumn(_SALT_COLUMN, explode(salts))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the keys with more rows than a balanced partition. There are always fewer hot keys than partitions.

    Counts are estimated from a sample. They affect only the partitioning, not which rows are processed.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    tasks = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _TARGET_SAMPLE_COUNT / rows_per_task)
    stats = Observation()
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("_n"))
    )
    counts = counts.observe(stats, F.sum("_n").cast("long").alias("rows"))
    top_keys = counts.filter(col("_n") > rows_per_task).orderBy(desc("_n")).take(tasks)
    n_rows = stats.get["rows"] or 0
    threshold = max(rows_per_task, n_rows // tasks)
    hot = {value: n for value, n in top_keys if n > threshold}
    return HotKeys(
        tuple(hot),
        math.ceil(_SALT_BUCKETS_PER_TASK * max(hot.values(), default=1) / threshold),
        n_rows,
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a `lookup` of any size with few rows per key.

    Pass `hot` if the hot keys are already known; it affects only partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    hot = find_hot_keys(rows, key) if hot is None else hot
    return (
        hot.split(rows, key)
        .join(hot.repeat(lookup, key), hot.join_keys(key), how)
        .drop(_SALT_COLUMN)
    )


@contextmanager
def pinned(
    rows: DataFrame, key: str, how: str = "inner", hot: HotKeys | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache `rows` partitioned and sorted for repeated joins, and yield a function that skew-joins them to a lookup.

    Each join then shuffles only the lookup. The cache keeps its lineage, so lost blocks are recomputed.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    keys = hot.join_keys(key)
    cached = hot.gather(rows, key).sortWithinPartitions(*keys).persist()
    try:
        # Spark uses a cache's partitioning only after the cache is materialized.
        cached.count()
        yield lambda lookup: cached.join(hot.repeat(lookup, key), keys, how).drop(
            _SALT_COLUMN
        )
    finally:
        cached.unpersist()


def _plan_tilings(key_counts: DataFrame, key: str) -> tuple[pa.Table, float]:
    """Return per-side split counts for the keys with the most pairs (at most one per task) and the total pair count."""
    rows_per_task = get_rows_per_task(key_counts.sparkSession)
    tasks = get_shuffle_partitions(key_counts.sparkSession)
    n_pairs = col("_left").cast("double") * col("_right")
    stats = Observation()
    n_tiles = least(ceil(n_pairs / rows_per_task), lit(_SALT_BUCKETS_PER_TASK * tasks))
    # Square tiles minimize row replication for a given number of pairs.
    left_parts = least(ceil(sqrt(n_tiles * (col("_left") / col("_right")))), n_tiles)
    tilings = (
        key_counts.observe(stats, F.sum(n_pairs).alias("pairs"))
        .filter(n_pairs > rows_per_task)
        .orderBy(n_pairs.desc())
        .limit(tasks)
        .select(
            key,
            left_parts.alias("_left_parts"),
            ceil(n_tiles / left_parts).alias("_right_parts"),
        )
        .toArrow()
    )
    return tilings, stats.get["pairs"] or 0.0


def _assign_tiles(
    df: DataFrame, tilings: pa.Table, key: str, side: str, other_side: str
) -> DataFrame:
    own_parts, other_parts = (
        coalesce(f"_{s}_parts", lit(1)).cast("int") for s in (side, other_side)
    )
    return (
        df.join(broadcast(df.sparkSession.createDataFrame(tilings)), key, "left")
        .withColumn(f"_{side}_part", _compute_salt(df, own_parts))
        .withColumn(f"_{other_side}_part", explode(sequence(lit(0), other_parts - 1)))
        .drop("_left_parts", "_right_parts")
    )


def _join_in_tiles(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Join on `key`, given the `_left` and `_right` row counts for each key value."""
    keys = [key]
    tilings, n_pairs = _plan_tilings(key_counts, key)
    if tilings.num_rows:
        left = _assign_tiles(left, tilings, key, "left", "right")
        right = _assign_tiles(right, tilings, key, "right", "left")
        keys += ["_left_part", "_right_part"]
    # Set the partition count explicitly, or Spark would coalesce partitions with small input but large output.
    tasks = estimate_partitions(left.sparkSession, n_pairs)
    return (
        left.repartition(tasks, *keys)
        .join(right.repartition(tasks, *keys), keys)
        .drop("_left_part", "_right_part")
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, as in a matrix product.

    Each hot key is split into a grid of independent tiles: a row is assigned to one stripe of the grid
    and replicated along it. Any unsplit key produces less work than one balanced partition.
    `sized_by` provides cheaper DataFrames for counting the keys of the two sides.
    """
    left_keys, right_keys = sized_by or (left, right)
    tagged_keys = left_keys.select(key, lit(True).alias("_is_left")).union(
        right_keys.select(key, lit(False))
    )
    is_left = col("_is_left")
    # An unmatched key produces no output, but its rows are still shuffled, so it may need splitting too.
    n_left, n_right = (greatest(count_if(side), lit(1)) for side in (is_left, ~is_left))
    key_counts = tagged_keys.groupBy(key).agg(
        n_left.alias("_left"), n_right.alias("_right")
    )
    return _join_in_tiles(left, right, key, key_counts)


def tiled_self_join(
    df: DataFrame, key: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Self-join a table as in `tiled_join`, prefixing the non-key columns with `a_` and `b_`."""
    a, b = (
        df.toDF(*(c if c == key else f"{side}_{c}" for c in df.columns))
        for side in "ab"
    )
    sizing_df = df if sized_by is None else sized_by
    key_counts = sizing_df.groupBy(key).agg(
        count("*").alias("_left"), count("*").alias("_right")
    )
    return _join_in_tiles(a, b, key, key_counts)
