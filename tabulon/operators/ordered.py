"""Exact ranks and medians over more rows than one task can sort.

A plain window would send an entire table or large group to a single task. Instead, rows are range-partitioned
and counted within each partition, and a summary of one or two rows per partition provides the offset from
the preceding partitions.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    get,
    isnotnull,
    lit,
    min_by,
    rank,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tabulon.functions import ColumnOrName, as_column
from tabulon.operators.aggregates import count_by
from tabulon.operators.rows import filter_not_null
from tabulon.operators.skew import find_hot_keys
from tabulon.sources.scratch import materialize, materialize_with_metrics


def _range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with their range partition ID as `_slice`, and a task count of at least one per partition.

    The rows are materialized because Spark would otherwise resample the range boundaries on each evaluation.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df, metrics = materialize_with_metrics(
        partitioned_df, last=F.max("_slice")
    )
    return materialized_df, max(
        (metrics["last"] or 0) + 1, df.sparkSession.sparkContext.defaultParallelism
    )


def _lookup_by_slice(values: list[int]) -> Column:
    return get(lit(values).cast("array<long>"), "_slice")


def rank_all(df: DataFrame, by: ColumnOrName, tiebreak: Sequence[str]) -> DataFrame:
    """Rank every row with a non-null score, highest first. `tiebreak` should uniquely identify each row.

    Adds `place` (the 1-based row number), `rank` (1 plus the number of rows with a strictly higher score)
    and `n_ranked` (the number of ranked rows). The output partitions are ordered by `place`.
    """
    order_by = [desc("_score"), *tiebreak]
    partitioned_df, n_tasks = _range_partition(
        filter_not_null(df.withColumn("_score", as_column(by)), "_score"), order_by
    )
    partition_stats = (
        count_by(partitioned_df, ["_slice", "_score"])
        .groupBy("_slice")
        .agg(F.sum("n"), F.max("_score"), F.min("_score"), min_by("n", "_score"))
    )
    row_offsets = [0] * n_tasks
    top_rank_offsets = [0] * n_tasks
    total, boundary_ties = 0, Counter()
    for partition_id, n_rows, max_score, min_score, n_at_min_score in sorted(
        partition_stats.collect()
    ):
        row_offsets[partition_id], top_rank_offsets[partition_id] = (
            total,
            total - boundary_ties[max_score],
        )
        boundary_ties[min_score] += n_at_min_score
        total += n_rows

    window = Window.partitionBy("_slice")
    local_rank = rank().over(window.orderBy(desc("_score")))
    return partitioned_df.repartitionById(n_tasks, "_slice").select(
        *df.columns,
        (
            _lookup_by_slice(row_offsets) + row_number().over(window.orderBy(*order_by))
        ).alias("place"),
        (
            when(local_rank == 1, _lookup_by_slice(top_rank_offsets)).otherwise(
                _lookup_by_slice(row_offsets)
            )
            + local_rank
        ).alias("rank"),
        lit(total).cast("long").alias("n_ranked"),
    )


def _with_cumulative_sums(
    df: DataFrame, window: WindowSpec, order_by: str
) -> DataFrame:
    """Add the sums of `_n` over the preceding (`_below`) and following (`_above`) rows in each row's window."""
    ordered_window = window.orderBy(order_by)
    running_total = F.sum("_n").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum("_n").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {"_below": running_total - col("_n"), "_above": group_total - running_total}
    )


def _with_sliced_cumulative_sums(
    histogram: DataFrame, key: str, value_col: str
) -> DataFrame:
    partitioned_df, n_tasks = _range_partition(histogram, [key, value_col])
    partition_totals = partitioned_df.groupBy("_slice", key).agg(
        F.sum("_n").alias("_n")
    )
    # Only a partition's first and last groups can span other partitions, so this has at most two rows per partition.
    offsets = (
        _with_cumulative_sums(partition_totals, Window.partitionBy(key), "_slice")
        .filter(col("_below") + col("_above") > 0)
        .select(
            "_slice",
            key,
            col("_below").alias("_earlier"),
            col("_above").alias("_later"),
        )
    )
    local_sums = _with_cumulative_sums(
        partitioned_df.repartitionById(n_tasks, "_slice"),
        Window.partitionBy("_slice", key),
        value_col,
    )
    return local_sums.join(broadcast(offsets), ["_slice", key], "left").withColumns(
        {
            "_below": col("_below") + zeroifnull("_earlier"),
            "_above": col("_above") + zeroifnull("_later"),
        }
    )


def add_row_number_by(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add a 0-based row number `place` per key, dropping null keys. `order_by` should be unique within each key."""
    cumulative_df = _with_sliced_cumulative_sums(
        df.filter(isnotnull(key)).withColumn("_n", lit(1)), key, order_by
    )
    return cumulative_df.select(*df.columns, col("_below").alias("place"))


def median_by(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact median per non-null key as `median_<value_col>`: the mean of the one or two middle values.

    Values are pre-aggregated into counts before the shuffle. Range partitioning is used only if a group is still large.
    """
    return median_from_counts(
        materialize(count_by(filter_not_null(df, key, value_col), [key, value_col])),
        key,
        value_col,
    )


def median_from_counts(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute medians as in `median_by`, from a materialized table of counts `n` per key and value."""
    histogram = counts.select(key, value_col, col("n").alias("_n"))
    if find_hot_keys(histogram, key):
        cumulative_df = _with_sliced_cumulative_sums(histogram, key, value_col)
    else:
        cumulative_df = _with_cumulative_sums(
            histogram, Window.partitionBy(key), value_col
        )
    middle_values = cumulative_df.filter(
        F.abs(col("_below") - col("_above")) <= col("_n")
    )
    return middle_values.groupBy(key).agg(avg(value_col).alias(f"median_{value_col}"))
