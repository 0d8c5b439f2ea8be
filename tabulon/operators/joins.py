"""Joins between fact and dimension tables. Duplicate dimension keys never cause fact rows to fan out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, nvl, struct

from tabulon.operators.aggregates import max_row_by, mean_by
from tabulon.operators.skew import skew_join


def lookup_join(
    left: DataFrame, right: DataFrame, on: str, value_col: str, default: object = ""
) -> DataFrame:
    """Enrich each left row with the maximum `value_col` in `right` for its join key, or `default` if there is none."""
    joined_df = skew_join(
        left, right.groupBy(on).agg(F.max(value_col).alias(value_col)), on, "left"
    )
    return joined_df.select(
        *left.columns, coalesce(value_col, lit(default)).alias(value_col)
    )


def mean_per_item(
    items: DataFrame, facts: DataFrame, on: str, value_col: str
) -> DataFrame:
    """Return each item that has facts, with the count and mean of their `value_col`, named as in `mean_by`.

    Items are deduplicated by keeping the maximum row per key. Facts are aggregated before the join, so
    popular items cause no join skew.
    """
    return max_row_by(items, [on], []).join(mean_by(facts, [on], value_col), on)


def merge_records(
    target_df: DataFrame,
    updates_df: DataFrame,
    on: str,
    fields: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, returning `old`, `new` and `current` structs of `fields` per key.

    `new` is the latest update by `order_by` and fully replaces `old` as the `current` record. If a key is
    missing from one side, that side's struct is null.
    """
    record = struct(*fields)
    latest_df = updates_df.groupBy(on).agg(max_by(record, order_by).alias("new"))
    return (
        target_df.select(on, record.alias("old"))
        .join(latest_df, on, "full")
        .withColumn("current", nvl("new", "old"))
    )
