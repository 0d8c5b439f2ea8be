"""Column expressions shared by multiple operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names`, quoted to handle special characters in column names."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack passthrough columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct(*columns_except(df, *excluded)).alias("row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in array functions."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the indices in `[0, count)`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
