"""Narrow transformations that filter, explode and union rows without a shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, isnotnull

from tabulon.functions import ColumnOrName


def filter_at_least(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where `column` is greater than or equal to `threshold`."""
    return df.filter(col(column) >= threshold)


def filter_by_tag(df: DataFrame, tags_col: ColumnOrName, tag: str) -> DataFrame:
    """Keep rows whose tag array has an exact match for `tag`: `Dark Fantasy` and `fantasy` do not match `Fantasy`."""
    return df.filter(array_contains(tags_col, tag))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return reduce(DataFrame.where, map(isnotnull, columns), df)


def explode_tags(
    df: DataFrame, tags_col: ColumnOrName, output_col: str = "tag"
) -> DataFrame:
    """Explode tags into `output_col`, one row per tag. Duplicate tags are kept, and rows without tags are dropped."""
    return df.withColumn(output_col, explode(tags_col))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union all inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
