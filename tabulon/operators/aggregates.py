"""Per-key aggregations. All reduce data map-side before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    row_number,
    signum,
    struct,
)
from pyspark.sql.types import IntegralType

from tabulon.functions.numbers import exact_sum

# The product of this many factors of magnitude 2 or more always overflows 64 bits.
_OVERFLOW_FACTOR_COUNT = 64
_OVERFLOW_SENTINEL = 2**63 + 1


def count_by(df: DataFrame, keys: Sequence[str], output_col: str = "n") -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key, keeping its column name. Integer overflow fails the job."""
    sum_funcs = {
        name: exact_sum if isinstance(df.schema[name].dataType, IntegralType) else F.sum
        for name in measures
    }
    return df.groupBy(*keys).agg(
        *(sum_func(name).alias(name) for name, sum_func in sum_funcs.items())
    )


def count_and_mean(value_col: str) -> list[Column]:
    """Build the aggregates `n_<value_col>s` and `mean_<value_col>`: the count and mean of the non-null values."""
    return [
        count(value_col).alias(f"n_{value_col}s"),
        avg(value_col).alias(f"mean_{value_col}"),
    ]


def mean_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count and unweighted mean of non-null values per key, as `n_<value_col>s` and `mean_<value_col>`."""
    return df.groupBy(*keys).agg(*count_and_mean(value_col))


def max_row_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest."""
    other_cols = [c for c in df.columns if c not in keys and c not in order_by]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_best")
    )
    return max_rows.select(
        *(c if c in keys else col("_best")[c].alias(c) for c in df.columns)
    )


def product_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `product` (null on 64-bit overflow) and count `n_factors` of the non-null integers per key.

    Zeros, ones and signs are aggregated without being collected. Any 64 of the remaining factors guarantee an
    overflow, so at most 64 are collected per group, regardless of its size.
    """
    factor = col(value_col)
    df = df.filter(factor.isNotNull())
    signs = df.groupBy(*keys).agg(
        count("*").alias("n_factors"),
        F.product(signum(factor)).cast("int").alias("_sign"),
    )
    decimal_type = "decimal(19,0)"
    magnitude = aggregate(
        collect_list(factor),
        lit(1).cast(decimal_type),
        lambda acc, x: least(
            acc * F.abs(x.cast(decimal_type)), expr(f"{_OVERFLOW_SENTINEL}BD")
        ).cast(decimal_type),
    )
    magnitudes = (
        df.filter(~factor.between(-1, 1))
        .withColumn(
            "_nth", row_number().over(Window.partitionBy(*keys).orderBy(factor))
        )
        .filter(col("_nth") <= _OVERFLOW_FACTOR_COUNT)
        .groupBy(*(col(key).alias(f"_{key}") for key in keys))
        .agg(magnitude.alias("_magnitude"))
    )
    product = (coalesce("_magnitude", lit(1)) * col("_sign")).try_cast("long")
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return signs.join(magnitudes, join_condition, "left").select(
        *keys, "n_factors", product.alias("product")
    )
