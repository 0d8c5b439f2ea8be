"""Ordinary least squares regression from single-pass aggregates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    when,
)

from tabulon.operators.rows import filter_not_null
from tabulon.operators.vectors import linear_combination, dot_products, unpack_symmetric


def fit_line_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a linear regression of y on x per group, returning `n_points`, `slope`, `intercept` and `r_squared`.

    `slope` and `intercept` are null when x is constant. `r_squared` is null when either x or y is constant.
    """
    x_varies, y_varies = (F.min(column) < F.max(column) for column in (x, y))
    r_squared = try_divide(F.pow(regr_sxy(y, x), 2), regr_sxx(y, x) * regr_syy(y, x))
    return (
        filter_not_null(df, x, y)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_points"),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies & y_varies, r_squared).alias("r_squared"),
        )
    )


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Fit `target` on a few non-null feature columns by least squares, and return the prediction expression."""
    columns = [*features, target]
    gram = unpack_symmetric(df.agg(dot_products(columns)).first()[0], len(columns))
    return linear_combination(
        features, np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-12)[0]
    )
