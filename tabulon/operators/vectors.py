"""Floating-point building blocks for iterative matrix jobs.

Distributed vectors are DataFrames with an `index` column and one double column per vector. Missing entries are 0.
Only sums over all indices are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tabulon.operators.matrix import transpose
from tabulon.operators.skew import pinned

LinearMap = Callable[[DataFrame], DataFrame]

# Number of iterations between checkpoints. A longer interval saves writes; a shorter one
# keeps query planning fast and loses less work on failure.
CHECKPOINT_INTERVAL = 5


@contextmanager
def linear_map(cells: DataFrame) -> Iterator[LinearMap]:
    """Yield the function `vectors -> A * vectors`. The matrix is shuffled once and reused across calls."""
    weights = cells.select(
        "i", col("j").alias("index"), col("v").cast("double").alias("_weight")
    )
    with pinned(weights, "index") as join:

        def multiply(vectors: DataFrame) -> DataFrame:
            sums = (
                expr(f"sum(_weight * `{c}`) AS `{c}`")
                for c in vectors.columns
                if c != "index"
            )
            return join(vectors).groupBy("i").agg(*sums).withColumnRenamed("i", "index")

        yield multiply


@contextmanager
def normal_map(cells: DataFrame) -> Iterator[LinearMap]:
    """Yield the function `vectors -> A' * (A * vectors)`. A'A itself, which may be dense, is never formed."""
    with linear_map(cells) as forward, linear_map(transpose(cells)) as backward:
        yield lambda vectors: backward(forward(vectors))


def linear_combination(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns."""
    terms = (
        f"`{column}` * {float(weight)!r}D"
        for column, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join(terms) or "0D")


def dot_products(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for all pairwise dot products of the columns, packed for `unpack_symmetric`."""
    sums = (
        f"coalesce(sum(`{a}` * `{b}`), 0D)"
        for a, b in combinations_with_replacement(columns, 2)
    )
    return expr(f"array({', '.join(sums)})")


def unpack_symmetric(packed: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = packed
    return matrix + np.triu(matrix, 1).T
