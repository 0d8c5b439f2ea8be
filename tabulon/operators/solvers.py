"""Iterative solvers for sparse matrices, given as one row `(i, j, v)` per non-zero cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tabulon.operators.matrix import indices
from tabulon.operators.skew import skew_join
from tabulon.operators.vectors import CHECKPOINT_INTERVAL, linear_map, normal_map
from tabulon.sources.scratch import LoopState, materialize, materialize_with_metrics


class NotConvergedError(RuntimeError):
    """Raised when an iterative method does not converge within its iteration limit."""


def power_iteration(cells: DataFrame, iterations: int) -> DataFrame:
    """Estimate the dominant eigenvector (`weight`) and eigenvalue (`growth`) of a non-negative matrix.

    Starts from all ones, multiplies `iterations` times and normalizes the largest weight to 1. Normalization
    commutes with multiplication, so it is applied only at checkpoints.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    cells = materialize(cells)
    all_indices = indices(cells, "index")
    vector = all_indices.withColumn("weight", lit(1.0))
    state = LoopState()
    with linear_map(cells) as multiply:
        for remaining in reversed(range(iterations)):
            vector = multiply(vector)
            # Normalize just before the last iteration, so that its maximum weight estimates the eigenvalue.
            if remaining == 0 or remaining % CHECKPOINT_INTERVAL == 1:
                vector, metrics = state.save(vector, growth=F.max("weight"))
                eigenvalue = metrics["growth"] or 0.0
                vector = vector.withColumn(
                    "weight", col("weight") / (eigenvalue or 1.0)
                )
    return all_indices.join(vector, "index", "left").select(
        col("index").alias("i"),
        zeroifnull("weight").alias("weight"),
        lit(eigenvalue).alias("growth"),
    )


def ridge_solve(
    cells: DataFrame,
    target: DataFrame,
    penalty: float,
    tolerance: float = 5e-4,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return the `x` per column `j` that minimizes `|Ax - y|^2 + penalty |x|^2`, for a target y of rows `(i, v)`.

    Runs conjugate gradients on the normal equations until the residual norm is at most `tolerance * |A'y|`.
    Jacobi preconditioning keeps dense columns from slowing convergence. The state holds the solution x, residual r,
    search direction p and its image q; the dot products for the next step are computed during each checkpoint.
    """
    if penalty < 0:
        raise ValueError(f"the penalty must not be negative, but is {penalty}")
    cells = materialize(cells.withColumn("v", col("v").cast("double")))
    v, x, r, p, q, diagonal = map(col, ("v", "x", "r", "p", "q", "diagonal"))
    columns = (
        skew_join(cells, target.select("i", v.alias("y")), "i", "left")
        .groupBy(col("j").alias("index"))
        .agg(
            (F.sum(v * v) + penalty).alias("diagonal"),
            F.sum(v * zeroifnull("y")).alias("r"),
        )
    )
    columns, initial_dots = materialize_with_metrics(columns, rr=F.sum(r * r))
    current = columns.withColumns({"x": lit(0.0), "p": r / diagonal})
    if not initial_dots["rr"]:
        return current.select(col("index").alias("j"), "x")

    products = {"rr": r * r, "rq": r * q, "qq": q * q}
    dot_exprs = {
        name: F.sum(product) for name, product in (products | {"pq": p * q}).items()
    }
    dot_exprs |= {
        f"scaled_{name}": F.sum(product / diagonal)
        for name, product in products.items()
    }
    state = LoopState()
    with normal_map(cells) as multiply:
        for _ in range(max_iterations):
            image = multiply(current.select("index", p.alias("q")))
            current, dots = state.save(
                current.join(image, "index").withColumn("q", q + penalty * p),
                **dot_exprs,
            )
            step = dots["scaled_rr"] / dots["pq"]
            current = current.withColumns({"x": x + step * p, "r": r - step * q}).drop(
                "q"
            )
            if (
                dots["rr"] - 2 * step * dots["rq"] + step**2 * dots["qq"]
                <= tolerance**2 * initial_dots["rr"]
            ):
                return current.select(col("index").alias("j"), "x")
            scaled_rr = (
                dots["scaled_rr"]
                - 2 * step * dots["scaled_rq"]
                + step**2 * dots["scaled_qq"]
            )
            current = current.withColumn(
                "p", r / diagonal + scaled_rr / dots["scaled_rr"] * p
            )
    raise NotConvergedError(
        f"no least-squares solution within {max_iterations} iterations"
    )
