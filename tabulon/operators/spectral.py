"""Truncated SVD and principal component analysis for matrices in `(i, j, v)` format.

All matrix shapes use restarted block Lanczos bidiagonalization. It maintains a small orthonormal basis of right
vectors and their images under A, extracts the Ritz vectors of that subspace, and expands it with residuals computed
from A's transpose. Each restart retains the current and previous Ritz vectors, which converges quickly even for
clustered singular values. A'A is never formed, not even within the subspace, so that small singular values stay
accurate in the presence of large ones.
"""

import math
from contextlib import ExitStack
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    try_subtract,
    when,
)

from tabulon.operators.matrix import matrix_add, transpose
from tabulon.operators.ranking import validate_k
from tabulon.operators.skew import skew_join
from tabulon.operators.solvers import NotConvergedError
from tabulon.operators.thin import ThinMatrix
from tabulon.operators.vectors import linear_map
from tabulon.sources.scratch import LoopState, materialize, materialize_with_metrics

# Extra basis vectors beyond the k requested.
_OVERSAMPLING_VECTORS = 13
# A unit vector whose component orthogonal to a subspace is below this is treated as linearly dependent.
_RANK_TOLERANCE = 1e-9


class Decomposition(NamedTuple):
    """Singular values in descending order, the right singular vectors V, and their images AV."""

    values: np.ndarray
    vectors: ThinMatrix
    images: ThinMatrix


def _orthonormal_basis_coefficients(r_factor: np.ndarray, n_basis: int) -> np.ndarray:
    """Given a matrix's R factor, return coefficients that orthonormalize later columns against the first `n_basis`."""
    norms = np.linalg.norm(r_factor[:, n_basis:], axis=0)
    _, singular_values, vt = np.linalg.svd(r_factor[n_basis:, n_basis:] / norms)
    is_independent = singular_values > _RANK_TOLERANCE
    coeffs = vt[is_independent].T / singular_values[is_independent] / norms[:, None]
    return np.vstack(
        (
            -np.linalg.solve(
                r_factor[:n_basis, :n_basis], r_factor[:n_basis, n_basis:] @ coeffs
            ),
            coeffs,
        )
    )


def decompose(
    cells: DataFrame,
    k: int,
    tolerance: float,
    centre: bool = False,
    max_iterations: int = 500,
) -> Decomposition:
    """Compute the k leading singular triplets of a non-empty matrix, optionally subtracting its column means.

    Iterates until each residual is within `tolerance` relative to its singular value, or the basis spans all columns.
    Returns fewer than k if the numerical rank is lower. A singular value counts as zero if it is within the rounding
    error of the products: 16 * machine epsilon * matrix norm * sqrt(largest dimension).
    """
    columns, column_stats = materialize_with_metrics(
        cells.select(col("j").alias("index")).distinct(), n=count("*")
    )
    initial_block = ThinMatrix.random(columns, k + _OVERSAMPLING_VECTORS)
    basis = initial_block.times(
        _orthonormal_basis_coefficients(initial_block.triangular_factor(), 0)
    )
    row_state = LoopState()
    column_state = LoopState()
    noise = 0.0
    previous_error = -math.inf
    with ExitStack() as stack:
        forward = stack.enter_context(linear_map(cells))
        get_backward = cache(lambda: stack.enter_context(linear_map(transpose(cells))))
        images = basis.mapped(forward)
        for _ in range(max_iterations):
            means = expr(
                f"array({', '.join(f'avg(values[{n}])' for n in range(images.width * centre))})"
            )
            images, row_stats = images.saved(
                row_state, n=count("*"), means=means.cast("array<double>")
            )
            images = images.minus(row_stats["means"]) if centre else images
            _, values, vt = np.linalg.svd(images.triangular_factor())
            norm = values[0] + math.sqrt(row_stats["n"]) * np.linalg.norm(
                row_stats["means"]
            )
            noise = max(
                noise,
                16
                * np.finfo(float).eps
                * norm
                * math.sqrt(max(row_stats["n"], column_stats["n"])),
            )
            values = values[values > noise][: initial_block.width]
            ritz_coeffs, width = vt[: len(values)].T, basis.width
            if width == column_stats["n"] or not len(values):
                break

            back_projected = images.times(ritz_coeffs / values).mapped(get_backward())
            augmented, _ = basis.beside(back_projected).saved(column_state)
            basis, r_factor = augmented.columns(0, width), augmented.triangular_factor()
            error = (
                (np.linalg.norm(r_factor[width:, width:], axis=0) - noise) / values
            )[:k].max(initial=0.0)
            new_coeffs = _orthonormal_basis_coefficients(r_factor, width)
            # A small but increasing error means that a larger singular value has not been resolved yet.
            if error <= min(tolerance, previous_error) or not new_coeffs.size:
                break

            restart_coeffs = np.linalg.qr(
                np.hstack((ritz_coeffs, np.eye(width, len(values))))
            )[0]
            basis = augmented.times(
                np.hstack(
                    (np.pad(restart_coeffs, ((0, len(values)), (0, 0))), new_coeffs)
                )
            )
            images = images.times(restart_coeffs).beside(
                augmented.times(new_coeffs).mapped(forward)
            )
            previous_error = error
        else:
            raise NotConvergedError(
                f"no {k} singular vectors within {max_iterations} iterations"
            )
    return Decomposition(
        values[:k], basis.times(ritz_coeffs[:, :k]), images.times(ritz_coeffs[:, :k])
    )


def truncated_svd(cells: DataFrame, k: int, tolerance: float = 0.005) -> DataFrame:
    """Return the k largest singular values and right singular vectors as `(component, j, singular_value, loading)`.

    `cells` has one row per cell. The relative error of each singular value is at most `tolerance`.
    """
    validate_k(k)
    cells, metrics = materialize_with_metrics(cells.filter(col("v") != 0), n=count("*"))
    if not metrics["n"]:
        return cells.selectExpr(
            "1 AS component", "j", "0D AS singular_value", "0D AS loading"
        )
    values, vectors, _ = decompose(cells, k, tolerance)
    return vectors.rows.select("index", posexplode("values")).select(
        (col("pos") + 1).alias("component"),
        col("index").alias("j"),
        get(lit(values.tolist()), "pos").alias("singular_value"),
        col("col").alias("loading"),
    )


def _shift_full_columns_by_min(cells: DataFrame, n_rows: int) -> DataFrame:
    """Subtract each fully populated column's minimum, in integer arithmetic so that large offsets lose no precision."""
    offsets = cells.groupBy("j").agg(
        when(count("*") == n_rows, F.min("v")).otherwise(0).alias("offset")
    )
    shifted = coalesce(
        try_subtract("v", "offset"), col("v").cast("double") - col("offset")
    )
    return skew_join(cells, materialize(offsets), "j").select(
        "i", "j", shifted.alias("v")
    )


def principal_components(
    entries: DataFrame, k: int, tolerance: float = 1e-7
) -> DataFrame:
    """Project each row `i` onto the k leading principal components `pc1`, `pc2`, ...; those beyond the rank are 0.

    Columns are centred but not scaled, and missing cells count as 0. Sparse input is never densified.
    """
    validate_k(k)
    cells = materialize(matrix_add(entries))
    if n_rows := cells.select("i").distinct().count():
        scores = decompose(
            _shift_full_columns_by_min(cells, n_rows), k, tolerance, centre=True
        ).images.rows
    else:
        scores = cells.selectExpr("i AS index", "array(0D) AS values")
    components = (
        coalesce(get("values", n), lit(0.0)).alias(f"pc{n + 1}") for n in range(k)
    )
    return scores.select(col("index").alias("i"), *components)
