"""Exact products and sums of the matrices in the `matrix_cells` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    posexplode,
    sqrt,
    when,
)

from tabulon.functions.numbers import exact_sum
from tabulon.operators.matrix import (
    elementwise_product,
    gram_matrix,
    matrix_add,
    matrix_multiply,
    matrix_times_vector,
    partial_products,
    transpose,
)
from tabulon.operators.ranking import top_k_per_group
from tabulon.plans.matrices.jobs import multiply_in_stages
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.tables import load_table

CELLS_PER_ROW = 3


def load_matrices(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Load the `(i, j, v)` entries of each named matrix."""
    entries = load_table(spark, tables_dir, "matrix_cells")
    return [
        entries.filter(col("matrix_name") == name).drop("matrix_name") for name in names
    ]


def matrix_product_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply A by B in two stages, persisting the first so that an interrupted run need not repeat it."""
    a, b = load_matrices(spark, tables_dir, "a", "b")
    return multiply_in_stages(a, b, new_scratch_path(spark, "partial-products"))


def matrix_dense_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply the dense `tall` matrix by the `small` matrix."""
    return matrix_multiply(*load_matrices(spark, tables_dir, "tall", "small"))


def matrix_sparse_dense_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply the sparse matrix A, which is skewed by a few dense columns, by the dense `tall` matrix."""
    return matrix_multiply(*load_matrices(spark, tables_dir, "a", "tall"))


def matrix_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Gram matrix of `tall`: the pairwise dot products of its columns."""
    return gram_matrix(*load_matrices(spark, tables_dir, "tall"))


def matrix_chain_vector_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute `A @ (B @ vec)`, evaluating right to left to avoid forming `A @ B`."""
    a, b, vector = load_matrices(spark, tables_dir, "a", "b", "vec")
    return matrix_times_vector(a, matrix_times_vector(b, vector))


def matrix_multiply_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute `A.T @ B + A`, summing the partial products and A's entries in a single aggregation."""
    a, b = load_matrices(spark, tables_dir, "a", "b")
    return matrix_add(partial_products(transpose(a), b), a)


def matrix_elementwise_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the element-wise (Hadamard) product of A and B, as used for masking or weighting."""
    return elementwise_product(*load_matrices(spark, tables_dir, "a", "b"))


def matrix_product_row_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three largest cells in each row of `A @ B`. Ties go to the smaller column index."""
    product = matrix_multiply(*load_matrices(spark, tables_dir, "a", "b"))
    return top_k_per_group(product, ["i"], [desc("v"), "j"], CELLS_PER_ROW).select(
        "i", "place", "j", "v"
    )


def matrix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each stored matrix: size, duplicates, maximum non-zeros per row and column, and Frobenius norm.

    Each cell is aggregated once by row and once by column, so a single scan produces all statistics.
    """
    cells = (
        load_table(spark, tables_dir, "matrix_cells")
        .groupBy("matrix_name", "i", "j")
        .agg(
            count("*").alias("n_entries"),
            count("v").alias("n_values"),
            exact_sum("v").alias("v"),
        )
    )
    axis_stats = (
        cells.select("*", posexplode(array("i", "j")).alias("axis", "index"))
        .groupBy("matrix_name", "axis", "index")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum(col("n_entries") - col("n_values")).alias("n_null"),
            count_if(col("n_values") > 0).alias("n_cells"),
            count_if(col("v") != 0).alias("n_nonzero"),
            F.sum(F.pow("v", 2)).alias("squares"),
        )
    )
    is_row = col("axis") == 0
    n_nonzero = col("n_nonzero")
    return axis_stats.groupBy("matrix_name").agg(
        *(
            F.sum(when(is_row, col(c))).alias(c)
            for c in ("n_entries", "n_null", "n_cells", "n_nonzero")
        ),
        count_if(is_row & (n_nonzero > 0)).alias("n_rows"),
        count_if(~is_row & (n_nonzero > 0)).alias("n_cols"),
        F.max(when(is_row, n_nonzero)).alias("fullest_row"),
        F.max(when(~is_row, n_nonzero)).alias("fullest_col"),
        sqrt(F.sum(when(is_row, col("squares")))).alias("frobenius"),
    )
