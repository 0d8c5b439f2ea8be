"""Structural analysis of the stored matrices: graph algorithms on A, spectral methods and least squares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabulon.operators.aggregates import count_by, sum_by
from tabulon.operators.graphs import connected_components, pagerank, count_triangles
from tabulon.operators.matrix import nonzero_cells
from tabulon.operators.paths import shortest_paths
from tabulon.operators.ranking import top_k
from tabulon.operators.solvers import power_iteration, ridge_solve
from tabulon.operators.spectral import principal_components, truncated_svd
from tabulon.plans.matrices.algebra import load_matrices
from tabulon.sources.scratch import materialize, materialize_with_metrics


def _load_nonzero_cells_of_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nonzero_cells(*load_matrices(spark, tables_dir, "a"))


def matrix_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the degree and triangle count of each node, treating A as an undirected graph."""
    return count_triangles(_load_nonzero_cells_of_a(spark, tables_dir))


def matrix_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of A, treating its non-zero cells as edges."""
    return connected_components(_load_nonzero_cells_of_a(spark, tables_dir))


def matrix_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 20 iterations of PageRank, treating the positive cells of A as weighted edges."""
    return pagerank(
        _load_nonzero_cells_of_a(spark, tables_dir).filter(col("v") > 0), iterations=20
    )


def matrix_shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find shortest paths to the node with the highest in-degree, treating A's positive cells as weighted edges."""
    edges = materialize(
        _load_nonzero_cells_of_a(spark, tables_dir).filter("v > 0 AND i != j")
    )
    max_in_degree_node = top_k(count_by(edges, ["j"]), "n", 1, ["j"]).select(
        col("j").alias("node")
    )
    target, metrics = materialize_with_metrics(max_in_degree_node, node=F.max("node"))
    paths = shortest_paths(edges, target)
    return paths.select(
        "node", lit(metrics["node"]).cast("long").alias("target"), "distance", "n_hops"
    )


def matrix_power_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector and eigenvalue of `abs(A)` using ten power iterations."""
    magnitudes = _load_nonzero_cells_of_a(spark, tables_dir).withColumn(
        "v", F.abs(col("v").cast("double"))
    )
    return power_iteration(magnitudes, iterations=10)


def matrix_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solve `A @ x = vec` by ridge regression with an L2 penalty of 100."""
    a, vector = load_matrices(spark, tables_dir, "a", "vec")
    return ridge_solve(nonzero_cells(a), sum_by(vector, ["i"], ["v"]), penalty=100.0)


def matrix_truncated_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the three largest singular values of A and their right singular vectors."""
    return truncated_svd(_load_nonzero_cells_of_a(spark, tables_dir), k=3)


def matrix_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each row of the `tall` matrix onto the top three principal components."""
    return principal_components(*load_matrices(spark, tables_dir, "tall"), k=3)
