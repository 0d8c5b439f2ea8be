"""Exact arithmetic on sparse integer matrices stored as coordinate (COO) entries `(i, j, v)`.

Null-valued entries are ignored. The rest are summed by coordinate into cells, and a cell is stored even if it sums
to zero. Missing cells are 0, and no shape is declared or checked. A 64-bit overflow fails the job.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    least,
    shiftright,
    struct,
    zeroifnull,
)

from tabulon.functions.numbers import exact_sum, checked_multiply
from tabulon.operators.aggregates import sum_by
from tabulon.operators.rows import filter_not_null, union_all
from tabulon.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    tiled_join,
    tiled_self_join,
)
from tabulon.session import (
    estimate_size_bounded_partitions,
    get_broadcast_row_threshold,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tabulon.sources.scratch import materialize_with_metrics

# A block holds up to 256 adjacent cells of a row.
_BLOCK_BITS = 8
# Below this many cells per block, the overhead of keys and array headers outweighs the savings from packing.
_MIN_CELLS_PER_BLOCK = 4
# Maximum number of right-matrix row lengths to broadcast.
_MAX_LONG_ROWS = 10_000


def cells(matrix: DataFrame) -> DataFrame:
    """Sum the non-null entries by coordinate, returning one row per stored cell."""
    return sum_by(filter_not_null(matrix, "v"), ["i", "j"], ["v"])


def nonzero_cells(matrix: DataFrame) -> DataFrame:
    """Return one row per cell whose entries have a nonzero sum."""
    return cells(matrix).filter(col("v") != 0)


def indices(matrix: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct row and column indices in a single column."""
    return matrix.select(explode(array("i", "j")).alias(output_col)).distinct()


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.select(col("j").alias("i"), col("i").alias("j"), "v")


def matrix_add(*matrices: DataFrame) -> DataFrame:
    """Return the sum of any number of matrices."""
    return cells(union_all(*(matrix.select("i", "j", "v") for matrix in matrices)))


def elementwise_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the element-wise product of the cells stored in both matrices."""
    joined_df = cells(a).join(cells(b).withColumnRenamed("v", "other"), ["i", "j"])
    return joined_df.select("i", "j", checked_multiply("v", "other").alias("v"))


def _as_left_operand(matrix: DataFrame) -> DataFrame:
    return matrix.select("i", col("j").alias("x"), col("v").alias("left"))


def _as_right_operand(matrix: DataFrame) -> DataFrame:
    return matrix.select(col("i").alias("x"), "j", col("v").alias("right"))


def _multiply_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("i", "j", checked_multiply("left", "right").alias("v"))


def _is_broadcastable(matrix: DataFrame) -> bool:
    return matrix.count() <= get_broadcast_row_threshold(matrix.sparkSession)


def _broadcast_products_by_row(a: DataFrame, small_b: DataFrame) -> DataFrame:
    """Compute partial products with a broadcast join, partitioned by row so that summing them needs no shuffle.

    Each matrix row yields at most one product per cell of the broadcast matrix `small_b`.
    """
    right = broadcast(_as_right_operand(cells(small_b)))
    right_keys = broadcast(
        _as_right_operand(filter_not_null(small_b, "v")).select("x").distinct()
    )
    left = (
        _as_left_operand(cells(a))
        .join(right_keys, "x", "left_semi")
        .repartition(get_shuffle_partitions(a.sparkSession), "i")
    )
    return _multiply_pairs(left.join(right, "x"))


def _tiled_products(a: DataFrame, b: DataFrame) -> DataFrame:
    return _multiply_pairs(
        tiled_join(
            _as_left_operand(cells(a)),
            _as_right_operand(cells(b)),
            "x",
            sized_by=(_as_left_operand(a), _as_right_operand(b)),
        )
    )


def partial_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one entry `(i, j, A(i,x) * B(x,j))` for each pair of stored cells with the same inner index x.

    Broadcasts `b` if its row count is small enough. Otherwise joins on x, splitting dense columns and rows into tiles.
    """
    if _is_broadcastable(b):
        return _broadcast_products_by_row(a, b)
    return _tiled_products(a, b)


def sum_products(products: DataFrame) -> DataFrame:
    """Sum the partial products per cell and count them as `n_terms`."""
    return products.groupBy("i", "j").agg(
        exact_sum("v").alias("v"), count("*").alias("n_terms")
    )


def _find_hot_rows(a: DataFrame, row_lengths: DataFrame, mean_length: float) -> HotKeys:
    """Return the output rows with the most terms as hot keys, with one split per task the product requires.

    All but the largest of the right matrix's `row_lengths` `(x, n)` use the mean. This affects only load balancing.
    """
    spark, n = a.sparkSession, col("n")
    longest_rows = broadcast(
        row_lengths.filter(n > 2**_BLOCK_BITS).orderBy(n.desc()).limit(_MAX_LONG_ROWS)
    )
    term_counts = (
        _as_left_operand(a)
        .join(longest_rows, "x", "left")
        .fillna({"n": math.ceil(mean_length)})
    )
    terms_per_row, metrics = materialize_with_metrics(
        sum_by(term_counts, ["i"], ["n"]), n=zeroifnull(F.sum(n))
    )
    # A task holds each sum twice: once in the partial aggregation and once in the final aggregation.
    n_tasks = 2 * estimate_size_bounded_partitions(spark, metrics["n"])
    hot_rows = (
        terms_per_row.filter(n > get_rows_per_task(spark))
        .orderBy(n.desc())
        .take(n_tasks)
    )
    return HotKeys(tuple(row.i for row in hot_rows), n_tasks, metrics["n"])


def _sum_products_by_row(
    products: DataFrame, hot_rows: HotKeys, dense_rows: HotKeys
) -> DataFrame:
    """Sum each row in one partition, co-locating it for later per-row steps. Only hot rows are split by column.

    Map-side aggregation rarely shrinks a sparse product, and the terms of a row compress well when adjacent.
    Dense rows of the left matrix can produce many terms for one cell, so those rows are aggregated map-side.
    """
    dense_sums = []
    if dense_rows:
        is_dense = isnull("i") | col("i").isin(
            [i for i in dense_rows.values if i is not None]
        )
        products, dense_sums = products.filter(~is_dense), [
            cells(products.filter(is_dense))
        ]
    sums = hot_rows.group_by(products, "i", "j", tasks=hot_rows.parts).agg(
        exact_sum("v").alias("v")
    )
    return union_all(sums.select("i", "j", "v"), *dense_sums)


def _blockwise_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join each cell of `a` to packed row blocks of `b`, then expand, multiply and sum after the shuffle.

    If `b` is too sparse to fill its blocks, fall back to shuffling individual partial products.
    """
    block = shiftright("j", _BLOCK_BITS).alias("block")
    dense_rows = find_hot_keys(a, "i")
    n_tasks = get_shuffle_partitions(a.sparkSession)
    max_blocks = least(count("*"), F.max(block) - F.min(block) + 1)
    row_lengths = (
        _as_right_operand(b)
        .groupBy("x")
        .agg(count("*").alias("n"), max_blocks.alias("blocks"))
    )
    row_lengths, means = materialize_with_metrics(
        row_lengths, length=avg("n"), blocks=avg("blocks")
    )
    if means["length"] < _MIN_CELLS_PER_BLOCK * means["blocks"]:
        return _sum_products_by_row(
            _tiled_products(a, b),
            _find_hot_rows(a, row_lengths, means["length"]),
            dense_rows,
        )
    right_blocks = (
        _as_right_operand(cells(b))
        .groupBy("x", block)
        .agg(collect_list(struct("j", "right")).alias("factors"))
    )
    joined_df = tiled_join(
        _as_left_operand(cells(a)),
        right_blocks,
        "x",
        sized_by=(_as_left_operand(a), _as_right_operand(b)),
    )
    partitioned_df = dense_rows.split(joined_df, "i").repartition(
        n_tasks, *dense_rows.join_keys("i"), "block"
    )
    terms = partitioned_df.select("i", "block", "left", inline("factors"))
    return (
        terms.groupBy("i", "block", "j")
        .agg(exact_sum(checked_multiply("left", "right")).alias("v"))
        .drop("block")
    )


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiply two matrices. The result stores a cell wherever there is at least one partial product."""
    return (
        sum_products(_broadcast_products_by_row(a, b)).drop("n_terms")
        if _is_broadcastable(b)
        else _blockwise_product(a, b)
    )


def gram_matrix(matrix: DataFrame) -> DataFrame:
    """Compute the Gram matrix `A^T A`, with `n_terms`. Only the upper triangle is summed, then mirrored."""
    pairs = tiled_self_join(cells(matrix), "i", sized_by=matrix).filter(
        col("a_j") <= col("b_j")
    )
    upper_triangle = sum_products(
        pairs.select("a_j", "b_j", checked_multiply("a_v", "b_v")).toDF("i", "j", "v")
    )
    symmetric_indices = array(
        struct("i", "j"), struct(col("j").alias("i"), col("i").alias("j"))
    )
    return upper_triangle.select(
        inline(array_distinct(symmetric_indices)), "v", "n_terms"
    )


def matrix_times_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a vector of entries `(i, v)`, returning the nonzero entries in the same format."""
    factors = sum_by(vector, ["i"], ["v"]).select(
        col("i").alias("j"), col("v").alias("factor")
    )
    hot_keys = find_hot_keys(matrix, "j")
    terms = skew_join(cells(matrix), factors, "j", hot=hot_keys).select(
        "i", checked_multiply("v", "factor").alias("v")
    )
    return sum_by(terms, ["i"], ["v"]).filter(col("v") != 0)
