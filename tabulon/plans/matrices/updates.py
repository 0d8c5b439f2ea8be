"""Incremental maintenance of a stored matrix product as cells of both operands change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, nvl2, when, zeroifnull

from tabulon.functions.numbers import checked_multiply, raise_on_overflow
from tabulon.operators.aggregates import sum_by
from tabulon.operators.matrix import partial_products, sum_products
from tabulon.operators.rows import filter_not_null, union_all
from tabulon.operators.skew import tiled_join
from tabulon.plans.text_job import validate_output_paths
from tabulon.sources.scratch import materialize, new_scratch_path, scratch_scope
from tabulon.sources.stored import KeyedTable, SummedTable
from tabulon.sources.tables import SCHEMAS, get_table_path, read_parquet

_CELL_KEYS = ["matrix_name", "i", "j"]
_IS_OPERAND = "matrix_name IN ('a', 'b')"
_INITIAL_LABEL = "start"
# The difference between two 64-bit values may need more than 64 bits.
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def _select_operand(cells: DataFrame, matrix_name: str) -> DataFrame:
    return cells.filter(col("matrix_name") == matrix_name).drop("matrix_name")


def _partial_product(state: str) -> Column:
    """Return a cell pair's partial product `before` or `after` a batch, or null if either cell is missing."""
    left = col(f"a_{state}")
    right = col(f"b_{state}")
    return when(
        left.isNotNull() & right.isNotNull(), checked_multiply(left, right)
    ).cast(_WIDE_DECIMAL_TYPE)


def _compute_product_deltas(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Compute the `v` and `n_terms` deltas of each product cell, using only pairs that include a changed cell."""

    def join_operands(a: DataFrame, b: DataFrame) -> DataFrame:
        left = _select_operand(a, "a")
        right = _select_operand(b, "b")
        return tiled_join(
            left.toDF("i", "x", "a_before", "a_after"),
            right.toDF("x", "j", "b_before", "b_after"),
            "x",
        )

    affected_pairs = union_all(
        join_operands(changed, union_all(changed, unchanged)),
        join_operands(unchanged, changed),
    )
    before = _partial_product("before")
    after = _partial_product("after")
    deltas = affected_pairs.groupBy("i", "j").agg(
        F.sum(zeroifnull(after) - zeroifnull(before)).alias("v"),
        (count(after) - count(before)).alias("n_terms"),
    )
    return deltas.filter("v != 0 OR n_terms != 0")


@dataclass(frozen=True)
class StoredProduct:
    """The stored matrices `a` and `b`, and their product with a term count per cell.

    Each batch is written to the product before the operands. An interrupted batch leaves the operands unchanged,
    so a retry computes the same deltas, which the product table applies only once.
    """

    operands: KeyedTable
    product: SummedTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoredProduct":
        """Open the `operands` and `product` tables under `path`."""
        product_schema = f"i long, j long, v {_WIDE_DECIMAL_TYPE}, n_terms long, old_v long, n_old_terms long"
        return cls(
            KeyedTable(spark, f"{path}/operands", SCHEMAS["matrix_cells"], _CELL_KEYS),
            SummedTable(spark, f"{path}/product", product_schema, ["i", "j"]),
        )

    def start(self, entries: DataFrame) -> None:
        """Initialize the operands and product from `(matrix_name, i, j, v)` entries, unless already initialized."""
        if self.product.has(_INITIAL_LABEL):
            return
        self.operands.replace(
            sum_by(
                filter_not_null(entries, "v").filter(_IS_OPERAND), _CELL_KEYS, ["v"]
            ),
            _INITIAL_LABEL,
        )
        product = sum_products(
            partial_products(
                *(_select_operand(self.operands.read(), name) for name in "ab")
            )
        )
        initial_cols = {
            "v": col("v").cast(_WIDE_DECIMAL_TYPE),
            "old_v": col("v"),
            "n_old_terms": col("n_terms"),
        }
        self.product.append(product.withColumns(initial_cols), _INITIAL_LABEL)

    def apply(self, changes: DataFrame, delivery: str) -> None:
        """Upsert each cell's latest `v` by `change_id`, treating null as a delete. Idempotent per `delivery` label."""
        if self.operands.has(delivery):
            return
        with scratch_scope(changes.sparkSession):
            latest = (
                changes.filter(_IS_OPERAND)
                .groupBy(*_CELL_KEYS)
                .agg(max_by("v", "change_id").alias("after"))
            )
            existing = filter_not_null(self.operands.read(), "v").withColumnRenamed(
                "v", "before"
            )
            joined = existing.join(
                latest.withColumn("delivered", lit(True)), _CELL_KEYS, "full"
            )
            cells = materialize(
                joined.select(
                    *_CELL_KEYS,
                    "before",
                    nvl2("delivered", "after", "before").alias("after"),
                )
            )
            changed = materialize(cells.filter("NOT before <=> after"))
            deltas = _compute_product_deltas(changed, cells.filter("before = after"))
            self.product.append(
                deltas.selectExpr("*", "0L AS old_v", "0L AS n_old_terms"), delivery
            )
            self.operands.upsert(
                changed.select(*_CELL_KEYS, col("after").alias("v")), delivery
            )

    def read(self) -> DataFrame:
        """Return the product cells with their current value `v` and initial value `old_v` (null for new cells)."""
        v = raise_on_overflow(col("v").try_cast("long"))
        old_v = when(col("n_old_terms") > 0, col("old_v"))
        return (
            self.product.read()
            .filter("n_terms > 0")
            .select("i", "j", v.alias("v"), old_v.alias("old_v"))
        )


def update_matrix_product(
    spark: SparkSession, cells_path: str, changes_path: str, output_path: str
) -> DataFrame:
    """Multiply the matrices `a` and `b` from a Parquet table, then apply each day's cell changes to the product.

    Reruns skip days that were already applied, so a day's data must be complete when it is first processed.
    """
    for source_path in (cells_path, changes_path):
        validate_output_paths(spark, source_path, output_path, None)
    stored_product = StoredProduct.at(spark, output_path)
    stored_product.start(read_parquet(spark, cells_path, SCHEMAS["matrix_cells"]))
    changes = read_parquet(spark, changes_path, SCHEMAS["matrix_changes"])
    for [day] in sorted(changes.select("received_on").distinct().collect()):
        stored_product.apply(changes.filter(col("received_on") == day), str(day))
    return stored_product.read()


def matrix_product_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the product of A and B after applying all change batches, along with each cell's initial value."""
    source_paths = (
        get_table_path(tables_dir, name) for name in ("matrix_cells", "matrix_changes")
    )
    return update_matrix_product(
        spark, *source_paths, new_scratch_path(spark, "stored-product")
    )
