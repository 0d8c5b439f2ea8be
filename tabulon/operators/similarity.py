"""Exact column similarity for sparse matrices, such as movie similarity in a user-by-movie matrix."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import count_by
from tabulon.operators.ordered import rank_all
from tabulon.operators.ranking import validate_k, top_k_per_group
from tabulon.operators.rows import union_all
from tabulon.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    tiled_join,
    tiled_self_join,
)
from tabulon.session import estimate_size_bounded_partitions, get_rows_per_task
from tabulon.sources.scratch import materialize, materialize_with_metrics

# Maximum number of dense rows whose values are attached to each column instead of being self-joined.
_MAX_DEFERRED_ROWS = 32
_PARTNERS_PER_BLOCK = 32
# Pruning columns too sparse to match costs a join, so it must remove more than this fraction of all cells.
_MIN_PRUNE_FRACTION = 0.1
# Slack on pruning bounds, so that rounding errors and ties cannot drop a valid pair.
_EPSILON = 1e-8


def _prefix_columns(df: DataFrame, side: str, key: str) -> DataFrame:
    return df.toDF(*(name if name == key else f"{side}_{name}" for name in df.columns))


@dataclass(frozen=True)
class _UnitColumns:
    """A matrix and the `norm` of each column that has enough cells to match another.

    Self-joining a row is quadratic in its cell count, so the densest rows are deferred: they are filtered out of
    `cells` and stored in both `cells` and `columns` as the extra columns listed in `aside`.

    Cells are normalized to unit column length only if they must be joined to `columns` anyway (`is_scaled`).
    Otherwise the qualifying pairs are normalized instead: they are few, and raw values compress far better.
    """

    cells: DataFrame
    columns: DataFrame
    aside: list[str]
    min_common: int
    is_scaled: bool
    n_columns: int
    n_products: float

    @classmethod
    def of(cls, cells: DataFrame, min_common: int, max_deferred: int) -> "_UnitColumns":
        """Build the matrix, deferring up to `max_deferred` rows whose self-join is too large for one task."""
        cells = materialize(cells)
        v = col("v")
        norm = col("norm")
        n_squared, stats = F.pow("n", 2), Observation()
        row_sizes = count_by(cells, ["i"]).observe(
            stats, F.sum("n").alias("n"), F.sum(n_squared).alias("squares")
        )
        dense_rows = row_sizes.filter(
            n_squared > get_rows_per_task(cells.sparkSession)
        ).orderBy(desc("n"), "i")
        # Take one extra row, because take(0) would skip the scan that populates the observation.
        deferred_rows = dense_rows.take(max_deferred + 1)[:max_deferred]
        n_products = (
            (stats.get["squares"] or 0) - sum(row.n**2 for row in deferred_rows)
        ) / 2
        deferred = {f"aside{n}": row.i for n, row in enumerate(deferred_rows)}
        column_stats = cells.groupBy("j").agg(
            F.count("*").alias("n"),
            sqrt(F.sum(v * v)).alias("norm"),
            *(
                F.sum(when(col("i") == i, v).otherwise(0)).alias(name)
                for name, i in deferred.items()
            ),
        )
        scaled_deferred = ((col(name) / norm).alias(name) for name in deferred)
        columns = column_stats.filter(col("n") >= min_common).select(
            "j", "n", norm, *scaled_deferred
        )
        columns, metrics = materialize_with_metrics(
            columns, columns=F.count("*"), cells=zeroifnull(F.sum("n"))
        )
        is_scaled = bool(deferred) or metrics["cells"] < (1 - _MIN_PRUNE_FRACTION) * (
            stats.get["n"] or 0
        )
        if is_scaled:
            remaining_cells = skew_join(
                cells.filter(~col("i").isin(*deferred.values())), columns, "j"
            )
            cells = materialize(
                remaining_cells.select("i", "j", (v / norm).alias("v"), *deferred)
            )
        cells = cells.select("i", "j", v.cast("double"), *deferred)
        return cls(
            cells,
            columns.drop("n"),
            list(deferred),
            min_common,
            is_scaled,
            metrics["columns"],
            n_products,
        )

    def aside_overlap(self, a: str = "a_", b: str = "b_") -> tuple[Column, Column]:
        """Return the overlap count and dot product of two columns over the deferred rows."""
        products = [col(a + name) * col(b + name) for name in self.aside]
        return sum(((product != 0).cast("long") for product in products), lit(0)), sum(
            products, lit(0.0)
        )

    def _by_pair(self, products: DataFrame, hot: HotKeys) -> GroupedData:
        """Group the products by column pair, using map-side aggregation only if pairs must repeat within a task.

        With many columns, map-side aggregation barely reduces the row count. The raw cells shuffle far fewer bytes,
        since those with the same row and first column are adjacent and their repeated values compress well.
        """
        tasks = estimate_size_bounded_partitions(products.sparkSession, self.n_products)
        if self.n_columns**2 / 2 <= self.n_products / tasks:
            return products.groupBy("a", "b")
        return hot.group_by(products, "a", "b", tasks)

    def paired(self) -> DataFrame:
        """Return `(a, b, n_common, cosine)` over all rows, for columns a < b that share a non-deferred row."""
        n_deferred, deferred_dot = self.aside_overlap()
        hot = find_hot_keys(self.cells, "j")
        products = tiled_self_join(self.cells, "i").withColumnsRenamed(
            {"a_j": "a", "b_j": "b"}
        )
        pairs = (
            self._by_pair(products.filter(col("a") < col("b")), hot)
            .agg(
                (F.count("*") + F.max(n_deferred)).alias("n_common"),
                (F.sum(col("a_v") * col("b_v")) + F.max(deferred_dot)).alias("cosine"),
            )
            .filter(col("n_common") >= self.min_common)
        )
        if not self.is_scaled:
            for side in "ab":
                scales = self.columns.selectExpr(
                    f"j AS {side}", f"1 / norm AS {side}_scale"
                )
                pairs = skew_join(pairs, scales, side, hot=hot)
            pairs = pairs.withColumn("cosine", expr("cosine * (a_scale * b_scale)"))
        return pairs.select("a", "b", "n_common", "cosine")


def column_cosines(cells: DataFrame, min_common: int) -> DataFrame:
    """Return `(a, b, n_common, cosine)` for all columns a < b that share at least `min_common` rows.

    `cells` has one row `(i, j, v)` per non-zero cell. This is the sparse product of the normalized matrix with its
    transpose, so columns that share no row are never compared. Deferring up to `min_common - 1` rows is safe, because
    every qualifying pair still shares at least one other row.
    """
    return _UnitColumns.of(cells, min_common, min_common - 1).paired()


def _cosine_sort_order() -> list[Column]:
    return [quantize_score("cosine").desc(), col("other")]


def _nearest_over_deferred_rows(matrix: _UnitColumns, k: int) -> DataFrame:
    """Return each column's top k neighbors (possibly including itself) by dot product over the deferred rows.

    Columns with identical deferred values share one search, and only the first k of them are candidate neighbors.
    Candidates are scanned in blocks, in descending norm order. A search stops when the product of the two norms,
    an upper bound on the dot product, falls below its k-th best score.
    """
    n_deferred, squared_norm = matrix.aside_overlap("", "")
    columns = materialize(
        matrix.columns.drop("norm")
        .filter(n_deferred >= matrix.min_common)
        .withColumns(
            {"vector": md5(concat_ws(",", *matrix.aside)), "length": sqrt(squared_norm)}
        )
    )
    representatives = top_k_per_group(columns, ["vector"], ["j"], k)
    block = floor((col("place") - 1) / _PARTNERS_PER_BLOCK).alias("block")
    candidates = materialize(
        rank_all(representatives.drop("place"), "length", ["j"]).select(
            block, *columns.columns
        )
    )
    active = representatives.filter(col("place") == 1).select(*columns.columns)
    running_top_k = []
    finished = []
    for step in count():
        first, last = 2**step - 1, 2 ** (step + 1) - 2
        queries = active.withColumn(
            "block", explode(sequence(lit(first).cast("long"), lit(last)))
        )
        batch = candidates.filter(col("block").between(first, last))
        pairs = tiled_join(
            _prefix_columns(queries, "a", "block"),
            _prefix_columns(batch, "b", "block"),
            "block",
        )
        scored = pairs.select("a_vector", "b_j", *matrix.aside_overlap()).toDF(
            "vector", "other", "n_common", "cosine"
        )
        combined = union_all(
            scored.filter(col("n_common") >= matrix.min_common), *running_top_k
        )
        ranked = materialize(
            top_k_per_group(combined, ["vector"], _cosine_sort_order(), k)
        )
        max_remaining_norm = (
            candidates.filter(col("block") > last).agg(F.max("length")).first()[0]
        )
        thresholds = ranked.filter(col("place") == k).select("vector", "cosine")
        may_improve = col("length") * lit(max_remaining_norm) + _EPSILON >= zeroifnull(
            "cosine"
        )
        active, metrics = materialize_with_metrics(
            active.join(thresholds, "vector", "left")
            .filter(may_improve)
            .drop("cosine"),
            n=F.count("*"),
        )
        finished.append(ranked.join(active, "vector", "left_anti"))
        if not metrics["n"]:
            return skew_join(columns, union_all(*finished), "vector").select(
                "j", "other", "n_common", "cosine"
            )
        running_top_k = [ranked.drop("place").join(active, "vector", "left_semi")]


def find_nearest_columns(cells: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return each column's k nearest neighbors by cosine, for positive `cells`: `(j, other, n_common, cosine, place)`.

    Cosines are compared at nine decimals, with ties broken by the smaller neighbor id. The densest rows are excluded
    from the self-join. A neighbor that shares only those rows must rank in the top k over them alone, so a separate
    search over those rows finds it.
    """
    validate_k(k)
    matrix = _UnitColumns.of(cells, min_common, _MAX_DEFERRED_ROWS)
    scored = matrix.paired().selectExpr(
        "stack(2, a, b, b, a) AS (j, other)", "n_common", "cosine"
    )
    if len(matrix.aside) >= max(min_common, 1):
        deferred_neighbors = _nearest_over_deferred_rows(matrix, k + 1).filter(
            col("j") != col("other")
        )
        max_exprs = (F.max(name).alias(name) for name in ("n_common", "cosine"))
        scored = (
            union_all(scored, deferred_neighbors).groupBy("j", "other").agg(*max_exprs)
        )
    return top_k_per_group(scored, ["j"], _cosine_sort_order(), k)


def _compute_prefix_limits(
    members: DataFrame, min_size: int, overlap_ratios: dict[str, float]
) -> DataFrame:
    """Return each column's `size` and one prefix boundary struct per named overlap ratio.

    The prefix holds enough of the column's least frequent rows that any column reaching the overlap ratio shares two
    of them. `end` is the last row frequency (`fullness`) in the prefix, and `rest` is the number of rows after it.
    """
    window = Window.partitionBy("j")
    histogram = count_by(members, ["j", "fullness"]).withColumns(
        {
            "size": F.sum("n").over(window),
            "from_here": F.sum("n").over(window.orderBy(desc("fullness"))),
        }
    )
    limit = struct(
        col("fullness").alias("end"), (col("from_here") - col("n")).alias("rest")
    )
    limits = (
        F.max(
            when(col("from_here") + 1 >= col("size") * (ratio - _EPSILON), limit)
        ).alias(name)
        for name, ratio in overlap_ratios.items()
    )
    return histogram.filter(col("size") >= min_size).groupBy("j", "size").agg(*limits)


def find_overlapping_columns(
    members: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return `(a, b, n_common, jaccard)` for all columns a < b of `(i, j)` whose row sets reach `min_jaccard`.

    Uses prefix filtering: similar columns must share some of their least frequent rows, so only these are joined
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Very frequent rows sort last and
    are joined only where they alone can make columns similar. Candidate pairs are then verified over all rows.
    """
    members = materialize(members.select("i", "j").distinct())
    members = materialize(skew_join(members, count_by(members, ["i"], "fullness"), "i"))
    overlap_ratios = {
        "as_smaller": 2 * min_jaccard / (1 + min_jaccard),
        "as_larger": min_jaccard,
    }
    prefixes = skew_join(
        members, _compute_prefix_limits(members, min_size, overlap_ratios), "j"
    )
    prefixes = materialize(prefixes.filter("fullness <= as_larger.end"))
    smaller, larger = (
        _prefix_columns(
            prefixes.filter(f"fullness <= {role}.end").select(
                "i", "j", "size", f"{role}.*"
            ),
            side,
            "i",
        )
        for side, role in zip("ab", overlap_ratios, strict=True)
    )

    def jaccard(n_common: Column) -> Column:
        return n_common / (col("a_size") + col("b_size") - n_common)

    # The overlap is exact up to the earlier prefix boundary, so only that column's suffix can add to it.
    suffix_size = when(col("a_end") <= col("b_end"), col("a_rest")).otherwise(
        col("b_rest")
    )
    pair_keys = ["a_j", "b_j", "a_size", "b_size"]
    candidates = materialize(
        tiled_join(smaller, larger, "i")
        .filter(
            expr("a_size < b_size OR a_size = b_size AND a_j < b_j")
            & (jaccard(col("a_size")) >= min_jaccard)
        )
        .groupBy(*pair_keys)
        .agg((F.count("*") + F.max(suffix_size)).alias("at_most"))
        .filter(jaccard(least("at_most", "a_size")) >= min_jaccard)
    )
    a_members = tiled_join(members.selectExpr("i", "j AS a_j"), candidates, "a_j")
    overlaps = count_by(
        a_members.join(members.selectExpr("i", "j AS b_j"), ["i", "b_j"]),
        pair_keys,
        "n_common",
    )
    scored = overlaps.select(
        least("a_j", "b_j"),
        greatest("a_j", "b_j"),
        "n_common",
        jaccard(col("n_common")),
    )
    return scored.toDF("a", "b", "n_common", "jaccard").filter(
        col("jaccard") >= min_jaccard
    )
