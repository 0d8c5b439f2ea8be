"""Distributed tall-and-skinny matrices: dense, with any number of rows and a small number of columns."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    lit,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from tabulon.operators.vectors import LinearMap
from tabulon.sources.scratch import LoopState

# Number of tasks that merge the per-partition R factors before they are collected to the driver.
_NUM_MERGE_TASKS = 4


@dataclass(frozen=True)
class ThinMatrix:
    """A tall-and-skinny matrix whose `rows` have an `index` and a `values` array of `width` doubles."""

    rows: DataFrame
    width: int

    @classmethod
    def random(cls, all_indices: DataFrame, width: int) -> "ThinMatrix":
        """Generate pseudorandom values between -1 and 1 by hashing the index, so task retries are deterministic."""
        values = transform(
            sequence(lit(1), lit(width)), lambda n: xxhash64("index", n) / 2.0**63
        )
        return cls(all_indices.select("index", values.alias("values")), width)

    def _with(self, values: Column, width: int) -> "ThinMatrix":
        return ThinMatrix(self.rows.select("index", values.alias("values")), width)

    def columns(self, start: int, end: int) -> "ThinMatrix":
        """Return the columns from `start` (inclusive) to `end` (exclusive)."""
        return self._with(F.slice("values", start + 1, end - start), end - start)

    def beside(self, other: "ThinMatrix") -> "ThinMatrix":
        """Concatenate horizontally with a matrix that has the same indices."""
        joined = self.rows.join(other.rows.withColumnRenamed("values", "more"), "index")
        return ThinMatrix(
            joined.select("index", concat("values", "more").alias("values")),
            self.width + other.width,
        )

    def minus(self, row: list[float]) -> "ThinMatrix":
        """Subtract the given row vector from every row."""
        return self._with(
            zip_with("values", lit(row), lambda value, other: value - other), self.width
        )

    def times(self, matrix: np.ndarray) -> "ThinMatrix":
        """Right-multiply by a small local matrix."""

        @arrow_udf("array<double>")
        def multiply(rows: pa.Array) -> pa.Array:
            product = rows.flatten().to_numpy().reshape(len(rows), len(matrix)) @ matrix
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1],
                product.ravel(),
            )

        return self._with(multiply("values"), matrix.shape[1])

    def mapped(self, multiply: LinearMap) -> "ThinMatrix":
        """Apply a linear map to each column."""
        names = [f"v{n}" for n in range(self.width)]
        image = multiply(
            self.rows.selectExpr(
                "index", *(f"values[{n}] AS {name}" for n, name in enumerate(names))
            )
        )
        return ThinMatrix(
            image.select("index", array(*names).alias("values")), self.width
        )

    def saved(
        self, state: LoopState, **metrics: Column
    ) -> tuple["ThinMatrix", dict[str, Any]]:
        """Checkpoint the matrix as the next loop state and return it with the observed metrics."""
        rows, metric_values = state.save(self.rows, **metrics)
        return ThinMatrix(rows, self.width), metric_values

    def triangular_factor(self) -> np.ndarray:
        """Return the square R of a QR decomposition. Unlike a Gram matrix, it is accurate for badly scaled columns."""
        width = self.width

        def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            r_factor = np.zeros((width, width))
            for batch in batches:
                r_factor = np.linalg.qr(
                    np.vstack(
                        (r_factor, batch[0].flatten().to_numpy().reshape(-1, width))
                    ),
                    "r",
                )
            return r_factor

        def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"values": compute_r_factor(batches).tolist()})

        schema = "values array<double>"
        partials = self.rows.select("values").mapInArrow(factorize, schema)
        return compute_r_factor(
            partials.repartition(_NUM_MERGE_TASKS)
            .mapInArrow(factorize, schema)
            .toArrow()
            .to_batches()
        )
