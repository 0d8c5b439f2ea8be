"""Apply vectorized Python functions to DataFrame rows in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tabulon.llm.arrays import sizes_to_offsets, run_start_mask
from tabulon.llm.columns import columns_except

BLOCK_SIZE = 1 << 20

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a getter that deserializes it once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> T:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_value


def blocks(
    batches: Iterator[pa.RecordBatch], block_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the first column holds at most `block_size` bytes or list elements, plus one row."""
    for batch in batches:
        column = batch.column(0)
        lengths = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        offsets = sizes_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1]
        for begin, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // block_size)), len(batch)]
        ):
            yield batch.slice(begin, end - begin)


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    result_ddl: str,
    drop: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `func` to each block, adding the columns declared in `result_ddl` and dropping those in `drop`.

    `func` takes one Arrow array per input and returns one array per result column, with one value per row.
    Blocks are sized by the first input, so memory usage depends on `block_size` and the largest single row.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_columns = columns_except(df, *drop, *result_schema.names)
    fields = [*df.select(*passthrough_columns).schema, *result_schema]
    temp_names = [f"c{i}" for i in range(len(fields))]
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    n_inputs = len(inputs)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_size):
            results = func(*block.columns[:n_inputs])
            result_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*block.columns[n_inputs:], *result_arrays], temp_names
            )

    source = df.select(
        *(
            column.alias(f"in{i}")
            for i, column in enumerate([*inputs, *passthrough_columns])
        )
    )
    schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(temp_names, fields, strict=True)
        ]
    )
    return source.mapInArrow(process_batches, schema).toDF(
        *(field.name for field in fields)
    )
