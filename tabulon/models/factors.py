"""Low-rank factorization of a partially observed matrix by alternating least squares (ALS).

Spark's built-in ALS only supports 32-bit ids and collects all entries of an item in one task. Here the normal
equations are plain sums, which are split across tasks for a popular item, and NumPy solves the small systems.

Rows and columns are hashed to blocks, and the entries are partitioned by block once. Each step then shuffles a key's
weights once per block that needs them, not once per entry. The steps run on pair RDDs, because a task reads the union
of two co-partitioned RDDs as one stream, without the sort that a join or a group-by requires.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    isnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tabulon.models import factor_blocks
from tabulon.operators.rows import filter_not_null
from tabulon.operators.skew import find_hot_keys, skew_join
from tabulon.operators.vectors import CHECKPOINT_INTERVAL, dot_products
from tabulon.session import estimate_size_bounded_partitions, get_max_rows_per_task
from tabulon.sources.scratch import LoopState, materialize, materialize_with_metrics

_OTHER_AXIS = {"i": "j", "j": "i"}
# Fewer blocks mean less weight replication, so blocks are large: by default up to 64 million sums and entries.
_MIN_BLOCKS = 8
_NUMBERS_PER_ROW = 64


def _block_id(key: str, n_blocks: int) -> Column:
    return pmod(F.hash(key), lit(n_blocks)).alias(f"{key}_block")


def _build_tiles(
    entries: DataFrame, n_entries: int, n_blocks: dict[str, int]
) -> dict[str, RDD]:
    """Build an RDD of tiles for each axis (rows `i` and columns `j`), partitioned by block id."""
    hot_keys = {key: find_hot_keys(entries, key).values for key in _OTHER_AXIS}

    def build_tile_records(table: pa.Table) -> pa.Table:
        records = []
        for axis, other_axis in _OTHER_AXIS.items():
            block_id, peer_id = (
                table[f"{key}_block"][0].as_py() for key in (axis, other_axis)
            )
            tile = factor_blocks.build_tile(
                *(table[name].to_numpy() for name in (axis, other_axis, "v")),
                hot_keys[axis],
                hot_keys[other_axis],
            )
            records.append(
                pickle.dumps((block_id, (peer_id, tile | {"block": block_id})))
            )
        return pa.table({"side": list(_OTHER_AXIS), "record": records})

    partitioned_df = entries.select(
        "i",
        "j",
        col("v").cast("double"),
        *(_block_id(key, n) for key, n in n_blocks.items()),
    )
    partitioned_df = partitioned_df.repartition(
        estimate_size_bounded_partitions(entries.sparkSession, n_entries),
        "i_block",
        "j_block",
    )
    tiles = (
        partitioned_df.groupBy("i_block", "j_block")
        .applyInArrow(build_tile_records, "side string, record binary")
        .rdd
    )

    def get_axis_tiles(key: str) -> RDD:
        return tiles.filter(lambda row: row.side == key).map(
            lambda row: pickle.loads(row.record)
        )

    return {key: get_axis_tiles(key).partitionBy(n) for key, n in n_blocks.items()}


def _copartition_tiles_and_chunks(tiles: RDD, chunks: RDD) -> RDD:
    """Return an RDD with one partition per block, containing its tiles followed by its chunks."""
    return tiles.union(chunks.partitionBy(tiles.getNumPartitions()))


def _columns_to_blocks(column_factors: DataFrame, tiles: RDD, n_blocks: int) -> RDD:
    """Convert a `(j, weights)` DataFrame to an RDD of column blocks."""

    def serialize_weights(table: pa.Table) -> pa.Table:
        block_id = table["j_block"][0].as_py()
        weights = table.sort_by("j")["weights"].combine_chunks()
        weight_matrix = weights.flatten().to_numpy().reshape(len(table), -1).T
        return pa.table(
            {"record": [pickle.dumps((block_id, (block_id, weight_matrix)))]}
        )

    partitioned_df = column_factors.select(
        "*", _block_id("j", n_blocks)
    ).repartitionById(n_blocks, "j_block")
    chunks = (
        partitioned_df.groupBy("j_block")
        .applyInArrow(serialize_weights, "record binary")
        .rdd
    )
    return _copartition_tiles_and_chunks(
        tiles, chunks.map(lambda row: pickle.loads(row.record))
    ).mapPartitions(factor_blocks.restore)


def _blocks_to_dataframe(blocks: RDD, entries: DataFrame, key: str) -> DataFrame:
    """Convert an RDD of blocks to a `(key, weights)` DataFrame."""

    def serialize_block(block: factor_blocks.Block) -> Iterator[tuple[bytes]]:
        _, keys, weights = block
        for key_slice in factor_blocks.chunk_slices(len(keys)):
            flat_weights = weights[:, key_slice].T.ravel()
            weight_lists = pa.ListArray.from_arrays(
                np.arange(0, len(flat_weights) + 1, len(weights), dtype=np.int32),
                flat_weights,
            )
            yield (
                pickle.dumps(
                    pa.record_batch({key: keys[key_slice], "weights": weight_lists})
                ),
            )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pickle.loads(record.as_py())
            for batch in batches
            for record in batch["record"]
        )

    records = entries.sparkSession.createDataFrame(
        blocks.flatMap(serialize_block), "record binary"
    )
    return records.mapInArrow(
        deserialize_batches,
        f"{key} {entries.schema[key].dataType.simpleString()}, weights array<double>",
    )


def _fit_null_key_weights(
    entries: DataFrame, key: str, other_factors: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Fit weights for the null `key`, if it has entries. They depend on the other axis's factors but do not affect them."""
    factor_names = [f"f{n}" for n in range(rank)]
    factor_cols = (col("weights")[n].alias(name) for n, name in enumerate(factor_names))
    null_key_entries = skew_join(
        entries.filter(isnull(key)), other_factors, _OTHER_AXIS[key]
    ).select("v", *factor_cols)
    packed_gram, n_entries = null_key_entries.agg(
        dot_products([*factor_names, "v"]), count("*")
    ).first()
    sums = np.array([[*packed_gram[:-1], n_entries]]).T
    fitted_rows = (
        [
            (
                None,
                factor_blocks.solve_normal_equations(sums, rank, penalty)
                .ravel()
                .tolist(),
            )
        ]
        if n_entries
        else []
    )
    return entries.sparkSession.createDataFrame(
        fitted_rows, f"{key} void, weights array<double>"
    )


def _init_weights(entries: DataFrame, rank: int) -> DataFrame:
    noise = (xxhash64("j", lit(f"f{n}")) / 2.0**64 for n in range(1, rank))
    return entries.select("j").distinct().withColumn("weights", array(lit(1.0), *noise))


def factorize(
    entries: DataFrame, rank: int, penalty: float, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Return factors `(i, weights)` and `(j, weights)` whose dot products approximate the entries `(i, j, v)`.

    Missing entries are treated as unobserved, not zero. The L2 regularization of each row and column is `penalty`
    times its number of observed entries. Column weights are initialized with a constant first factor, which captures
    the overall mean, and noise for the rest.
    """
    if rank < 1 or sweeps < 1 or penalty <= 0:
        raise ValueError("rank, penalty and sweeps must be positive")
    entries, metrics = materialize_with_metrics(
        entries.select("i", "j", zeroifnull("v").alias("v")),
        n=count("*"),
        **{key: approx_count_distinct(key) for key in _OTHER_AXIS},
        **{f"null_{key}": count("*") - count(key) for key in _OTHER_AXIS},
    )
    block_capacity = _NUMBERS_PER_ROW * get_max_rows_per_task(entries.sparkSession)
    sizes = {
        key: metrics[key] * factor_blocks.normal_equation_size(rank) + metrics["n"]
        for key in _OTHER_AXIS
    }
    n_blocks = {
        key: max(_MIN_BLOCKS, math.ceil(size / block_capacity))
        for key, size in sizes.items()
    }
    non_null_entries = filter_not_null(entries, "i", "j")
    tiles = _build_tiles(non_null_entries, metrics["n"], n_blocks)

    def update_factors(key: str, other_factors: RDD) -> RDD:
        records = _copartition_tiles_and_chunks(
            tiles[key], other_factors.flatMap(factor_blocks.send)
        )
        return records.mapPartitions(
            partial(factor_blocks.refit, rank=rank, penalty=penalty)
        )

    column_factors = _columns_to_blocks(
        _init_weights(non_null_entries, rank), tiles["j"], n_blocks["j"]
    )
    state = LoopState()
    for sweep in range(sweeps):
        if sweep and sweep % CHECKPOINT_INTERVAL == 0:
            column_factors = _columns_to_blocks(
                state.save(_blocks_to_dataframe(column_factors, entries, "j"))[0],
                tiles["j"],
                n_blocks["j"],
            )
        prev_column_factors = column_factors
        row_factors = update_factors("i", column_factors)
        column_factors = update_factors("j", row_factors)
    row_factors = materialize(_blocks_to_dataframe(row_factors, entries, "i"))
    column_factors = materialize(_blocks_to_dataframe(column_factors, entries, "j"))
    if metrics["null_j"]:
        column_factors = column_factors.union(
            _fit_null_key_weights(entries, "j", row_factors, rank, penalty)
        )
    if metrics["null_i"]:
        prev_column_factors = (
            _blocks_to_dataframe(prev_column_factors, entries, "j")
            if sweeps > 1
            else _init_weights(entries, rank)
        )
        row_factors = row_factors.union(
            _fit_null_key_weights(entries, "i", prev_column_factors, rank, penalty)
        )
    return row_factors, column_factors
