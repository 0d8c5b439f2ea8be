"""Streaming jobs for matrix text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabulon.functions.numbers import exact_sum
from tabulon.sources.layouts import MATRIX
from tabulon.sources.lines import restore_folder
from tabulon.sources.records import filter_valid_records, parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.stored import SummedTable
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    build_foreach_batch_sink,
    quarantine,
    run_streams,
    stream_lines,
)


def keep_matrix_sum(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a running sum of incoming matrix text files, writing only each batch's per-cell deltas.

    The table is the only copy of the matrix: the streaming query itself is stateless.
    """
    table = SummedTable(
        spark,
        f"{output_path}/result",
        "i long, j long, v long, n_updates long",
        ["i", "j"],
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(
            batch_df.groupBy("i", "j").agg(
                exact_sum("v").alias("v"), count("*").alias("n_updates")
            ),
            label,
        )

    parsed = parse_lines(stream_lines(spark, input_path, pace), MATRIX)
    entries = filter_valid_records(parsed).select("i", "j", "v")
    run_streams(
        build_foreach_batch_sink(entries, output_path, process_batch),
        quarantine(parsed, output_path),
        pace=pace,
    )
    return table.read()


def stream_matrix_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived matrix files and return the matrix sum."""
    return keep_matrix_sum(
        spark,
        restore_folder(spark, tables_dir, "matrix_lines"),
        new_scratch_path(spark, "stream"),
    )
