"""Shared helpers for jobs that read a text folder and write to an output folder."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulon.sources import paths
from tabulon.sources.lines import read_lines, restore_folder
from tabulon.sources.scratch import materialize, new_scratch_path
from tabulon.sources.writers import write_lines


def validate_output_paths(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str | None
) -> None:
    """Raise `ValueError` if the output and quarantine paths overlap the input or each other."""
    for target in filter(None, (output_path, quarantine_path)):
        if paths.holds(spark, target, input_path):
            raise ValueError(f"refusing to write to {target}: it holds the input")
        if paths.holds(spark, input_path, target):
            raise ValueError(
                f"refusing to write to {target}: the next run would find it among its input"
            )
    if quarantine_path is None:
        return
    if paths.holds(spark, output_path, quarantine_path) or paths.holds(
        spark, quarantine_path, output_path
    ):
        raise ValueError(
            f"the quarantine {quarantine_path} overlaps the output {output_path}"
        )


def validate_and_read_input(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None,
    replace: bool = True,
) -> DataFrame:
    """Validate a run's paths before anything is written, and return its input lines."""
    validate_output_paths(spark, input_path, output_path, quarantine_path)
    if not replace and paths.exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists, and this job never overwrites")
    lines = read_lines(spark, input_path)
    for target in filter(None, (output_path, quarantine_path)):
        paths.check_no_input_overlap(lines, target)
    return lines


def write_ranking(ranked_df: DataFrame, output_path: str, line: Column) -> DataFrame:
    """Overwrite the output with one file of top-k rows sorted by `line_no`, and return them with `out_line`."""
    ranked_df = materialize(ranked_df.withColumn("out_line", line))
    write_lines(
        ranked_df.coalesce(1),
        output_path,
        col("out_line"),
        sort_by=["line_no"],
        mode="overwrite",
    )
    return ranked_df


class Replay(NamedTuple):
    """The result rows and output path of a replayed job."""

    rows: DataFrame
    output_path: str


def replay(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    job: Callable[..., DataFrame],
    file_filter: str = "",
) -> Replay:
    """Run a job on an archived input folder, writing its output and quarantine to scratch space."""
    run_dir = new_scratch_path(spark, job.__name__)
    input_path = restore_folder(spark, tables_dir, table, file_filter)
    output_path = f"{run_dir}/output"
    return Replay(
        job(spark, input_path, output_path, quarantine_path=f"{run_dir}/quarantine"),
        output_path,
    )
