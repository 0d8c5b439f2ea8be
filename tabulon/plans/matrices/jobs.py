"""Jobs that add and multiply matrices stored as files of `row column value` lines.

Both write `i,j TAB v` lines in lexicographic order. Invalid lines are written to `quarantine_path`; if it
is not set, the first invalid line fails the job.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from tabulon.functions.numbers import exact_sum
from tabulon.operators.aggregates import product_by
from tabulon.operators.matrix import matrix_multiply, partial_products, sum_products
from tabulon.plans.text_job import validate_and_read_input, replay
from tabulon.sources.layouts import LEFT_MATRIX_FILE, MATRIX, RIGHT_MATRIX_FILE
from tabulon.sources.lines import route_by_filename
from tabulon.sources.paths import holds
from tabulon.sources.readers import read_key_value
from tabulon.sources.records import filter_valid_records, parse_lines
from tabulon.sources.scratch import materialize
from tabulon.sources.screening import AggregationSpec, validate_and_quarantine
from tabulon.sources.stored import VersionedFolder, validate_label
from tabulon.sources.tables import load_table
from tabulon.sources.writers import write_key_value

_log = logging.getLogger(__name__)


def read_matrix_report(
    spark: SparkSession, path: str, line_column: str | None = None
) -> DataFrame:
    """Read `i,j TAB v` lines into a typed DataFrame."""
    return read_key_value(
        spark, path, "i long, j long", "v long", line_column=line_column
    )


def _compute_fingerprint(sources: Sequence[DataFrame]) -> str:
    """Compute a content hash of the sources that is independent of row order."""
    checksums = [
        tuple(df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(19,0)"))).first())
        for df in sources
    ]
    return sha256(repr(checksums).encode()).hexdigest()[:24]


def multiply_in_stages(
    a: DataFrame,
    b: DataFrame,
    staging_path: str,
    run_id: str | None = None,
    parse: Callable[..., Sequence[DataFrame]] | None = None,
) -> DataFrame:
    """Stage partial products as text, then sum them into the matrix product with an `n_terms` column.

    Each run stages to its own subfolder, named after a generated id that is logged. Pass that id as `run_id`
    to resume: a completed first stage is reused, and an incomplete one is recomputed. A stage built from
    different operands raises `ValueError`. `parse` converts `a` and `b` to matrices and is called only when
    the first stage runs.
    """
    spark = a.sparkSession
    run_id = validate_label(run_id or uuid.uuid4().hex)
    staging = VersionedFolder(spark, f"{staging_path}/{run_id}")
    fingerprint = _compute_fingerprint([a, b])
    if not staging.versions():
        _log.info("staging partial products under the run id %s", run_id)
        products = partial_products(*parse(a, b)) if parse else partial_products(a, b)
        write_key_value(
            products, staging.next_path(fingerprint), ["i", "j"], ["v"], sort_by=()
        )
    elif not staging.has(fingerprint):
        raise ValueError(f"the run {run_id} was staged from other operands")
    return sum_products(read_matrix_report(spark, staging.versions()[-1].path))


def write_matrix_sum(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with the element-wise sum of all matrix files in the input folder."""
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    sum_spec = AggregationSpec(
        parse_lines(lines, MATRIX), ["i", "j"], [exact_sum("v").alias("v")]
    )
    [total] = validate_and_quarantine(sum_spec, quarantine_path=quarantine_path)
    write_key_value(total, output_path, ["i", "j"], ["v"], mode="overwrite")
    return total


def write_matrix_product(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    left_file: str = LEFT_MATRIX_FILE,
    right_file: str = RIGHT_MATRIX_FILE,
    staging_path: str | None = None,
    run_id: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with the product of two matrix files in the input folder. Other files are not read.

    If `staging_path` is set, the job runs in two stages, and `run_id` resumes an interrupted run at the second.
    """
    if staging_path and holds(spark, output_path, staging_path):
        raise ValueError(
            f"refusing to write to {output_path}: it holds the staging folder"
        )
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    operand_lines = [
        route_by_filename(lines, name, exact=True)[0]
        for name in (left_file, right_file)
    ]

    def parse_operands(*operands: DataFrame) -> list[DataFrame]:
        return validate_and_quarantine(
            *(parse_lines(operand, MATRIX) for operand in operands),
            quarantine_path=quarantine_path,
        )

    if staging_path:
        product = multiply_in_stages(
            *operand_lines, staging_path, run_id, parse_operands
        ).drop("n_terms")
    else:
        product = matrix_multiply(*parse_operands(*operand_lines))
    write_key_value(product, output_path, ["i", "j"], ["v"], mode="overwrite")
    return product


def matrix_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum all files in the archived matrix folder and read back the output."""
    run = replay(spark, tables_dir, "matrix_lines", write_matrix_sum)
    return read_matrix_report(spark, run.output_path, line_column="out_line")


def matrix_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply `matrix_a` by `matrix_b` from the archived matrix folder and read back the output."""
    run = replay(spark, tables_dir, "matrix_lines", write_matrix_product)
    return read_matrix_report(spark, run.output_path, line_column="out_line")


def matrix_cell_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact product of all values for each cell in the archived matrix folder."""
    entries = filter_valid_records(
        parse_lines(load_table(spark, tables_dir, "matrix_lines"), MATRIX)
    )
    return product_by(materialize(entries.select("i", "j", "v")), ["i", "j"], "v")
