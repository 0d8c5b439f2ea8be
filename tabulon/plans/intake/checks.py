"""File inventory and line-level layout validation for input folders."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, octet_length, when

from tabulon.functions.text import is_blank
from tabulon.operators.rows import union_all
from tabulon.plans.text_job import validate_and_read_input
from tabulon.sources import layouts
from tabulon.sources.lines import (
    list_file_names,
    read_lines,
    restore_folder,
    route_by_filename,
    with_line_ids,
)
from tabulon.sources.records import OK, parse_lines
from tabulon.sources.scratch import materialize, new_scratch_path
from tabulon.sources.screening import write_quarantine
from tabulon.sources.tables import LINE_TABLES, load_table
from tabulon.sources.writers import write_delimited

# Validation layout for each kind of folder. Dates and employee ids may be arbitrary strings here.
_LAYOUTS = {
    "film_lines": layouts.RATINGS,
    "dispatch_lines": replace(layouts.DISPATCH_ANY_DATE, skip_empty=True),
    "video_lines": layouts.VIDEOS,
    "employee_lines": replace(layouts.EMPLOYEES_ANY_ID, trim=False, on_short="fail"),
    "product_lines": layouts.CODES,
    "matrix_lines": layouts.MATRIX,
}
# For folders that contain a second dataset: its filename substring and its layout.
_FILE_LAYOUT_OVERRIDES = {
    "film_lines": (layouts.MOVIE_FILES, layouts.MOVIES),
    "product_lines": (layouts.PRODUCT_FILES, layouts.PRODUCTS),
}


def list_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Return line counts and sizes for every non-empty file. `folders` maps names to paths."""
    lines = union_all(
        *(
            read_lines(spark, path).withColumn("source_table", lit(name))
            for name, path in folders.items()
        )
    )
    return lines.groupBy("source_table", "file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_blank("line")).alias("n_blank"),
        F.sum(octet_length("line")).alias("n_bytes"),
        F.max(length("line")).alias("longest_line"),
    )


def add_validation_status(lines: DataFrame, kind: str) -> DataFrame:
    """Add a `verdict` to each line using the layouts for `kind`. Numbers may be padded with spaces and tabs."""
    if kind not in _LAYOUTS:
        raise ValueError(
            f"the kind of folder must be one of {', '.join(_LAYOUTS)}, not {kind!r}"
        )
    datasets = [(lines, _LAYOUTS[kind])]
    if kind in _FILE_LAYOUT_OVERRIDES:
        name_substring, override_layout = _FILE_LAYOUT_OVERRIDES[kind]
        matched, unmatched = route_by_filename(lines, name_substring)
        datasets = [(matched, override_layout), (unmatched, _LAYOUTS[kind])]
    parsed = (
        parse_lines(df, replace(layout, padding=" \t")) for df, layout in datasets
    )
    return union_all(*(df.select(*lines.columns, "verdict") for df in parsed))


def validate_lines(
    lines_by_kind: dict[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Quarantine invalid lines and count lines by file and validation status, parsing each line once.

    `lines_by_kind` maps folder kinds, such as `film_lines`, to their lines.
    """
    validated = union_all(
        *(
            add_validation_status(lines, kind).withColumn("source_table", lit(kind))
            for kind, lines in lines_by_kind.items()
        )
    )
    is_invalid = col("verdict") != OK
    validated = materialize(validated.withColumn("line", when(is_invalid, col("line"))))
    write_quarantine(validated.filter(is_invalid), quarantine_path)
    return validated.groupBy("source_table", "file_name", "verdict").agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def write_inventory(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write one TSV row per file to a new folder: name, line count, blank line count, bytes, max line length.

    Empty files are included because they are the usual sign of a failed delivery.
    """
    file_names = spark.createDataFrame(
        [(name,) for name in list_file_names(read_lines(spark, input_path))],
        "file_name string",
    )
    inventory = file_names.join(
        list_files(spark, {"": input_path}).drop("source_table"), "file_name", "left"
    ).fillna(0)
    write_delimited(inventory, output_path, "\t", sort_by=["file_name"])
    return inventory


def write_validation(
    spark: SparkSession,
    kind: str,
    input_path: str,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Validate a folder of the given kind, such as `film_lines`, and write per-file status counts to a new folder."""
    lines = with_line_ids(
        validate_and_read_input(
            spark, input_path, output_path, quarantine_path, replace=False
        )
    )
    status_counts = validate_lines({kind: lines}, quarantine_path).select(
        "file_name", "verdict", "n_lines"
    )
    write_delimited(status_counts, output_path, "\t", sort_by=["file_name", "verdict"])
    return status_counts


def input_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the files in the six archived input folders, to confirm that a delivery is complete."""
    return list_files(
        spark, {name: restore_folder(spark, tables_dir, name) for name in LINE_TABLES}
    )


def input_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each archived file's lines by status: `ok`, `blank`, wrong `shape` or invalid `number`."""
    lines_by_kind = {name: load_table(spark, tables_dir, name) for name in LINE_TABLES}
    return validate_lines(lines_by_kind, new_scratch_path(spark, "quarantine"))
