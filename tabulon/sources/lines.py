"""Read and write text folders as DataFrames of `(file_name, line)`.

A folder contains either plain files, or one `file_name=<name>` partition per file with its lines spread over
any number of part files. The partitioned form lets many tasks write one very large file in parallel.

`write_line_folder` adds a second partition level, `coding=<flags><name suffix>`, so any name and line can round-trip.
The first flag is `b` if the name is Base64-encoded. The second is `g` if each line is prefixed with a guard character,
which is needed because readers strip a byte order mark (BOM) at the start of a part file.
"""

from base64 import urlsafe_b64decode
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    left,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring,
    translate,
    unbase64,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tabulon.sources import paths
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.tables import load_table

BYTE_ORDER_MARK = "\ufeff"
# Maximum name length in the first partition level. The two levels together fit any name of up to 255 bytes.
_MAX_NAME_LENGTH = 200
_SAFE_NAME_PATTERN = rf"\A[A-Za-z0-9][A-Za-z0-9_.-]{{0,{_MAX_NAME_LENGTH - 1}}}\z"


def _url_decode_name(name: Column) -> Column:
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _decode_name_and_line(
    name: Column, line: Column, coding: Column
) -> tuple[Column, Column]:
    decoded_name = unbase64(
        translate(concat(name, substr(coding, lit(3))), "-_", "+/")
    ).cast("string")
    return (
        when(coding.startswith("b"), decoded_name).otherwise(name),
        when(substring(coding, 2, 1) == "g", substr(line, lit(2))).otherwise(line),
    )


def scan_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the lines under `path` using a batch or streaming reader."""
    name, line = col("file_name"), col("value")
    if paths.glob(spark, f"{path}/file_name=*/coding=*"):
        reader = reader.schema("value string, file_name string, coding string")
        name, line = _decode_name_and_line(name, line, col("coding"))
    elif paths.glob(spark, f"{path}/file_name=*"):
        reader = reader.schema("value string, file_name string")
    else:
        name = _url_decode_name(col("_metadata.file_name"))
    return reader.text(str(path)).select(name.alias("file_name"), line.alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern. Lines end in LF or CRLF; files named `_*` or `.*` are skipped."""
    return scan_lines(spark, spark.read, path)


def _extract_file_name(path: str) -> str:
    grandparent, parent, name = ["", *path.split("/")][-3:]
    if grandparent.startswith("file_name=") and parent.startswith("coding="):
        name = grandparent.removeprefix("file_name=")
        coding = parent.removeprefix("coding=")
        return (
            urlsafe_b64decode(f"{name}{coding[2:]}==").decode()
            if coding.startswith("b")
            else name
        )
    return (
        unquote(parent.removeprefix("file_name="))
        if parent.startswith("file_name=")
        else name
    )


def list_file_names(lines: DataFrame) -> list[str]:
    """Return the sorted input file names of a DataFrame from `read_lines`, including empty files."""
    return sorted({_extract_file_name(unquote(path)) for path in lines.inputFiles()})


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a `line_id` to the output of `read_lines` that sorts by file name, then by position in the file."""
    row_id = monotonically_increasing_id().alias("row")
    return lines.withColumn(
        "line_id",
        struct(
            "file_name", "_metadata.file_path", "_metadata.file_block_start", row_id
        ),
    )


def route_by_filename(
    lines: DataFrame, name: str, exact: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those whose file name contains `name` (or equals it, if `exact`) and all others.

    Each DataFrame scans only its own files.
    """
    matches = col("file_name") == name if exact else col("file_name").contains(name)
    return lines.filter(matches), lines.filter(~matches)


def filter_required_files(lines: DataFrame, name: str) -> DataFrame:
    """Return lines whose file name contains `name`. Raise `ValueError` if there are input files but none match."""
    file_names = list_file_names(lines)
    if file_names and not any(name in file_name for file_name in file_names):
        raise ValueError(
            f"none of the {len(file_names)} input files has {name!r} in its name"
        )
    return route_by_filename(lines, name)[0]


def write_line_folder(lines: DataFrame, path: str) -> None:
    """Write archived or quarantined lines to a new folder that jobs can read back losslessly."""
    name, line = col("file_name"), col("line")
    is_safe = name.rlike(_SAFE_NAME_PATTERN)
    has_bom = line.startswith(BYTE_ORDER_MARK)
    encoded_name = translate(base64(name.cast("binary")), "+/=\r\n", "-_")
    line_flag = when(has_bom, "g").otherwise("p")
    suffix = substr(encoded_name, lit(_MAX_NAME_LENGTH + 1))
    lines.select(
        when(is_safe, name)
        .otherwise(left(encoded_name, lit(_MAX_NAME_LENGTH)))
        .alias("file_name"),
        when(is_safe, concat(lit("p"), line_flag))
        .otherwise(concat(lit("b"), line_flag, suffix))
        .alias("coding"),
        when(has_bom, concat(lit(" "), line)).otherwise(line).alias("line"),
    ).write.partitionBy("file_name", "coding").text(str(path))


def restore_folder(
    spark: SparkSession, tables_dir: str, table: str, file_filter: str = ""
) -> str:
    """Restore an archived input folder as text files in scratch space, and return its path.

    `file_filter` is a file name substring that selects one dataset from a mixed folder.
    """
    path = new_scratch_path(spark, table)
    write_line_folder(
        route_by_filename(load_table(spark, tables_dir, table), file_filter)[0], path
    )
    return path
