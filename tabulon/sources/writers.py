"""Writers that save DataFrames as text files.

Every writer accepts a Spark save `mode` and rejects an output path that contains its own input. With `sort_by`,
lines are sorted both within and across part files, in part number order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tabulon.functions import ColumnOrName
from tabulon.functions.text import concat_fields
from tabulon.sources.lines import BYTE_ORDER_MARK
from tabulon.sources.paths import check_no_input_overlap

# Readers use this marker to distinguish committed output from a partial write, so it is always enabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# The bits of `monotonically_increasing_id` that hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def format_key_value_line(
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    key_sep: str = ",",
    value_sep: str = ",",
) -> Column:
    """Format a row as `key TAB value`. The tab is included even if there are no value columns."""
    return concat(
        concat_fields(key_cols, key_sep),
        lit("\t"),
        concat_fields(value_cols, value_sep),
    )


def _escape_leading_bom(line: Column) -> Column:
    """Double a leading byte order mark on each partition's first line, since readers strip one at the file start."""
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    return when(
        is_first_row & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    sort_by: Sequence[ColumnOrName] = (),
    mode: str = "errorifexists",
    sort_tasks: int | None = None,
) -> None:
    """Write one `line` per row, and one part file per task.

    Spark sizes sort partitions by compressed bytes, which underestimates highly repetitive data. In that case,
    use `sort_tasks` to set the partition count explicitly.
    """
    check_no_input_overlap(df, path)
    if sort_by:
        # Use the source partition ID as the last sort key so that a hot key can be split across tasks.
        df = df.withColumn("_origin", spark_partition_id())
        sort_cols = [*sort_by, "_origin"]
        df = (
            df.repartitionByRange(sort_tasks, *sort_cols).sortWithinPartitions(
                sort_cols
            )
            if sort_tasks
            else df.orderBy(sort_cols)
        )
    lines = df.select(line.alias("line")).select(
        _escape_leading_bom(col("line")).alias("line")
    )
    lines.write.mode(mode).options(maxRecordsPerFile=0, **SUCCESS_MARKER_OPTIONS).text(
        str(path)
    )


def write_key_value(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    key_sep: str = ",",
    value_sep: str = ",",
    sort_by: Sequence[ColumnOrName] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write `key TAB value` lines, sorted lexicographically by key by default: `10,0` comes before `2,0`."""
    sort_cols = [concat_fields(key_cols, key_sep)] if sort_by is None else sort_by
    write_lines(
        df,
        path,
        format_key_value_line(key_cols, value_cols, key_sep, value_sep),
        sort_cols,
        mode,
    )


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str,
    sort_by: Sequence[ColumnOrName] = (),
    mode: str = "errorifexists",
) -> None:
    """Write all columns delimited by `sep`, without quoting."""
    write_lines(df, path, concat_fields(df.columns, sep), sort_by, mode)


def write_tuples(
    df: DataFrame,
    path: str,
    sort_by: Sequence[ColumnOrName] = (),
    mode: str = "errorifexists",
) -> None:
    """Write each row as `(a,b,c)`."""
    write_lines(
        df,
        path,
        concat(lit("("), concat_fields(df.columns, ","), lit(")")),
        sort_by,
        mode,
    )
