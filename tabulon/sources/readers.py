"""Read text files as typed DataFrames. The readers are lazy, so a bad line fails the job at scan time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    left,
    length,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tabulon.functions.text import fields
from tabulon.sources.lines import read_lines
from tabulon.sources.records import (
    OK,
    Layout,
    raise_bad_line_error,
    parse_lines,
    parse_split_fields,
)


def get_records_or_fail(parsed: DataFrame, line_column: str | None = None) -> DataFrame:
    """Return records, failing the scan on a bad line. The check runs in a generator so Catalyst cannot prune it."""
    columns = [
        col(c) for c in parsed.columns if c not in ("file_name", "line", "verdict")
    ]
    if line_column:
        columns.append(col("line").alias(line_column))
    return parsed.select(
        inline(
            when(col("verdict") == OK, array(struct(*columns))).otherwise(
                raise_bad_line_error()
            )
        )
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str | None,
    line_column: str | None = None,
    **options
) -> DataFrame:
    """Read delimited text files as typed records. `options` are passed to `Layout`.

    As in the other readers, `line_column` names an optional extra column containing the raw line.
    """
    parsed = parse_lines(read_lines(spark, path), Layout(schema, sep, **options))
    return get_records_or_fail(parsed, line_column)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read `row column value` lines as `(i, j, v)`."""
    return read_delimited(spark, path, "i long, j long, v long", None, skip_empty=True)


def read_key_value(
    spark: SparkSession,
    path: str,
    key_schema: str,
    value_schema: str,
    key_sep: str = ",",
    value_sep: str = ",",
    between: str = "\t",
    line_column: str | None = None,
) -> DataFrame:
    """Read key-value files written by `write_key_value`.

    Lines are split at the last `between` delimiter, so keys may contain it but values may not. The last
    field of the key may contain `key_sep`, and the last field of the value may contain `value_sep`.
    """
    value = substring_index("line", between, -1)
    key = left("line", length("line") - length(value) - len(between))
    segments = [(key, key_schema, key_sep), (value, value_schema, value_sep)]
    field_arrays = [
        fields(text, sep, len(StructType.fromDDL(schema)))
        for text, schema, sep in segments
        if schema
    ]
    layout = Layout(", ".join(filter(None, (key_schema, value_schema))), between)
    raw_fields = when(col("line").contains(between), concat(*field_arrays)).otherwise(
        array()
    )
    return get_records_or_fail(
        parse_split_fields(read_lines(spark, path), raw_fields, layout), line_column
    )


def read_tuples(
    spark: SparkSession, path: str, schema: str, line_column: str | None = None
) -> DataFrame:
    """Read files written by `write_tuples`."""
    raw_fields = fields(regexp_extract("line", r"(?s)\A\((.*)\)\z", 1), ",")
    layout = Layout(schema, ",", on_long="fail")
    return get_records_or_fail(
        parse_split_fields(read_lines(spark, path), raw_fields, layout), line_column
    )
