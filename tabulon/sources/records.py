"""Parse lines into typed records, with each line's parse status in a `verdict` column.

Spark's CSV reader is unsuitable for these files: they have no quoting, some layouts drop empty fields, and the
reader stops validating the field count once columns are pruned.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    get,
    inline,
    isnull,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tabulon.functions.dates import parse_calendar_equivalent_date, parse_date
from tabulon.functions.numbers import parse_double, parse_long
from tabulon.functions.text import fields, is_blank, strip, tags, tokens

OK = "ok"

# The `verdict` assigned to a line when a field of the given type fails to parse.
_PARSE_ERROR_BY_TYPE = {"bigint": "number", "double": "number", "date": "date"}


@dataclass(frozen=True)
class Layout:
    """Schema and parsing options for a delimited line.

    Attributes:
        schema: The fields in line order, as DDL. Supported types are `string`, `long`, `double`, `date`
            (month/day/year) and `array<string>` (tags).
        sep: The literal delimiter, or None to split on whitespace.
        skip_empty: Whether to drop empty fields, shifting later ones left.
        trim: Whether to strip leading and trailing spaces and control characters from each field.
        padding: The characters allowed around a number.
        optional: The number of trailing string fields that may be missing.
        on_short: Whether a line with too few fields is marked as bad or silently dropped.
        on_long: Whether extra fields are ignored or mark the line as bad.
        any_year: Whether to accept dates in any year, preserving only their month, day and weekday.
    """

    schema: str
    sep: str | None
    skip_empty: bool = False
    trim: bool = False
    padding: str = " "
    optional: int = 0
    on_short: Literal["fail", "drop"] = "fail"
    on_long: Literal["ignore", "fail"] = "ignore"
    any_year: bool = False


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns through a single-row generator, since Spark inlines a plain projection into every filter."""
    if not columns:
        return df
    return df.select(
        "*", inline(array(struct(*(c.alias(name) for name, c in columns.items()))))
    )


def _parse_field(raw_value: Column, field: StructField, layout: Layout) -> Column:
    raw_value = strip(raw_value) if layout.trim else raw_value
    match field.dataType.simpleString():
        case "string":
            return raw_value
        case "bigint":
            return parse_long(raw_value, layout.padding)
        case "double":
            return parse_double(raw_value, layout.padding)
        case "date":
            return (
                parse_calendar_equivalent_date(raw_value)
                if layout.any_year
                else parse_date(raw_value)
            )
        case "array<string>":
            return tags(raw_value)
        case other:
            raise ValueError(f"field {field.name}: cannot read {other} from text")


def parse_split_fields(
    lines: DataFrame, raw_fields: Column, layout: Layout
) -> DataFrame:
    """Like `parse_lines`, but take already split fields from the array expression `raw_fields`."""
    schema = StructType.fromDDL(layout.schema)
    if conflicting_names := {*lines.columns, "verdict"}.intersection(schema.names):
        raise ValueError(f"a field may not be named {min(conflicting_names)!r}")
    values = {
        f.name: _parse_field(get("_pieces", i), f, layout) for i, f in enumerate(schema)
    }
    error_codes = {
        f.name: _PARSE_ERROR_BY_TYPE[t]
        for f in schema
        if (t := f.dataType.simpleString()) in _PARSE_ERROR_BY_TYPE
    }

    split_df = _with_columns_evaluated_once(lines, {"_pieces": raw_fields})
    invalid_field_count = size("_pieces") < len(schema) - layout.optional
    if layout.on_short == "drop":
        split_df = split_df.filter(~invalid_field_count)
    if layout.on_long == "fail":
        invalid_field_count |= size("_pieces") > len(schema)

    parse_status = when(
        invalid_field_count, when(is_blank("line"), "blank").otherwise("shape")
    )
    for name, error_code in error_codes.items():
        parse_status = parse_status.when(isnull(name), error_code)
    return _with_columns_evaluated_once(
        split_df, {name: values[name] for name in error_codes}
    ).select(
        *lines.columns,
        *(
            name if name in error_codes else value.alias(name)
            for name, value in values.items()
        ),
        parse_status.otherwise(OK).alias("verdict"),
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line into the layout's fields and add a `verdict`: `ok`, `blank`, `shape`, `number` or `date`."""
    split_fn = tokens if layout.skip_empty else fields
    return parse_split_fields(lines, split_fn("line", layout.sep), layout)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records."""
    return parsed.filter(col("verdict") == OK).drop("line", "verdict")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, as `(file_name, verdict, line)`."""
    return parsed.filter(col("verdict") != OK).select("file_name", "verdict", "line")


def raise_bad_line_error() -> Column:
    """Return an expression that fails the job, reporting the line's parse status, file name and text."""
    return raise_error(
        format_string("bad line (%s) in %s: '%s'", "verdict", "file_name", "line")
    )
