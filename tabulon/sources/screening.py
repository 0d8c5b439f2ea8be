"""Bad record handling: lines that cannot be parsed either fail the run or are quarantined."""

import uuid
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, when

from tabulon.operators.rows import union_all
from tabulon.sources.records import (
    OK,
    bad_lines,
    raise_bad_line_error,
    filter_valid_records,
)
from tabulon.sources.scratch import materialize


class BadLineError(ValueError):
    """Raised in strict mode when a line does not match its layout."""


class AggregationSpec(NamedTuple):
    """Parsed input for a job that needs only `aggregates` grouped by `keys`."""

    parsed: DataFrame
    keys: Sequence[str]
    aggregates: Sequence[Column]


def write_quarantine(invalid_df: DataFrame, path: str) -> None:
    """Append lines to the Parquet table at `path` as a new `run=<time>-<id>` partition."""
    invalid_df.write.parquet(
        f"{path}/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def _select_for_validation(
    source: DataFrame | AggregationSpec, keep: Collection[str] | None, strict: bool
) -> DataFrame:
    """Project or aggregate valid records as the job requires, keeping the raw text only for bad lines."""
    is_bad = F.col("verdict") != OK
    line = when(
        is_bad, raise_bad_line_error().cast("string") if strict else F.col("line")
    )
    if isinstance(source, AggregationSpec):
        # Give each bad line a unique grouping key so the aggregation preserves it.
        line_keys = {
            "file_name": F.col("file_name"),
            "_number": monotonically_increasing_id(),
        }
        df = source.parsed.withColumns(
            {"line": line}
            | {name: when(is_bad, col) for name, col in line_keys.items()}
        )
        return (
            df.groupBy(*source.keys, "verdict", "line", *line_keys)
            .agg(*source.aggregates)
            .drop("_number")
        )
    selected_columns = [
        c
        for c in source.columns
        if keep is None or c in (*keep, "file_name", "verdict", "line")
    ]
    return source.select(*selected_columns).withColumn("line", line)


def validate_and_quarantine(
    *sources: DataFrame | AggregationSpec,
    quarantine_path: str | None,
    keep: Collection[str] | None = None,
) -> list[DataFrame]:
    """Handle bad lines before any output is written, and return each input's valid records or aggregates.

    Bad lines are appended to the table at `quarantine_path`. If it is None, the run is in strict mode: the
    first bad line raises `BadLineError`, leaving the previous run's output intact.

    Parsing is the most expensive step of a job, so the text is read only once. Bad lines and either the aggregates or
    the `keep` columns (all by default) are staged in a narrow scratch table that all later passes read.
    """
    try:
        staged = [
            materialize(_select_for_validation(source, keep, quarantine_path is None))
            for source in sources
        ]
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if not message.startswith("bad line"):
            raise
        raise BadLineError(message) from None
    if quarantine_path is not None:
        write_quarantine(union_all(*map(bad_lines, staged)), quarantine_path)
    return [
        (
            filter_valid_records(df).drop("file_name")
            if isinstance(source, AggregationSpec)
            else filter_valid_records(df)
        )
        for source, df in zip(sources, staged, strict=True)
    ]
