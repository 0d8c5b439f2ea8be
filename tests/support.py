"""Helpers for building small test inputs and comparing results with DuckDB."""

import math
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulon.session import BROADCAST_ROWS, ROWS_PER_TASK
from tabulon.sources.tables import SCHEMAS, get_table_path

# Lower every size threshold so that small inputs exercise the code paths for large and skewed data.
LARGE_DATA_CONF = {
    ROWS_PER_TASK: 4,
    BROADCAST_ROWS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class CapturedWrite(NamedTuple):
    file_format: str
    path: str
    plan: str


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet(path, rows, table_name):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_tables(tables_dir, **tables):
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(
            Path(get_table_path(tables_dir, name)), tables.get(name, []), name
        )
    return str(tables_dir)


def write_files(directory, files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_output_lines(output_dir):
    """Read the lines of all part files in an output directory, in file name order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def rows_of(df):
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(df):
    """Execute the query and return the total number of shuffle records written, including by subqueries."""

    def count_subtree_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        subplans = [
            nodes.apply(n)
            for nodes in (node.children(), node.subqueries())
            for n in range(nodes.size())
        ]
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_subtree_records, subplans)
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.toArrow()
    return count_subtree_records(df._jdf.queryExecution().executedPlan())


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in a local session, keyed by file name."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file.name] = file.stat().st_size
    return sizes


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect(tables_dir):
    db = duckdb.connect()
    for name in SCHEMAS:
        db.read_parquet(get_table_path(tables_dir, name)).to_table(name)
    return db


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted(zip(*t.to_pydict().values(), strict=True), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
