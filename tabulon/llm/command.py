"""Command-line interface for corpus queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import queries
from tabulon.session import build_session
from tabulon.sources.paths import exists
from tabulon.sources.scratch import scratch_scope


def add_path_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the path arguments required by `write_result` to the parser."""
    parser.add_argument("tables_dir", help="the folder of the corpus tables")
    parser.add_argument("output_path", help="a new folder for the result, as Parquet")


def write_result(
    query: Callable[[SparkSession, str], DataFrame], tables_dir: str, output_path: str
) -> None:
    """Write a query's result to a new Parquet table and clean up its intermediate tables."""
    spark = build_session(f"tabulon {query.__name__}")
    if exists(spark, output_path):
        raise SystemExit(f"{output_path} exists")
    with scratch_scope(spark):
        query(spark, tables_dir).write.parquet(output_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tabulon.llm", description="Spark jobs over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=inspect.getdoc(query)
            )
            subparser.set_defaults(query=query)
            add_path_arguments(subparser)
    write_result(**vars(parser.parse_args(argv)))
