"""Command-line interface for running jobs. Each command's arguments are derived from its job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabulon.catalog import all_queries
from tabulon.plans.dispatch.corrections import (
    replay_corrections,
    write_report_differences,
)
from tabulon.plans.dispatch.jobs import (
    add_weekday_delivery,
    write_tolerant_weekday_totals,
    write_weekday_totals,
)
from tabulon.plans.employees.jobs import (
    upsert_employee_files,
    write_high_salaries,
    write_top_earners,
)
from tabulon.plans.intake.checks import write_inventory, write_validation
from tabulon.plans.matrices.jobs import write_matrix_product, write_matrix_sum
from tabulon.plans.matrices.updates import update_matrix_product
from tabulon.plans.movies.exports import export_catalogue, export_rating_matrix
from tabulon.plans.movies.jobs import (
    write_genre_counts,
    write_plain_genre_counts,
    write_top_movies,
)
from tabulon.plans.movies.loads import (
    append_rating_table,
    merge_movie_files,
    upsert_rating_deliveries,
    write_movie_table,
)
from tabulon.plans.products.jobs import write_product_lookup
from tabulon.plans.videos.jobs import write_top_categories
from tabulon.session import build_session
from tabulon.sources.paths import exists
from tabulon.sources.scratch import scratch_scope
from tabulon.streaming.bursts import keep_burst_alerts
from tabulon.streaming.dispatch import keep_weekday_totals
from tabulon.streaming.employees import append_high_salaries
from tabulon.streaming.matrices import keep_matrix_sum
from tabulon.streaming.movies import (
    append_distinct_ratings,
    keep_daily_genre_ratings,
    keep_genre_counts,
    keep_top_movies,
)
from tabulon.streaming.products import append_described_products
from tabulon.streaming.running import TriggerConfig
from tabulon.streaming.videos import keep_category_means


def write_query(
    spark: SparkSession, name: str, tables_dir: str, output_path: str
) -> None:
    """Run a query against a data directory and write the result to a new Parquet table."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the command `list` names them all"
        )
    if exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists")
    queries[name](spark, tables_dir).write.parquet(output_path)


COMMANDS: dict[str, Callable] = {
    "genre-counts": write_genre_counts,
    "genre-counts-plain": write_plain_genre_counts,
    "weekday-totals": write_weekday_totals,
    "weekday-totals-tolerant": write_tolerant_weekday_totals,
    "top-movies": write_top_movies,
    "top-categories": write_top_categories,
    "high-salaries": write_high_salaries,
    "top-earners": write_top_earners,
    "product-lookup": write_product_lookup,
    "matrix-sum": write_matrix_sum,
    "matrix-product": write_matrix_product,
    "inventory": write_inventory,
    "validate": write_validation,
    "load-movies": write_movie_table,
    "load-ratings": append_rating_table,
    "merge-movies": merge_movie_files,
    "upsert-ratings": upsert_rating_deliveries,
    "upsert-employees": upsert_employee_files,
    "add-weekday-delivery": add_weekday_delivery,
    "replay-corrections": replay_corrections,
    "update-matrix-product": update_matrix_product,
    "compare-weekday-reports": write_report_differences,
    "export-movies": export_catalogue,
    "export-rating-matrix": export_rating_matrix,
    "keep-burst-alerts": keep_burst_alerts,
    "keep-genre-counts": keep_genre_counts,
    "keep-top-movies": keep_top_movies,
    "keep-daily-genre-ratings": keep_daily_genre_ratings,
    "keep-weekday-totals": keep_weekday_totals,
    "keep-category-means": keep_category_means,
    "keep-matrix-sum": keep_matrix_sum,
    "append-distinct-ratings": append_distinct_ratings,
    "append-high-salaries": append_high_salaries,
    "append-described-products": append_described_products,
    "query": write_query,
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    optional_kwargs = {
        "type": arg_type,
        "default": default,
        "help": "default: %(default)s",
    }
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--max-files",
            type=int,
            default=default.max_files,
            help="the most files in one batch",
        )
        parser.add_argument(
            "--interval",
            help="keep running, and look for files this often, such as '5 minutes'",
        )
    elif default is parameter.empty:
        parser.add_argument(name)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(f"--{name.replace('_', '-')}", **optional_kwargs)
    else:
        parser.add_argument(name, nargs="?", **optional_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabulon", description="Spark jobs over delimited text and matrices."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 1 if the job rejects an argument or reads a malformed line in strict mode."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    conf_entries = args.pop("conf")
    if command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(query)}"
                for name, query in all_queries().items()
            )
        )
        return
    if not all("=" in entry for entry in conf_entries):
        parser.error("--conf takes KEY=VALUE")
    if "interval" in args:
        args["pace"] = TriggerConfig(args.pop("max_files"), args.pop("interval"))

    logging.basicConfig()
    logging.getLogger("tabulon").setLevel(logging.INFO)
    spark = build_session(
        f"tabulon {command}", dict(entry.split("=", 1) for entry in conf_entries)
    )
    try:
        with scratch_scope(spark):
            COMMANDS[command](spark, **args)
    except (ValueError, FileExistsError) as error:
        parser.exit(1, f"tabulon {command}: {error}\n")
