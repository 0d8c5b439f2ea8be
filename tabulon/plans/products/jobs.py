"""Product description lookup over a directory containing both product and code files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabulon.operators.joins import lookup_join
from tabulon.plans.text_job import validate_and_read_input, replay
from tabulon.session import estimate_partitions
from tabulon.sources.layouts import CODES, PRODUCT_FILES, PRODUCTS
from tabulon.sources.lines import route_by_filename
from tabulon.sources.records import parse_lines
from tabulon.sources.scratch import materialize_with_metrics
from tabulon.sources.screening import validate_and_quarantine
from tabulon.sources.writers import format_key_value_line, write_lines


def parse_products_and_codes(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines into products and codes by filename, and parse each."""
    product_lines, code_lines = route_by_filename(lines, PRODUCT_FILES)
    return parse_lines(product_lines, PRODUCTS), parse_lines(code_lines, CODES)


def join_product_descriptions(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each product to its code's description, using the maximum if several match and '' if none do."""
    return lookup_join(
        products.select("product_id", "price", "code"), codes, "code", "description"
    )


def write_product_lookup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None
) -> DataFrame:
    """Overwrite the output with an `id TAB price description` line per product, sorted by code.

    Malformed lines go to `quarantine_path`; if it is not set, the first malformed line fails the job.
    """
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    products, codes = validate_and_quarantine(
        *parse_products_and_codes(lines), quarantine_path=quarantine_path
    )
    line = format_key_value_line(
        ["product_id"], ["price", "description"], value_sep=" "
    )
    # Materialize the join to avoid recomputing it: a sort reads its input twice, first to sample it.
    enriched, metrics = materialize_with_metrics(
        join_product_descriptions(products, codes), n=count("*")
    )
    n_partitions = estimate_partitions(spark, metrics["n"])
    write_lines(
        enriched,
        output_path,
        line,
        sort_by=["code"],
        mode="overwrite",
        sort_tasks=n_partitions,
    )
    return enriched.withColumn("out_line", line)


def product_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products in the archived `product_lines` input, with their descriptions and output lines."""
    return replay(spark, tables_dir, "product_lines", write_product_lookup).rows
