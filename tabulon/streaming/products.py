"""Streaming jobs for product text files. Each line is enriched independently, so the query is stateless."""

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans.products.jobs import (
    join_product_descriptions,
    parse_products_and_codes,
)
from tabulon.sources.layouts import PRODUCTS
from tabulon.sources.lines import read_lines, restore_folder
from tabulon.sources.records import filter_valid_records
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.screening import validate_and_quarantine
from tabulon.sources.stored import AppendOnlyTable
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    build_foreach_batch_sink,
    quarantine,
    run_streams,
    stream_lines,
)


def append_described_products(
    spark: SparkSession,
    input_path: str,
    codes_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append incoming products to a table, enriched with descriptions from a code lookup table that is read once.

    Product and code files are distinguished by file name, so both paths may point to the same directory.
    """
    table = AppendOnlyTable(
        spark, f"{output_path}/result", f"{PRODUCTS.schema}, description string"
    )
    products, _ = parse_products_and_codes(stream_lines(spark, input_path, pace))
    _, codes = parse_products_and_codes(read_lines(spark, codes_path))
    [codes] = validate_and_quarantine(
        codes, quarantine_path=f"{output_path}/code-quarantine"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(join_product_descriptions(batch_df, codes), label)

    run_streams(
        build_foreach_batch_sink(
            filter_valid_records(products), output_path, process_batch
        ),
        quarantine(products, output_path),
        pace=pace,
    )
    return table.read()


def stream_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived product files and return the products with their descriptions."""
    input_dir = restore_folder(spark, tables_dir, "product_lines")
    return append_described_products(
        spark, input_dir, input_dir, new_scratch_path(spark, "stream")
    )
