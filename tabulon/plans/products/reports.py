"""Reports on the archived product folder. Products are aggregated by code before joining to the code lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tabulon.functions.numbers import parse_double
from tabulon.operators.aggregates import count_by, max_row_by
from tabulon.plans.products.jobs import parse_products_and_codes
from tabulon.sources.records import filter_valid_records
from tabulon.sources.tables import load_table


def _load_products_and_codes(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    products, codes = parse_products_and_codes(
        load_table(spark, tables_dir, "product_lines")
    )
    return filter_valid_records(products), filter_valid_records(codes).select(
        "code", "description"
    )


def product_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each code as `undescribed`, `unused`, `conflicting` (multiple descriptions) or `ok`."""
    products, codes = _load_products_and_codes(spark, tables_dir)
    coverage_status = (
        when(col("n_descriptions") == 0, "undescribed")
        .when(col("n_products") == 0, "unused")
        .when(col("n_descriptions") > 1, "conflicting")
        .otherwise("ok")
    )
    return (
        count_by(products, ["code"], "n_products")
        .join(count_by(codes.distinct(), ["code"], "n_descriptions"), "code", "full")
        .fillna(0)
        .withColumn("verdict", coverage_status)
    )


def product_prices_by_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the product count and the min, max and mean of the numeric prices for each description."""
    products, codes = _load_products_and_codes(spark, tables_dir)
    stats_by_code = (
        products.select("code", parse_double("price").alias("price"))
        .groupBy("code")
        .agg(
            count("*").alias("n_products"),
            count("price").alias("n_priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("price").alias("total"),
        )
    )
    return (
        stats_by_code.join(max_row_by(codes, ["code"], ["description"]), "code", "left")
        .fillna("", "description")
        .groupBy("description")
        .agg(
            F.sum("n_products").alias("n_products"),
            F.sum("n_priced").alias("n_priced"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            try_divide(F.sum("total"), F.sum("n_priced")).alias("mean_price"),
        )
    )
