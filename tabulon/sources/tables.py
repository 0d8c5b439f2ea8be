"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Archived input directories: one row per line of text, numbered in arrival order.
LINE_TABLES = (
    "film_lines",
    "dispatch_lines",
    "video_lines",
    "employee_lines",
    "product_lines",
    "matrix_lines",
)

SCHEMAS = {
    **dict.fromkeys(LINE_TABLES, "line_id long, file_name string, line string"),
    "movies": "movie_id long, title string, genres string",
    "ratings": "user_id long, movie_id long, rating double, rated_at timestamp_ntz, received_on date",
    "dispatch": "region string, trip_date date, vehicles long, trips long, received_on date",
    "videos": (
        "video_id string, uploader string, age_days int, category string, length_s int, "
        "view_count long, rating double"
    ),
    "employees": "emp_id long, dept_id string, salary long, emp_info string",
    "matrix_cells": "matrix_name string, i long, j long, v long",
    "dispatch_corrections": "correction_id long, line_id long, line string, received_on date",
    "matrix_changes": "change_id long, matrix_name string, i long, j long, v long, received_on date",
    "rating_feed": "user_id long, movie_id long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz",
}


def get_table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{tables_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(str(path))


def load_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_parquet(
        spark, get_table_path(tables_dir, table_name), SCHEMAS[table_name]
    )
