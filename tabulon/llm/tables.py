"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabulon.sources.tables import get_table_path


def load_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(get_table_path(tables_dir, name))
