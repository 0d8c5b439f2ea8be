"""Streaming jobs for dispatch reports. Allowed lateness is unbounded, so there is no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulon.operators.rows import filter_not_null
from tabulon.plans.dispatch.jobs import KEYS, MEASURES, weekday_totals
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.stored import KeyedTable
from tabulon.sources.tables import get_table_path
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    run_streams,
    stream_rows,
    build_upsert_sink,
)


def keep_weekday_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain trip and vehicle totals per region and weekday as Parquet report files arrive."""
    schema = "region string, weekday string, n_reports long, trips long, vehicles long"
    table = KeyedTable(spark, f"{output_path}/result", schema, KEYS)
    reports = filter_not_null(
        stream_rows(spark, input_path, "dispatch", pace), "region", *MEASURES
    )
    totals = weekday_totals(
        reports.withColumn("n_reports", lit(1)), ("n_reports", *MEASURES)
    )
    run_streams(build_upsert_sink(totals, output_path, table), pace=pace)
    return table.read()


def stream_weekday_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the `dispatch` table and return the weekday totals."""
    return keep_weekday_totals(
        spark, get_table_path(tables_dir, "dispatch"), new_scratch_path(spark, "stream")
    )
