"""Streaming jobs for employee text files. Each line is filtered independently, so the query is stateless."""

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans.employees.jobs import (
    HIGH_SALARY,
    high_salaries,
    format_high_salary_line,
    read_high_salaries,
)
from tabulon.sources.layouts import EMPLOYEES_ANY_ID
from tabulon.sources.lines import restore_folder
from tabulon.sources.records import filter_valid_records, parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.streaming.running import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    build_file_sink,
    quarantine,
    run_streams,
    stream_lines,
)


def append_high_salaries(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    threshold: int = HIGH_SALARY,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append the ID and salary of each high earner in incoming employee files to a text file sink."""
    parsed = parse_lines(stream_lines(spark, input_path, pace), EMPLOYEES_ANY_ID)
    lines = high_salaries(filter_valid_records(parsed), threshold).select(
        format_high_salary_line()
    )
    run_streams(
        build_file_sink(lines, f"{output_path}/result", "text"),
        quarantine(parsed, output_path),
        pace=pace,
    )
    return read_high_salaries(spark, f"{output_path}/result")


def stream_high_salary_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived employee files and return the high-salary records."""
    input_dir = restore_folder(spark, tables_dir, "employee_lines")
    return append_high_salaries(spark, input_dir, new_scratch_path(spark, "stream"))
