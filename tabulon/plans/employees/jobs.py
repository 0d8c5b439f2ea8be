"""Jobs that process a folder of employee files with `id|dept|salary|info` lines.

Invalid lines are written to `quarantine_path`; if it is not set, the first invalid line fails the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulon.functions.text import concat_fields
from tabulon.operators.aggregates import max_row_by
from tabulon.operators.joins import merge_records
from tabulon.operators.ranking import validate_k, top_k
from tabulon.operators.rows import filter_at_least
from tabulon.plans.text_job import validate_and_read_input, replay, write_ranking
from tabulon.sources.layouts import EMPLOYEES, EMPLOYEES_ANY_ID
from tabulon.sources.lines import with_line_ids
from tabulon.sources.readers import read_key_value
from tabulon.sources.records import OK, parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.screening import validate_and_quarantine
from tabulon.sources.stored import KeyedTable
from tabulon.sources.tables import load_table
from tabulon.sources.writers import format_key_value_line, write_lines

HIGH_SALARY = 3_500_000
EMPLOYEE_TABLE_SCHEMA = f"{EMPLOYEES.schema}, old_salary long, delivered boolean"


def high_salaries(employees: DataFrame, threshold: int) -> DataFrame:
    """Return the id and salary of each record at or above the threshold, including duplicates."""
    return filter_at_least(employees, "salary", threshold).select("emp_id", "salary")


def format_high_salary_line() -> Column:
    """Format a high-salary record as `id|salary` with a trailing TAB."""
    return format_key_value_line(["emp_id", "salary"], [], key_sep="|")


def read_high_salaries(
    spark: SparkSession, path: str, line_column: str | None = None
) -> DataFrame:
    """Read `id|salary TAB` lines into a typed DataFrame."""
    return read_key_value(
        spark,
        path,
        "emp_id string, salary long",
        "",
        key_sep="|",
        line_column=line_column,
    )


def write_high_salaries(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    threshold: int = HIGH_SALARY,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with the id and salary of every record at or above the threshold, without a shuffle.

    Ids are kept as strings. Lines with fewer than four fields are skipped, even in strict mode.
    """
    parsed = parse_lines(
        validate_and_read_input(spark, input_path, output_path, quarantine_path),
        EMPLOYEES_ANY_ID,
    )
    high_or_invalid = parsed.filter(
        (col("salary") >= threshold) | (col("verdict") != OK)
    )
    [employees] = validate_and_quarantine(
        high_or_invalid, quarantine_path=quarantine_path, keep=["emp_id", "salary"]
    )
    high_earners = high_salaries(employees, threshold)
    write_lines(high_earners, output_path, format_high_salary_line(), mode="overwrite")
    return high_earners


def write_top_earners(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 3,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with the top k distinct records by salary, lowest first. Ties go to the smaller id."""
    validate_k(k)
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    [employees] = validate_and_quarantine(
        parse_lines(lines, EMPLOYEES), quarantine_path=quarantine_path
    )
    records = employees.drop("file_name")
    tiebreakers = ["emp_id", "dept_id", "emp_info"]
    top_earners = top_k(
        records,
        "salary",
        k,
        tiebreakers,
        distinct=True,
        ascending_output=True,
        number="line_no",
    )
    return write_ranking(top_earners, output_path, concat_fields(records.columns, "|"))


def get_employee_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the employee table. `old_salary` and `delivered` are audit columns for the last upsert."""
    return KeyedTable(spark, path, EMPLOYEE_TABLE_SCHEMA, ["emp_id"])


def upsert_employee_lines(
    table: KeyedTable, lines: DataFrame, delivery: str, quarantine_path: str | None
) -> None:
    """Upsert the last valid line for each employee into the table."""
    if table.has(delivery):
        return
    [employees] = validate_and_quarantine(
        parse_lines(lines, EMPLOYEES), quarantine_path=quarantine_path
    )
    merged = merge_records(
        table.read(), employees, "emp_id", ["dept_id", "salary", "emp_info"], "line_id"
    )
    snapshot = merged.selectExpr(
        "emp_id",
        "current.*",
        "old.salary AS old_salary",
        "new IS NOT NULL AS delivered",
    )
    table.replace(snapshot, delivery)


def upsert_employee_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    delivery: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Upsert a folder of employee files into the employee table. Idempotent per `delivery` label."""
    lines = validate_and_read_input(spark, input_path, table_path, quarantine_path)
    table = get_employee_table(spark, table_path)
    upsert_employee_lines(table, with_line_ids(lines), delivery, quarantine_path)
    return table.read()


def high_salary_select_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the high-salary job on the archived employee folder and read back its output."""
    run = replay(spark, tables_dir, "employee_lines", write_high_salaries)
    return read_high_salaries(spark, run.output_path, line_column="out_line")


def top_earners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the top three distinct records by salary from the archived employee folder."""
    return replay(spark, tables_dir, "employee_lines", write_top_earners).rows


def employee_roster_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the archived employee folder into a deduplicated copy of `employees` and return the result."""
    run_dir = new_scratch_path(spark, "roster")
    table = get_employee_table(spark, f"{run_dir}/table")
    deduplicated = max_row_by(
        load_table(spark, tables_dir, "employees"),
        ["emp_id"],
        ["salary", "dept_id", "emp_info"],
    )
    table.replace(
        deduplicated.withColumns(
            {"old_salary": lit(None).cast("long"), "delivered": lit(True)}
        ),
        "employees",
    )
    lines = load_table(spark, tables_dir, "employee_lines")
    upsert_employee_lines(table, lines, "employee_lines", f"{run_dir}/quarantine")
    return table.read()
