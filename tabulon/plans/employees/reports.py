"""Reports on the `employees` table, which may be heavily skewed by department."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    percentile_approx,
    posexplode,
    try_add,
    when,
)

from tabulon.functions.numbers import exact_sum
from tabulon.operators.aggregates import count_by
from tabulon.operators.ordered import median_by, rank_all
from tabulon.operators.ranking import top_k_per_group
from tabulon.operators.rows import filter_not_null
from tabulon.operators.skew import skew_join
from tabulon.plans.employees.jobs import HIGH_SALARY
from tabulon.sources.readers import read_delimited
from tabulon.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from tabulon.sources.tables import load_table
from tabulon.sources.writers import write_delimited

TOP_EARNERS_PER_DEPARTMENT = 3
PERCENTILES = [10, 50, 90, 99]
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Quantile sketches store doubles, which round integers from `_EXACT_DOUBLES` upward by less than `_ROUNDING`.
_EXACT_DOUBLES, _ROUNDING = 2**53, 2048
_RANKING_SCHEMA = (
    "emp_id long, salary long, place long, pay_rank long, share_at_or_below double"
)


def _load_employees_with_dept_and_salary(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    return filter_not_null(
        load_table(spark, tables_dir, "employees"), "dept_id", "salary"
    )


def top_earners_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three distinct records by salary in each department. Ties go to the smaller id."""
    records = _load_employees_with_dept_and_salary(spark, tables_dir).distinct()
    top_earners = top_k_per_group(
        records,
        ["dept_id"],
        [desc("salary"), "emp_id", "emp_info"],
        TOP_EARNERS_PER_DEPARTMENT,
    )
    return top_earners.select("dept_id", "place", "emp_id", "salary", "emp_info")


def department_pay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute headcount, payroll, mean, exact median and high-earner count per department.

    Each employee is counted once per department, at their highest salary.
    """
    employees = _load_employees_with_dept_and_salary(spark, tables_dir)
    salaries = materialize(
        employees.groupBy("dept_id", "emp_id")
        .agg(F.max("salary").alias("salary"))
        .drop("emp_id")
    )
    dept_stats = salaries.groupBy("dept_id").agg(
        count("*").alias("n_employees"),
        exact_sum("salary").alias("payroll"),
        avg("salary").alias("mean_salary"),
        count_if(col("salary") >= HIGH_SALARY).alias("n_high"),
    )
    return dept_stats.join(median_by(salaries, "dept_id", "salary"), "dept_id").select(
        "dept_id", "n_employees", "payroll", "mean_salary", "median_salary", "n_high"
    )


def write_salary_ranking(employees: DataFrame, output_path: str) -> DataFrame:
    """Rank employees by their highest salary, write `|`-delimited lines to a new folder and read them back."""
    salaries = (
        filter_not_null(employees, "salary")
        .groupBy("emp_id")
        .agg(F.max("salary").alias("salary"))
    )
    ranking = rank_all(salaries, "salary", ["emp_id"]).selectExpr(
        "emp_id",
        "salary",
        "place",
        "rank AS pay_rank",
        "(n_ranked - rank + 1) / n_ranked AS share_at_or_below",
    )
    write_delimited(ranking.sortWithinPartitions("place"), output_path, "|")
    return read_delimited(employees.sparkSession, output_path, _RANKING_SCHEMA, "|")


def salary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each employee's row number and rank by salary, and the share of employees earning the same or less."""
    return write_salary_ranking(
        load_table(spark, tables_dir, "employees"),
        new_scratch_path(spark, "salary-ranking"),
    )


def _map_estimates_to_actual_salaries(
    estimates: DataFrame, employees: DataFrame
) -> DataFrame:
    """Replace each rounded estimate with the salary nearest in rank among those that round to it.

    Salaries are clamped to within `_ROUNDING` of the estimate, limiting a window partition to a few thousand rows.
    """
    join_key = nvl(concat(lit(":"), "dept_id"), lit(""))
    salary = col("salary")
    estimate = col("approx_salary")
    keyed_salaries = employees.select(
        explode(array(join_key, lit(""))).alias("group"), salary
    )
    clamped = least(
        greatest(salary, try_add(estimate, lit(-_ROUNDING))),
        try_add(estimate, lit(_ROUNDING)),
    )
    joined = skew_join(
        keyed_salaries, estimates.withColumn("group", join_key), "group"
    ).withColumn("salary", clamped)
    cumulative_count = F.sum("n").over(
        Window.partitionBy("dept_id", "pct").orderBy(salary)
    )
    salary_counts = count_by(joined, [*estimates.columns, "salary"]).withColumn(
        "so_far", cumulative_count
    )
    salary_at_or_above_pct = when(
        100 * col("so_far") >= col("pct") * col("n_salaries"), salary
    )
    candidates = salary_counts.filter(
        salary.cast("double") == estimate.cast("double")
    ).groupBy(*estimates.columns[:-1])
    return candidates.agg(
        coalesce(F.min(salary_at_or_above_pct), F.max(salary)).alias("approx_salary")
    )


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate salary percentiles per department and overall, using mergeable quantile sketches."""
    employees = _load_employees_with_dept_and_salary(spark, tables_dir)
    quantiles = percentile_approx(
        "salary", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    group_stats = employees.rollup("dept_id").agg(
        count("*").alias("n_salaries"), quantiles.alias("salaries")
    )
    estimates = group_stats.select(
        "*", posexplode("salaries").alias("position", "approx_salary")
    ).select(
        when(isnull("dept_id"), "all").otherwise("dept").alias("grain"),
        "dept_id",
        get(lit(PERCENTILES), "position").alias("pct"),
        "n_salaries",
        "approx_salary",
    )
    may_be_rounded = F.abs(col("approx_salary").cast("double")) >= _EXACT_DOUBLES
    estimates, metrics = materialize_with_metrics(
        estimates, n_rounded=count_if(may_be_rounded)
    )
    if not metrics["n_rounded"]:
        return estimates
    return estimates.filter(~may_be_rounded).union(
        _map_estimates_to_actual_salaries(estimates.filter(may_be_rounded), employees)
    )


def employee_salary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find employees with conflicting salaries and flag those whose range straddles the high-salary threshold."""
    min_salary = col("lowest_salary")
    max_salary = col("highest_salary")
    return (
        filter_not_null(load_table(spark, tables_dir, "employees"), "salary")
        .groupBy("emp_id")
        .agg(
            count("*").alias("n_records"),
            F.min("salary").alias("lowest_salary"),
            F.max("salary").alias("highest_salary"),
        )
        .filter(min_salary < max_salary)
        .withColumn(
            "straddles_threshold",
            (min_salary < HIGH_SALARY) & (max_salary >= HIGH_SALARY),
        )
    )
