"""Weekday reports from a folder of dispatch files, whose lines are `region,date,vehicles,trips`.

The reports give trips before vehicles. Bad lines go to `quarantine_path`; without one, the first of them
fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from tabulon.functions.dates import parse_date, weekday_label
from tabulon.functions.numbers import exact_sum
from tabulon.operators.aggregates import sum_by
from tabulon.operators.rows import filter_not_null, union_all
from tabulon.plans.text_job import validate_and_read_input, replay
from tabulon.sources.layouts import DISPATCH, DISPATCH_ANY_DATE
from tabulon.sources.lines import restore_folder
from tabulon.sources.readers import read_key_value, read_tuples
from tabulon.sources.records import parse_lines
from tabulon.sources.scratch import new_scratch_path
from tabulon.sources.screening import AggregationSpec, validate_and_quarantine
from tabulon.sources.stored import VersionedFolder
from tabulon.sources.tables import load_table
from tabulon.sources.writers import write_key_value, write_tuples

KEYS = ("region", "weekday")
MEASURES = ("trips", "vehicles")
_KEY_SCHEMA = "region string, weekday string"
_MEASURE_SCHEMA = "trips long, vehicles long"
REPORT_SCHEMA = f"{_KEY_SCHEMA}, {_MEASURE_SCHEMA}"


def filter_complete_reports(dispatch: DataFrame) -> DataFrame:
    """Keep rows where the region, date and both measures are non-null."""
    return filter_not_null(dispatch, "region", "trip_date", *MEASURES)


def weekday_totals(
    dispatch: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures by region and weekday of `trip_date`. Null dates are grouped under the weekday ''."""
    return sum_by(
        dispatch.withColumn("weekday", weekday_label("trip_date")), KEYS, measures
    )


def _compute_validated_totals(
    parsed: DataFrame, quarantine_path: str | None
) -> DataFrame:
    with_weekday = parsed.withColumn("weekday", weekday_label("trip_date"))
    sum_exprs = [exact_sum(measure).alias(measure) for measure in MEASURES]
    return validate_and_quarantine(
        AggregationSpec(with_weekday, KEYS, sum_exprs), quarantine_path=quarantine_path
    )[0]


def read_weekday_report(
    spark: SparkSession, path: str, line_column: str | None = None
) -> DataFrame:
    """Read a report of `region,weekday TAB trips,vehicles` lines into a typed DataFrame."""
    return read_key_value(
        spark, path, _KEY_SCHEMA, _MEASURE_SCHEMA, line_column=line_column
    )


def write_weekday_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Overwrite the output with sorted `region,weekday TAB trips,vehicles` lines. Dates must be valid."""
    lines = validate_and_read_input(spark, input_path, output_path, quarantine_path)
    totals = _compute_validated_totals(parse_lines(lines, DISPATCH), quarantine_path)
    write_key_value(totals, output_path, KEYS, MEASURES, mode="overwrite")
    return totals


def write_tolerant_weekday_totals(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write `(region,weekday,trips,vehicles)` lines to a new folder, without rejecting invalid dates.

    Out-of-range dates roll over, and unparseable dates are grouped under an empty weekday.
    """
    lines = validate_and_read_input(
        spark, input_path, output_path, quarantine_path, replace=False
    )
    parsed = parse_lines(lines, DISPATCH_ANY_DATE).withColumn(
        "trip_date", parse_date("date_text", tolerant=True)
    )
    totals = _compute_validated_totals(parsed, quarantine_path)
    write_tuples(totals, output_path)
    return totals


def add_to_weekday_report(
    reports: VersionedFolder, new_totals: DataFrame, delivery: str
) -> None:
    """Add a delivery's totals to the latest report as a new version. Skip deliveries already applied."""
    if reports.has(delivery):
        return
    previous_totals = (
        read_weekday_report(reports.spark, latest.path)
        for latest in reports.versions()[-1:]
    )
    totals = sum_by(union_all(new_totals, *previous_totals), KEYS, MEASURES)
    write_key_value(totals, reports.next_path(delivery), KEYS, MEASURES)


def read_weekday_report_for_delivery(
    reports: VersionedFolder, delivery: str
) -> DataFrame:
    """Read the report version for a delivery, with deltas from the previous version."""
    versions = reports.versions()
    index = [version.label for version in versions].index(delivery)
    current = read_weekday_report(reports.spark, versions[index].path)
    previous = (
        read_weekday_report(reports.spark, versions[index - 1].path)
        if index
        else current.limit(0)
    )
    previous = previous.withColumnsRenamed({m: f"earlier_{m}" for m in MEASURES})
    deltas = (
        (col(m) - zeroifnull(f"earlier_{m}")).alias(f"added_{m}") for m in MEASURES
    )
    return current.join(previous, list(KEYS), "left").select(*KEYS, *MEASURES, *deltas)


def add_weekday_delivery(
    spark: SparkSession,
    input_path: str,
    reports_path: str,
    delivery: str,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Add a folder of dispatch files to a cumulative weekday report. Idempotent per `delivery` label.

    The update is incremental: it reads the latest report and writes a new version without reprocessing history.
    """
    lines = validate_and_read_input(spark, input_path, reports_path, quarantine_path)
    reports = VersionedFolder(spark, reports_path)
    if not reports.has(delivery):
        add_to_weekday_report(
            reports,
            _compute_validated_totals(parse_lines(lines, DISPATCH), quarantine_path),
            delivery,
        )
    return read_weekday_report_for_delivery(reports, delivery)


def weekday_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekday report on the archived dispatch folder and read back its output."""
    run = replay(spark, tables_dir, "dispatch_lines", write_weekday_totals)
    return read_weekday_report(spark, run.output_path, line_column="out_line")


def weekday_totals_tolerant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tolerant weekday report on the archived dispatch folder and read back its output."""
    run = replay(spark, tables_dir, "dispatch_lines", write_tolerant_weekday_totals)
    return read_tuples(spark, run.output_path, REPORT_SCHEMA, line_column="out_line")


def weekday_totals_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the weekday report from the `dispatch` table, then incrementally add the archived dispatch folder."""
    run_dir = new_scratch_path(spark, "weekday-reports")
    reports = VersionedFolder(spark, f"{run_dir}/reports")
    history = filter_complete_reports(load_table(spark, tables_dir, "dispatch"))
    add_to_weekday_report(reports, weekday_totals(history), "dispatch")
    input_path = restore_folder(spark, tables_dir, "dispatch_lines")
    return add_weekday_delivery(
        spark,
        input_path,
        reports.path,
        "dispatch_lines",
        quarantine_path=f"{run_dir}/quarantine",
    )
