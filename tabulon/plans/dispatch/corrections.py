"""Apply corrected dispatch lines to weekday totals and reconcile weekday reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tabulon.functions.text import fields
from tabulon.operators.skew import skew_join
from tabulon.plans.dispatch.jobs import (
    KEYS,
    MEASURES,
    REPORT_SCHEMA,
    weekday_totals,
    write_tolerant_weekday_totals,
    write_weekday_totals,
)
from tabulon.plans.text_job import validate_output_paths
from tabulon.sources.layouts import DISPATCH
from tabulon.sources.lines import read_lines, restore_folder
from tabulon.sources.paths import check_no_input_overlap
from tabulon.sources.readers import get_records_or_fail
from tabulon.sources.records import OK, Layout, parse_lines, parse_split_fields
from tabulon.sources.scratch import materialize, new_scratch_path, scratch_scope
from tabulon.sources.stored import AppendOnlyTable, KeyedTable, SummedTable
from tabulon.sources.tables import SCHEMAS, get_table_path, read_parquet

_ORIGINAL = "original"


@dataclass(frozen=True)
class CorrectableTotals:
    """Tables for weekday totals, quarantined lines and unused corrections.

    Every step commits the quarantine last, so a retry reads the same state and repeats the same work. Writes to
    each table are idempotent.
    """

    totals: SummedTable
    quarantine: KeyedTable
    unused: AppendOnlyTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CorrectableTotals":
        """Open the `result`, `quarantine` and `unused` tables under `path`."""
        return cls(
            SummedTable(
                spark, f"{path}/result", f"{REPORT_SCHEMA}, n_replayed long", KEYS
            ),
            KeyedTable(
                spark,
                f"{path}/quarantine",
                f"{SCHEMAS['dispatch_lines']}, verdict string",
                ["line_id"],
            ),
            AppendOnlyTable(
                spark,
                f"{path}/unused",
                f"{SCHEMAS['dispatch_corrections']}, reason string",
            ),
        )

    def _add(self, records: DataFrame, batch_id: str, replayed: bool) -> None:
        flagged = records.withColumn("n_replayed", lit(int(replayed)))
        self.totals.append(weekday_totals(flagged, (*MEASURES, "n_replayed")), batch_id)

    def load(self, lines: DataFrame) -> None:
        """Aggregate the valid original lines `(line_id, file_name, line)` and quarantine the rest. Runs only once."""
        if self.quarantine.has(_ORIGINAL):
            return
        is_valid = col("verdict") == OK
        with scratch_scope(lines.sparkSession):
            parsed = materialize(
                parse_lines(lines, DISPATCH).withColumn(
                    "line", when(~is_valid, col("line"))
                )
            )
            self._add(parsed.filter(is_valid), _ORIGINAL, replayed=False)
            self.quarantine.replace(
                parsed.filter(~is_valid).select(*lines.columns, "verdict"), _ORIGINAL
            )

    def replay(self, corrections: DataFrame, batch_id: str) -> None:
        """Replace each quarantined line with its lowest-id valid correction, once per `batch_id`.

        The `reason` for an unused correction is its parse verdict, `not_quarantined` or `second_correction`.
        """
        if self.quarantine.has(batch_id):
            return
        with scratch_scope(corrections.sparkSession):
            parsed = materialize(parse_lines(corrections, DISPATCH))
            quarantined = self.quarantine.read()
            min_ids = (
                parsed.filter(col("verdict") == OK)
                .groupBy("line_id")
                .agg(F.min("correction_id").alias("first"))
            )
            min_ids = materialize(min_ids.join(quarantined, "line_id", "left_semi"))
            reason = (
                when(col("verdict") != OK, col("verdict"))
                .when(isnull("first"), "not_quarantined")
                .when(col("correction_id") != col("first"), "second_correction")
            )
            classified = skew_join(parsed, min_ids, "line_id", "left").withColumn(
                "reason", reason
            )
            self._add(classified.filter(isnull("reason")), batch_id, replayed=True)
            self.unused.append(
                classified.filter(isnotnull("reason")).select(
                    *corrections.columns, "reason"
                ),
                batch_id,
            )
            self.quarantine.replace(
                quarantined.join(min_ids, "line_id", "left_anti"), batch_id
            )


def replay_corrections(
    spark: SparkSession, lines_path: str, corrections_path: str, output_path: str
) -> DataFrame:
    """Aggregate a Parquet table of dispatch lines, then apply each day's corrections to the invalid lines.

    Reruns skip days that were already processed, so a day's corrections must be complete when first read.
    """
    for source in (lines_path, corrections_path):
        validate_output_paths(spark, source, output_path, None)
    state = CorrectableTotals.at(spark, output_path)
    state.load(read_parquet(spark, lines_path, SCHEMAS["dispatch_lines"]))
    corrections = read_parquet(spark, corrections_path, SCHEMAS["dispatch_corrections"])
    for [day] in sorted(corrections.select("received_on").distinct().collect()):
        state.replay(corrections.filter(col("received_on") == day), str(day))
    return state.totals.read()


def read_any_weekday_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report of `region,weekday TAB trips,vehicles` lines or of `(region,weekday,trips,vehicles)` lines."""
    tuple_csv = regexp_extract("line", r"(?s)\A\((.*)\)\z", 1)
    key_value_csv = regexp_replace("line", r"\t(?=[^\t]*\z)", ",")
    values = fields(
        when(col("line").endswith(")"), tuple_csv).otherwise(key_value_csv), ","
    )
    return get_records_or_fail(
        parse_split_fields(
            read_lines(spark, path), values, Layout(REPORT_SCHEMA, ",", on_long="fail")
        )
    )


def write_report_differences(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_path: str,
    *,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Overwrite a Parquet table with the totals that differ between two weekday reports in either layout.

    Each report's measure columns are prefixed with its name, and are null where the row is missing from it.
    """
    reports = []
    for name, path in ((left_name, left_path), (right_name, right_path)):
        validate_output_paths(spark, path, output_path, None)
        reports.append(
            read_any_weekday_report(spark, path).withColumnsRenamed(
                {m: f"{name}_{m}" for m in MEASURES}
            )
        )
    left, right = (
        array(*(f"{name}_{m}" for m in MEASURES)) for name in (left_name, right_name)
    )
    differences = reports[0].join(reports[1], list(KEYS), "full").filter(left != right)
    check_no_input_overlap(differences, output_path)
    differences.write.mode("overwrite").parquet(str(output_path))
    return read_parquet(spark, output_path, differences.schema)


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weekday totals of the archived dispatch folder after applying all corrections to its invalid lines."""
    sources = (
        get_table_path(tables_dir, name)
        for name in ("dispatch_lines", "dispatch_corrections")
    )
    return replay_corrections(
        spark, *sources, new_scratch_path(spark, "corrected-totals")
    )


def weekday_report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the totals that differ between the strict and tolerant reports of the archived dispatch folder."""
    run_dir = new_scratch_path(spark, "reconciliation")
    input_dir = restore_folder(spark, tables_dir, "dispatch_lines")
    write_weekday_totals(
        spark,
        input_dir,
        f"{run_dir}/strict",
        quarantine_path=f"{run_dir}/strict-quarantine",
    )
    write_tolerant_weekday_totals(
        spark,
        input_dir,
        f"{run_dir}/tolerant",
        quarantine_path=f"{run_dir}/tolerant-quarantine",
    )
    return write_report_differences(
        spark,
        f"{run_dir}/strict",
        f"{run_dir}/tolerant",
        f"{run_dir}/differences",
        left_name="strict",
        right_name="tolerant",
    )
