"""Reports on dispatch data.

Window functions run over daily aggregates, never raw reports, so each region contributes at most one row
per calendar day regardless of its report volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    median,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tabulon.functions.dates import parse_date, weekday_label, weekday_name
from tabulon.functions.numbers import exact_sum, checked_multiply
from tabulon.functions.text import fields
from tabulon.operators.aggregates import count_by, sum_by
from tabulon.operators.rows import filter_not_null
from tabulon.plans.dispatch.jobs import (
    KEYS,
    MEASURES,
    filter_complete_reports,
    weekday_totals,
)
from tabulon.sources.tables import load_table

# A day is an outlier if its trips are above or below the weekday median by more than this factor.
OUTLIER_FACTOR = 2
# Subtotal grain labels, indexed by `grouping_id` over region and weekday.
_GRAINS = ["both", "region", "weekday", "total"]


def aggregate_daily_trips(dispatch: DataFrame) -> DataFrame:
    """Sum `trips` by region and `trip_date`. Days without reports have no row."""
    return sum_by(
        filter_not_null(dispatch, "region", "trip_date", "trips"),
        ["region", "trip_date"],
        ["trips"],
    )


def dispatch_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each distinct dispatch date string by how it parses: `strict`, `tolerant` or `unreadable`."""
    lines = load_table(spark, tables_dir, "dispatch_lines").filter(
        col("line").contains(",")
    )
    date_counts = count_by(
        lines.select(fields("line", ",", 3)[1].alias("date_text")),
        ["date_text"],
        "n_lines",
    )
    strict_failed = parse_date("date_text").isNull()
    return date_counts.withColumn(
        "date", parse_date("date_text", tolerant=True)
    ).select(
        "date_text",
        "n_lines",
        when(isnull("date"), "unreadable")
        .when(strict_failed, "tolerant")
        .otherwise("strict")
        .alias("verdict"),
        col("date").cast("string").alias("iso_date"),
        weekday_label("date").alias("weekday"),
    )


def dispatch_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ranges of missing dates between each region's consecutive report dates."""
    report_dates = load_table(spark, tables_dir, "dispatch").select(
        "region", "trip_date"
    )
    next_report_date = lead("trip_date").over(
        Window.partitionBy("region").orderBy("trip_date")
    )
    return (
        filter_not_null(report_dates, "region", "trip_date")
        .distinct()
        .select(
            "region",
            date_add("trip_date", 1).alias("gap_start"),
            date_sub(next_report_date, 1).alias("gap_end"),
            (datediff(next_report_date, "trip_date") - 1).alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def dispatch_weekday_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trips, vehicles and their ratio by region and weekday, by region, by weekday and overall."""
    grain = get(lit(_GRAINS), grouping_id().cast("int"))
    return (
        weekday_totals(
            filter_complete_reports(load_table(spark, tables_dir, "dispatch"))
        )
        .cube(*KEYS)
        .agg(
            grain.alias("grain"),
            *(exact_sum(measure).alias(measure) for measure in MEASURES)
        )
        .select(
            "grain",
            *KEYS,
            *MEASURES,
            try_divide("trips", "vehicles").alias("trips_per_vehicle")
        )
    )


def busiest_weekday_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each region's weekday with the highest mean trips per reported day. Ties go to the earlier weekday."""
    weekday_stats = (
        aggregate_daily_trips(load_table(spark, tables_dir, "dispatch"))
        .groupBy("region", weekday("trip_date").alias("day"))
        .agg(
            count("*").alias("n_days"),
            F.sum(col("trips").cast("double")).alias("trips"),
        )
        .withColumns(
            {"weekday": weekday_name("day"), "mean_trips": col("trips") / col("n_days")}
        )
    )
    busiest = max_by(
        struct("weekday", "n_days", "mean_trips"), struct("mean_trips", -col("day"))
    )
    return (
        weekday_stats.groupBy("region")
        .agg(
            busiest.alias("busiest"),
            (F.sum("trips") / F.sum("n_days")).alias("region_mean"),
        )
        .select("region", "busiest.*", "region_mean")
    )


def dispatch_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily trips per region, with a rolling sum over seven calendar days and the value a week earlier."""
    region_window = Window.partitionBy("region").orderBy("day")
    rolling_window = region_window.rangeBetween(-6, 0)
    daily_trips = aggregate_daily_trips(
        load_table(spark, tables_dir, "dispatch")
    ).withColumn("day", unix_date("trip_date"))
    return daily_trips.select(
        "region",
        "trip_date",
        "trips",
        exact_sum("trips", over=rolling_window).alias("trips_7d"),
        count("*").over(rolling_window).alias("days_7d"),
        F.max("trips")
        .over(region_window.rangeBetween(-7, -7))
        .alias("trips_week_before"),
    )


def dispatch_unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find outlier days with trips over twice (`surge`) or under half (`slump`) the region's weekday median."""
    trips = col("trips")
    median_trips = col("usual_trips")
    weekday_window = Window.partitionBy("region", weekday("trip_date"))
    outlier_type = when(trips > median_trips * OUTLIER_FACTOR, "surge").when(
        trips < median_trips / OUTLIER_FACTOR, "slump"
    )
    return (
        aggregate_daily_trips(load_table(spark, tables_dir, "dispatch"))
        .withColumn("usual_trips", median(trips).over(weekday_window))
        .withColumn("kind", outlier_type)
        .filter((median_trips > 0) & isnotnull("kind"))
    )


def dispatch_repeated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much duplicate reports contribute to the weekday totals, which are not deduplicated.

    Rows are duplicates if they match on region, date and both measures, regardless of when they were received.
    """
    report_counts = count_by(
        filter_complete_reports(load_table(spark, tables_dir, "dispatch")),
        ["region", "trip_date", *MEASURES],
    )
    n_reports = col("n")
    n_duplicates = col("n") - 1
    measures = {
        "n_reports": n_reports,
        "n_repeats": n_duplicates,
        "trips": checked_multiply("trips", n_reports),
        "repeated_trips": checked_multiply("trips", n_duplicates),
    }
    return weekday_totals(report_counts.withColumns(measures), list(measures)).filter(
        col("n_repeats") > 0
    )
