"""Month/day/year date parsing and weekday labels. All functions are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    expr,
    get,
    lit,
    make_date,
    regexp_extract,
    substring_index,
    to_date,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from tabulon.functions import ColumnOrName, as_column

# Weekday labels used in reports, starting on Monday. Note that Thursday is THR.
WEEKDAYS = ("MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN")

# The Gregorian calendar, including weekdays, repeats with this period.
_GREGORIAN_CYCLE_YEARS = 400

_STRICT_DATE_PATTERN = r"\A[0-9]++/[0-9]++/0*+[0-9]{1,4}\z"
_EXTENDED_YEAR_DATE_PATTERN = r"\A[0-9]++/[0-9]++/0*[0-9]{1,9}\z"
# Digit counts are capped because any longer month, day or year would give a date after year 9999.
_DATE_PREFIX_PATTERN = r"\A *+0*([0-9]{1,6})/0*([0-9]{1,7})/0*([0-9]{1,5})(?![0-9])"


def parse_date(text: ColumnOrName, tolerant: bool = False) -> Column:
    """Parse a numeric month/day/year date in years 1 to 9999, or return null. A year of `23` is year 23, not 2023.

    By default the entire string must be a valid date. Tolerant mode also accepts leading spaces and
    trailing text, and rolls over out-of-range months and days: `2/30/2023 9:15` parses as 2 March.
    """
    text = as_column(text)
    return (
        coalesce(_parse_strict_date(text), _parse_tolerant_date(text))
        if tolerant
        else _parse_strict_date(text)
    )


def parse_calendar_equivalent_date(text: ColumnOrName) -> Column:
    """Parse month/day/year (years 0 to 999,999,999) to a date with the same month, day and weekday; null if invalid.

    Spark dates do not cover that range, so the year is shifted into 2000-2399 by whole Gregorian cycles.
    """
    text = as_column(text)
    return when(
        text.rlike(_EXTENDED_YEAR_DATE_PATTERN),
        _parse_date_with_year(
            2000 + _extract_year(text) % _GREGORIAN_CYCLE_YEARS, text
        ),
    )


def _extract_year(text: Column) -> Column:
    return substring_index(text, "/", -1).try_cast("int")


def _parse_date_with_year(year: Column, text: Column) -> Column:
    month, day = (
        substring_index(part, "/", 1).try_cast("int")
        for part in (text, substring_index(text, "/", -2))
    )
    return try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0)).cast("date")


def _parse_strict_date(text: Column) -> Column:
    return when(
        text.rlike(_STRICT_DATE_PATTERN),
        _parse_date_with_year(_extract_year(text), text),
    )


def _parse_tolerant_date(text: Column) -> Column:
    month, day, year = (
        regexp_extract(text, _DATE_PREFIX_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    date = date_add(add_months(make_date(year, lit(1), lit(1)), month - 1), day - 1)
    return when(text.rlike(_DATE_PREFIX_PATTERN) & F.year(date).between(1, 9999), date)


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse Unix epoch seconds (1 to 10 digits) as a TIMESTAMP_NTZ in UTC. Return null for any other input."""
    text = as_column(text)
    seconds = when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("long"))
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '1' SECOND") * seconds
    )


def weekday_name(index: ColumnOrName, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the label for a weekday index (Monday is 0), or null if the index is null."""
    return get(lit(list(labels)), as_column(index))


def weekday_label(date: ColumnOrName, labels: Sequence[str] = WEEKDAYS) -> Column:
    """Return the weekday label for a date, or '' if the date is null."""
    return coalesce(weekday_name(weekday(date), labels), lit(""))


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ as `yyyy-MM`."""
    return substring_index(to_date(timestamp).cast("string"), "-", 2)
