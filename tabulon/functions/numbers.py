"""Numeric parsing and overflow-checked integer arithmetic.

All functions are independent of `spark.sql.ansi.enabled`.
"""

import re
import sys

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    raise_error,
    try_multiply,
    try_sum,
    when,
)

from tabulon.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches_number_pattern(text: Column, number_pattern: str, padding: str) -> Column:
    padding_pattern = f"[{re.escape(padding)}]*+" if padding else ""
    return text.rlike(rf"\A{padding_pattern}{number_pattern}{padding_pattern}\z")


def parse_long(text: ColumnOrName, padding: str = " ") -> Column:
    """Parse a signed 64-bit integer, allowing surrounding `padding` characters. Return null for invalid input."""
    text = as_column(text)
    return when(
        _matches_number_pattern(text, _INTEGER_PATTERN, padding), text.try_cast("long")
    )


def parse_double(text: ColumnOrName, padding: str = " ") -> Column:
    """Parse a finite decimal number as a double, or return null. Unlike a cast, this rejects `NaN` and `4f`."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        _matches_number_pattern(text, _DECIMAL_PATTERN, padding) & is_finite(number),
        number,
    )


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above every number), and null for null input."""
    return F.abs(number) <= sys.float_info.max


def raise_on_overflow(result: Column) -> Column:
    """Fail the job if checked integer arithmetic returned null, which indicates overflow."""
    return coalesce(
        result, raise_error("integer overflow: a result does not fit in 64 bits")
    )


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum integers over a group or window, treating null as 0. Fail the job only if the final total overflows.

    The high and low 32 bits are summed separately, so row order cannot cause a partial sum to overflow.
    """
    value = coalesce(as_column(value).cast("long"), lit(0))
    half_sums = (
        try_sum(half)
        for half in (call_function("div", value, lit(2**32)), value % 2**32)
    )
    high_sum, low_sum = (
        half_sum if over is None else half_sum.over(over) for half_sum in half_sums
    )
    total = (high_sum.cast("decimal(19,0)") * 2**32 + low_sum).try_cast("long")
    return raise_on_overflow(when(high_sum == 0, low_sum).otherwise(total))


def checked_multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two non-null integers, failing the job on overflow."""
    return raise_on_overflow(try_multiply(left, right))


def quantize_score(score: ColumnOrName, decimals: int = 9) -> Column:
    """Round a score to `decimals` places for stable ranking, since the low-order bits of a mean depend on row order."""
    return F.round(score, decimals)
