"""Splitting, trimming and joining of unquoted delimited text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    ltrim,
    split,
)

from tabulon.functions import ColumnOrName, as_column

TAG_SEPARATOR = "|"

_WHITESPACE_PATTERN = r"[ \t\n\r\f]"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def fields(text: ColumnOrName, sep: str | None, limit: int = -1) -> Column:
    """Split text on a literal separator, or on whitespace if `sep` is None. Empty fields are preserved.

    If `limit` is set, return at most that many fields, with the last one containing the rest of the text.
    """
    return split(text, _WHITESPACE_PATTERN if sep is None else re.escape(sep), limit)


def tokens(text: ColumnOrName, sep: str | None) -> Column:
    """Split text like `fields`, but drop empty fields, shifting later ones left."""
    return array_remove(fields(text, sep), "")


def tags(text: ColumnOrName) -> Column:
    """Split a field such as `Drama|Crime` into tags, preserving order, duplicates, case and spaces."""
    return tokens(text, TAG_SEPARATOR)


def strip(text: ColumnOrName) -> Column:
    """Trim spaces and control characters (up to U+0020). Spark's `trim` would leave tabs."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return ltrim(text, lit(" \t")) == ""


def concat_fields(columns: Sequence[ColumnOrName], sep: str) -> Column:
    """Concatenate columns into a delimited string. Nulls become empty fields to preserve field positions."""
    return concat_ws(
        sep, *(coalesce(as_column(c).cast("string"), lit("")) for c in columns)
    )
