"""Column expressions for text, numbers and dates, implemented with Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions accept both."""
    return col(column) if isinstance(column, str) else column
