"""Helpers for nulls, non-finite values and missing-value sentinels.

The library represents missing values as null. Rasters use -999, float columns may contain NaN, and
feature tables use -1 for days with no satellite retrieval.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hazegrid.domain import FILL_VALUE, NO_RETRIEVAL


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for SQL. Sending one SQL string to the JVM is much faster than many small expressions."""
    return "`{}`".format(name.replace("`", "``"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def fill_value_to_null(value: Column | str, fill: float = FILL_VALUE) -> Column:
    """Replace the raster fill value and non-finite values with null."""
    value = as_column(value)
    return when(is_finite(value) & (value != fill), value)


def retrieval_or_null(value: Column | str) -> Column:
    """Replace the ``NO_RETRIEVAL`` sentinel in an aerosol feature with null."""
    value = as_column(value)
    return when(value != NO_RETRIEVAL, value)


def is_cloudy(value: Column | str = "aod_mean") -> Column:
    """Check whether an aerosol feature is null or the ``NO_RETRIEVAL`` sentinel."""
    return retrieval_or_null(value).isNull()


def fill_null(value: Column | str, default: float) -> Column:
    """Replace null with ``default``."""
    return coalesce(value, lit(default))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
