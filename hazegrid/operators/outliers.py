"""Quantile-based outlier trimming and winsorization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hazegrid.domain import TARGET, TRIM_QUANTILES
from hazegrid.functions.numeric import clamp
from hazegrid.operators.quantiles import column_quantiles


def within_quantiles(
    df: DataFrame, column: str, quantiles: tuple[float, float]
) -> Column:
    """Return whether ``column`` is between two of its exact quantiles in ``df`` (inclusive)."""
    low, high = column_quantiles(df, [column], quantiles)[column]
    return col(column).between(lit(low), lit(high))


def trim_quantiles(
    df: DataFrame,
    column: str = TARGET,
    quantiles: tuple[float, float] = TRIM_QUANTILES,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Keep rows between two exact quantiles (inclusive), computed from ``fit_on`` if given, otherwise from ``df``."""
    return df.filter(
        within_quantiles(df if fit_on is None else fit_on, column, quantiles)
    )


def winsorize(
    df: DataFrame, columns: Sequence[str], quantiles: tuple[float, float] = (0.01, 0.99)
) -> DataFrame:
    """Clamp each column to its own exact lower and upper quantiles. All rows and nulls are preserved."""
    bounds = column_quantiles(df, columns, quantiles)
    return df.withColumns(
        {name: clamp(name, low, high) for name, (low, high) in bounds.items()}
    )
