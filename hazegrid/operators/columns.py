"""Utilities for selecting, renaming and ordering columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, posexplode
from pyspark.sql.types import BooleanType, NumericType

from hazegrid.domain import DATE, STATION, TARGET
from hazegrid.errors import LeakageError
from hazegrid.functions.missing import quoted
from hazegrid.functions.numeric import literal_array

# Aliases that data providers use for each column, in priority order.
COLUMN_ALIASES = {
    STATION: ("station_name", "station", "stationid", "station_id", "site"),
    DATE: ("date", "datetime", "timestamp", "time", "day"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon", "lng"),
    TARGET: ("pm25",),
}

# The target and its invertible transformations.
TARGET_COLUMNS = (TARGET, f"{TARGET}_resid", f"{TARGET}_log")


def normalize_column_names(
    df: DataFrame, aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES
) -> DataFrame:
    """Rename columns to their canonical names in ``aliases``, using the first case-insensitive match."""
    name_lookup = {name.lower(): name for name in reversed(df.columns)}
    matches = {
        canonical: next(
            (
                name_lookup[alias]
                for alias in (canonical, *variants)
                if alias in name_lookup
            ),
            None,
        )
        for canonical, variants in aliases.items()
    }
    return df.withColumnsRenamed(
        {name: canonical for canonical, name in matches.items() if name}
    )


def require_no_target(features: Collection[str]) -> None:
    """Raise ``LeakageError`` if the features include the target, its residual or its logarithm."""
    leaked = [name for name in features if name.lower() in TARGET_COLUMNS]
    if leaked:
        raise LeakageError(f"the target must not be a feature: {', '.join(leaked)}")


def select_features(
    df: DataFrame, exclude: Collection[str] = (), exclude_like: Collection[str] = ()
) -> list[str]:
    """List numeric and boolean columns, except target columns, ``exclude`` and ``exclude_like`` substring matches."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in (*TARGET_COLUMNS, *exclude)
        and not any(substring in field.name for substring in exclude_like)
    ]


def align_features(
    df: DataFrame, features: Sequence[str], fill_values: Mapping[str, float | None]
) -> Column:
    """Assemble a feature array in training order. Nulls get their fill value (default 0); missing columns get 0."""
    existing_cols = set(df.columns)

    def build_fill_expr(name: str) -> str:
        return (
            f"coalesce(double({quoted(name)}), {float(fill_values.get(name) or 0)!r}D)"
            if name in existing_cols
            else "0D"
        )

    return expr(f"array({', '.join(map(build_fill_expr, features))})")


def to_long(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to ``id_cols``, ``column_no`` and ``value``. Grouping by index is faster than by name."""
    values = expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")
    return df.select(*id_cols, posexplode(values).alias("column_no", "value"))


def attach_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace the ``column_no`` index from ``to_long`` with a leading column of names."""
    return df.select(
        get(literal_array(columns, "string"), "column_no").alias(output_col), "*"
    ).drop("column_no")
