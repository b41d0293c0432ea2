"""Row filters and cleaning rules that need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hazegrid.domain import (
    VALID_AOD_RANGE,
    DAYLIGHT_HOURS,
    STATION,
    STUDY_AREA,
    BoundingBox,
)
from hazegrid.functions.geometry import in_box
from hazegrid.functions.missing import quoted
from hazegrid.functions.timestamps import in_hour_range


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""

    def clean_expr(name: str, dtype: str) -> str:
        return (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if dtype in ("double", "float")
            else name
        )

    return df.selectExpr(
        *(clean_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def bbox_filter(df: DataFrame, bbox: BoundingBox = STUDY_AREA) -> DataFrame:
    """Keep rows whose coordinates are within the bounding box (inclusive)."""
    return df.filter(in_box(bbox))


def hour_filter(df: DataFrame, hours: tuple[int, int] = DAYLIGHT_HOURS) -> DataFrame:
    """Keep rows observed within an inclusive range of UTC hours."""
    return df.filter(in_hour_range("obs_time", hours))


def range_filter(
    df: DataFrame, column: str = "aod", bounds: tuple[float, float] = VALID_AOD_RANGE
) -> DataFrame:
    """Keep rows where ``column`` is within ``bounds`` (inclusive). Nulls and NaNs are dropped."""
    return df.filter(col(column).between(*bounds))


def filter_valid_retrievals(observations: DataFrame) -> DataFrame:
    """Keep daytime satellite observations with a physically plausible AOD value."""
    return hour_filter(range_filter(observations))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=list(columns))


def is_station_in(stations: Sequence[str]) -> Column:
    """Return whether the row's station is in ``stations``; false if the station is null."""
    return coalesce(col(STATION).isin(list(stations)), lit(False))


def exclude_stations(df: DataFrame, stations: Sequence[str]) -> DataFrame:
    """Drop rows that belong to any of ``stations``."""
    return df.filter(~is_station_in(stations))
