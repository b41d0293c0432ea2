"""Row-level features computed from a single station-day."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, expm1, log1p, quarter, when, year

from hazegrid.domain import (
    AOD_COUNTS,
    AOD_HISTORY,
    AOD_VALUES,
    DATE,
    NO_RETRIEVAL,
    TARGET,
)
from hazegrid.functions.missing import flag, is_cloudy, fill_null, retrieval_or_null
from hazegrid.functions.numeric import clamp
from hazegrid.functions.physics import dilution_ratio, is_stagnant
from hazegrid.functions.seasons import (
    COLD_MONTHS,
    EQUAL_SEASONS,
    MONSOON_MONTHS,
    RAIN_SEASONS,
    SeasonScheme,
    cyclical_encode,
    season_code,
)

TargetMode = Literal["level", "residual", "log"]

# AOD thresholds for reliable and high retrievals, and the lower bound on wind speed (m/s) as a divisor.
RELIABLE_AOD = 0.3
HIGH_AOD = 1.0
MIN_WIND_SPEED = 0.1

PHYSICS_FEATURES = (
    "pm_proxy",
    "pm_proxy_max",
    "aod_x_moisture",
    "aod_x_vent",
    "aod_x_vent_min",
    "aod_x_inversion",
    "aod_x_pblh_min",
    "trap_score",
    "is_stagnant",
)


def with_month(df: DataFrame) -> DataFrame:
    """Add the calendar ``month``, 1 to 12."""
    return df.withColumn("month", F.month(DATE))


def calendar_parts(df: DataFrame, scheme: SeasonScheme = EQUAL_SEASONS) -> DataFrame:
    """Add month, day of year, weekday (Monday is 0), year, weekend flag, season and cyclical encodings."""
    month = F.month(DATE)
    day_of_year = dayofyear(DATE)
    weekday = F.weekday(DATE)
    return df.withColumns(
        {
            "month": month,
            "day_of_year": day_of_year,
            "day_of_week": weekday,
            "year": year(DATE),
            "is_weekend": flag(weekday >= 5),
            "season": season_code(month, scheme),
            **dict(zip(("month_sin", "month_cos"), cyclical_encode(month, 12))),
            **dict(zip(("doy_sin", "doy_cos"), cyclical_encode(day_of_year, 365))),
        }
    )


def season_features(df: DataFrame) -> DataFrame:
    """Add the quarter and the winter and monsoon flags."""
    month = F.month(DATE)
    return df.withColumns(
        {
            "quarter": quarter(DATE),
            "is_winter": flag(month.isin(*COLD_MONTHS)),
            "is_monsoon": flag(month.isin(*MONSOON_MONTHS)),
        }
    )


def fill_sentinels(df: DataFrame) -> DataFrame:
    """Fill null AOD values with -1 and counts with 0. Cloud cover is informative, so the mean is not imputed."""
    fill_values = dict.fromkeys(AOD_VALUES, NO_RETRIEVAL) | dict.fromkeys(AOD_COUNTS, 0)
    return df.withColumns(
        {name: fill_null(name, value) for name, value in fill_values.items()}
    )


def mask_cloudy(df: DataFrame, columns: Sequence[str] = AOD_VALUES) -> DataFrame:
    """Replace the -1 sentinel with null so that aggregations do not treat it as an AOD value."""
    return df.withColumns({name: retrieval_or_null(name) for name in columns})


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str] = (*AOD_VALUES, *AOD_HISTORY)
) -> DataFrame:
    """Replace the -1 sentinel with null and add ``<column>_missing`` indicators."""
    flags = {f"{name}_missing": flag(col(name) == NO_RETRIEVAL) for name in columns}
    return mask_cloudy(df.withColumns(flags), columns)


def aod_flags(df: DataFrame) -> DataFrame:
    """Add flags for missing, reliable and high AOD retrievals."""
    aod = col("aod_mean")
    return df.withColumns(
        {
            "aod_missing": flag(is_cloudy()),
            "aod_reliable": flag(aod >= RELIABLE_AOD),
            "aod_high": flag(aod >= HIGH_AOD),
        }
    )


def seasonal_missing_flags(df: DataFrame) -> DataFrame:
    """Add one missing-AOD flag per season, because winter fog and monsoon cloud are opposite pollution signals."""
    return df.withColumns(
        {
            f"aod_miss_{season.replace('_', '')}": flag(
                is_cloudy() & F.month(DATE).isin(*months)
            )
            for season, months in RAIN_SEASONS.items()
        }
    )


def aod_interactions(df: DataFrame) -> DataFrame:
    """Add AOD-weather interaction features, set to the -1 sentinel on cloudy days."""

    def mask_if_cloudy(value: Column, aod_col: str = "aod_mean") -> Column:
        return when(is_cloudy(aod_col), NO_RETRIEVAL).otherwise(value)

    aod = col("aod_mean")
    return df.withColumns(
        {
            "pm_proxy": mask_if_cloudy(dilution_ratio(aod, "pblh_morning_min")),
            "pm_proxy_max": mask_if_cloudy(
                dilution_ratio("aod_max", "pblh_morning_min"), "aod_max"
            ),
            "aod_x_moisture": mask_if_cloudy(aod * col("moisture_mean")),
            "aod_x_vent": mask_if_cloudy(dilution_ratio(aod, "vent_coeff_mean")),
            "aod_x_vent_min": mask_if_cloudy(dilution_ratio(aod, "vent_coeff_min")),
            "aod_x_inversion": mask_if_cloudy(aod * col("inversion_proxy_max")),
            "aod_x_pblh_min": mask_if_cloudy(dilution_ratio(aod, "pblh_min")),
        }
    )


def stagnation_features(df: DataFrame) -> DataFrame:
    """Add a weather-based pollution trapping score and an air stagnation flag."""
    inversion_wind_ratio = col("inversion_proxy_max") / clamp(
        "speed_min", low=MIN_WIND_SPEED
    )
    return df.withColumns(
        {
            "trap_score": dilution_ratio(inversion_wind_ratio, "pblh_morning_min"),
            "is_stagnant": flag(is_stagnant()),
        }
    )


def baseline_derived_features() -> dict[str, Column]:
    """Return the features derived from station PM2.5 baselines. Recompute them whenever the baselines are refitted."""
    monthly_baseline = col("station_month_pm")
    return {
        "aod_x_month_pm": fill_null(col("aod_mean") * monthly_baseline, 0.0),
        "pm_clim_resid": monthly_baseline - col("station_pm_mean"),
    }


def aod_shape_features(df: DataFrame) -> DataFrame:
    """Add AOD dispersion and lag difference features, set to 0 on cloudy days. Call after ``sentinel_to_null``."""
    aod = col("aod_mean")
    n_pixels = col("n_pixels")
    return df.withColumns(
        {
            "aod_range": fill_null(col("aod_max") - aod, 0.0),
            "aod_spread": fill_null(col("aod_p75") - aod, 0.0),
            "aod_valid_pct": col("aod_count")
            / when(n_pixels == 0, 1).otherwise(n_pixels),
            "aod_x_anomaly": fill_null(aod * col("proxy_anomaly"), 0.0),
            "aod_lag1_diff": fill_null(aod - col("aod_lag1"), 0.0),
            **baseline_derived_features(),
        }
    )


def transform_target(mode: TargetMode) -> Column:
    """Return the training target: the raw reading, its residual from the station's monthly baseline, or its log1p."""
    target = col(TARGET)
    return {
        "level": target,
        "residual": target - col("station_month_pm"),
        "log": log1p(target),
    }[mode]


def inverse_transform_target(prediction: Column, mode: TargetMode) -> Column:
    """Invert ``transform_target`` to convert a prediction back to a concentration."""
    return {
        "level": prediction,
        "residual": prediction + col("station_month_pm"),
        "log": expm1(prediction),
    }[mode]
