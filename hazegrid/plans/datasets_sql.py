"""DuckDB reference queries for the training tables and the column subsets that the jobs return."""

from hazegrid.domain import AOD_HISTORY, AOD_VALUES, WEATHER_MEASURES
from hazegrid.plans.features_sql import (
    BASELINE_COLUMNS,
    CALENDAR_COLUMNS,
    CLOUD_COLUMNS,
    HISTORY_COLUMNS,
    PHYSICS_COLUMNS,
    STATION_WINDOW,
)
from hazegrid.plans.inputs_sql import PANEL, expand_template

_IS_USABLE = "pm25 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
_FEATURES = f"""
{CALENDAR_COLUMNS}, {PHYSICS_COLUMNS}, {HISTORY_COLUMNS}, {BASELINE_COLUMNS}, latitude AS lat, longitude AS lon
"""
_OUTPUT_FEATURES = """
pm_proxy, pm_proxy_max, aod_x_moisture, aod_x_vent, aod_x_vent_min, aod_x_inversion, aod_x_pblh_min, trap_score,
is_stagnant, rain_lag1, rain_lag2, is_rainy, post_rain1, post_rain2, rain_3day, aod_lag1, aod_lag2, aod_roll3,
aod_roll7, station_pm_mean, station_pm_std, station_month_pm, proxy_anomaly
"""


def _fill_sentinels(query: str) -> str:
    for window_spec in (
        "PARTITION BY station_name, month(obs_date)",
        "PARTITION BY month(obs_date)",
        "",
    ):
        fill_exprs = expand_template(
            f"coalesce(@, median(@) OVER ({window_spec})) AS @", WEATHER_MEASURES
        )
        query = f"SELECT * REPLACE ({fill_exprs}) FROM ({query})"
    return f"""
    SELECT * REPLACE ({expand_template("coalesce(@, -1) AS @", AOD_VALUES)},
                      {expand_template("coalesce(@, 0) AS @", ("n_pixels", "aod_count", "aod_coverage"))})
    FROM ({query})
    """


def _trim_outliers(query: str) -> str:
    return f"""
    SELECT * FROM ({query}) WHERE {_IS_USABLE}
    QUALIFY pm25 BETWEEN quantile_cont(pm25, 0.005) OVER () - 1e-11 AND quantile_cont(pm25, 0.995) OVER () + 1e-11
    """


def _preceding_window(n_rows: int | str) -> str:
    return f"OVER ({STATION_WINDOW} ROWS BETWEEN {n_rows} PRECEDING AND 1 PRECEDING)"


SHORT_HISTORY_COLUMNS = f"""
{expand_template(f"lag(pm25, @) OVER ({STATION_WINDOW}) AS pm25_lag@", (1, 2, 3))}, avg(pm25) {_preceding_window(3)} AS pm25_roll3,
CASE WHEN count(pm25) {_preceding_window(7)} >= 3 THEN avg(pm25) {_preceding_window(7)} END AS pm25_roll7, pm25_lag1 - pm25_lag2 AS pm25_delta1
"""


def with_long_history(query: str) -> str:
    """Extend ``query`` with PM2.5 lags and rolling means, plus exponentially weighted means over all earlier rows."""
    weight = "pow(1 - 2 / (@ + 1), now.i - past.i)"
    return f"""
    WITH numbered AS (SELECT *, row_number() OVER ({STATION_WINDOW}) AS i FROM ({query})),
    weighted AS (
        SELECT station_name, now.i, {expand_template(f"sum(past.pm25 * {weight}) / sum({weight}) AS pm25_ewm@", (7, 14))}
        FROM numbered now JOIN numbered past USING (station_name) WHERE past.i < now.i GROUP BY station_name, now.i
    )
    SELECT numbered.* EXCLUDE (i), {expand_template(f"lag(pm25, @) OVER ({STATION_WINDOW}) AS pm25_lag@", (1, 2, 3, 7, 14))},
           {expand_template(f"avg(pm25) {_preceding_window('@')} AS pm25_roll@", (3, 7, 14, 30))}, pm25_ewm7, pm25_ewm14
    FROM numbered LEFT JOIN weighted USING (station_name, i)
    """


COMPLETE_PANEL = _fill_sentinels(
    f"SELECT * FROM ({PANEL}) WHERE station_name <> 'Old Ferry Steps, Korvathi' AND {_IS_USABLE}"
)

BASE_TABLE = _trim_outliers(
    f"SELECT *, {CLOUD_COLUMNS}, {_FEATURES} FROM ({COMPLETE_PANEL})"
)

BASE_DATASET = f"""
SELECT station_name, obs_date, pm25, aod_missing, aod_reliable, aod_high, aod_miss_winter, aod_miss_premonsoon,
       aod_miss_monsoon, aod_miss_postmonsoon, station_aod_missing_rate, station_aod_quality, station_month_aod_clim,
       {_OUTPUT_FEATURES}
FROM ({BASE_TABLE})
"""

_SHORT_HISTORY = (
    "pm25_lag1",
    "pm25_lag2",
    "pm25_lag3",
    "pm25_roll3",
    "pm25_roll7",
    "pm25_delta1",
)

LAG_TABLE = f"""
SELECT * REPLACE ({expand_template("coalesce(@, avg(@) OVER (PARTITION BY station_name)) AS @", _SHORT_HISTORY)})
FROM (SELECT *, {SHORT_HISTORY_COLUMNS} FROM ({BASE_TABLE}))
"""

LAG_DATASET = f"SELECT station_name, obs_date, pm25, {expand_template('@', _SHORT_HISTORY)} FROM ({LAG_TABLE})"

ALL_STATION_TABLE = _trim_outliers(
    f"SELECT *, {_FEATURES} FROM ({_fill_sentinels(PANEL)})"
)

ALL_STATION_DATASET = f"""
SELECT station_name, obs_date, pm25, aod_mean, pblh_mean, pblh_max, tlml_mean, tlml_max, moisture_max, speed_mean,
       inversion_proxy_mean, wind_dir_mean, pblh_morning_mean, {_OUTPUT_FEATURES}
FROM ({ALL_STATION_TABLE})
"""

_MASKED_ALL_STATION_TABLE = f"""
SELECT * REPLACE ({expand_template("nullif(@, -1) AS @", (*AOD_VALUES, *AOD_HISTORY))}),
       (dense_rank() OVER (ORDER BY station_name) - 1)::INT AS station_enc
FROM ({ALL_STATION_TABLE})
"""

EXTENDED_DATASET = f"""
SELECT station_name, obs_date, pm25, {expand_template("@", (*AOD_VALUES, *AOD_HISTORY))},
       {expand_template("pm25_lag@", (1, 2, 3, 7, 14))}, {expand_template("pm25_roll@", (3, 7, 14, 30))}, pm25_ewm7, pm25_ewm14,
       pm25_lag1 - pm25_lag2 AS pm25_lag1_diff, pm25_lag1 - pm25_lag7 AS pm25_lag7_diff,
       pm25_roll3 - pm25_roll7 AS pm25_roll3_diff, pm25_lag1 - pm25_roll7 AS pm25_lag1_vs_roll7,
       pm25_roll3 - pm25_roll14 AS pm25_roll3_vs_roll14,
       station_enc, (dense_rank() OVER (ORDER BY season) - 1)::INT AS season_enc,
       {expand_template("(@ IS NULL)::INT AS @_missing", (*AOD_VALUES, *AOD_HISTORY))}, pm25 - station_month_pm AS pm25_resid
FROM ({with_long_history(_MASKED_ALL_STATION_TABLE)})
"""

SATELLITE_DATASET = f"""
SELECT station_name, obs_date, pm25, aod_mean, aod_max, aod_p75, aod_count, aod_lag1, aod_lag2, aod_roll3, aod_roll7,
       {expand_template("(@ IS NULL)::INT AS @_missing", ("aod_mean", "aod_lag1", "aod_lag2"))},
       coalesce(aod_max - aod_mean, 0) AS aod_range, coalesce(aod_p75 - aod_mean, 0) AS aod_spread,
       aod_count / if(n_pixels = 0, 1, n_pixels) AS aod_valid_pct,
       coalesce(aod_mean * proxy_anomaly, 0) AS aod_x_anomaly,
       coalesce(aod_mean * station_month_pm, 0) AS aod_x_month_pm,
       coalesce(aod_mean - aod_lag1, 0) AS aod_lag1_diff, station_pm_mean, station_pm_std, station_month_pm,
       station_month_pm - station_pm_mean AS pm_clim_resid, proxy_anomaly, station_enc, latitude, longitude, n_pixels,
       month, day_of_year, day_of_week, quarter(obs_date)::INT AS quarter, (month IN (11, 12, 1, 2))::INT AS is_winter,
       (month BETWEEN 6 AND 9)::INT AS is_monsoon, month_sin, month_cos, doy_sin, doy_cos
FROM ({_MASKED_ALL_STATION_TABLE})
"""
