"""DuckDB reference queries for each feature group. The training table queries reuse the column lists."""

from hazegrid.plans.inputs_sql import PANEL

IS_CLOUDY = "(coalesce(aod_mean, -1) = -1)"
STATION_WINDOW = "PARTITION BY station_name ORDER BY obs_date"
_OVER_STATION = "OVER (PARTITION BY station_name)"
_OVER_STATION_MONTH = "OVER (PARTITION BY station_name, month(obs_date))"
_PROXY = f"if({IS_CLOUDY}, -1, aod_mean / nullif(pblh_morning_min + 1, 0))"


def tier(missing_rate: str) -> str:
    """Build a CASE expression that maps an AOD missing rate to a quality tier."""
    return f"CASE WHEN {missing_rate} >= 95e-2 THEN 0 WHEN {missing_rate} >= 6e-1 THEN 1 WHEN {missing_rate} >= 4e-1 THEN 2 ELSE 3 END"


def _rolling_valid_mean(window_size: int, min_periods: int) -> str:
    frame = f"OVER ({STATION_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"if(count(nullif(aod_mean, -1)) {frame} >= {min_periods}, avg(nullif(aod_mean, -1)) {frame}, -1)"


CALENDAR_COLUMNS = """
month(obs_date)::INT AS month, dayofyear(obs_date)::INT AS day_of_year, (isodow(obs_date) - 1)::INT AS day_of_week,
year(obs_date)::INT AS year, (isodow(obs_date) > 5)::INT AS is_weekend, (month(obs_date) % 12 // 3)::INT AS season,
sin(2 * pi() * month(obs_date) / 12) AS month_sin, cos(2 * pi() * month(obs_date) / 12) AS month_cos,
sin(2 * pi() * dayofyear(obs_date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(obs_date) / 365) AS doy_cos
"""

CLOUD_COLUMNS = f"""
{IS_CLOUDY}::INT AS aod_missing, if(aod_mean >= 3e-1, 1, 0) AS aod_reliable, if(aod_mean >= 1, 1, 0) AS aod_high,
({IS_CLOUDY} AND month(obs_date) IN (12, 1, 2))::INT AS aod_miss_winter,
({IS_CLOUDY} AND month(obs_date) BETWEEN 3 AND 5)::INT AS aod_miss_premonsoon,
({IS_CLOUDY} AND month(obs_date) BETWEEN 6 AND 9)::INT AS aod_miss_monsoon,
({IS_CLOUDY} AND month(obs_date) IN (10, 11))::INT AS aod_miss_postmonsoon,
sum({IS_CLOUDY}::INT) {_OVER_STATION} / count(*) {_OVER_STATION} AS station_aod_missing_rate,
{tier("station_aod_missing_rate")} AS station_aod_quality,
coalesce(avg(nullif(aod_mean, -1)) {_OVER_STATION_MONTH},
         avg(nullif(aod_mean, -1)) OVER (PARTITION BY month(obs_date)), 3e-1) AS station_month_aod_clim
"""

PHYSICS_COLUMNS = f"""
{_PROXY} AS pm_proxy,
if(coalesce(aod_max, -1) = -1, -1, aod_max / nullif(pblh_morning_min + 1, 0)) AS pm_proxy_max,
if({IS_CLOUDY}, -1, aod_mean * moisture_mean) AS aod_x_moisture,
if({IS_CLOUDY}, -1, aod_mean / nullif(vent_coeff_mean + 1, 0)) AS aod_x_vent,
if({IS_CLOUDY}, -1, aod_mean / nullif(vent_coeff_min + 1, 0)) AS aod_x_vent_min,
if({IS_CLOUDY}, -1, aod_mean * inversion_proxy_max) AS aod_x_inversion,
if({IS_CLOUDY}, -1, aod_mean / nullif(pblh_min + 1, 0)) AS aod_x_pblh_min,
inversion_proxy_max / if(speed_min < 1e-1, 1e-1, speed_min) / nullif(pblh_morning_min + 1, 0) AS trap_score,
if(speed_mean < 2 AND pblh_min < 500, 1, 0) AS is_stagnant
"""

HISTORY_COLUMNS = f"""
coalesce(lag(prectot_sum, 1) OVER ({STATION_WINDOW}), 0) AS rain_lag1,
coalesce(lag(prectot_sum, 2) OVER ({STATION_WINDOW}), 0) AS rain_lag2,
if(prectot_sum > 0.5, 1, 0) AS is_rainy,
if(rain_lag1 > 0.5, 1, 0) AS post_rain1, if(rain_lag2 > 0.5, 1, 0) AS post_rain2,
coalesce(prectot_sum, 0) + rain_lag1 + rain_lag2 AS rain_3day,
coalesce(lag(aod_mean, 1) OVER ({STATION_WINDOW}), -1) AS aod_lag1,
coalesce(lag(aod_mean, 2) OVER ({STATION_WINDOW}), -1) AS aod_lag2,
{_rolling_valid_mean(3, 1)} AS aod_roll3, {_rolling_valid_mean(7, 3)} AS aod_roll7
"""

BASELINE_COLUMNS = f"""
avg(pm25) {_OVER_STATION} AS station_pm_mean, stddev_samp(pm25) {_OVER_STATION} AS station_pm_std,
avg(pm25) {_OVER_STATION_MONTH} AS station_month_pm, {_PROXY} - avg({_PROXY}) {_OVER_STATION_MONTH} AS proxy_anomaly
"""

CALENDAR_FEATURES = f"SELECT station_name, obs_date, {CALENDAR_COLUMNS} FROM ({PANEL})"

CLOUD_GAP_FEATURES = f"SELECT station_name, obs_date, {CLOUD_COLUMNS} FROM ({PANEL})"

PHYSICS_FEATURES = f"SELECT station_name, obs_date, {PHYSICS_COLUMNS} FROM ({PANEL})"

RAIN_AND_AOD_HISTORY = (
    f"SELECT station_name, obs_date, {HISTORY_COLUMNS} FROM ({PANEL})"
)

STATION_BASELINES = f"SELECT station_name, obs_date, {BASELINE_COLUMNS} FROM ({PANEL})"
