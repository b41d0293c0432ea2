"""DuckDB reference queries for the profiling jobs."""

from hazegrid.plans.archive_sql import GEOLOCATED_READINGS
from hazegrid.plans.inputs_sql import RETRIEVALS, expand_template, nullify_non_finite
from hazegrid.sources.schemas import INPUT_SCHEMAS

_ARCHIVES = """(
SELECT 'aod_obs' AS source_name, 1000 AS k, obs_time, latitude, longitude FROM aod_obs
UNION ALL SELECT 'met_hourly', 100, obs_time, latitude, longitude FROM met_hourly
)"""

ARCHIVE_EXTENTS = f"""
SELECT source_name, count(*) AS n_rows, min(obs_time)::DATE AS first_date, max(obs_time)::DATE AS last_date,
       count(DISTINCT obs_time::DATE) AS n_dates, count(DISTINCT obs_time::TIME) AS n_times,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon,
       count(DISTINCT latitude) AS n_latitudes, count(DISTINCT longitude) AS n_longitudes,
       count(DISTINCT (latitude, longitude)) FILTER (latitude + longitude IS NOT NULL) AS n_points
FROM ({nullify_non_finite(_ARCHIVES, ("latitude", "longitude"))}) GROUP BY source_name
"""

TIME_STEP_SIZES = f"""
SELECT source_name, obs_time, obs_time::DATE AS obs_date, strftime(obs_time, '%H:%M:%S') AS time_of_day,
       count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_points, n_rows - n_points AS n_extra
FROM {_ARCHIVES} GROUP BY source_name, obs_time
"""

GRID_POINTS = f"""
SELECT source_name, row_number() OVER (PARTITION BY source_name ORDER BY lat_round, lon_round) AS point_no,
       lat_round, lon_round
FROM (
    SELECT DISTINCT source_name,
           round_even(latitude * k, 0) / k AS lat_round, round_even(longitude * k, 0) / k AS lon_round
    FROM {_ARCHIVES} WHERE isfinite(latitude) AND isfinite(longitude)
)
"""

DAILY_AOD_STATISTICS = f"""
SELECT scan_date, count(*) AS n_rows, count(aod) AS n_present, avg(aod) AS aod_mean, stddev_samp(aod) AS aod_std,
       min(aod) AS aod_min, quantile_cont(aod, 0.25) AS aod_p25, median(aod) AS aod_median,
       quantile_cont(aod, 0.75) AS aod_p75, max(aod) AS aod_max
FROM ({RETRIEVALS}) GROUP BY scan_date
"""

HOURLY_RETENTION = f"""
SELECT hour(obs_time)::INT AS hour, count(*) AS n_rows, count(*) - count(aod) AS n_missing,
       count(*) FILTER (aod < 1e-1) AS n_low, count(*) FILTER (aod > 3) AS n_high,
       count(*) FILTER (aod BETWEEN 1e-1 AND 3 AND hour(obs_time) BETWEEN 5 AND 14) AS n_kept,
       100 * n_missing / n_rows AS missing_pct, 100 * n_kept / n_rows AS kept_pct
FROM ({RETRIEVALS}) GROUP BY 1
"""

_PANEL_COLUMNS = INPUT_SCHEMAS["station_days"].names

MISSING_BY_COLUMN = f"""
WITH counts AS (
    SELECT count(*) AS n_rows, {expand_template("count(*) FILTER (@ IS NULL) AS @", _PANEL_COLUMNS[:2])},
           {expand_template("count(*) FILTER (@ IS NULL OR isnan(@)) AS @", _PANEL_COLUMNS[2:])}
    FROM station_days
)
SELECT column_name, n_missing, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank, missing_pct < 60 AS is_kept
FROM counts UNPIVOT (n_missing FOR column_name IN ({expand_template("@", _PANEL_COLUMNS)}))
"""

PANEL_AUDIT = """
SELECT (SELECT count(*) FROM ground_readings) AS n_rows, (SELECT count(*) FROM ground_readings) - count(*) AS n_unkeyed,
       count(DISTINCT station_name) AS n_stations, count(DISTINCT obs_date) AS n_dates,
       count(DISTINCT (station_name, obs_date)) AS n_keys, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) - n_keys AS n_duplicates, n_stations * n_dates AS n_expected, n_expected - n_keys AS n_absent,
       n_absent = 0 AND n_duplicates = 0 AS is_complete
FROM ground_readings WHERE station_name IS NOT NULL AND obs_date IS NOT NULL
"""

REPEATED_STATION_DAYS = """
SELECT station_name, obs_date, count(*) - 1 AS n_duplicates FROM ground_readings
WHERE station_name IS NOT NULL AND obs_date IS NOT NULL GROUP BY station_name, obs_date HAVING count(*) > 1
"""

OUT_OF_BOUNDS_POSITIONS = f"""
SELECT station_name, latitude, longitude, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({GEOLOCATED_READINGS}) WHERE latitude NOT BETWEEN 6 AND 38 OR longitude NOT BETWEEN 68 AND 98 GROUP BY 1, 2, 3
"""
