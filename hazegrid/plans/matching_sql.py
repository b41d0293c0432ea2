"""DuckDB reference queries for the jobs that interpolate gridded data to station locations."""

from hazegrid.domain import WEATHER_MEASURES
from hazegrid.plans.archive_sql import (
    LATEST_READINGS,
    MERGED_AOD_ARCHIVE,
    MERGED_MET_ARCHIVE,
    STATION_LOCATIONS,
)
from hazegrid.plans.grids_sql import (
    CLIPPED_AOD,
    CLIPPED_WEATHER,
    DAILY_AOD,
    DAILY_WEATHER,
    aggregate_daily_weather,
    aggregate_daily_aod,
)
from hazegrid.plans.inputs_sql import GROUND, expand_template

_DISTANCE = "sqrt(pow(lat_round - latitude, 2) + pow(lon_round - longitude, 2))"
_TRIANGULAR = "(1 - greatest(u, v)) * sw.@ + least(u, v) * ne.@ + abs(u - v) * if(u >= v, se.@, nw.@)"
_BILINEAR = (
    "(1 - u) * (1 - v) * sw.@ + u * (1 - v) * se.@ + (1 - u) * v * nw.@ + u * v * ne.@"
)


def _interpolate_aerosol(grid_sql: str) -> str:
    return f"""
    WITH grid AS ({grid_sql}), stations AS ({STATION_LOCATIONS}),
    near AS (SELECT *, 1 / ({_DISTANCE} + 1e-6) AS w FROM stations, grid WHERE {_DISTANCE} <= 135e-3)
    SELECT station_name, obs_date, count(w) AS n_pixels,
           {expand_template("sum(w * @) / sum(w) AS @", ("aod_mean", "aod_max", "aod_p75"))},
           coalesce(max(aod_count), 0) AS aod_count, coalesce(max(aod_coverage), 0) AS aod_coverage
    FROM stations CROSS JOIN (SELECT DISTINCT obs_date FROM grid) LEFT JOIN near USING (station_name, obs_date)
    GROUP BY station_name, obs_date
    """


def _interpolate_weather(grid_sql: str, formula: str) -> str:
    return f"""
    WITH grid AS ({grid_sql}), stations AS ({STATION_LOCATIONS}),
    lats AS (SELECT DISTINCT lat_round AS y FROM grid), lons AS (SELECT DISTINCT lon_round AS x FROM grid),
    starts AS (
        SELECT *,
               (SELECT max(y) FROM lats WHERE y <= latitude AND y < (SELECT max(y) FROM lats)) AS south,
               (SELECT max(x) FROM lons WHERE x <= longitude AND x < (SELECT max(x) FROM lons)) AS west
        FROM stations
    ), bounds AS (
        SELECT *, (SELECT min(y) FROM lats WHERE y > south) AS north, (SELECT min(x) FROM lons WHERE x > west) AS east
        FROM starts
    ), cells AS (
        SELECT *, (longitude - west) / (east - west) AS u, (latitude - south) / (north - south) AS v
        FROM bounds WHERE latitude <= north AND longitude <= east
    ), nearest AS (
        SELECT * FROM stations, grid
        QUALIFY row_number() OVER (PARTITION BY station_name, obs_date ORDER BY {_DISTANCE}, lat_round, lon_round) = 1
    )
    SELECT n.station_name, n.obs_date, {expand_template(f"coalesce({formula}, n.@) AS @", WEATHER_MEASURES)}
    FROM nearest n LEFT JOIN cells USING (station_name)
    LEFT JOIN grid sw ON sw.obs_date = n.obs_date AND sw.lat_round = south AND sw.lon_round = west
    LEFT JOIN grid se ON se.obs_date = n.obs_date AND se.lat_round = south AND se.lon_round = east
    LEFT JOIN grid nw ON nw.obs_date = n.obs_date AND nw.lat_round = north AND nw.lon_round = west
    LEFT JOIN grid ne ON ne.obs_date = n.obs_date AND ne.lat_round = north AND ne.lon_round = east
    """


STATION_AEROSOL = _interpolate_aerosol(DAILY_AOD)

STATION_WEATHER_TRIANGULAR = _interpolate_weather(DAILY_WEATHER, _TRIANGULAR)

STATION_WEATHER_BILINEAR = _interpolate_weather(DAILY_WEATHER, _BILINEAR)

MERGED_SOURCES = f"""
SELECT * EXCLUDE (received_at) FROM ({GROUND})
LEFT JOIN ({_interpolate_aerosol(aggregate_daily_aod(CLIPPED_AOD))}) USING (station_name, obs_date)
LEFT JOIN ({_interpolate_weather(aggregate_daily_weather(CLIPPED_WEATHER), _TRIANGULAR)}) USING (station_name, obs_date)
"""

MERGED_UPDATED_SOURCES = f"""
WITH scans AS ({MERGED_AOD_ARCHIVE}), hours AS ({MERGED_MET_ARCHIVE}), readings AS ({LATEST_READINGS})
FROM (
    WITH aod_obs AS (FROM scans), met_hourly AS (FROM hours), ground_readings AS (FROM readings)
    FROM ({MERGED_SOURCES})
)
"""
