"""DuckDB reference queries for the gridded archive jobs."""

from hazegrid.plans.inputs_sql import HOURLY_WEATHER, RETRIEVALS, nullify_non_finite


def clip_to_study_area(source_sql: str) -> str:
    """Build a query for rows in the study area's bounding box that are inside or within 0.5 degrees of a polygon."""
    return f"""
    WITH features AS (
        SELECT unnest(json_extract(geojson, '$.features[*].geometry.coordinates')) AS rings FROM boundaries
    ), rings AS (
        SELECT polygon, unnest(rings::DOUBLE[][][]) AS ring
        FROM (SELECT row_number() OVER () AS polygon, * FROM features)
    ), edges AS (
        SELECT polygon, ring[i][1] AS x, ring[i][2] AS y, ring[i + 1][1] - x AS dx, ring[i + 1][2] AS y2, y2 - y AS dy
        FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
    ), boxed AS (
        SELECT * FROM ({source_sql}) WHERE latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98
    ), tested AS (
        SELECT latitude, longitude, polygon,
               least(greatest(((longitude - x) * dx + (latitude - y) * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t,
               sqrt(pow(longitude - x - t * dx, 2) + pow(latitude - y - t * dy, 2)) AS distance,
               (y > latitude) <> (y2 > latitude) AND longitude < x + (latitude - y) * dx / dy AS crosses
        FROM (SELECT DISTINCT latitude, longitude FROM boxed), edges
    ), kept AS (
        SELECT latitude, longitude FROM tested GROUP BY latitude, longitude, polygon
        HAVING min(distance) <= 0.5 OR count(*) FILTER (crosses) % 2 = 1
    )
    SELECT * FROM boxed SEMI JOIN kept USING (latitude, longitude)
    """


def filter_valid_observations(observations_sql: str) -> str:
    """Build a query for daytime observations with AOD in the valid range."""
    return f"SELECT * FROM ({observations_sql}) WHERE hour(obs_time) BETWEEN 5 AND 14 AND aod BETWEEN 1e-1 AND 3"


def _grid_day_keys(scale: int) -> str:
    return f"""round_even(latitude * {scale}, 0) / {scale} AS lat_round,
               round_even(longitude * {scale}, 0) / {scale} AS lon_round, obs_time::DATE AS obs_date"""


def aggregate_daily_aod(observations_sql: str) -> str:
    """Build a query that aggregates valid AOD observations by grid cell and day."""
    return f"""
    SELECT {_grid_day_keys(1000)}, avg(aod) AS aod_mean, max(aod) AS aod_max, stddev_samp(aod) AS aod_std,
           quantile_cont(aod, 0.75) AS aod_p75, count(*) AS aod_count, count(*) / 7 AS aod_coverage
    FROM ({filter_valid_observations(observations_sql)}) GROUP BY 1, 2, 3 HAVING count(*) >= 2
    """


def with_physics(hourly_sql: str) -> str:
    """Build a query that adds derived physical quantities to hourly weather."""
    return f"""
    SELECT *, hour(obs_time)::INT AS hour,
           CASE WHEN ulml = 0 AND vlml = 0 THEN 0 ELSE (degrees(atan2(vlml, ulml)) + 360) % 360 END AS wind_dir,
           ulml AS wind_u, vlml AS wind_v, tlml / nullif(pblh + 1, 0) AS inversion_proxy,
           pblh * speed AS vent_coeff, 1000 * qlml AS moisture
    FROM ({hourly_sql})
    """


def aggregate_daily_weather(hourly_sql: str) -> str:
    """Build a query that aggregates hourly weather by grid node and day."""
    return f"""
    SELECT {_grid_day_keys(100)}, avg(pblh) AS pblh_mean, min(pblh) AS pblh_min, max(pblh) AS pblh_max,
           avg(tlml) AS tlml_mean, max(tlml) AS tlml_max, avg(moisture) AS moisture_mean, max(moisture) AS moisture_max,
           avg(speed) AS speed_mean, min(speed) AS speed_min, coalesce(sum(prectot), 0) AS prectot_sum,
           avg(vent_coeff) AS vent_coeff_mean, min(vent_coeff) AS vent_coeff_min,
           avg(inversion_proxy) AS inversion_proxy_mean, max(inversion_proxy) AS inversion_proxy_max,
           avg(wind_dir) AS wind_dir_mean,
           avg(pblh) FILTER (hour <= 4) AS pblh_morning_mean, min(pblh) FILTER (hour <= 4) AS pblh_morning_min
    FROM ({with_physics(hourly_sql)}) GROUP BY 1, 2, 3
    """


OBSERVATIONS = nullify_non_finite(
    "(SELECT obs_time, latitude, longitude, aod FROM aod_obs)", ["aod"]
)

CLIPPED_AOD = clip_to_study_area(OBSERVATIONS)

CLIPPED_WEATHER = clip_to_study_area(HOURLY_WEATHER)

CLEAN_AOD = filter_valid_observations(OBSERVATIONS)

AOD_AT_550_NM = f"""
SELECT obs_time, latitude, longitude, aod AS aod_650, aod * pow(550 / 650, -1.2) AS aod_550
FROM ({RETRIEVALS}) WHERE aod IS NOT NULL
"""

HOURLY_PHYSICS = with_physics(HOURLY_WEATHER)

DAILY_AOD = aggregate_daily_aod(OBSERVATIONS)

DAILY_WEATHER = aggregate_daily_weather(HOURLY_WEATHER)
