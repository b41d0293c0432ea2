"""DuckDB reference queries for the archive jobs."""

from hazegrid.domain import MET_VARIABLES, POSITION
from hazegrid.plans.ingest_sql import CUBE_CELLS, RASTER_CELLS, UPLOADED_READINGS
from hazegrid.plans.inputs_sql import (
    GROUND,
    HOURLY_WEATHER,
    RETRIEVALS,
    expand_template,
)

MERGED_AOD_ARCHIVE = f"""
WITH winners AS (
    SELECT c.obs_time, c.latitude, c.longitude, c.aod, c.path
    FROM ({RASTER_CELLS}) c JOIN aod_granules g USING (path)
    QUALIFY row_number() OVER (
        PARTITION BY c.obs_time, round_even(c.latitude * 1000, 0), round_even(c.longitude * 1000, 0)
        ORDER BY g.arrived_at DESC, c.path DESC, c.aod DESC NULLS LAST, c.latitude DESC, c.longitude DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT a.obs_time, a.latitude, a.longitude, a.aod, NULL
FROM ({RETRIEVALS}) a ANTI JOIN winners w
  ON a.obs_time = w.obs_time
 AND round_even(a.latitude * 1000, 0) = round_even(w.latitude * 1000, 0)
 AND round_even(a.longitude * 1000, 0) = round_even(w.longitude * 1000, 0)
"""

MERGED_MET_ARCHIVE = f"""
WITH winners AS (
    SELECT c.* EXCLUDE (path), c.path FROM ({CUBE_CELLS}) c JOIN met_granules g USING (path)
    QUALIFY row_number() OVER (
        PARTITION BY c.obs_time, round_even(c.latitude * 100, 0), round_even(c.longitude * 100, 0)
        ORDER BY g.arrived_at DESC, c.path DESC, {expand_template("c.@ DESC NULLS LAST", (*POSITION, *MET_VARIABLES))}) = 1
)
SELECT * FROM winners
UNION ALL
SELECT a.*, NULL FROM ({HOURLY_WEATHER}) a ANTI JOIN winners w
  ON a.obs_time = w.obs_time AND {expand_template("round_even(a.@ * 100, 0) = round_even(w.@ * 100, 0)", POSITION, " AND ")}
"""

LATEST_READINGS = f"""
WITH candidates AS (
    SELECT * FROM ({GROUND}) WHERE station_name IS NOT NULL AND obs_date IS NOT NULL
    UNION ALL BY NAME
    SELECT u.* EXCLUDE (path), f.arrived_at AS received_at FROM ({UPLOADED_READINGS}) u JOIN ground_files f USING (path)
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY station_name, obs_date
    ORDER BY received_at DESC, pm25 DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
"""

GEOLOCATED_READINGS = f"""
SELECT * FROM ({GROUND}) WHERE station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

STATION_LOCATIONS = f"""
SELECT station_name, latitude, longitude FROM ({GEOLOCATED_READINGS}) WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY obs_date, latitude, longitude) = 1
"""

STATION_CATALOG = f"""
SELECT DISTINCT station_name, latitude, longitude, placed.station_name IS NOT NULL AS is_primary
FROM ({GEOLOCATED_READINGS}) LEFT JOIN ({STATION_LOCATIONS}) placed USING (station_name, latitude, longitude)
"""
