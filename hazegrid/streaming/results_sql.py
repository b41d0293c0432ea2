"""DuckDB reference queries for the expected streaming output once all input has been processed."""

from hazegrid.plans.datasets_sql import SHORT_HISTORY_COLUMNS
from hazegrid.plans.grids_sql import DAILY_AOD, DAILY_WEATHER
from hazegrid.plans.ingest_sql import RASTER_CELLS
from hazegrid.plans.inputs_sql import GROUND

UNLOGGED_RASTER_CELLS = (
    f"SELECT * FROM ({RASTER_CELLS}) WHERE path NOT IN (SELECT path FROM ingest_log)"
)

LIVE_DAILY_AOD = f"SELECT * EXCLUDE (aod_std) FROM ({DAILY_AOD})"

LIVE_DAILY_WEATHER = DAILY_WEATHER

LIVE_GROUND_LAGS = f"""
SELECT station_name, obs_date, pm25, {SHORT_HISTORY_COLUMNS}
FROM (
    SELECT * FROM ({GROUND}) WHERE station_name IS NOT NULL AND obs_date IS NOT NULL AND pm25 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_name, obs_date ORDER BY received_at DESC, pm25 DESC) = 1
)
"""
