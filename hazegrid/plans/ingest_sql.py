"""DuckDB reference queries for the ingestion jobs."""

from hazegrid.domain import MET_VARIABLES
from hazegrid.plans.inputs_sql import expand_template

_VALID_RASTERS = """
WITH named AS (
    SELECT *, string_split(string_split(path, '/')[-1], '_') AS fields FROM aod_granules WHERE ends_with(path, '.h5')
)
SELECT *, try_strptime(fields[2] || ' ' || fields[3][:2] || ':' || fields[3][3:], '%d%b%Y %H:%M') AS obs_time
FROM named
WHERE regexp_full_match(fields[2], '[0-9]{2}[A-Za-z]{3}[0-9]{4}') AND regexp_full_match(fields[3], '[0-9]{4}')
  AND len(aod) = len(latitude) * len(longitude) AND obs_time IS NOT NULL
"""

RASTER_CELLS = f"""
WITH cells AS (
    SELECT path, obs_time,
           unnest([latitude[p // len(longitude) + 1] FOR p IN range(len(aod))]) AS lat,
           unnest([longitude[p % len(longitude) + 1] FOR p IN range(len(aod))]) AS lon,
           unnest(aod)::DOUBLE AS stored
    FROM ({_VALID_RASTERS})
)
SELECT path, obs_time, lat AS latitude, lon AS longitude,
       CASE WHEN isfinite(stored) AND stored <> -999 THEN stored END AS aod
FROM cells WHERE lat BETWEEN 6 AND 38 AND lon BETWEEN 68 AND 98
"""

_VALID_CUBES = f"""
SELECT *, try_strptime(trim(string_split(time_units, 'since ')[-1]), '%Y-%m-%d %H:%M:%S') AS origin,
       len(time_offsets) * len(lat) * len(lon) AS n
FROM met_granules
WHERE ends_with(path, '.nc4') AND contains(time_units, 'since ') AND origin IS NOT NULL
  AND {expand_template("len([x FOR x IN @ IF isfinite(x)]) = len(@)", ("time_offsets", "lat", "lon"), " AND ")}
  AND {expand_template("coalesce(len(@), n) = n", MET_VARIABLES, " AND ")}
"""

CUBE_CELLS = f"""
WITH cells AS (SELECT *, unnest(range(n)) AS p FROM ({_VALID_CUBES}))
SELECT path, origin + to_minutes(trunc(time_offsets[p // (len(lat) * len(lon)) + 1])::BIGINT) AS obs_time,
       lat[p // len(lon) % len(lat) + 1] AS latitude, lon[p % len(lon) + 1] AS longitude,
       {expand_template("CASE WHEN isfinite(@[p + 1]) THEN @[p + 1]::DOUBLE END AS @", MET_VARIABLES)}
FROM cells
"""


def _field_by_alias(*aliases: str) -> str:
    return f"""fields[coalesce({expand_template("list_position(header, '@')", aliases)})]"""


_PARSE_NUMBER = (
    "CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
    "AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END AS @"
)

UPLOADED_READINGS = f"""
WITH split AS (
    SELECT path, string_split(replace(ltrim(content, chr(65279)), chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM ground_files
), lines AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), records AS (
    SELECT path, line_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
), texts AS (
    SELECT path,
           {_field_by_alias("station_name", "station", "stationid", "station_id", "site")} AS station_name,
           {_field_by_alias("date", "datetime", "timestamp", "time", "day")}[:10] AS day,
           {_field_by_alias("latitude", "lat")} AS latitude,
           {_field_by_alias("longitude", "lon", "lng")} AS longitude,
           {_field_by_alias("pm25")} AS pm25
    FROM records JOIN (SELECT path, [lower(f) FOR f IN fields] AS header FROM records WHERE line_no = 1) USING (path)
    WHERE line_no > 1 AND len(fields) = len(header)
), typed AS (
    SELECT path, station_name,
           CASE WHEN strftime(try_cast(day AS DATE), '%Y-%m-%d') = day THEN try_cast(day AS DATE) END AS obs_date,
           {expand_template(_PARSE_NUMBER, ("latitude", "longitude", "pm25"))}
    FROM texts
)
SELECT * FROM typed
WHERE station_name <> '' AND obs_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

FILE_INVENTORY = """
WITH parts AS (
    SELECT string_split(path, '/') AS steps, string_split(steps[-1], '.') AS name, arrived_at,
           coalesce(octet_length(content), 0) AS n_bytes
    FROM raster_files
)
SELECT coalesce(array_to_string(steps[:-2], '/'), '') AS folder, if(len(name) > 1, name[-1], '') AS extension,
       count(*) AS n_files, count(*) FILTER (n_bytes = 0) AS n_empty, sum(n_bytes)::BIGINT AS total_bytes,
       max(arrived_at) AS last_arrival
FROM parts GROUP BY ALL
"""

NEW_GRANULES = """
SELECT path, arrived_at FROM aod_granules WHERE ends_with(path, '.h5') AND path NOT IN (SELECT path FROM ingest_log)
"""


def _audit_query(
    source_name: str,
    files_table: str,
    status: str,
    rows_sql: str,
    value_col: str,
    date_col: str,
) -> str:
    return f"""
    SELECT '{source_name}' AS source_name, path, any_value(status) AS status, count({date_col}) AS n_rows,
           count({date_col}) - count({value_col}) AS n_missing, min({date_col})::DATE AS first_date, max({date_col})::DATE AS last_date
    FROM (SELECT path, {status} AS status FROM {files_table}) LEFT JOIN ({rows_sql}) USING (path) GROUP BY path
    """


_RASTER_STATUS = f"""
CASE WHEN NOT ends_with(path, '.h5') THEN 'ignored' WHEN path IN (SELECT path FROM ingest_log) THEN 'skipped'
     WHEN path IN (SELECT path FROM ({_VALID_RASTERS})) THEN 'loaded' ELSE 'quarantined' END
"""

_CUBE_STATUS = f"""
CASE WHEN NOT ends_with(path, '.nc4') THEN 'ignored'
     WHEN path IN (SELECT path FROM ({_VALID_CUBES})) THEN 'loaded' ELSE 'quarantined' END
"""

_NEW_CELLS = f"FROM ({RASTER_CELLS}) ANTI JOIN ingest_log USING (path)"

DELIVERY_AUDIT = f"""
{_audit_query("aod", "aod_granules", _RASTER_STATUS, _NEW_CELLS, "aod", "obs_time")}
UNION ALL {_audit_query("met", "met_granules", _CUBE_STATUS, CUBE_CELLS, "pblh", "obs_time")}
UNION ALL {_audit_query("ground", "ground_files", "'loaded'", UPLOADED_READINGS, "pm25", "obs_date")}
"""
