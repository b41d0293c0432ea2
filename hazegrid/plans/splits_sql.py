"""DuckDB reference queries for the dataset splitting jobs."""

from hazegrid.domain import AOD_VALUES, WEATHER_MEASURES
from hazegrid.plans.features_sql import STATION_WINDOW
from hazegrid.plans.inputs_sql import MASKED_PANEL, expand_template

_TIME_ORDERED_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY obs_date, station_name) - 1 AS row_no, count(*) OVER () AS n
FROM ({MASKED_PANEL}) WHERE pm25 IS NOT NULL
"""

DATE_SPLIT_SUMMARY = f"""
SELECT if(obs_date < DATE '2024-07-01', 'train', 'test') AS split_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date, avg(pm25) AS pm25_mean, stddev_samp(pm25) AS pm25_std
FROM ({MASKED_PANEL}) WHERE pm25 IS NOT NULL GROUP BY 1
"""

FRACTION_SPLIT = f"""
SELECT station_name, obs_date, row_no,
       CASE WHEN row_no < 6 * n // 10 THEN 'train' WHEN row_no < 8 * n // 10 THEN 'val' ELSE 'test' END AS split_name
FROM ({_TIME_ORDERED_ROWS})
"""

EXPANDING_FOLDS = f"""
SELECT fold::INT AS fold, station_name, obs_date, if(row_no < n - (5 - fold) * (n // 6), 'train', 'test') AS split_name
FROM ({_TIME_ORDERED_ROWS}), range(5) folds(fold) WHERE n >= 6 AND row_no < n - (4 - fold) * (n // 6)
"""

IMPUTED_WITH_TRAIN_MEDIANS = f"""
SELECT station_name, obs_date, is_train,
       {expand_template("coalesce(@, median(if(is_train, @, NULL)) OVER ()) AS @", (*AOD_VALUES, *WEATHER_MEASURES))}
FROM (SELECT *, row_no < 6 * n // 10 AS is_train FROM ({_TIME_ORDERED_ROWS}))
"""

REPEATED_READINGS = f"""
SELECT station_name, count(*) AS n_rows, count(*) FILTER (pm25 = previous) AS n_equal,
       n_equal / nullif(n_rows - 1, 0) AS equal_share
FROM (SELECT *, lag(pm25) OVER ({STATION_WINDOW}) AS previous FROM ({MASKED_PANEL}) WHERE pm25 IS NOT NULL)
GROUP BY station_name
"""
