"""DuckDB reference queries for the exploration jobs."""

from hazegrid.domain import AOD_VALUES, WEATHER_MEASURES
from hazegrid.plans.datasets_sql import LAG_TABLE, with_long_history
from hazegrid.plans.evaluation_sql import (
    histogram_query,
    kernel_density_query,
    row_counts_query,
)
from hazegrid.plans.features_sql import IS_CLOUDY, STATION_WINDOW, tier
from hazegrid.plans.inputs_sql import MASKED_PANEL, PANEL, expand_template

_MEASURES = expand_template("@", (*AOD_VALUES, *WEATHER_MEASURES))
_READINGS = f"SELECT * FROM ({PANEL}) WHERE pm25 IS NOT NULL"
_N_CLOUDY = f"count(*) FILTER {IS_CLOUDY}"


def _pearson(a: str, b: str) -> str:
    non_null = f"FILTER ({a} + {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null} < max({a}) {non_null} AND min({b}) {non_null} < max({b}) {non_null} THEN corr({a}, {b}) END"


def _box_stats(period: str) -> str:
    return f"""
    WITH fenced AS (
        SELECT {period}(obs_date)::INT AS {period}, pm25, quantile_cont(pm25, 0.25) OVER period AS q1,
               median(pm25) OVER period AS q2, quantile_cont(pm25, 0.75) OVER period AS q3,
               pm25 < q1 - 1.5 * (q3 - q1) - 1e-9 AS is_low, pm25 > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_high
        FROM ({_READINGS}) WINDOW period AS (PARTITION BY {period}(obs_date))
    )
    SELECT {period}, count(*) AS n_rows, q1, q2, q3,
           min(pm25) FILTER (NOT is_low) AS whisker_low, max(pm25) FILTER (NOT is_high) AS whisker_high,
           count(*) FILTER (is_low) AS n_low_outliers, count(*) FILTER (is_high) AS n_high_outliers
    FROM fenced GROUP BY {period}, q1, q2, q3
    """


MONTHLY_CLOUD_COVER = f"""
SELECT month(obs_date)::INT AS month, count(*) AS n_rows, count(*) FILTER (aod_mean IS NULL) AS n_missing,
       count(*) FILTER (coalesce(aod_mean, aod_max, aod_p75) IS NULL) AS n_all_missing,
       100 * n_missing / n_rows AS missing_pct
FROM ({MASKED_PANEL}) GROUP BY 1
"""

_STATION_QUALITY = f"""
SELECT station_name, count(*) AS n_rows, 100 * {_N_CLOUDY} / count(*) AS missing_pct,
       {tier(f"{_N_CLOUDY} / count(*)")} AS tier
FROM ({PANEL}) GROUP BY station_name
"""

CLOUDIEST_STATIONS = f"""
SELECT row_number() OVER (ORDER BY missing_pct DESC, station_name)::INT AS station_rank,
       station_name, n_rows, missing_pct
FROM ({_STATION_QUALITY}) QUALIFY station_rank <= 10
"""

STATION_TIERS = f"SELECT *, ['dead', 'poor', 'moderate', 'good'][tier + 1] AS tier_name FROM ({_STATION_QUALITY})"

TIER_SUMMARY = f"""
SELECT tier, ['dead', 'poor', 'moderate', 'good'][tier + 1] AS tier_name, count(*) AS n_stations,
       list(station_name ORDER BY station_name) AS station_names
FROM ({_STATION_QUALITY}) GROUP BY tier
"""

REGIONAL_TIERS = f"""
WITH monthly AS (
    SELECT 100 * {_N_CLOUDY} / count(*) AS pct FROM ({PANEL})
    WHERE contains(station_name, 'Velmorak') AND month(obs_date) NOT BETWEEN 6 AND 9 GROUP BY month(obs_date)
)
SELECT station_name, own.tier AS own_tier, contains(station_name, 'Velmorak') AS in_region, region_missing_pct,
       if(in_region AND region_missing_pct > 40, 1, own.tier) AS tier
FROM ({_STATION_QUALITY}) own, (SELECT avg(pct) AS region_missing_pct FROM monthly)
"""

AOD_CLIMATOLOGY = f"""
WITH panel AS (SELECT *, month(obs_date)::INT AS month FROM ({MASKED_PANEL})),
network AS (SELECT month, avg(aod_mean) AS everywhere FROM panel GROUP BY month)
SELECT station_name, month, count(aod_mean) AS n_valid, coalesce(avg(aod_mean), everywhere, 3e-1) AS aod_clim,
       CASE WHEN n_valid > 0 THEN 'station' WHEN everywhere IS NOT NULL THEN 'month' ELSE 'default' END AS basis,
       least(n_valid / 30, 1) AS reliability
FROM panel JOIN network USING (month) GROUP BY station_name, month, everywhere
"""

_RANKED_STATIONS = f"""
SELECT row_number() OVER (ORDER BY round(avg(pm25), 9) DESC, station_name) AS station_rank, station_name,
       station_name[:14] AS label, count(pm25) AS n_readings, avg(pm25) AS pm25_mean, stddev_samp(pm25) AS pm25_std,
       median(pm25) AS pm25_median, avg(aod_mean) AS aod_mean, avg(speed_mean) AS speed_mean
FROM ({MASKED_PANEL}) GROUP BY station_name HAVING count(pm25) > 0
"""

MOST_POLLUTED_STATIONS = f"""
SELECT * REPLACE (station_rank::INT AS station_rank) FROM ({_RANKED_STATIONS}) WHERE station_rank <= 20
"""

STATION_RANKING = f"""
SELECT station_name, pm25_mean, pm25_std, pm25_median, station_rank,
       CASE WHEN station_rank <= count(*) OVER () // 3 THEN 'high'
            WHEN station_rank <= 2 * count(*) OVER () // 3 THEN 'middle' ELSE 'low' END AS band
FROM ({_RANKED_STATIONS})
"""

PM25_BY_STAGNATION = f"""
SELECT coalesce(air, 'all') AS group_name, count(*) AS n_rows, avg(pm25) AS pm25_mean, stddev_samp(pm25) AS pm25_std,
       min(pm25) AS pm25_min, quantile_cont(pm25, 0.25) AS pm25_p25, median(pm25) AS pm25_median,
       quantile_cont(pm25, 0.75) AS pm25_p75, max(pm25) AS pm25_max
FROM (SELECT pm25, if(speed_mean < 2 AND pblh_min < 500, 'stagnant', 'other') AS air FROM ({_READINGS}))
GROUP BY ROLLUP (air) HAVING count(*) > 0
"""

_CLAMPED = """
if(@ IS NULL, NULL, least(greatest(@, quantile_cont(@, 0.01) OVER ()), quantile_cont(@, 0.99) OVER ())) AS @
"""

WINSORIZED_WEATHER = f"""
SELECT station_name, obs_date,
       {expand_template(_CLAMPED, ("pblh_morning_min", "speed_mean", "vent_coeff_mean", "inversion_proxy_max", "prectot_sum"))}
FROM ({PANEL})
"""

# The p-value uses the finite series for Student's t-distribution with integer degrees of freedom.
LINEAR_FITS = f"""
WITH lines AS (
    SELECT feature, count(*) AS n_pairs, if(min(x) < max(x), regr_slope(pm25, x), NULL) AS slope,
           if(min(x) < max(x), regr_intercept(pm25, x), NULL) AS intercept, {_pearson("x", "pm25")} AS r
    FROM ({MASKED_PANEL}) UNPIVOT (x FOR feature IN ({_MEASURES}))
    WHERE pm25 IS NOT NULL GROUP BY feature HAVING count(*) >= 11
), terms AS (
    SELECT *, product(if(k < 2, 1, (k - 1) / k)) OVER (PARTITION BY feature ORDER BY k) * pow(1 - r * r, k / 2) AS term
    FROM (SELECT *, unnest(range(n_pairs % 2, n_pairs - 3, 2)) AS k FROM lines)
)
SELECT feature, n_pairs, slope, intercept, r,
       abs(1 - if(n_pairs % 2 = 0, abs(r) * sum(term), 2 / pi() * (asin(abs(r)) + abs(r) * sum(term)))) AS p_value
FROM terms GROUP BY feature, n_pairs, slope, intercept, r
"""

CORRELATION_MATRIX = f"""
WITH panel AS ({MASKED_PANEL}), dense AS (
    SELECT station_name, obs_date, name, x FROM panel UNPIVOT (x FOR name IN (pm25, {_MEASURES}))
    QUALIFY 10 * count(*) OVER (PARTITION BY name) > 4 * (SELECT count(*) FROM panel)
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, {_pearson("a.x", "b.x")} AS r
    FROM dense a JOIN dense b USING (station_name, obs_date) GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, r
FROM (SELECT DISTINCT name AS column_a FROM dense) CROSS JOIN (SELECT DISTINCT name AS column_b FROM dense)
LEFT JOIN pairs USING (column_a, column_b)
"""

TOP_CORRELATED_FEATURES = f"""
WITH train AS (
    SELECT pm25, COLUMNS(* EXCLUDE (station_name, obs_date, pm25, latitude, longitude, month))::DOUBLE
    FROM ({LAG_TABLE}) WHERE obs_date < DATE '2024-07-01'
), correlations AS (
    SELECT feature, {_pearson("x", "pm25")} AS r
    FROM (UNPIVOT train ON COLUMNS(* EXCLUDE (pm25)) INTO NAME feature VALUE x) GROUP BY feature
)
SELECT row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature)::INT AS feature_rank, feature, r
FROM correlations WHERE r IS NOT NULL QUALIFY feature_rank <= 25
"""

AUTOCORRELATIONS = f"""
SELECT feature, count(x) AS n_pairs, {_pearson("x", "pm25")} AS r
FROM ({with_long_history(_READINGS)}) UNPIVOT INCLUDE NULLS (x FOR feature IN (
    {expand_template("pm25_lag@", (1, 2, 3, 7, 14))}, {expand_template("pm25_roll@", (3, 7, 14, 30))}, pm25_ewm7, pm25_ewm14))
GROUP BY feature
"""

MONTHLY_BOX_STATS = _box_stats("month")

YEARLY_BOX_STATS = _box_stats("year")

_READINGS_BY_SEASON = f"""
SELECT pm25, CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'winter' WHEN month(obs_date) <= 5 THEN 'pre_monsoon'
                  WHEN month(obs_date) <= 9 THEN 'monsoon' ELSE 'post_monsoon' END AS season
FROM ({_READINGS})
"""

SEASONAL_PM25_DENSITY = kernel_density_query(_READINGS_BY_SEASON, "pm25", "season")

_POPULATIONS = f"""
WITH days AS (
    SELECT pm25, aod_mean, coalesce(speed_mean < 2 AND pblh_min < 500, false) AS is_stagnant,
           coalesce(lag(prectot_sum) OVER ({STATION_WINDOW}), 0) > 0.5 AS has_rained,
           pm25 BETWEEN quantile_cont(pm25, 0.005) OVER () - 1e-11
                    AND quantile_cont(pm25, 0.995) OVER () + 1e-11 AS is_kept
    FROM ({PANEL})
)
UNPIVOT (
    SELECT pm25, if(is_kept, pm25, NULL) AS pm25_trimmed,
           if(is_stagnant, pm25, NULL) AS pm25_stagnant, if(is_stagnant, NULL, pm25) AS pm25_ventilated,
           if(has_rained, pm25, NULL) AS pm25_after_rain, if(has_rained, NULL, pm25) AS pm25_after_dry_day,
           if(aod_mean > 0, aod_mean, NULL) AS aod_clear
    FROM days
) ON COLUMNS(*) INTO NAME population VALUE value
"""

PANEL_HISTOGRAMS = histogram_query(_POPULATIONS, "value", "population", 80)

HEXBIN_COUNTS = f"""
WITH scaled AS (
    SELECT feature, 35 * (v - min(v) OVER f) / nullif(max(v) OVER f - min(v) OVER f, 0) AS x,
           20 * (pm25 - min(pm25) OVER f) / nullif(max(pm25) OVER f - min(pm25) OVER f, 0) AS y
    FROM ({_READINGS}) UNPIVOT (v FOR feature IN (speed_mean, tlml_mean, tlml_max, moisture_max))
    WINDOW f AS (PARTITION BY feature)
), centres AS (
    SELECT *, round_even(x, 0) AS xa, round_even(y, 0) AS ya,
           least(floor(x), 34) + 0.5 AS xb, least(floor(y), 19) + 0.5 AS yb,
           pow(x - xa, 2) + 3 * pow(y - ya, 2) < pow(x - xb, 2) + 3 * pow(y - yb, 2) AS is_a
    FROM scaled WHERE x + y IS NOT NULL
)
SELECT feature, (2 * if(is_a, xa, xb))::INT AS hex_x, (2 * if(is_a, ya, yb))::INT AS hex_y, count(*) AS n_rows
FROM centres GROUP BY 1, 2, 3
"""

RAIN_WASHOUT_MEDIANS = f"""
WITH rained AS (
    SELECT pm25, round(sum(coalesce(prectot_sum, 0)) OVER ({STATION_WINDOW} ROWS 2 PRECEDING), 6) AS rain FROM ({PANEL})
), bins(bin_no, rain_low, rain_high) AS (
    VALUES (1, 0e0, 5e-1), (2, 5e-1, 2), (3, 2, 5), (4, 5, 10), (5, 10, 50), (6, 50, 200)
)
SELECT bin_no, rain_low, rain_high, count(*) AS n_rows, median(pm25) AS pm25_median
FROM rained JOIN bins ON rain > rain_low AND rain <= rain_high WHERE pm25 IS NOT NULL GROUP BY 1, 2, 3
"""

EXPLORATION_REPORT_SIZES = row_counts_query(
    linear_fits=LINEAR_FITS,
    correlation_matrix=CORRELATION_MATRIX,
    top_correlated_features=TOP_CORRELATED_FEATURES,
    autocorrelation_profile=AUTOCORRELATIONS,
    monthly_box_stats=MONTHLY_BOX_STATS,
    hexbin_counts=HEXBIN_COUNTS,
    rain_washout_medians=RAIN_WASHOUT_MEDIANS,
    aod_missing_by_month=MONTHLY_CLOUD_COVER,
    quality_tier_summary=TIER_SUMMARY,
    top_polluted_stations=MOST_POLLUTED_STATIONS,
    rank_stations=STATION_RANKING,
    describe_pm25_by_stagnation=PM25_BY_STAGNATION,
)
