"""DuckDB reference queries for the evaluation and blending jobs."""

from hazegrid.plans.inputs_sql import PREDICTIONS, expand_template
from hazegrid.sources.schemas import LOGGED_MODELS

_ALL_MODELS = expand_template(
    f"SELECT *, '@' AS model, pred_@ AS prediction FROM ({PREDICTIONS})",
    LOGGED_MODELS,
    " UNION ALL ",
)
_PAIRS = (
    f"SELECT * FROM ({_ALL_MODELS}) WHERE pm25 IS NOT NULL AND prediction IS NOT NULL"
)
_TEST_PAIRS = (
    f"SELECT *, pm25 - prediction AS residual FROM ({_PAIRS}) WHERE split_name = 'test'"
)
_PER_MODEL = "PARTITION BY feature_set, model"


def _r2_expr(prediction: str) -> str:
    return f"CASE WHEN min(pm25) < max(pm25) THEN 1 - sum(pow({prediction} - pm25, 2)) / (count(*) * var_pop(pm25)) END"


def _metrics_query(prediction: str) -> str:
    return f"""
    SELECT feature_set, model, split_name, count(*) AS n_rows, {_r2_expr(prediction)} AS r2,
           avg(abs({prediction} - pm25)) AS mae, sqrt(avg(pow({prediction} - pm25, 2))) AS rmse,
           100 * avg(abs(({prediction} - pm25) / nullif(pm25, 0))) AS mape, avg({prediction} - pm25) AS bias
    FROM ({_PAIRS}) GROUP BY feature_set, model, split_name
    """


def histogram_query(query: str, column: str, keys: str, n_bins: int) -> str:
    """Build a query for the histogram of ``column`` over its range in each group."""
    return f"""
    WITH ranged AS (
        SELECT *, min({column}) OVER own AS lo, max({column}) OVER own AS hi
        FROM ({query}) WINDOW own AS (PARTITION BY {keys})
    )
    SELECT {keys}, bin::INT AS bin_no, lo + bin * (hi - lo) / {n_bins} AS bin_low,
           count(*) FILTER (least(floor({n_bins} * ({column} - lo) / (hi - lo)), {n_bins - 1}) = bin) AS n_rows,
           n_rows / (count(*) * (hi - lo) / {n_bins}) AS density,
           avg({column}) AS {column}_mean, stddev_pop({column}) AS {column}_std
    FROM ranged, range({n_bins}) bins(bin) WHERE lo < hi GROUP BY {keys}, bin, lo, hi
    """


def kernel_density_query(query: str, column: str, keys: str) -> str:
    """Build a query for the per-group kernel density of ``column`` at 300 points, using every point-value pair."""
    return f"""
    WITH observed AS ({query}), points AS (
        SELECT {keys}, unnest(range(300))::INT AS point_no, min({column}) AS lo, max({column}) AS hi,
               stddev_samp({column}) * pow(count(*), -0.2) AS h
        FROM observed GROUP BY {keys} HAVING lo < hi
    )
    SELECT {keys}, point_no, x, avg(exp(-pow((x - {column}) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, lo + point_no * (hi - lo) / 299 AS x FROM points) JOIN observed USING ({keys})
    GROUP BY {keys}, point_no, x
    """


def row_counts_query(**queries: str) -> str:
    """Build a query that returns the name and row count of each named query."""
    counts = (
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
        for name, query in queries.items()
    )
    return " UNION ALL ".join(counts)


REGRESSION_METRICS = _metrics_query("prediction")

OVERFIT_GAPS = f"""
WITH metrics AS ({_metrics_query("greatest(prediction, 0)")})
SELECT feature_set, model, train.r2 AS r2_train, test.r2 AS r2_test, train.r2 - test.r2 AS r2_gap,
       test.mae - train.mae AS mae_gap, test.rmse - train.rmse AS rmse_gap,
       CASE WHEN r2_gap >= 0.2 THEN 'OVERFIT' WHEN r2_gap >= 0.1 THEN 'WARNING' WHEN r2_gap < 0.1 THEN 'OK' END
           AS status
FROM metrics train JOIN metrics test USING (feature_set, model)
WHERE train.split_name = 'train' AND test.split_name = 'test'
"""

SLICED_R2 = f"""
WITH pairs AS ({_TEST_PAIRS}), slices AS (
    SELECT *, 'season' AS slice_kind,
           ['winter', 'pre_monsoon', 'monsoon', 'post_monsoon'][month(obs_date) % 12 // 3 + 1] AS slice_name
    FROM pairs
    UNION ALL SELECT *, 'sky', if(coalesce(aod_mean, -1) = -1, 'cloud', 'clear') FROM pairs
)
SELECT feature_set, model, slice_kind, slice_name, count(*) AS n_rows, {_r2_expr("prediction")} AS r2
FROM slices GROUP BY 1, 2, 3, 4 HAVING count(*) > 30
"""

QUINTILE_BIAS = f"""
SELECT feature_set, model, (1 + len([edge FOR edge IN edges IF edge < pm25 - 1e-11]))::INT AS quintile,
       count(*) AS n_rows, min(pm25) AS pm25_min, max(pm25) AS pm25_max, avg(prediction - pm25) AS bias
FROM (SELECT *, quantile_cont(pm25, [0.2, 0.4, 0.6, 0.8]) OVER ({_PER_MODEL}) AS edges FROM ({_TEST_PAIRS}))
GROUP BY 1, 2, 3
"""

BAND_ERRORS = f"""
SELECT feature_set, model, band_low, band_high, count(*) FILTER (pm25 >= band_low AND pm25 < band_high) AS n_rows,
       avg(abs(residual)) FILTER (pm25 >= band_low AND pm25 < band_high) AS mae
FROM ({_TEST_PAIRS}),
     (VALUES (0, 30), (30, 60), (60, 100), (100, 150), (150, 200), (200, 300), (300, 600)) bands(band_low, band_high)
GROUP BY 1, 2, 3, 4
"""

FEATURE_SET_CHANGES = f"""
WITH metrics AS (SELECT * FROM ({REGRESSION_METRICS}) WHERE split_name = 'test')
SELECT model, {expand_template("a.@ AS @_no_lags, b.@ AS @_with_lags, b.@ - a.@ AS @_change", ("r2", "mae", "rmse"))}
FROM metrics a JOIN metrics b USING (model) WHERE a.feature_set = 'no_lags' AND b.feature_set = 'with_lags'
"""

_SCALED = "(@ - min(@) OVER models) / (max(@) OVER models - min(@) OVER models + 1e-9) AS @_score"

SCORECARD = f"""
SELECT feature_set, model, {expand_template(_SCALED, ["r2"])}, {expand_template(f"1 - {_SCALED}", ("mae", "rmse", "mape"))},
       row_number() OVER (models ORDER BY mae, model) = 1 AS is_best
FROM ({REGRESSION_METRICS}) WHERE split_name = 'test' WINDOW models AS (PARTITION BY feature_set)
"""

DAILY_MEANS = f"""
SELECT feature_set, model, obs_date, count(*) AS n_rows, avg(pm25) AS actual_mean, avg(prediction) AS predicted_mean,
       predicted_mean - actual_mean AS difference
FROM ({_TEST_PAIRS}) GROUP BY 1, 2, 3
"""

RESIDUAL_HISTOGRAM = histogram_query(_TEST_PAIRS, "residual", "feature_set, model", 60)

RESIDUAL_DENSITY = kernel_density_query(_TEST_PAIRS, "residual", "feature_set, model")

SMOOTHED_RESIDUALS = f"""
SELECT feature_set, model, station_name, obs_date, prediction, residual,
       avg(residual) OVER ({_PER_MODEL} ORDER BY prediction, obs_date, station_name
                           ROWS BETWEEN k // 2 PRECEDING AND (k - 1) // 2 FOLLOWING) AS smoothed
FROM (SELECT *, greatest(count(*) OVER ({_PER_MODEL}) // 30, 10) AS k FROM ({_TEST_PAIRS}))
"""

CALIBRATION_LINES = f"""
SELECT feature_set, model, count(*) AS n_pairs, regr_slope(prediction, pm25) AS slope,
       regr_intercept(prediction, pm25) AS intercept, corr(prediction, pm25) AS r
FROM ({_TEST_PAIRS}) GROUP BY feature_set, model
"""

EVALUATION_REPORT_SIZES = row_counts_query(
    regression_metrics=REGRESSION_METRICS,
    overfit_report=OVERFIT_GAPS,
    sliced_r2=SLICED_R2,
    bias_by_quintile=QUINTILE_BIAS,
    error_by_band=BAND_ERRORS,
    compare_feature_sets=FEATURE_SET_CHANGES,
    model_scorecard=SCORECARD,
    daily_actual_vs_predicted=DAILY_MEANS,
    residual_histogram=RESIDUAL_HISTOGRAM,
    residual_density=RESIDUAL_DENSITY,
    smoothed_residuals=SMOOTHED_RESIDUALS,
)

_VALIDATION = f"""
SELECT * FROM ({PREDICTIONS}) WHERE split_name = 'val' AND pm25 + {expand_template("pred_@", LOGGED_MODELS, " + ")} IS NOT NULL
"""
_BLEND = expand_template("weight_@ * pred_@", LOGGED_MODELS, " + ")
_TOTAL = expand_template("@", LOGGED_MODELS, " + ")

R2_WEIGHTED_BLEND = f"""
WITH scores AS (
    SELECT feature_set, {expand_template(f"greatest(coalesce({_r2_expr('pred_@')}, 0), 0) AS @", LOGGED_MODELS)}
    FROM ({_VALIDATION}) GROUP BY feature_set
)
SELECT feature_set, station_name, obs_date, pm25,
       {expand_template(f"coalesce(@ / nullif({_TOTAL}, 0), 0.25) AS weight_@", LOGGED_MODELS)}, {_BLEND} AS pred_ensemble
FROM ({PREDICTIONS}) LEFT JOIN scores USING (feature_set) WHERE split_name = 'test'
"""

SLICED_BLEND_ACCURACY = f"""
WITH scores AS (
    SELECT feature_set, {expand_template(f"greatest(coalesce({_r2_expr('pred_@')}, 0), 0) AS @", LOGGED_MODELS)}
    FROM ({_VALIDATION}) GROUP BY feature_set
), pairs AS (
    SELECT *, {expand_template(f"coalesce(@ / nullif({_TOTAL}, 0), 0.25) AS weight_@", LOGGED_MODELS)}, {_BLEND} AS blend
    FROM ({PREDICTIONS}) LEFT JOIN scores USING (feature_set) WHERE pm25 + blend IS NOT NULL
), test AS (
    SELECT *, quantile_cont(pm25, [0.2, 0.4, 0.6, 0.8]) OVER (PARTITION BY feature_set) AS edges
    FROM pairs WHERE split_name = 'test'
), slices AS (
    SELECT *, NULL AS edges, 'split' AS slice_kind, split_name AS slice_name FROM pairs
    UNION ALL SELECT *, 'day', obs_date::VARCHAR FROM test
    UNION ALL SELECT *, 'season', ['winter', 'pre_monsoon', 'monsoon', 'post_monsoon'][month(obs_date) % 12 // 3 + 1]
    FROM test
    UNION ALL SELECT *, 'sky', if(coalesce(aod_mean, -1) = -1, 'cloud', 'clear') FROM test
    UNION ALL SELECT *, 'quintile', (1 + len([edge FOR edge IN edges IF edge < pm25 - 1e-11]))::VARCHAR FROM test
    UNION ALL SELECT test.*, 'band', low || '-' || high
    FROM test, (VALUES (0, 25), (25, 50), (50, 75), (75, 100), (100, 150), (150, 200), (200, 600)) bands(low, high)
    WHERE pm25 > low AND pm25 <= high
), figures AS (
    SELECT feature_set, slice_kind, slice_name, count(*) AS n_rows, avg(pm25) AS actual_mean,
           avg(blend) AS predicted_mean, {_r2_expr("blend")} AS r2, avg(abs(blend - pm25)) AS mae,
           sqrt(avg(pow(blend - pm25, 2))) AS rmse, avg(blend - pm25) AS bias
    FROM slices GROUP BY 1, 2, 3 HAVING count(*) > 30 OR slice_kind NOT IN ('season', 'sky')
)
SELECT own.*, train.r2 - own.r2 > 0.08 AS r2_flag,
       abs(own.mae - train.mae) > 5 OR abs(own.rmse - train.rmse) > 5 AS error_flag
FROM figures own LEFT JOIN figures train
  ON own.feature_set = train.feature_set AND own.slice_name = 'test' AND train.slice_name = 'train'
"""

BEST_BLEND_WEIGHTS = f"""
WITH candidates AS (
    SELECT *, {expand_template(f"@ / ({_TOTAL}) AS weight_@", LOGGED_MODELS)}
    FROM {expand_template("range(11) parts_@(@)", LOGGED_MODELS)} WHERE {_TOTAL} > 0
), scored AS (
    SELECT feature_set, candidates.*, count(*) AS n_rows, {_r2_expr(f"greatest({_BLEND}, 0)")} AS val_r2
    FROM ({_VALIDATION}), candidates GROUP BY ALL
), best AS (
    SELECT * FROM scored QUALIFY val_r2 >= max(val_r2) OVER (PARTITION BY feature_set) - 1e-12
)
SELECT feature_set, n_rows, {expand_template("weight_@", LOGGED_MODELS)}, val_r2 FROM best
QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY {expand_template("@", LOGGED_MODELS)}) = 1
"""
