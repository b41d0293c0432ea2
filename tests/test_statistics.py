"""Tests for metrics, model blending and correlations on inputs with known results."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hazegrid.operators import blend, correlation, distributions, metrics
from tests.build import collect_rows


def make_prediction_pairs(spark, **pairs_by_model):
    rows = [
        (model, float(actual), float(predicted))
        for model, pairs in pairs_by_model.items()
        for actual, predicted in pairs
    ]
    return spark.createDataFrame(rows, "model string, pm25 double, prediction double")


def test_accuracy_metrics_for_known_case_and_constant_readings(spark):
    pairs_df = make_prediction_pairs(
        spark, known=[(10, 12), (20, 18), (30, 33), (40, 36)], zeros=[(0, 1), (0, 3)]
    )
    assert collect_rows(metrics.accuracy(pairs_df, ["model"])) == [
        pytest.approx(("known", 4, 0.934, 2.75, 2.872281, 12.5, -0.25)),
        pytest.approx(("zeros", 2, None, 2.0, 5**0.5, None, 2.0)),
    ]


def test_residuals_are_readings_minus_predictions(spark):
    assert collect_rows(
        metrics.residual_summary(
            make_prediction_pairs(spark, m=[(10, 9), (10, 5)]), ["model"]
        )
    ) == [("m", 3, 2)]


def test_error_by_bin_supports_right_closed_bins_and_includes_empty_bins(spark):
    binned_df = metrics.error_by_bin(
        make_prediction_pairs(spark, m=[(0, 9), (25, 27), (26, 22)]),
        ["model"],
        [0, 25, 50, 75],
        "right",
    )
    assert collect_rows(binned_df, "band_low", "n_rows", "mae") == [
        (0, 1, 2),
        (25, 1, 4),
        (50, 0, None),
    ]


def test_equal_readings_share_a_quintile(spark):
    quintiles_df = metrics.bias_by_quantile(
        make_prediction_pairs(spark, m=[(5, 6)] * 8 + [(7, 7), (9, 5)]), ["model"]
    )
    assert collect_rows(quintiles_df, "quintile", "n_rows", "bias") == [
        (1, 8, 1),
        (5, 2, -2),
    ]


def test_histogram_and_kernel_density_skip_constant_groups(spark):
    pairs_df = make_prediction_pairs(
        spark, flat=[(1, 0), (1, 0)], lone=[(1, 0)], spread=[(0, 0), (1, 0), (4, 0)]
    )
    histogram_df = distributions.histogram(pairs_df, "pm25", ["model"], bins=2)
    assert collect_rows(histogram_df, "model", "bin_no", "n_rows") == [
        ("spread", 0, 2),
        ("spread", 1, 1),
    ]
    kde_df = distributions.kernel_density(pairs_df, "pm25", ["model"], points=3)
    assert collect_rows(kde_df, "model", "x") == [
        ("spread", 0),
        ("spread", 2),
        ("spread", 4),
    ]


def test_negative_scores_get_zero_weight_with_equal_weight_fallback():
    assert blend.weights_from_scores({"a": 0.75, "b": 0.25, "c": -3.0}) == {
        "a": 0.75,
        "b": 0.25,
        "c": 0.0,
    }
    assert blend.weights_from_scores({"a": None, "b": -1.0}) == {"a": 0.5, "b": 0.5}


@pytest.mark.parametrize(
    ("floored", "total_parts"), [(True, None), (False, None), (False, 7)]
)
def test_blend_search_matches_brute_force(spark, floored, total_parts):
    rng = np.random.default_rng(10)
    actual = rng.exponential(5, 300)
    predicted = actual[:, None] + rng.normal([-4, 2, 0], [3, 6, 9], (300, 3))
    columns = {
        "set": ["s"] * 300,
        "pm25": actual,
        **{f"pred_{name}": p for name, p in zip("abc", predicted.T)},
    }

    def compute_r2(weights):
        blended = predicted @ weights / sum(weights)
        return (
            1
            - np.mean(((np.maximum(blended, 0) if floored else blended) - actual) ** 2)
            / actual.var()
        )

    candidates = (
        weights
        for weights in product(range(6), repeat=3)
        if any(weights) and total_parts in (None, sum(weights))
    )
    best_weights = max(candidates, key=lambda weights: round(compute_r2(weights), 12))
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    result_df = blend.search_blend(
        df, "abc", ["set"], steps=5, total_parts=total_parts, floored=floored
    )
    assert collect_rows(result_df) == [
        pytest.approx(
            (
                "s",
                300,
                *np.divide(best_weights, sum(best_weights)),
                compute_r2(best_weights),
            )
        )
    ]


def test_correlations_use_complete_pairs_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "a": base,
            "offset": 1e7 + base + rng.normal(size=400),
            "flat": 0.1,
            "void": np.nan,
        }
    )
    pdf["flat_where_a_is"] = np.where(np.arange(400) < 300, 0.3, base)
    pdf.loc[300:, "a"] = np.nan
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)
    result_pdf = correlation.pairwise_correlations(df, list(pdf)).toPandas()
    matrices = result_pdf.pivot(index="column_a", columns="column_b")
    r, n = (matrices[name].loc[list(pdf), list(pdf)] for name in ("r", "n_pairs"))
    non_null = pdf.notna().astype(int)
    np.testing.assert_allclose(r, pdf.corr(), atol=1e-8)
    np.testing.assert_array_equal(n, non_null.T @ non_null)


def test_linear_fit_handles_perfect_fit_constant_feature_and_too_few_points(spark):
    rows = [
        (2.0 * n + 1, float(n), 0.1, float(n) if n < 10 else None) for n in range(12)
    ]
    df = spark.createDataFrame(
        rows, "pm25 double, exact double, flat double, few double"
    )
    assert collect_rows(correlation.linear_fit(df, ["exact", "flat", "few"])) == [
        pytest.approx(("exact", 12, 2, 1, 1, 0)),
        ("flat", 12, None, None, None, None),
    ]
