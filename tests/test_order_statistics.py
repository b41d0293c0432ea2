"""Tests for quantiles, row numbering and moving means, checked against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit

from hazegrid.operators import ordering, quantiles, splits
from hazegrid.operators.outliers import trim_quantiles
from hazegrid.plans import exploration, profiling
from hazegrid.plans.inputs_sql import PANEL, RETRIEVALS
from tests.build import (
    collect_column,
    day,
    append_input_file,
    get_physical_plan,
    collect_rows,
    read_input_table,
)
from tests.compare import run_sql

QUANTILES = {"least": 0.0, "low": 0.005, "median": 0.5, "upper": 0.75, "greatest": 1.0}


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(5)
    return {
        "wide": rng.normal(0, 1, 400) * 10.0 ** rng.integers(-200, 200, 400),
        "crowded": 1000 + rng.integers(0, 10**6, 3000) * 1e-12,
        "clusters": np.concatenate([1 + np.arange(300) * 2.0**-52, [1.005]]),
        "tied": np.concatenate([np.zeros(500), rng.normal(0, 1, 100)]),
        "single": np.array([-7.5]),
        None: np.array([1.0, 2.0, 4.0, 10.0]),
    }


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    "operator", [quantiles.exact_quantiles, quantiles.small_group_quantiles]
)
def test_quantiles_are_exact_for_any_distribution(spark, request, operator, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    groups = make_edge_case_groups()
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = spark.createDataFrame(
        [*rows, ("tied", None), ("void", None)], "name string, x double"
    )
    result = {
        row[0]: row[1:]
        for row in operator(
            df, "x", QUANTILES, ["name"], [count("x").alias("n")]
        ).collect()
    }
    assert result.pop("void") == (0, *[None] * len(QUANTILES))
    for name, values in groups.items():
        expected = (len(values), *np.quantile(values, list(QUANTILES.values())))
        assert result[name] == pytest.approx(
            expected, rel=1e-12 if name == "wide" else 4e-16, abs=0
        )


@pytest.mark.parametrize("rows_per_task", [6, 2000])
def test_column_quantiles_are_exact_without_unpivoting(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(quantiles.skew, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(
        quantiles,
        "to_long",
        lambda *_: pytest.fail("the rows were multiplied by the columns"),
    )
    columns = {
        str(name): values.tolist() for name, values in make_edge_case_groups().items()
    }
    columns |= {"whole": [3, -1, 2, 2], "zeros": [-0.0, 0.0, -5e-324]}
    table = pa.table(
        {
            name: values + [None] * (3000 - len(values))
            for name, values in columns.items()
        }
    )
    df = (
        spark.createDataFrame(table)
        .withColumn("void", lit(None).cast("double"))
        .repartition(3)
    )
    result = quantiles.column_quantiles(df, df.columns, list(QUANTILES.values()))
    assert result.pop("void") == (None,) * len(QUANTILES)
    for name, values in columns.items():
        expected = tuple(np.quantile(values, list(QUANTILES.values())))
        assert result[name] == pytest.approx(
            expected, rel=1e-12 if name == "wide" else 4e-16, abs=5e-324
        )


def test_trim_quantiles_includes_bounds_and_handles_empty_input(spark):
    df = spark.range(101).select(col("id").cast("double").alias("pm25"))
    assert collect_column(trim_quantiles(df, quantiles=(0.1, 0.9)), "pm25") == list(
        range(10, 91)
    )
    assert trim_quantiles(df.limit(0)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_with_skewed_dates(spark):
    keys = [(day(0 if n % 4 else n), f"{'Zé😀ａ'[n % 7 % 4]}{n}") for n in range(500)]
    ordered = splits.number_chronologically(
        spark.createDataFrame(keys, "obs_date date, station_name string")
    )
    assert ordered.n_rows == 500
    assert collect_rows(ordered.rows) == [
        (*key, row_number) for row_number, key in enumerate(sorted(keys))
    ]
    assert "SinglePartition" not in get_physical_plan(ordered.rows)


@pytest.mark.usefixtures("as_if_large")
def test_moving_means_span_blocks_but_not_groups(spark):
    pdf = pd.DataFrame({"g": ["a"] * 90 + ["b"] * 3 + ["c"] * 40, "at": range(133)})
    pdf["x"] = np.random.default_rng(6).normal(size=len(pdf))
    smoothed_df = ordering.centred_moving_mean(
        spark.createDataFrame(pdf),
        "x",
        ["at"],
        ["g"],
        lambda _: lit(20),
        "mean",
        rows_per_block=7,
    )
    expected = pdf.groupby("g")["x"].transform(
        lambda x: x.rolling(20, center=True, min_periods=1).mean()
    )
    assert collect_column(smoothed_df, "mean", "at") == pytest.approx(expected.tolist())


def test_folds_expand_and_end_at_the_last_row():
    assert [(fold.n_train, fold.n_test) for fold in splits.expanding_folds(14)] == [
        (n, 2) for n in (4, 6, 8, 10, 12)
    ]


def test_too_few_rows_produce_no_folds(spark):
    small_df = spark.createDataFrame(
        [(day(n), "a") for n in range(5)], "obs_date date, station_name string"
    )
    assert splits.label_folds(splits.number_chronologically(small_df)).isEmpty()
    assert splits.label_by_fraction(
        splits.number_chronologically(small_df.limit(0))
    ).isEmpty()


def test_split_index_avoids_float_rounding_error():
    assert splits.split_index(100, 0.29) == 29


def test_label_encoding_orders_by_code_point_and_maps_unseen_values_to_null(spark):
    names_df = spark.createDataFrame(
        [("b",), ("B",), ("é",), ("b",), (None,)], "name string"
    )
    codes = ordering.fit_codes(names_df.where("name != 'é'"), "name", "code")
    encoded_df = ordering.label_encode(names_df, "name", "code", codes)
    assert collect_rows(encoded_df) == [
        (None, None),
        ("B", 0),
        ("b", 1),
        ("b", 1),
        ("é", None),
    ]


def test_sampling_is_uniform_and_independent_of_input_layout(
    spark, sample_dir, tmp_path
):
    panel = read_input_table(sample_dir, "station_days")
    for _ in range(2):
        shuffled_dir = append_input_file(
            tmp_path,
            "station_days",
            panel.take(np.random.default_rng(8).permutation(len(panel))),
        )
    sample_pdf = exploration.sample_clear_days(spark, sample_dir, 1500).toPandas()
    shuffled_sample_pdf = exploration.sample_clear_days(
        spark, shuffled_dir, 1500
    ).toPandas()
    pd.testing.assert_frame_equal(sample_pdf, shuffled_sample_pdf)

    clear_days_pdf = run_sql(
        f"SELECT * FROM ({PANEL}) WHERE aod_mean > 0", sample_dir
    ).to_pandas()
    assert len(sample_pdf.merge(clear_days_pdf).drop_duplicates()) == 1500
    assert exploration.sample_clear_days(spark, sample_dir).count() == min(
        len(clear_days_pdf), 8000
    )
    for group_key in (
        lambda pdf: pdf["station_name"],
        lambda pdf: pd.to_datetime(pdf["obs_date"]).dt.month,
    ):
        sample_freq, population_freq = (
            group_key(pdf).value_counts(normalize=True)
            for pdf in (sample_pdf, clear_days_pdf)
        )
        assert sample_freq.sub(population_freq, fill_value=0).abs().max() < 0.025


def test_approx_quantiles_are_within_rank_error(spark, sample_dir):
    query = f"SELECT date_trunc('month', obs_time)::DATE AS month, aod FROM ({RETRIEVALS}) WHERE aod IS NOT NULL"
    aod_by_month = dict(
        list(run_sql(query, sample_dir).to_pandas().groupby("month")["aod"])
    )
    estimates = profiling.approx_aod_quantiles(spark, sample_dir).collect()
    assert {row.month_start: row.n_present for row in estimates} == {
        month: len(aod) for month, aod in aod_by_month.items()
    }
    for month, n, *approx_quantiles in estimates:
        assert approx_quantiles == sorted(approx_quantiles)
        for q, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), approx_quantiles, strict=True
        ):
            assert (aod_by_month[month] < estimate).sum() <= (q + 0.001) * n + 1
            assert (aod_by_month[month] <= estimate).sum() >= (q - 0.001) * n - 1


def test_approx_coverage_is_within_tolerance_and_ignores_duplicates(spark, tmp_path):
    n_pixels, cell_ids = 40_000, np.arange(120_000)
    timestamps = np.datetime64("2024-01-01T06:00", "us") + (
        cell_ids // n_pixels
    ).astype("timedelta64[D]")
    coordinates = {
        "latitude": cell_ids % n_pixels // 200 / 100,
        "longitude": cell_ids % 200 / 100,
    }
    scans = pa.table(
        {
            "obs_time": timestamps,
            **coordinates,
            "aod": [0.5] * len(cell_ids),
            "scan_date": timestamps.astype("M8[D]"),
        }
    )
    (baseline,) = collect_rows(
        profiling.approx_clear_coverage(
            spark, append_input_file(tmp_path, "aod_obs", scans)
        )
    )
    (with_duplicates,) = collect_rows(
        profiling.approx_clear_coverage(
            spark, append_input_file(tmp_path, "aod_obs", scans[::-1])
        )
    )
    assert baseline[1:] == (
        len(cell_ids),
        pytest.approx(n_pixels, rel=0.05),
        pytest.approx(len(cell_ids), rel=0.05),
    )
    assert with_duplicates[1:] == (2 * len(cell_ids), *baseline[2:])


def with_read_counter(spark, table):
    """Return the table as a DataFrame, along with an accumulator that counts the rows read from it."""
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame(table)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.repartition(3).mapInArrow(count_rows, df.schema), rows_read


def test_column_medians_scan_input_twice(spark, monkeypatch):
    monkeypatch.setattr(quantiles.skew, "fits_one_task", lambda *_: False)
    df, rows_read = with_read_counter(
        spark, pa.table({"x": 1000 + np.arange(100) / 8, "y": -np.arange(100)})
    )
    assert quantiles.column_medians(df, ["x", "y"]) == {"x": 1006.1875, "y": -49.5}
    assert rows_read.value == 200


def test_subset_medians_share_scans_across_overlapping_subsets(spark, monkeypatch):
    monkeypatch.setattr(quantiles.skew, "fits_one_task", lambda *_: False)
    row_ids = np.arange(300)
    rng = np.random.default_rng(3)
    columns = {
        "fold": pa.array(row_ids % 3, mask=row_ids % 50 == 0),
        "x": pa.array(1000 + rng.integers(0, 999, 300) / 8, mask=row_ids % 7 == 0),
        "y": pa.array(-row_ids, mask=row_ids % 3 != 1),
    }
    df, rows_read = with_read_counter(spark, pa.table(columns))
    result = quantiles.subset_medians(
        df, ["x", "y"], [col("fold") != fold for fold in range(3)]
    )
    pdf = pa.table(columns).to_pandas().dropna(subset="fold")
    expected = [
        pdf[pdf.fold != fold][["x", "y"]].median().dropna().to_dict()
        for fold in range(3)
    ]
    assert result == [{"y": None} | medians for medians in expected]
    assert rows_read.value == 600
