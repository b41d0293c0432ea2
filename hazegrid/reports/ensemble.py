"""Evaluation report for the deployed ensemble: metrics by data slice and overfitting checks."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from hazegrid.domain import DATE, TARGET
from hazegrid.functions.numeric import bin_by_edges
from hazegrid.operators import metrics
from hazegrid.operators.splits import SPLIT, in_split

# Edges of the PM2.5 bands (µg/m³) used to evaluate the ensemble. Upper edges are inclusive.
BLEND_BANDS = (0, 25, 50, 75, 100, 150, 200, 600)

_SLICE_KEY = ["feature_set", "slice_kind", "slice_name"]


def compute_slice_metrics(pairs_df: DataFrame) -> DataFrame:
    """Compute metrics per feature set by split, and on the test set by day, season, sky condition, quintile and band.

    Season and sky slices with too few rows are excluded. Overfitting flags are joined onto the test split's row.
    """
    id_cols = ["feature_set", TARGET, "prediction"]
    slice_exprs = {
        "day": col(DATE).cast("string"),
        **metrics.slice_columns(),
        "quintile": col("quintile").cast("string"),
        "band": bin_by_edges(
            TARGET,
            BLEND_BANDS,
            [f"{low}-{high}" for low, high in pairwise(BLEND_BANDS)],
            "right",
        ),
    }
    test_df = metrics.with_quantile_bin(
        pairs_df.filter(in_split("test")), ["feature_set"]
    ).withColumns(slice_exprs)
    splits_df = pairs_df.select(
        *id_cols, lit("split").alias("slice_kind"), col(SPLIT).alias("slice_name")
    )
    slices_df = splits_df.unionByName(
        test_df.unpivot(id_cols, list(slice_exprs), "slice_kind", "slice_name")
    ).dropna()

    mean_exprs = [
        avg(TARGET).alias("actual_mean"),
        avg("prediction").alias("predicted_mean"),
    ]
    has_too_few_rows = col("slice_kind").isin(*metrics.slice_columns()) & (
        col("n_rows") < metrics.MIN_SLICE_ROWS
    )
    test_slice_key = {"slice_kind": lit("split"), "slice_name": lit("test")}
    return (
        metrics.accuracy(slices_df, _SLICE_KEY, *mean_exprs)
        .filter(~has_too_few_rows)
        .select(
            *_SLICE_KEY,
            "n_rows",
            "actual_mean",
            "predicted_mean",
            "r2",
            "mae",
            "rmse",
            "bias",
        )
        .join(
            metrics.overfit_flags(pairs_df, ["feature_set"]).withColumns(
                test_slice_key
            ),
            _SLICE_KEY,
            "left",
        )
    )
