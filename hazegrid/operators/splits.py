"""Chronological splits. A random split would leak the days around each test day into training."""

import math
from collections.abc import Mapping
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from hazegrid.domain import DATE, SPLIT_DATE, STATION, TARGET
from hazegrid.functions.numeric import bin_by_edges
from hazegrid.operators.ordering import NumberedRows, number_rows

SPLIT = "split_name"
# Cumulative fraction of rows at which each split ends.
TRAIN_VAL_TEST = {"train": 0.6, "val": 0.8, "test": 1.0}
TRAIN_TEST = {"train": 0.8, "test": 1.0}
N_FOLDS = 5


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in any of the named splits."""
    return col(SPLIT).isin(*names)


def label_by_date(df: DataFrame, cutoff: date = SPLIT_DATE) -> DataFrame:
    """Add ``split_name``: 'train' before the cutoff date and 'test' on or after it."""
    return df.withColumn(SPLIT, when(col(DATE) < cutoff, "train").otherwise("test"))


def split_summary(labelled: DataFrame) -> DataFrame:
    """Return the row count, date range, and target mean and standard deviation per split."""
    return labelled.groupBy(SPLIT).agg(
        count("*").alias("n_rows"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        avg(TARGET).alias(f"{TARGET}_mean"),
        stddev_samp(TARGET).alias(f"{TARGET}_std"),
    )


def number_chronologically(df: DataFrame) -> NumberedRows:
    """Add a zero-based ``row_no`` to station-days, ordered by date, then station."""
    return number_rows(df, [DATE, STATION])


def label_by_fraction(
    ordered: NumberedRows, end_fractions: Mapping[str, float] = TRAIN_VAL_TEST
) -> DataFrame:
    """Add ``split_name`` by row number. Each split ends before row ``floor(fraction * n)``, possibly within a day."""
    edges = [
        0,
        *(split_index(ordered.n_rows, fraction) for fraction in end_fractions.values()),
    ]
    return ordered.rows.withColumn(
        SPLIT, bin_by_edges("row_no", edges, list(end_fractions))
    )


def split_index(n_rows: int, fraction: float) -> int:
    """Return ``floor(fraction * n_rows)``, treating ``fraction`` as an exact decimal to avoid float error."""
    return math.floor(Fraction(str(fraction)) * n_rows)


def take_earliest_fraction(ordered: NumberedRows, fraction: float) -> NumberedRows:
    """Return the first ``fraction`` of the rows."""
    n_rows = split_index(ordered.n_rows, fraction)
    return NumberedRows(ordered.rows.filter(col("row_no") < n_rows), n_rows)


def is_in_earliest_fraction(df: DataFrame, fraction: float) -> Column:
    """Return a predicate for the earliest ``fraction`` of station-days. Only the keys are sorted to find the cutoff."""
    keys, n_rows = number_chronologically(df.select(DATE, STATION))
    cutoff = keys.filter(col("row_no") == split_index(n_rows, fraction)).first()
    if cutoff is None:
        return lit(True)
    return (col(DATE) < cutoff[DATE]) | (
        (col(DATE) == cutoff[DATE]) & (col(STATION) < cutoff[STATION])
    )


class Fold(NamedTuple):
    """A fold that trains on the first ``n_train`` rows and tests on the next ``n_test`` rows."""

    number: int
    n_train: int
    n_test: int

    @property
    def split_name(self) -> Column:
        """The split label of a numbered row in this fold; null for rows after the test block."""
        return bin_by_edges(
            "row_no", [0, self.n_train, self.n_train + self.n_test], ["train", "test"]
        )


def expanding_folds(n_rows: int, n_folds: int = N_FOLDS) -> list[Fold]:
    """Return expanding-window folds with equal test blocks ending at the last row; empty if there are too few rows."""
    n_test = n_rows // (n_folds + 1)
    return [
        Fold(index, n_rows - (n_folds - index) * n_test, n_test)
        for index in range(n_folds)
        if n_test
    ]


def label_folds(ordered: NumberedRows, n_folds: int = N_FOLDS) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``fold`` and ``split_name``."""
    folds = expanding_folds(ordered.n_rows, n_folds) or [Fold(0, 0, 0)]
    labels = array(
        *(
            struct(lit(fold.number).alias("fold"), fold.split_name.alias(SPLIT))
            for fold in folds
        )
    )
    return ordered.rows.select("*", inline(labels)).filter(col(SPLIT).isNotNull())
