"""Per-station PM2.5 baselines, overall and per calendar month."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    lit,
    stddev_samp,
    when,
)

from hazegrid.domain import DATE, STATION, TARGET
from hazegrid.functions.missing import fill_null
from hazegrid.functions.numeric import literal_array
from hazegrid.operators.features import baseline_derived_features, with_month
from hazegrid.storage.scratch import Measured, materialize_with_size

BASELINES = ("station_pm_mean", "station_pm_std", "station_month_pm")


def group_anomaly(column: str, keys: Sequence[str] = (STATION, "month")) -> Column:
    """Subtract the group mean from ``column``. Groups should not span stations."""
    return col(column) - avg(column).over(Window.partitionBy(*keys))


def add_station_baselines(df: DataFrame) -> DataFrame:
    """Add ``BASELINES`` over all rows, and ``proxy_anomaly``: ``pm_proxy`` minus its station-month mean.

    These statistics are descriptive and leak future data; models use ``Baselines`` instead.
    """
    station_window = Window.partitionBy(STATION)
    station_month_window = Window.partitionBy(STATION, "month")
    return with_month(df).withColumns(
        {
            "station_pm_mean": avg(TARGET).over(station_window),
            "station_pm_std": stddev_samp(TARGET).over(station_window),
            "station_month_pm": avg(TARGET).over(station_month_window),
            "proxy_anomaly": group_anomaly("pm_proxy"),
        }
    )


def _baseline_aggregates() -> list[Column]:
    monthly_means = (
        avg(when(col("month") == month, col(TARGET))) for month in range(1, 13)
    )
    return [
        avg(TARGET).alias("_mean"),
        stddev_samp(TARGET).alias("_std"),
        array(*monthly_means).alias("_monthly"),
    ]


class BaselineStats(NamedTuple):
    """The mean, standard deviation and twelve monthly means of a set of readings."""

    mean: float | None
    std: float | None
    monthly: list[float | None]


class Baselines(NamedTuple):
    """Baselines fitted on training data: one row per station, plus a network-wide fallback for unseen stations."""

    stations: Measured
    network: BaselineStats

    @classmethod
    def fit(cls, train: DataFrame) -> "Baselines":
        """Compute the baselines from the training rows only."""
        df = with_month(train)
        return cls(
            materialize_with_size(df.groupBy(STATION).agg(*_baseline_aggregates())),
            BaselineStats(*df.agg(*_baseline_aggregates()).first()),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Set ``BASELINES`` and recompute any features derived from them, without using the readings in ``df``.

        Unseen stations fall back to the network baseline. If a station has no training data for a month, its
        overall mean is adjusted by the network's seasonal offset for that month.
        """
        month = F.month(DATE)
        network_mean = lit(self.network.mean)
        station_mean = coalesce("_mean", network_mean)
        seasonal_offset = fill_null(
            element_at(literal_array(self.network.monthly, "double"), month)
            - network_mean,
            0.0,
        )
        joined = df.join(self.stations.join_side, STATION, "left").withColumns(
            {
                "station_pm_mean": station_mean,
                "station_pm_std": coalesce("_std", lit(self.network.std)),
                "station_month_pm": coalesce(
                    element_at("_monthly", month), station_mean + seasonal_offset
                ),
            }
        )
        derived_features = {
            name: value
            for name, value in baseline_derived_features().items()
            if name in df.columns
        }
        return joined.drop("_mean", "_std", "_monthly").withColumns(derived_features)
