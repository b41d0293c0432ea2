"""Data exploration report: PM2.5 distributions and correlations with other variables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, month, when, year

from hazegrid.domain import (
    AOD_VALUES,
    DATE,
    SPLIT_DATE,
    TARGET,
    TRIM_QUANTILES,
    WEATHER_MEASURES,
)
from hazegrid.functions.missing import flag
from hazegrid.functions.physics import is_stagnant
from hazegrid.functions.seasons import RAIN_SEASONS, season_label
from hazegrid.operators import (
    cloud,
    correlation,
    datasets,
    distributions,
    profile,
    ranking,
)
from hazegrid.operators.columns import attach_column_names, to_long
from hazegrid.operators.features import mask_cloudy
from hazegrid.operators.filters import drop_missing
from hazegrid.operators.history import rain_washout
from hazegrid.operators.outliers import within_quantiles
from hazegrid.storage.scratch import materialize

MEASURES = (*AOD_VALUES, *WEATHER_MEASURES)
HEXBIN_MEASURES = ("speed_mean", "tlml_mean", "tlml_max", "moisture_max")
# Bin edges for three-day rainfall (mm).
RAIN_BINS = (0.0, 0.5, 2.0, 5.0, 10.0, 50.0, 200.0)


class ExplorationReport:
    """Exploration tables for a panel with one row per station-day. ``TABLES`` lists the methods to publish."""

    TABLES = (
        "linear_fits",
        "correlation_matrix",
        "top_correlated_features",
        "autocorrelation_profile",
        "monthly_box_stats",
        "hexbin_counts",
        "rain_washout_medians",
        "aod_missing_by_month",
        "quality_tier_summary",
        "top_polluted_stations",
        "rank_stations",
        "describe_pm25_by_stagnation",
    )

    def __init__(self, panel: DataFrame):
        self.panel = panel

    def _readings(self, *columns: Column | str) -> DataFrame:
        """Select non-missing PM2.5 readings and ``columns``, materialized for operators that make multiple passes."""
        return materialize(drop_missing(self.panel, [TARGET]).select(TARGET, *columns))

    def linear_fits(self) -> DataFrame:
        """Fit a linear regression of PM2.5 on each of the ``MEASURES``."""
        return correlation.linear_fit(mask_cloudy(self.panel), MEASURES)

    def correlation_matrix(self) -> DataFrame:
        """Compute pairwise correlations among PM2.5 and the ``MEASURES``, excluding sparse columns."""
        dense_df = profile.drop_sparse_columns(
            materialize(mask_cloudy(self.panel).select(TARGET, *MEASURES))
        )
        return correlation.pairwise_correlations(dense_df, dense_df.columns)

    def top_correlated_features(self) -> DataFrame:
        """Return the lag table features most correlated with PM2.5 before the split date."""
        lag_df = materialize(
            datasets.build_lag_features(datasets.build_base_features(self.panel))
        )
        return correlation.top_correlated(
            lag_df.filter(col(DATE) < SPLIT_DATE), datasets.ensemble_features(lag_df)
        )

    def autocorrelation_profile(self) -> DataFrame:
        """Compute the autocorrelation of PM2.5."""
        return correlation.history_correlations(self.panel)

    def monthly_box_stats(self) -> DataFrame:
        """Compute PM2.5 box plot statistics per calendar month."""
        return distributions.box_stats(
            self._readings(month(DATE).alias("month")), TARGET, ["month"]
        )

    def yearly_box_stats(self) -> DataFrame:
        """Compute PM2.5 box plot statistics per year."""
        return distributions.box_stats(
            self._readings(year(DATE).alias("year")), TARGET, ["year"]
        )

    def seasonal_pm25_density(self) -> DataFrame:
        """Compute a kernel density estimate of PM2.5 per season, counting September as monsoon."""
        readings_df = self._readings(
            season_label(month(DATE), RAIN_SEASONS).alias("season")
        )
        return distributions.kernel_density(readings_df, TARGET, ["season"])

    def panel_histograms(self) -> DataFrame:
        """Compute histograms of PM2.5 (overall, trimmed and by weather condition) and of clear-sky AOD."""
        pm25, aod = col(TARGET), col("aod_mean")
        stagnant_flag = flag(is_stagnant()).alias("stagnant")
        daily_df = materialize(
            rain_washout(self.panel).select(pm25, aod, "post_rain1", stagnant_flag)
        )
        is_inlier = within_quantiles(daily_df, TARGET, TRIM_QUANTILES)
        populations = {
            "pm25": pm25,
            "pm25_trimmed": when(is_inlier, pm25),
            "pm25_stagnant": when(col("stagnant") == 1, pm25),
            "pm25_ventilated": when(col("stagnant") == 0, pm25),
            "pm25_after_rain": when(col("post_rain1") == 1, pm25),
            "pm25_after_dry_day": when(col("post_rain1") == 0, pm25),
            "aod_clear": when(aod > 0, aod),
        }
        long_df = to_long(daily_df.withColumns(populations), [], list(populations))
        histogram_df = distributions.histogram(long_df, "value", ["column_no"], bins=80)
        return attach_column_names(histogram_df, list(populations), "population")

    def hexbin_counts(self) -> DataFrame:
        """Compute hexbin counts of PM2.5 against each of the ``HEXBIN_MEASURES``."""
        return distributions.hexbin_counts(self.panel, HEXBIN_MEASURES, TARGET)

    def rain_washout_medians(self) -> DataFrame:
        """Compute median PM2.5 for each of the ``RAIN_BINS``.

        Rainfall is rounded to six decimals so that floating-point error does not push a sum across a bin edge.
        """
        rain_df = rain_washout(self.panel).select(
            F.round("rain_3day", 6).alias("rain"), TARGET
        )
        return distributions.binned_median(
            materialize(rain_df), "rain", TARGET, RAIN_BINS
        )

    def aod_missing_by_month(self) -> DataFrame:
        """Compute the share of cloudy (missing AOD) station-days per calendar month."""
        return profile.missing_rate_by(
            self.panel, AOD_VALUES, [month(DATE).alias("month")]
        )

    def quality_tier_summary(self) -> DataFrame:
        """Summarize stations by satellite data quality tier."""
        return cloud.tier_summary(cloud.station_quality(self.panel))

    def top_polluted_stations(self) -> DataFrame:
        """Return detailed statistics for the most polluted stations."""
        return ranking.top_stations(self.panel)

    def rank_stations(self) -> DataFrame:
        """Rank all stations from most to least polluted."""
        return ranking.station_ranking(self.panel)

    def describe_pm25_by_stagnation(self) -> DataFrame:
        """Compute PM2.5 summary statistics for stagnant days, other days and all days."""
        readings_df = self._readings(
            when(is_stagnant(), "stagnant").otherwise("other").alias("group_name")
        )
        exploded_df = readings_df.withColumn(
            "group_name", explode(array("group_name", lit("all")))
        )
        return profile.describe_by(exploded_df, TARGET, ["group_name"]).drop(
            "n_present"
        )
