"""Exploratory analysis of the daily panel: cloud cover, pollution levels and PM2.5 correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hazegrid.domain import CLOUDY_TOWN, PANEL_KEY, STATION, TARGET
from hazegrid.operators import cloud
from hazegrid.operators.ordering import top_n, sample_n
from hazegrid.operators.outliers import winsorize
from hazegrid.reports.exploration import ExplorationReport
from hazegrid.reports.publish import publish_report
from hazegrid.sources.inputs import read_panel
from hazegrid.storage.scratch import materialize
from hazegrid.storage.workspace import Workspace

LONG_TAILED_MEASURES = (
    "pblh_morning_min",
    "speed_mean",
    "vent_coeff_mean",
    "inversion_proxy_max",
    "prectot_sum",
)


def _build_report(spark: SparkSession, input_dir: str) -> ExplorationReport:
    return ExplorationReport(read_panel(spark, input_dir))


def aod_missing_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentage of station-days with missing AOD for each calendar month."""
    return _build_report(spark, input_dir).aod_missing_by_month()


def cloudiest_stations(
    spark: SparkSession, input_dir: str, n_stations: int = 10
) -> DataFrame:
    """Return the stations with the highest AOD missing rate."""
    quality = cloud.station_quality(read_panel(spark, input_dir)).drop("tier")
    return top_n(quality, [desc("missing_pct"), STATION], n_stations, "station_rank")


def quality_tier_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the stations in each AOD quality tier."""
    return _build_report(spark, input_dir).quality_tier_summary()


def station_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per station with its AOD missing rate and quality tier."""
    quality = cloud.station_quality(read_panel(spark, input_dir))
    return quality.withColumn("tier_name", cloud.tier_name())


def regional_quality_override(
    spark: SparkSession, input_dir: str, town: str = CLOUDY_TOWN
) -> DataFrame:
    """Assign all of a town's stations to the poor tier if its AOD missing rate is high even outside the monsoon."""
    return cloud.override_cloudy_region(read_panel(spark, input_dir), town)


def aod_climatology(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean AOD per station and calendar month, with fallback values and a reliability score."""
    return cloud.monthly_aod_climatology(read_panel(spark, input_dir))


def top_polluted_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return summary statistics for the 20 stations with the highest mean PM2.5."""
    return _build_report(spark, input_dir).top_polluted_stations()


def rank_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all stations by mean PM2.5 and bucket them into high, middle and low tertiles."""
    return _build_report(spark, input_dir).rank_stations()


def describe_pm25_by_stagnation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the PM2.5 distribution on stagnant days, other days and all days."""
    return _build_report(spark, input_dir).describe_pm25_by_stagnation()


def sample_clear_days(
    spark: SparkSession, input_dir: str, n_rows: int = 8000
) -> DataFrame:
    """Draw a deterministic uniform sample of clear-sky station-days for scatter plots."""
    clear_days = read_panel(spark, input_dir).filter(col("aod_mean") > 0)
    return sample_n(
        clear_days.select(*PANEL_KEY, "aod_mean", TARGET), PANEL_KEY, n_rows
    )


def winsorize_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clip five long-tailed weather measures to their 1st and 99th percentiles without dropping rows."""
    weather = materialize(
        read_panel(spark, input_dir).select(*PANEL_KEY, *LONG_TAILED_MEASURES)
    )
    return winsorize(weather, LONG_TAILED_MEASURES)


def linear_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a simple linear regression of PM2.5 on each AOD and weather measure, with p-values."""
    return _build_report(spark, input_dir).linear_fits()


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of PM2.5, AOD and weather measures, excluding sparse columns."""
    return _build_report(spark, input_dir).correlation_matrix()


def top_correlated_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 25 engineered features most strongly correlated with PM2.5 in the training set."""
    return _build_report(spark, input_dir).top_correlated_features()


def autocorrelation_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate PM2.5 with its own lags, rolling means and exponentially weighted means."""
    return _build_report(spark, input_dir).autocorrelation_profile()


def monthly_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute PM2.5 box plot statistics for each calendar month."""
    return _build_report(spark, input_dir).monthly_box_stats()


def yearly_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute PM2.5 box plot statistics for each year."""
    return _build_report(spark, input_dir).yearly_box_stats()


def seasonal_pm25_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of PM2.5 per season for violin plots."""
    return _build_report(spark, input_dir).seasonal_pm25_density()


def panel_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 80-bin histograms of PM2.5 (raw, trimmed, by stagnation and by rain) and of clear-sky AOD."""
    return _build_report(spark, input_dir).panel_histograms()


def hexbin_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count station-days in hexagonal bins of PM2.5 against each of four weather measures."""
    return _build_report(spark, input_dir).hexbin_counts()


def rain_washout_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute median PM2.5, binned by total rainfall over the last three station-days."""
    return _build_report(spark, input_dir).rain_washout_medians()


def write_exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve exploration report tables and return their row counts."""
    return publish_report(
        ExplorationReport(materialize(read_panel(spark, input_dir))),
        Workspace(spark, output_dir),
    )
