"""Per-station cloud cover rates, quality tiers and aerosol optical depth (AOD) climatology."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    least,
    lit,
    sort_array,
    when,
)

from hazegrid.domain import CLOUDY_TOWN, DATE, STATION, TIER_THRESHOLDS, TIER_NAMES
from hazegrid.functions.missing import flag, is_cloudy, retrieval_or_null
from hazegrid.functions.numeric import percentage
from hazegrid.functions.seasons import MONSOON_MONTHS
from hazegrid.operators.features import aod_flags, seasonal_missing_flags, with_month
from hazegrid.operators.profile import missing_rate_by

DEFAULT_AOD = 0.3
POOR_TIER = TIER_NAMES.index("poor")
CLOUD_FEATURES = (
    "aod_missing",
    "aod_reliable",
    "aod_high",
    "aod_miss_winter",
    "aod_miss_premonsoon",
    "aod_miss_monsoon",
    "aod_miss_postmonsoon",
    "station_aod_missing_rate",
    "station_aod_quality",
    "station_month_aod_clim",
)


def quality_tier(missing_rate: Column) -> Column:
    """Map a station's fraction of cloudy days to a quality tier, from 0 (dead) to 3 (good)."""
    return sum(flag(missing_rate < threshold) for threshold in TIER_THRESHOLDS)


def tier_name() -> Column:
    """Look up the name of each row's ``tier``."""
    return get(lit(list(TIER_NAMES)), "tier")


def station_quality(panel: DataFrame) -> DataFrame:
    """Return the row count, percentage of cloudy rows and quality tier for each station."""
    n_rows = count("*")
    n_cloudy = count_if(is_cloudy())
    return panel.groupBy(STATION).agg(
        n_rows.alias("n_rows"),
        percentage(n_cloudy, n_rows).alias("missing_pct"),
        quality_tier(n_cloudy / n_rows).alias("tier"),
    )


def tier_summary(quality_df: DataFrame) -> DataFrame:
    """Aggregate ``station_quality`` output into the name, station count and sorted station names of each tier.

    Station names are collected into one array per tier. If the network is too large for that, select only the
    counts, which prunes the array from the plan, and read the names from ``station_quality``.
    """
    return quality_df.groupBy("tier", tier_name().alias("tier_name")).agg(
        count("*").alias("n_stations"),
        sort_array(collect_list(STATION)).alias("station_names"),
    )


def override_cloudy_region(
    panel: DataFrame,
    name_substring: str = CLOUDY_TOWN,
    skip_months: Sequence[int] = MONSOON_MONTHS,
    max_missing_pct: float = 40.0,
) -> DataFrame:
    """Return station tiers, setting a whole region to poor if it is cloudy even outside ``skip_months``.

    The region consists of the stations whose name contains ``name_substring``. It is considered cloudy if the
    unweighted mean of its monthly percentages of cloudy rows exceeds ``max_missing_pct``.
    """
    in_region = col(STATION).contains(name_substring)
    month = F.month(DATE)
    monthly_rates = missing_rate_by(
        panel.filter(in_region & ~month.isin(list(skip_months))), ["aod_mean"], [month]
    )
    region_pct = lit(monthly_rates.agg(avg("missing_pct")).first()[0]).cast("double")
    return station_quality(panel).select(
        STATION,
        col("tier").alias("own_tier"),
        in_region.alias("in_region"),
        region_pct.alias("region_missing_pct"),
        when(in_region & (region_pct > max_missing_pct), POOR_TIER)
        .otherwise(col("tier"))
        .alias("tier"),
    )


def _with_network_aod(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``_network_aod``, the monthly mean AOD across all stations. The broadcast lookup has at most 12 rows."""
    monthly_aod = (
        with_month(panel)
        .groupBy("month")
        .agg(avg(retrieval_or_null("aod_mean")).alias("_network_aod"))
    )
    return df.join(broadcast(monthly_aod), "month", "left").select(
        *df.columns, "_network_aod"
    )


def monthly_aod_climatology(
    panel: DataFrame, default: float = DEFAULT_AOD, full_reliability_count: int = 30
) -> DataFrame:
    """Return the mean AOD per station and calendar month, with its source (``basis``) and a 0-1 ``reliability``."""
    aod = retrieval_or_null("aod_mean")
    station_aod = (
        with_month(panel)
        .groupBy(STATION, "month")
        .agg(count(aod).alias("n_valid"), avg(aod).alias("_own_aod"))
    )
    basis = when(col("n_valid") > 0, "station").when(
        col("_network_aod").isNotNull(), "month"
    )
    return _with_network_aod(station_aod, panel).select(
        STATION,
        "month",
        "n_valid",
        coalesce("_own_aod", "_network_aod", lit(default)).alias("aod_clim"),
        basis.otherwise("default").alias("basis"),
        least(col("n_valid") / full_reliability_count, lit(1.0)).alias("reliability"),
    )


def add_cloud_features(panel: DataFrame, default: float = DEFAULT_AOD) -> DataFrame:
    """Add cloud flags and each station's AOD missing rate, quality tier and monthly AOD climatology.

    Station statistics use windows instead of joins to share the shuffle by station with the history features.
    """
    flagged_df = (
        _with_network_aod(with_month(panel), panel)
        .transform(aod_flags)
        .transform(seasonal_missing_flags)
    )
    station_aod = avg(retrieval_or_null("aod_mean")).over(
        Window.partitionBy(STATION, "month")
    )
    return (
        flagged_df.withColumn(
            "station_aod_missing_rate",
            avg("aod_missing").over(Window.partitionBy(STATION)),
        )
        .withColumn(
            "station_aod_quality", quality_tier(col("station_aod_missing_rate"))
        )
        .withColumn(
            "station_month_aod_clim",
            coalesce(station_aod, "_network_aod", lit(default)),
        )
        .drop("_network_aod")
    )
