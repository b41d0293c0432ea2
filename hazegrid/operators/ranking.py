"""Station rankings by mean PM2.5."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, median, stddev_samp, substring

from hazegrid.domain import STATION, TARGET
from hazegrid.functions.missing import retrieval_or_null
from hazegrid.functions.numeric import bin_by_edges
from hazegrid.operators.ordering import rounded_desc, number_rows, top_n

LABEL_LENGTH = 14


def _station_profiles(panel: DataFrame) -> DataFrame:
    """Aggregate statistics per station. At one row per day, groups are small enough for Spark's exact median."""
    profiles = panel.groupBy(STATION).agg(
        substring(STATION, 1, LABEL_LENGTH).alias("label"),
        count(TARGET).alias("n_readings"),
        avg(TARGET).alias("pm25_mean"),
        stddev_samp(TARGET).alias("pm25_std"),
        median(TARGET).alias("pm25_median"),
        avg(retrieval_or_null("aod_mean")).alias("aod_mean"),
        avg("speed_mean").alias("speed_mean"),
    )
    return profiles.filter(col("n_readings") > 0)


def top_stations(panel: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` stations with the highest mean PM2.5, with their mean AOD and wind speed."""
    return top_n(
        _station_profiles(panel),
        [rounded_desc("pm25_mean"), STATION],
        k,
        "station_rank",
    )


def station_ranking(panel: DataFrame) -> DataFrame:
    """Rank all stations by mean PM2.5 and label each with its tercile."""
    stats = _station_profiles(panel).select(
        STATION, "pm25_mean", "pm25_std", "pm25_median"
    )
    ranked, n = number_rows(stats, [rounded_desc("pm25_mean"), STATION])
    band = bin_by_edges("row_no", [0, n // 3, 2 * n // 3, n], ["high", "middle", "low"])
    return ranked.select(
        *stats.columns, (col("row_no") + 1).alias("station_rank"), band.alias("band")
    )
