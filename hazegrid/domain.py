"""Column names and default thresholds for the study. Operators take the thresholds as arguments."""

from datetime import date
from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


STATION = "station_name"
DATE = "obs_date"
SCAN_DATE = "scan_date"
MONTH_START = "obs_month"
TARGET = "pm25"
PANEL_KEY = (STATION, DATE)
POSITION = ("latitude", "longitude")
GRID_POSITION = ("lat_round", "lon_round")
GRID_KEY = (*GRID_POSITION, DATE)

# Spatial parameters, in degrees. The match radius is about 15 km.
STUDY_AREA = BoundingBox(south=6.0, north=38.0, west=68.0, east=98.0)
BOUNDARY_MARGIN = 0.5
MATCH_RADIUS = 0.135

# Decimal places used to round coordinates into satellite pixel and weather grid node keys.
PIXEL_DIGITS = 3
NODE_DIGITS = 2

# Satellite retrievals of aerosol optical depth (AOD). Hours are UTC; ranges are inclusive.
FILL_VALUE = -999.0
NO_RETRIEVAL = -1.0
DAYLIGHT_HOURS = (5, 14)
VALID_AOD_RANGE = (0.1, 3.0)
SCANS_PER_DAY = 7
MIN_SCANS_PER_DAY = 2

AOD_VALUES = ("aod_mean", "aod_max", "aod_p75")
AOD_COUNTS = ("n_pixels", "aod_count", "aod_coverage")
AOD_MEASURES = ("n_pixels", *AOD_VALUES, "aod_count", "aod_coverage")
AOD_HISTORY = ("aod_lag1", "aod_lag2", "aod_roll3", "aod_roll7")

# Hourly weather variables, their daily aggregations and the morning hour range (UTC).
MET_VARIABLES = ("pblh", "tlml", "qlml", "ulml", "vlml", "speed", "prectot")
DAILY_MET_AGGREGATIONS = {
    "pblh": ("mean", "min", "max"),
    "tlml": ("mean", "max"),
    "moisture": ("mean", "max"),
    "speed": ("mean", "min"),
    "prectot": ("sum",),
    "vent_coeff": ("mean", "min"),
    "inversion_proxy": ("mean", "max"),
    "wind_dir": ("mean",),
    "pblh_morning": ("mean", "min"),
}
MORNING_HOURS = (0, 4)
WEATHER_MEASURES = tuple(
    f"{name}_{statistic}"
    for name, stats in DAILY_MET_AGGREGATIONS.items()
    for statistic in stats
)

# Satellite reliability tiers, indexed by code, and the minimum cloudy-day fraction for each of the first three.
TIER_NAMES = ("dead", "poor", "moderate", "good")
TIER_THRESHOLDS = (0.95, 0.6, 0.4)

# Known data quality issues in the monitoring network.
MISLOCATED_STATIONS = ("Old Ferry Steps, Korvathi",)
CLOUDY_TOWN = "Velmorak"

# Modelling: the pm25 quantile range kept for training, the test set start date and the random seed.
TRIM_QUANTILES = (0.005, 0.995)
SPLIT_DATE = date(2024, 7, 1)
SEED = 42
