"""Schemas of the input tables. Timestamps are in UTC and stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazegrid.domain import AOD_VALUES, MET_VARIABLES, WEATHER_MEASURES

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
NUMBER = DoubleType()
COUNT = LongType()
AXIS = ArrayType(DoubleType())
CELLS = ArrayType(FloatType())

LOGGED_MODELS = ("rf", "xgb", "lgb", "gb")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "aod_obs": build_schema(
        obs_time=TIME, latitude=NUMBER, longitude=NUMBER, aod=NUMBER, scan_date=DAY
    ),
    "met_hourly": build_schema(
        obs_time=TIME,
        latitude=NUMBER,
        longitude=NUMBER,
        **dict.fromkeys(MET_VARIABLES, NUMBER),
    ),
    "ground_readings": build_schema(
        station_name=TEXT,
        obs_date=DAY,
        latitude=NUMBER,
        longitude=NUMBER,
        pm25=NUMBER,
        received_at=TIME,
    ),
    "boundaries": build_schema(boundary_name=TEXT, geojson=TEXT),
    "aod_granules": build_schema(
        path=TEXT, arrived_at=TIME, latitude=AXIS, longitude=AXIS, aod=CELLS
    ),
    "ingest_log": build_schema(path=TEXT, loaded_at=TIME),
    "raster_files": build_schema(path=TEXT, arrived_at=TIME, content=BinaryType()),
    "cube_files": build_schema(path=TEXT, arrived_at=TIME, content=BinaryType()),
    "met_granules": build_schema(
        path=TEXT,
        arrived_at=TIME,
        time_units=TEXT,
        time_offsets=AXIS,
        lat=AXIS,
        lon=AXIS,
        **dict.fromkeys(MET_VARIABLES, CELLS),
    ),
    "ground_files": build_schema(path=TEXT, arrived_at=TIME, content=TEXT),
    "station_days": build_schema(
        station_name=TEXT,
        obs_date=DAY,
        latitude=NUMBER,
        longitude=NUMBER,
        pm25=NUMBER,
        n_pixels=COUNT,
        **dict.fromkeys(AOD_VALUES, NUMBER),
        aod_count=COUNT,
        aod_coverage=NUMBER,
        **dict.fromkeys(WEATHER_MEASURES, NUMBER),
    ),
    "prediction_log": build_schema(
        station_name=TEXT,
        obs_date=DAY,
        feature_set=TEXT,
        split_name=TEXT,
        pm25=NUMBER,
        aod_mean=NUMBER,
        **{f"pred_{model}": NUMBER for model in LOGGED_MODELS},
    ),
}
