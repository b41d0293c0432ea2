"""Tests for clipping, distance weighting and interpolation against hand-computed and brute-force results."""

import json
import math
import re
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from hazegrid.domain import BoundingBox
from hazegrid.functions.timestamps import timestamp_in_dates
from hazegrid.storage.scratch import materialize_all
from tests.build import day, collect_rows

FULL_EXTENT = BoundingBox(-20, 20, -20, 20)
STATIONS_SCHEMA = "station_name string, latitude double, longitude double"
SCANS_SCHEMA = "obs_time timestamp_ntz, latitude double, longitude double, aod double"
POINTS_SCHEMA = "latitude double, longitude double, obs_date date"
NODES_SCHEMA = "lat_round double, lon_round double, obs_date date, a double, b double"


def make_square(low, high):
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


def test_large_date_filter_is_exact_and_keeps_codegen_methods_small(spark):
    selected_dates = [day(n) for n in range(380) if n % 20]
    rows = [
        (datetime.combine(day(n), boundary.time()),)
        for n in range(380)
        for boundary in (datetime.min, datetime.max)
    ]
    filtered_df = spark.createDataFrame(rows, "obs_time timestamp_ntz").filter(
        timestamp_in_dates("obs_time", selected_dates)
    )
    assert collect_rows(filtered_df) == [
        row for row in rows if row[0].date() in selected_dates
    ]
    assert (
        filtered_df._jdf.queryExecution()
        .debug()
        .codegenToSeq()
        .head()
        ._3()
        .maxMethodCodeSize()
        < 3000
    )
