"""Tests for ensemble training, early stopping and persistence on a small panel with a known signal."""

import inspect
import shutil
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from hazegrid.ml import trees
from hazegrid.operators.ordering import fit_codes, label_encode
from hazegrid.storage.scratch import materialize, materialize_with_size
from tests.build import day

PASSTHROUGH_COLUMNS = ["station_name", "obs_date", "pm25"]
FEATURES = ["signal", "noise", "station_enc"]


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(13)
    row_ids = np.arange(600)
    signal = rng.normal(size=600)
    columns = {
        "station_name": [f"s{n % 3}" for n in row_ids],
        "obs_date": [day(int(n) // 3) for n in row_ids],
        "pm25": 40.0 * (row_ids % 3) + 10 * signal + rng.normal(0, 3, 600),
        "signal": pa.array(signal, mask=row_ids % 50 == 0),
        "noise": rng.normal(size=600),
    }
    return materialize(
        label_encode(
            spark.createDataFrame(pa.table(columns)), "station_name", "station_enc"
        )
    )


@pytest.fixture(scope="module")
def train(panel):
    return panel.filter(col("obs_date") < day(150))


@pytest.fixture(scope="module")
def unseen(panel):
    return panel.filter(col("obs_date") >= day(150))


def test_early_stopping_patience_counts_from_first_best_round():
    assert trees.find_stopping_round([5, 3, 3, 4, 1], patience=2) == 4
    assert trees.find_stopping_round([5, 3, 4, 2, 3], patience=2) is None
