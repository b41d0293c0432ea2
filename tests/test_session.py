"""Tests for how jobs modify the configuration of the caller's SparkSession."""

import pytest
from hazegrid.session import archive_settings
from hazegrid.sources.inputs import read_input
from hazegrid.storage.scratch import materialize
from tests.build import day, append_input_file

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_sample_panel(session, base_dir):
    return read_input(
        session,
        append_input_file(base_dir, "station_days", [{"obs_date": day(0)}]),
        "station_days",
    )


def test_job_settings_do_not_override_user_config(spark, tmp_path):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(LISTING_PARALLELISM_SETTING, "500")
    for session in (default_session, custom_session):
        read_sample_panel(session, tmp_path)
    assert (
        default_session.conf.get(LISTING_PARALLELISM_SETTING),
        custom_session.conf.get(LISTING_PARALLELISM_SETTING),
    ) == ("24", "500")


def test_archive_settings_revert_on_exit_and_do_not_override_user_config(spark):
    session = spark.newSession()
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    )
    session.conf.set(config_keys[1], "1m")
    with pytest.raises(InterruptedError), archive_settings(session):
        with archive_settings(session):
            pass
        assert [session.conf.get(key, None) for key in config_keys] == ["8m", "1m"]
        raise InterruptedError
    assert [session.conf.get(key, None) for key in config_keys] == [None, "1m"]
