"""Tests for the command-line interface."""

from datetime import date

import pytest

from hazegrid import cli


def test_output_is_written_under_job_name(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "local_session", lambda: spark)
    cli.main(
        [
            "cloudiest_stations",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--n-stations",
            "2",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "cloudiest_stations")).count() == 2
