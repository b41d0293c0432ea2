"""Manage a job's output directory: tables, reports and resumable stages."""

import hashlib
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazegrid import __version__
from hazegrid.storage import files, tables
from hazegrid.storage.scratch import scratch_scope, get_shared_folder

log = logging.getLogger(__name__)


def fingerprint(*parts: object) -> str:
    """Return a short hash of the library version and the inputs and parameters that a result depends on."""
    return hashlib.sha256(repr((__version__, *parts)).encode()).hexdigest()[:16]


class Workspace:
    """Named tables and reports stored under one root directory.

    If ``root`` is omitted, a temporary directory is created in the shared folder and kept until the application exits.
    If ``resume`` is false, every stage is rebuilt.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, resume: bool = True
    ):
        self.spark = spark
        self.resume = resume
        self.root = (
            str(root)
            if root
            else files.TemporaryFolder(
                spark, f"{get_shared_folder(spark)}/hazegrid-runs"
            ).path
        )
        log.info("output folder: %s", self.root)

    def path(self, *parts: str) -> str:
        """Return the path of a table or file in this workspace."""
        return files.join(self.root, *parts)

    def claim(self, name: str) -> str:
        """Mark a table as owned by hazegrid and return its path. Raise if it exists but hazegrid did not write it."""
        path = self.path(name)
        marker_path = self.path("_claims", f"{name}.json")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by hazegrid and will not be replaced"
                )
            files.write_json(self.spark, marker_path, name)
        return path

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and return its stored rows."""
        return tables.write_table(df, self.claim(name), partition_by)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV table and return its stored rows."""
        return tables.write_csv(df, self.claim(name))

    def dated_table(
        self, name: str, schema: StructType, partition_by: str
    ) -> tables.DatePartitionedTable:
        """Open a date-partitioned table that later runs update incrementally."""
        return tables.DatePartitionedTable(
            self.spark, self.claim(name), schema, partition_by
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path("reports", f"{name}.json"), metrics)

    def finished_stage(self, name: str, version: str | None = None) -> DataFrame | None:
        """Return table ``name`` if a previous run completed it for ``version`` (any version by default), else None.

        The completion marker is written last, inside the table directory, so a partial write has no marker.
        The version check detects changed inputs, and the file count check detects missing files.
        """
        marker = self.resume and files.read_json(self.spark, self.path(name, "_STAGE"))
        if not marker or version not in (None, marker["version"]):
            return None
        stored_df = self.spark.read.schema(
            StructType.fromJson(marker["schema"])
        ).parquet(self.path(name))
        return stored_df if len(stored_df.inputFiles()) == marker["n_files"] else None

    def stage(
        self, name: str, version: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return table ``name``, building it first unless ``finished_stage`` finds it for this ``version``."""
        if (stored_df := self.finished_stage(name, version)) is not None:
            log.info("%s: already built", name)
            return stored_df
        with scratch_scope():
            stored_df = self.write(name, build())
        marker = {
            "version": version,
            "n_files": len(stored_df.inputFiles()),
            "schema": stored_df.schema.jsonValue(),
        }
        files.write_json(self.spark, self.path(name, "_STAGE"), marker)
        return stored_df
