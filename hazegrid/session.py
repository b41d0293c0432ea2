"""SparkSession setup for the CLI and tests. The jobs themselves accept any session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A job compiles several hundred stages, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression is slow for tables of 90 columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tables are small and files are cheap to open and list, so use smaller partitions.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Performance settings for any session that runs jobs on the input tables. None of them affects results.
JOB_SETTINGS = {
    # By default, partition discovery on a date-partitioned table launches one task per day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "24",
    # Whole-stage codegen emits huge methods for wide tables, and the JVM won't JIT-compile any over 8,000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings for scanning the gridded archives, whose rows take only a few bytes each on disk.
ARCHIVE_SETTINGS = {
    # The defaults give each task tens of millions of rows. These two values keep Spark's ratio of 32 small files per task.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    # A task that writes to fewer date partitions than this skips the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Keep row groups small: each open writer buffers one, and downstream reads cannot split one across tasks.
    "parquet.block.size": str(8 * 1024 * 1024),
}


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` without overriding values already set on the session."""
    _set_missing_settings(spark, JOB_SETTINGS)


@contextmanager
def archive_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``ARCHIVE_SETTINGS`` without overriding values already set on the session."""
    applied_keys = _set_missing_settings(spark, ARCHIVE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("hazegrid")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, using all cores by default."""
    cores = cores or os.cpu_count()
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_cluster_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )
