"""Readers for the input tables.

A table resolves to the Parquet file or directory ``<input_dir>/<name>.parquet``, falling back to
``<input_dir>/<name>``, so the output directory of the ingest jobs can serve as input to downstream jobs.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.types import StructType

from hazegrid.domain import PANEL_KEY, SCAN_DATE, TARGET
from hazegrid.errors import SchemaError
from hazegrid.operators.columns import normalize_column_names
from hazegrid.operators.filters import drop_missing, non_finite_to_null
from hazegrid.session import apply_job_settings
from hazegrid.sources.schemas import INPUT_SCHEMAS
from hazegrid.storage import files
from hazegrid.storage.workspace import fingerprint

# Stored types that Parquet scans convert to a declared type without loss.
_COMPATIBLE_TYPES = {
    "float": "double",
    "int": "bigint",
    "array<float>": "array<double>",
    "timestamp": "timestamp_ntz",
}
# By default a stream ignores files over a week older than the newest one, which could drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def input_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Resolve the path of an input table."""
    parquet_path = files.join(input_dir, f"{name}.parquet")
    fallback_path = files.join(input_dir, name)
    return (
        parquet_path
        if files.exists(spark, parquet_path) or not files.exists(spark, fallback_path)
        else fallback_path
    )


def check_schema(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has an incompatible type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif expected_type not in (actual_type, _COMPATIBLE_TYPES.get(actual_type)):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``columns`` from a Parquet table, defaulting to all columns except the pandas index."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df.drop("__index_level_0__")


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Validate an input table's schema and read its declared columns. Also applies the job settings."""
    apply_job_settings(spark)
    path = input_path(spark, input_dir, name)
    expected_schema = INPUT_SCHEMAS[name]
    try:
        check_schema(name, spark.read.parquet(path).schema, expected_schema)
    except AnalysisException as error:
        # Treat a directory with no data files yet as an empty table.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return (
        spark.read.schema(expected_schema)
        .parquet(path)
        .selectExpr(*expected_schema.names)
    )


def read_available_columns(
    spark: SparkSession, input_dir: str, name: str, required: Sequence[str]
) -> DataFrame:
    """Normalize column names and read the declared columns present. Fail if a ``required`` column is missing."""
    df = normalize_column_names(spark.read.parquet(input_path(spark, input_dir, name)))
    expected_schema = StructType(
        [
            field
            for field in INPUT_SCHEMAS[name]
            if field.name in (*required, *df.columns)
        ]
    )
    check_schema(name, df.schema, expected_schema)
    return df.select(
        *(col(field.name).cast(field.dataType) for field in expected_schema)
    )


def read_finite(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    return non_finite_to_null(read_input(spark, input_dir, name))


def read_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``station_days``, deduplicated by station and date, with non-finite values as null.

    Duplicates are reduced map-side, before the shuffle. The result has at most one row per station
    and date, which keeps windows partitioned by station bounded in size.
    """
    return read_finite(spark, input_dir, "station_days").dropDuplicates(list(PANEL_KEY))


def read_labeled_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the panel rows that have a target value."""
    return drop_missing(read_panel(spark, input_dir), [TARGET])


def read_prediction_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``prediction_log`` with non-finite values as null, including ``pred_ensemble`` if present."""
    log_df = read_input(spark, input_dir, "prediction_log")
    path = input_path(spark, input_dir, "prediction_log")
    if log_df.inputFiles() and "pred_ensemble" in spark.read.parquet(path).columns:
        log_df = spark.read.schema(
            StructType([*log_df.schema]).add("pred_ensemble", "double")
        ).parquet(path)
    return non_finite_to_null(log_df)


def read_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the timestamp, coordinates and value of every satellite observation."""
    return read_input(spark, input_dir, "aod_obs").drop(SCAN_DATE)


def read_input_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(read_input(spark, input_dir, name).schema)
    path = input_path(spark, input_dir, name)
    if not files.is_folder(spark, path):
        # The file stream source only accepts a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def compute_files_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file at or under ``paths`` for change detection."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return fingerprint(
        *listing.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def compute_input_version(spark: SparkSession, input_dir: str, *names: str) -> str:
    """Return the ``compute_files_version`` hash of the named input tables."""
    return compute_files_version(
        spark, [input_path(spark, input_dir, name) for name in names]
    )
