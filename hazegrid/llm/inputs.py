"""Schemas and readers for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from hazegrid.errors import SchemaError
from hazegrid.sources.inputs import input_path
from hazegrid.storage import files

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# A table below this size may be a single Parquet row group, which only one task can read.
_REPARTITION_THRESHOLD_BYTES = 24 * 2**20
_TARGET_PARTITION_BYTES = 2**19


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns declared in the schema of table ``name``, dropping any extra columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := [column for column in schema.names if column not in df.columns]:
        raise SchemaError(f"{name}: {', '.join(missing)} missing")
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. Small tables are repartitioned across cores because text processing is CPU-intensive."""
    path = input_path(spark, input_dir, name)
    df = conform_to_schema(spark.read.parquet(path), name)
    n_bytes = files.size_in_bytes(spark, path)
    n_partitions = min(
        n_bytes // _TARGET_PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < _REPARTITION_THRESHOLD_BYTES
        else df
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
