"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, input_dir)``, processes all of ``docs`` and reads only auxiliary tables from
``input_dir``. Columns outside the ``documents`` schema are dropped, null text is treated as empty, other nulls
are preserved, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hazegrid.llm import jobs
from hazegrid.llm.decontamination import drop_contaminated
from hazegrid.llm.inputs import conform_to_schema, read_corpus
from hazegrid.llm.quality import drop_low_quality, fit_quality_model
from hazegrid.llm.simhash import drop_near_duplicates
from hazegrid.llm.substring_dedup import remove_repeats
from hazegrid.sources.inputs import compute_input_version
from hazegrid.storage.workspace import Workspace, fingerprint


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive, or rated low quality by a classifier trained on ``labels``."""
    docs = conform_to_schema(docs, "documents")
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus(spark, input_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping one row per cluster: the one with the smallest ID."""
    return drop_near_duplicates(
        conform_to_schema(docs, "documents"),
        jobs.SHINGLE_WORDS,
        jobs.MAX_HAMMING_DISTANCE,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller ID, and drop documents this leaves blank.

    Removal respects character boundaries and recomputes ``n_chars``. Documents with no duplicate spans are unchanged.
    """
    docs = conform_to_schema(docs, "documents").withColumn(
        "has_text", col("text").isNotNull()
    )
    passthrough_cols = ["doc_id", "lang", "source", "n_chars", "has_text"]
    deduped = remove_repeats(
        docs, jobs.MIN_REPEAT_BYTES, whole_characters=True, keep=passthrough_cols
    )
    text = when(col("has_text"), col("kept").cast("string"))
    is_unchanged = size("spans") == 0
    updated = deduped.withColumns(
        {
            "text": text,
            "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(text)),
        }
    )
    return conform_to_schema(
        updated.filter(is_unchanged | col("text").rlike(r"\S")), "documents"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop contaminated documents, which contain at least half of any ``benchmark`` item."""
    return drop_contaminated(
        conform_to_schema(docs, "documents"), read_corpus(spark, input_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return one row per occurrence of each document in the training mix, numbered from 1 in ``epoch``."""
    return jobs.plan_training_mix(conform_to_schema(docs, "documents")).documents()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, write each result to Parquet under the stage name, and return the training mix.

    A rerun with the same inputs and ``output_dir`` resumes after the last completed stage. Output row counts
    for each stage are written to ``reports/rows_by_stage.json``.
    """
    workspace = Workspace(spark, output_dir)
    version = compute_input_version(
        spark, input_dir, "documents", "labels", "benchmark"
    )
    docs = read_corpus(spark, input_dir)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        version = fingerprint(version, name)
        docs = workspace.stage(name, version, partial(stage, spark, docs, input_dir))
        row_counts[name] = docs.count()
        workspace.report("rows_by_stage", **row_counts)
    return docs
