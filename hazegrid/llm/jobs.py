"""Corpus jobs that run each operator on its full input table with production parameters."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    conv,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    substring,
    translate,
)

from hazegrid.llm.decontamination import find_contamination
from hazegrid.llm.inputs import in_fold, read_corpus
from hazegrid.llm.language_id import fit_language_filters, identify_languages
from hazegrid.llm.license_scan import scan_licenses
from hazegrid.llm.mixing import Mix, plan_mix
from hazegrid.llm.quality import fit_quality_model, score_quality
from hazegrid.llm.simhash import near_duplicate_groups
from hazegrid.llm.substring_dedup import remove_repeats
from hazegrid.llm.token_counts import count_tokens, tokenizer_path
from hazegrid.llm.toxicity import fit_toxicity_model, score_toxicity
from hazegrid.llm.warc import WebArchive, write_archive
from hazegrid.sources.inputs import compute_input_version
from hazegrid.storage.workspace import Workspace

MIN_REPEAT_BYTES = 50
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)


def suffix_array_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and the remaining text's hash."""
    return remove_repeats(read_corpus(spark, input_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the first document in its near-duplicate cluster.

    Clusters are the connected components of fingerprints within a Hamming distance of 4.
    """
    groups = near_duplicate_groups(
        read_corpus(spark, input_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the capture index and return payload metadata.

    Each input version gets its own archive under ``warc``, which is reused on reruns.
    """
    pages = read_corpus(spark, input_dir, "pages")
    archive_dir = Workspace(spark, output_dir).path(
        "warc", compute_input_version(spark, input_dir, "pages")
    )
    archive = WebArchive.open(spark, archive_dir) or write_archive(
        pages, archive_dir, min_revisit_bytes=0
    )
    return (
        archive.captures_of_pages(pages)
        .withColumn("sha1", sha1("payload"))
        .select(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32(col("sha1")).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and flagging the rest as ``held_out``."""
    docs = read_corpus(spark, input_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document against the length and repetition rules and a classifier trained on ``labels``."""
    docs = read_corpus(spark, input_dir)
    return score_quality(
        docs, fit_quality_model(docs, read_corpus(spark, input_dir, "labels"))
    )


def benchmark_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents containing at least half of a ``benchmark`` item, in spans of five or more words in any order."""
    contamination = find_contamination(
        read_corpus(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )
    return contamination.drop("tiles")


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labels for two thirds of them and flagging the rest ``held_out``."""
    docs = read_corpus(spark, input_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_corpus(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the 2048-token context window."""
    counts = count_tokens(
        read_corpus(spark, input_dir), tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return scan_licenses(read_corpus(spark, input_dir)).drop("spans")


def source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    mix = plan_training_mix(read_corpus(spark, input_dir))
    # Safe to broadcast: there are no more sources than patterns here, and planning has validated the pattern count.
    sources = broadcast(mix.sources.withColumn("sources", array("source")))
    allocation = mix.allocation().join(sources, "sources")
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size, with source weights cycling 3, 1, 2 and at most two epochs per document."""
    return plan_mix(
        docs,
        lambda names: list(islice(cycle(SOURCE_WEIGHTS), len(names))),
        budget=1.5,
        max_epochs=2,
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, mapping every ten hex digits to eight base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start + 1, 10), 16, 32), 8, "0")
        for start in range(0, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
