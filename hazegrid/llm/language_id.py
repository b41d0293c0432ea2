"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are packed with one bit per language in
each cell, so ANDing the cells that an n-gram hashes to gives a bitmask of all languages that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from hazegrid.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, segment_ids, mix64
from hazegrid.llm.sharing import share
from hazegrid.llm.texts import CHUNK_BYTES, Texts, annotate
from hazegrid.storage.scratch import materialize, materialize_with_size, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 4
_BLOOM_INDEX_BITS = 20
_N_PROBES = 3
_COUNT_CHUNK_SIZE = 16 * 2**20
# Minimum frequency of an n-gram within a language. This bounds the number of n-grams per filter.
_MIN_SHARE = 5e-6
# The n-gram must also reach this fraction of its highest frequency in any language.
_MIN_RELATIVE_SHARE = 0.25
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where bit ``i`` of ``planes[p, cell]`` belongs to ``languages[8 * p + i]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def hits(self, rows: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
        """Count Bloom filter hits per text and language. ``rows`` gives the text index of each n-gram."""
        probe_indices, hits = _bloom_indices(grams), []
        for plane in self.planes:
            masks = np.bitwise_and.reduce(
                [plane.take(indices) for indices in probe_indices]
            )
            hits.append(
                np.bincount(rows << 8 | masks, minlength=n_texts << 8).reshape(-1, 256)
                @ _BITS_OF_BYTE
            )
        return np.hstack(hits)[:, : len(self.languages)]

    def shares(self, hits: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        """Convert hit counts to fractions of each text's n-grams, corrected for expected false positives."""
        hit_rates = hits / np.maximum(n_grams, 1)[:, None]
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def fit_language_filters(docs: DataFrame) -> LanguageFilters:
    """Build a Bloom filter of each language's characteristic n-grams from rows with non-null ``text`` and ``lang``.

    Comparing frequencies across languages filters out foreign quotations and minor label noise. Counts are
    pre-aggregated before the shuffle, and only one 128 KB filter per language is collected, up to ``MAX_LANGUAGES``.
    """
    labelled = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    with scratch_scope():
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = materialize_with_size(
            counts.groupBy("lang").agg(F.sum("n").alias("total"))
        )
        if totals.n_rows > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {totals.n_rows} values; at most {MAX_LANGUAGES} can be learned"
            )
        frequency = col("n") / col("total")
        frequent_grams = counts.join(totals.join_side, "lang").filter(
            frequency >= _MIN_SHARE
        )
        scored_grams = frequent_grams.withColumn(
            "relative", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        selected_grams = scored_grams.filter(
            col("relative") >= _MIN_RELATIVE_SHARE
        ).select("lang", "total", "gram")
        filters = (
            selected_grams.groupBy("lang")
            .applyInArrow(_build_bloom_filter, "lang string, total long, bits binary")
            .collect()
        )

    filters.sort(key=lambda row: (-row.total, row.lang))
    planes = np.zeros((-(-len(filters) // 8), 2**_BLOOM_INDEX_BITS), np.uint8)
    false_positive_rates = []
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        planes[lang_index // 8] |= bits << (lang_index % 8)
        false_positive_rates.append(bits.mean() ** _N_PROBES)
    return LanguageFilters(
        [row.lang for row in filters], planes, np.array(false_positive_rates)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, best-matching language (``lang_pred``) and its n-gram hit rate (``score``).

    Predictions use the full text and no other column. Ties go to the language with more training text. The result is
    ``und`` with score 0 if the text is null or has no letters, or if no language was fitted. Rows with a null or
    duplicate id are scored normally, extra columns are ignored, and empty input produces an empty result.
    """
    shared_filters = share(docs.sparkSession, filters)
    lang_codes = np.array([UNDETERMINED, *filters.languages], object)

    def predict(texts: Texts) -> list[np.ndarray]:
        if len(lang_codes) == 1:
            return [lang_codes.repeat(len(texts)), np.zeros(len(texts))]
        hits = np.zeros((len(texts), len(lang_codes) - 1))
        n_grams = np.zeros(len(texts), np.int64)
        for rows, grams in iter_char_ngrams(texts):
            hits += shared_filters.value.hits(rows, grams, len(texts))
            n_grams += np.bincount(rows, minlength=len(texts))
        scores = shared_filters.value.shares(hits, n_grams)
        return [
            lang_codes[(1 + scores.argmax(axis=1)) * (n_grams > 0)],
            scores.max(axis=1),
        ]

    return annotate(docs, predict, "lang_pred string, score double")


def iter_char_ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every character n-gram after ``_normalize_letters``, in bounded chunks."""
    code_points, offsets = _normalize_letters(texts)
    for start in range(0, len(code_points), CHUNK_BYTES):
        chunk = code_points[start : start + CHUNK_BYTES + _LONGEST_GRAM].astype(
            np.uint64
        )
        hashes = chunk
        rows = segment_ids(np.clip(offsets - start, 0, len(chunk)))
        for shift in range(1, _LONGEST_GRAM):
            hashes = (hashes[:-1] + 1) * GOLDEN_RATIO_64 + chunk[shift:]
            if shift + 1 >= _SHORTEST_GRAM:
                valid_starts = np.flatnonzero(
                    (rows[shift:] == rows[:-shift])[:CHUNK_BYTES]
                )
                yield rows[valid_starts], hashes[valid_starts]


def _normalize_letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, with one 0 at each end of a text and per run of non-letters."""
    padded = [f" {text} " for text in texts.lower().to_arrow().to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    )[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return (code_points * is_letter)[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _bloom_indices(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix64(grams).view(np.int64)
    return [
        hashes >> (probe * _BLOOM_INDEX_BITS) & (2**_BLOOM_INDEX_BITS - 1)
        for probe in range(_N_PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            for _, chunk in texts.chunks(_COUNT_CHUNK_SIZE):
                grams, counts = _count_distinct_ngrams(chunk)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": grams,
                        "n": counts,
                    }
                )


def _count_distinct_ngrams(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    gram_chunks = (
        grams for _, chunk in texts.chunks() for _, grams in iter_char_ngrams(chunk)
    )
    partial_counts = [np.unique(grams, return_counts=True) for grams in gram_chunks]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    encoded = pa.array(grams.view(np.int64)).dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), counts).astype(
        np.int64
    )


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(2**_BLOOM_INDEX_BITS, bool)
    bits[np.concatenate(_bloom_indices(grams["gram"].to_numpy().view(np.uint64)))] = (
        True
    )
    return grams.select(["lang", "total"])[:1].append_column(
        "bits", pa.array([np.packbits(bits).tobytes()])
    )
