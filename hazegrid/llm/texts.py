"""Flat byte buffers for Arrow text columns, and a Spark transformation that maps a function over them."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hazegrid.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    segment_ids,
    segment_positions,
    mix64,
)

# Tasks process text in chunks of this size so that their working arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 1024


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# Unicode ranges of Latin-1 symbols, general punctuation and symbols, CJK punctuation, and emoji.
_SYMBOL_RANGES = [
    ("\u0080", "\u00bf"),
    ("\u2000", "\u2bff"),
    ("\u3000", "\u303f"),
    ("\U0001f000", "\U0001ffff"),
]
# Regular expression matching a single word as defined by ``prose_words``.
PROSE_WORD = rf"[^\x00-/:-@\[-`{{-\x7f{''.join(map('-'.join, _SYMBOL_RANGES))}]+"


class Texts:
    """Non-null strings in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create an instance from the bytes of a string or binary column."""
        column = column.cast(pa.large_binary())
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self, arrow_type: pa.DataType = pa.large_string()) -> pa.Array:
        """Convert the texts to an Arrow large string or large binary array."""
        return pa.Array.from_buffers(
            arrow_type,
            len(self),
            [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)],
        )

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield chunks of consecutive rows totalling at most ``max_bytes``. A longer text gets its own chunk."""
        start = 0
        while start < len(self):
            end = max(
                int(
                    np.searchsorted(
                        self.bounds, self.bounds[start] + max_bytes, "right"
                    )
                )
                - 1,
                start + 1,
            )
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end

    def lower(self) -> "Texts":
        """Return the texts with all Unicode letters lowercased."""
        return Texts.of(pc.utf8_lower(self.to_arrow()))

    def ascii_lower(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        return Texts.of(pc.ascii_lower(self.to_arrow()))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a ``width``-byte window fits within one text."""
        lengths = np.diff(self.bounds)
        n_windows = np.maximum(lengths - width + 1, 0)
        return np.repeat(
            np.tile([True, False], len(self)),
            np.column_stack([n_windows, lengths - n_windows]).ravel(),
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, word_bytes: np.ndarray) -> "Words":
        """Split the texts into words, defined as runs of the bytes in a ``byte_class``."""
        return Words(self, word_bytes.take(self.data))

    def prose_words(self) -> "Words":
        """Split the texts into alphanumeric words. Unicode symbols and emoji are delimiters, like ASCII punctuation."""
        word_mask = ALPHANUMERIC.take(self.data)
        lead_positions = np.flatnonzero(self.data >= 0xC2)
        prefixes = (
            self.data[lead_positions].astype(np.int64) << 8
            | self.data[lead_positions + 1]
        )
        for first, last in _SYMBOL_RANGES:
            low, high = (
                int.from_bytes(symbol.encode()[:2]) for symbol in (first, last)
            )
            symbol_starts = lead_positions[(prefixes >= low) & (prefixes <= high)]
            word_mask[symbol_starts[:, None] + np.arange(len(first.encode()))] = False
        return Words(self, word_mask)


class Words:
    """Ordered words of a batch of texts: text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts, word_mask: np.ndarray):
        self._data = texts.data
        self._inside = word_mask
        self.starts, self.ends = texts.runs(word_mask)
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return segment_ids(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return Texts(
            self._data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        uint64_windows = sliding_uint64(self._data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(n_remaining, 8)).view(np.uint64)
            return mix64(
                (uint64_windows[starts] << unused_bits)
                + n_remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * segment_positions(n_extra_chunks) + 8
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def window_hashes(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of each ``width``-word window in a text, given word ``hashes``."""
        rows, rolling_hashes = self.rows(), hashes
        for offset in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + hashes[offset:]
        starts = np.flatnonzero(rows[: len(rolling_hashes)] == rows[width - 1 :])
        return starts, mix64(rolling_hashes[starts])


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_digest(col_name: str = "text") -> Column:
    """Return the SHA-256 digest of a text column, used in place of the full text in shuffles."""
    return unhex(sha2(text_or_empty(col_name), 256))


def annotate(
    docs: DataFrame,
    annotator: Callable[[Texts], Sequence],
    columns: StructType | str,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by the ``columns`` that ``annotator`` derives from its text.

    ``annotator`` receives chunks of complete texts and returns one array or list per column. Null texts are passed as
    empty strings, and malformed UTF-8 as replacement characters. No shuffle is required.
    """
    derived_schema = (
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )
    dtypes = [to_arrow_type(field.dataType) for field in derived_schema]
    passthrough_schema = docs.select(*keep).schema
    schema = StructType([*passthrough_schema, *derived_schema])

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough_cols, text = batch.columns
            for rows, texts in Texts.of(text).chunks():
                derived = [
                    pa.array(values, dtype)
                    for values, dtype in zip(annotator(texts), dtypes, strict=True)
                ]
                yield pa.record_batch(
                    [*(column[rows] for column in passthrough_cols), *derived],
                    schema.names,
                )

    return docs.select(
        *keep, make_valid_utf8(text_or_empty()).alias("_text")
    ).mapInArrow(annotate_batches, schema)
