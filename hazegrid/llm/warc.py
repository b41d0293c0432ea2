"""Writing pages to WARC files with a two-level capture index, and reading captures back through that index."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    split_part,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegrid.llm.capture_index import ArchiveFolder, ArchiveReader, write_index
from hazegrid.llm.texts import text_digest, text_or_empty
from hazegrid.llm.warc_records import Capture, encode_record, url_key
from hazegrid.storage import files
from hazegrid.storage.scratch import materialize, materialize_with_size, scratch_scope

_MANIFEST = "index.json"
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class WebArchive:
    """A committed archive: its folder URI, and the first key and directory file of each index part."""

    uri: str
    parts: list[list[str]]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "WebArchive | None":
        """Open the archive committed to ``folder`` by ``write_archive``, or return ``None`` if there is none."""
        parts = files.read_json(spark, files.join(folder, _MANIFEST))
        return None if parts is None else cls(files.uri(spark, folder), parts)

    def captures_of_pages(self, pages: DataFrame) -> DataFrame:
        """Look up records by ``page_id`` and ``url``; see ``captures_with_prefix``."""
        lookup_df = pages.select(col("page_id").cast("long"), make_valid_utf8("url"))
        return self.captures_with_prefix(
            _map_to_prefixes(lookup_df, lambda *page: Capture(*page).key)
        )

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Look up all records that share a URL key with any given ``url``; see ``captures_with_prefix``."""
        lookup_df = urls.select(make_valid_utf8("url"))
        return self.captures_with_prefix(
            _map_to_prefixes(lookup_df, lambda url: f"{url_key(url)} ")
        )

    def captures_with_prefix(self, prefixes: DataFrame) -> DataFrame:
        """For each distinct ``prefix``, such as ``org,example``, return the records whose key starts with it.

        Each row has the record's ``page_id``, stored ``url``, ``record_type``, the page that a revisit ``refers_to``
        and the full ``payload``. Tasks search ranges of sorted keys, so each index block is read about once. Matching
        index lines are repartitioned by file and offset to avoid read skew from URLs with many captures.
        """
        schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))

        def search_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = ArchiveReader(self.uri, self.parts)
            return _text_batches(
                "line",
                (
                    line
                    for (prefix,) in _iter_rows(batches)
                    for line in reader.lines(prefix)
                ),
            )

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = ArchiveReader(self.uri, self.parts)
            rows = []
            n_bytes = 0
            for (line,) in _iter_rows(batches):
                record = reader.record(line)
                payload = reader.payload(record)
                rows.append(
                    (
                        *record.capture,
                        record.record_type,
                        record.original and record.original.page_id,
                        payload,
                    )
                )
                n_bytes += len(payload) + len(line)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, n_bytes = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

        sorted_prefixes = (
            prefixes.select("prefix").dropna().distinct().orderBy("prefix")
        )
        index_lines = sorted_prefixes.mapInArrow(search_index, "line string")
        file, offset = (
            split_part("line", lit(" "), lit(position)) for position in (-3, -2)
        )
        repartitioned = index_lines.repartition(
            file, floor(offset.cast("long") / _BATCH_BYTES)
        )
        return repartitioned.sortWithinPartitions(file, offset.cast("long")).mapInArrow(
            fetch_records, _CAPTURE_SCHEMA
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    *,
    file_bytes: int = 2**30,
    block_lines: int = 512,
    part_blocks: int = 4096,
) -> WebArchive:
    """Write and index one record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the HTML in UTF-8, empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    row with the smallest id becomes a response and the others become revisits of it. Null ids sort last, and rows
    tied for the smallest id are all responses. A null or empty URL is stored as ``about:blank``. Other columns are
    ignored.

    Executors write directly to ``folder``, which must be accessible to all of them, and the manifest is written last.
    Orphan files from failed attempts are not indexed. Raises ``FileExistsError`` if the folder already contains a
    committed archive. An empty input gives an archive with no records.
    """
    spark = pages.sparkSession
    manifest_path = files.join(folder, _MANIFEST)
    uri = files.uri(spark, folder)
    if WebArchive.open(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(
        page_id: int, url: str, payload: bytes, original: dict | None
    ) -> tuple[str, bytes]:
        capture = Capture(page_id, url)
        return capture.key, encode_record(
            capture, payload, date, original and Capture(**original)
        )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = ArchiveFolder(uri).write(
            ".warc.gz", starmap(encode, _iter_rows(batches)), file_bytes
        )
        return _text_batches(
            "line", (" ".join(map(str, location)) for location in locations)
        )

    def write_index_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = write_index(
            ArchiveFolder(uri),
            (line for (line,) in _iter_rows(batches)),
            block_lines,
            part_blocks,
        )
        yield pa.record_batch({"part": pa.array(list(parts), pa.list_(pa.string()))})

    with scratch_scope():
        # The sort reads its input twice, so materialize first to pin which attempt's files get indexed.
        index_lines = materialize(
            _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
                write_records, "line string"
            )
        )
        parts_df = index_lines.orderBy("line").mapInArrow(
            write_index_parts, "part array<string>"
        )
        parts = sorted(row.part for row in parts_df.collect())
    files.write_json(spark, manifest_path, parts)
    return WebArchive(uri, parts)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's id, URL and payload, plus the original capture if the page is a revisit."""
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        text_digest("html").alias("digest"),
    )
    candidates = payloads.where(octet_length("payload") >= min_revisit_bytes)
    first_capture = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    ).dropFields("unnamed")
    duplicates = (
        candidates.groupBy("digest")
        .agg(first_capture.alias("first"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    joined = payloads.join(
        materialize_with_size(duplicates.drop("n")).join_side, "digest", "left"
    )
    original = when(~col("first.page_id").eqNullSafe(col("page_id")), col("first"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _text_batches(column_name: str, values: Iterable[str]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({column_name: pa.array(chunk, pa.string())})
        for chunk in batched(values, _BATCH_ROWS)
    )


def _map_to_prefixes(df: DataFrame, prefix_fn: Callable[..., str]) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _text_batches(
            "prefix", starmap(prefix_fn, _iter_rows(batches))
        ),
        "prefix string",
    )
