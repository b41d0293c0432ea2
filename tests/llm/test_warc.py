"""Round-trip tests for WARC archives, using both index lookups and a plain sequential reader."""

import gzip
from collections import Counter
from pathlib import Path

import pytest

from hazegrid.llm.capture_index import ArchiveFolder, ArchiveReader
from hazegrid.llm.warc import WebArchive, write_archive
from hazegrid.llm.warc_records import Capture, url_key
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. A third share one URL, and the last two embed WARC delimiters and headers to test record framing.
_URLS = [
    f"https://h{n % 7}.example.org/{n}" if n % 3 else "http://example.com/"
    for n in range(150)
]
PAGES = [
    *((n, url, random_text(n % 40, 9)) for n, url in enumerate(_URLS)),
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
    (None, "http://example.net/unnamed", random_text(1, 9)),
    (
        200,
        "http://example.net/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (201, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
]


def expected(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            (
                n
                for n, _, other in PAGES
                if (other or "") == (html or "") and n is not None
            ),
            default=None,
        )
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        yield page_id, "revisit" if is_revisit else "response", (
            first_id if is_revisit else None
        ), payload


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        documents(spark, PAGES, SCHEMA),
        str(path),
        file_bytes=5_000,
        block_lines=4,
        part_blocks=3,
    )
    return path


def test_payloads_round_trip_exactly(spark, folder):
    captures_df = WebArchive.open(spark, str(folder)).captures_of_pages(
        documents(spark, PAGES, SCHEMA)
    )
    assert sort_rows(captures_df.drop("url")) == sort_rows(expected(0))


def test_small_payloads_are_not_written_as_revisit_records(
    spark, tmp_path, as_if_large
):
    pages = documents(spark, PAGES, SCHEMA)
    captures_df = write_archive(
        pages, str(tmp_path), min_revisit_bytes=60
    ).captures_of_pages(pages)
    assert sort_rows(captures_df.drop("url")) == sort_rows(expected(60))


def test_output_files_are_standard_gzipped_warc(folder):
    record_type_counts = Counter()
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().strip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                block = file.read(int(headers["Content-Length"]))
                assert (version, block[:8], file.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1",
                    b"\r\n\r\n",
                )
                record_type_counts[headers["WARC-Type"]] += 1
    assert record_type_counts == Counter(row[1] for row in expected(0))


def test_lookups_by_url_and_domain_span_blocks_and_parts(spark, folder):
    archive = WebArchive.open(spark, str(folder))
    urls = spark.createDataFrame(
        [("HTTPS://www.example.com:443#top",), ("http://absent.example/",)],
        "url string",
    )
    assert sorted(
        row.page_id for row in archive.captures_of_urls(urls).collect()
    ) == list(range(0, 150, 3))
    assert (
        archive.captures_with_prefix(
            spark.createDataFrame([("org,example,",)], "prefix string")
        ).count()
        == 100
    )


def test_lookup_issues_few_range_reads(spark, folder, monkeypatch):
    archive = WebArchive.open(spark, str(folder))
    read_calls = []
    original_read = ArchiveFolder.read
    monkeypatch.setattr(
        ArchiveFolder,
        "read",
        lambda self, *args: read_calls.append(args) or original_read(self, *args),
    )
    assert (
        len(
            list(
                ArchiveReader(archive.uri, archive.parts).lines(
                    Capture(*PAGES[76][:2]).key
                )
            )
        )
        == 1
    )
    assert len(read_calls) <= 4 < len(archive.parts)


def test_url_keys_reverse_the_host():
    assert (
        url_key("http://user@WWW.News.Example.com:8080/A?b=2&a=1#x")
        == "com,example,news:8080)/a?a=1&b=2"
    )
    assert (url_key(None), url_key("not a url")) == ("about:blank", "not%20a%20url")


def test_empty_archive_is_committed_and_not_overwritten(spark, tmp_path):
    pages = documents(spark, [], SCHEMA)
    assert WebArchive.open(spark, str(tmp_path)) is None
    assert (
        write_archive(pages, str(tmp_path))
        .captures_of_pages(documents(spark, PAGES[:1], SCHEMA))
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))
