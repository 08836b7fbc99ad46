"""Tests for writing WARC archives and reading them back in byte-range splits."""

import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.sql.functions import lit

from lanecost.llm import queries
from lanecost.llm.warc import records
from lanecost.llm.warc.reader import ArchiveScanner, read_archives
from lanecost.llm.warc.writer import write_archives
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.helpers import generate_random_text, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    return gzip.compress(
        records.format_record({"WARC-Type": "resource"}, payload), level
    )


def scan_archive_splits(archive: bytes, split_bytes: int) -> list[bytes]:
    scanner = ArchiveScanner(io.BytesIO(archive), "archive")
    starts = range(0, len(archive), split_bytes)
    return [
        record.body
        for start in starts
        for _, record in scanner.records_between(start, start + split_bytes)
    ]


def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # The last URL simulates a header injection attempt.
    pages = [
        (1, "a", large_html),
        (7, "b", large_html),
        (7, "b", large_html),
        (None, "c", large_html),
        (2, None, small_html),
        (3, "d", small_html),
    ]
    pages += [
        (4, "e", None),
        (5, "f", ""),
        (6, "g", generate_random_text(1, 50_000)),
        (8, "h\r\nPage-ID: 9", "\r\n\r\nWARC/1.1\r\n"),
    ]
    output_dir = str(tmp_path / "with space")
    pages_df = create_small_dataframe(spark, pages, PAGES_SCHEMA).withColumns(
        {"digest": lit(0), "payload": lit(0)}
    )
    assert write_archives(pages_df, output_dir) == len(pages)

    actual = read_archives(spark, output_dir, split_bytes=20_000).collect()
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 7
        record_fields = (
            ("revisit", 7, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows([[row[name] for name in columns] for row in actual], expected)
    referenced_ids = {row.refers_to_record for row in actual if row.refers_to}
    assert referenced_ids == {row.record_id for row in actual if row.page_id == 7}
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.rglob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))
        == 0
    )
    assert read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("split", [1, 2, 97, 1000, 10**6])
def test_each_record_is_read_exactly_once_despite_embedded_gzip_headers(split):
    # With compression disabled, these payloads embed the gzip magic number and complete valid members in other members.
    payloads = [
        b"plain",
        b"\x1f\x8b\x08" * 20,
        member(b"inner") * 3,
        b"",
        random.Random(1).randbytes(3000),
        b"last",
    ]
    assert (
        scan_archive_splits(
            b"".join(member(payload, level=0) for payload in payloads), split
        )
        == payloads
    )


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        member(random.Random(seed).randbytes(2000)) for seed in range(100)
    )
    assert scan_archive_splits(
        member(b"first") + member(nested_archive, level=0) + member(b"last"), 30_000
    ) == [b"first", nested_archive, b"last"]


def test_gzipped_payload_is_not_fully_decompressed_into_memory():
    compressed_payload = gzip.compress(bytes(60 << 20))
    archive = member(b"first") + member(compressed_payload, level=0) + member(b"last")
    tracemalloc.start()
    actual = list(
        ArchiveScanner(io.BytesIO(archive), "test").records_between(
            len(member(b"first")) + 1, len(archive)
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [record.body for _, record in actual] == [b"last"] and peak_bytes < 40 << 20


@pytest.mark.parametrize("split", [50, 700, 10**6])
def test_corrupt_archive_raises_error(split):
    # Deliberately corrupt a synthetic archive by truncating it, overwriting bytes or prepending junk.
    archive = b"".join(
        member(generate_random_text(seed, 40).encode()) for seed in range(10)
    )
    for corrupt_archive in (
        archive[:-9],
        archive[:1000] + b"\0\0\0\0" + archive[1004:],
        b"junk" + archive,
    ):
        with pytest.raises(ValueError, match="damaged"):
            scan_archive_splits(corrupt_archive, split)


def test_query_reads_back_every_page(spark, tiny_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(tiny_dir, "pages")
    }
    expected = []
    for page_id, payload in payloads.items():
        original_id = (
            max(other_id for other_id, other in payloads.items() if other == payload)
            if len(payload) >= 1000
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(queries.archive_round_trip(spark, tiny_dir).collect(), expected)
