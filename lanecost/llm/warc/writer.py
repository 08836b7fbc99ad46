"""WARC writer that deduplicates large page payloads."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)

from lanecost.llm.columns import to_utf8_bytes
from lanecost.llm.execution import WorkTables, use_small_batches
from lanecost.llm.warc import records
from lanecost.sources.files import Location
from lanecost.sources.task_files import resolve_file_system

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}
_GZIP_FORMAT = zlib.MAX_WBITS | 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the count.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the largest id is the
    ``response`` and the others are ``revisit`` records that refer to it. A null id counts as the
    smallest, and rows tied for the largest id are all responses. Null html becomes an empty payload,
    a null url becomes ``about:blank``, and spaces and control characters in a url are percent-encoded.
    Other columns are ignored. An empty input produces a directory with no archives.

    Each task writes one archive to a hidden temporary file and renames it when complete, so retries
    never leave partial or duplicate archives. The ``_finished.json`` marker is written last.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    use_small_batches(spark)
    uri = target.qualified()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warc_records = (
            _format_page(page, date) for batch in batches for page in batch.to_pylist()
        )
        members = (
            zlib.compress(record, compression_level, _GZIP_FORMAT)
            for record in warc_records
        )
        yield pa.record_batch({"records": [_write_archive(members, uri)]})

    with WorkTables(spark, "archives") as work_tables:
        task_counts = _with_originals(pages, min_revisit_bytes, work_tables).mapInArrow(
            write_partition, "records long"
        )
        record_count = task_counts.agg(F.sum("records")).first()[0] or 0
    (target / "_finished.json").write_json({"records": record_count})
    return record_count


def _with_originals(
    pages: DataFrame, min_revisit_bytes: int, work_tables: WorkTables
) -> DataFrame:
    """Add each page's payload ``digest`` and, for revisits, the ``original`` page it refers to."""
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    by_digest = pages.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals = work_tables.store(
        digest_stats.filter("copies > 1").drop("copies"), "originals"
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return pages.join(originals, "digest", "left").withColumn(
        "original", when(is_revisit, col("original"))
    )


def _write_archive(members: Iterator[bytes], output_uri: str) -> int:
    if (first_member := next(members, None)) is None:
        return 0
    file_system, output_dir = resolve_file_system(output_uri)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for member in chain([first_member], members):
            archive.write(member)
            record_count += 1
    file_system.move(
        temp_path,
        f"{output_dir}/part-{TaskContext.get().partitionId():06d}{records.SUFFIX}",
    )
    return record_count


def _format_page(page: dict, date: str) -> bytes:
    """Serialize a page as a WARC record. Revisits omit the payload but keep the HTTP header with its size."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"].translate(_URI_ESCAPES),
        "WARC-Payload-Digest": records.format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        records.PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": original["url"].translate(_URI_ESCAPES),
            "WARC-Refers-To-Date": date,
            records.REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response = records.format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else page["payload"]
    )
    return records.format_record(fields, response)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
