"""Parallel reader for WARC archives of any size, with no index required.

Each task is assigned a byte range. It scans for the gzip magic number, validates a candidate offset by
decompressing it and parsing its header, and then reads every record that starts inside the range.
"""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecost.llm.warc import records
from lanecost.sources.task_files import resolve_file_system

COLUMNS = (
    "archive string, offset long, record_type string, record_id string, date string, url string, page_id long, "
    "refers_to_record string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 13
_BATCH_BYTES = 1 << 21


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read a ``.warc.gz`` file, or a directory of them, as one row per record with the ``COLUMNS`` schema.

    ``payload`` is the content block without its HTTP header. For revisits it is null, and ``payload_bytes``
    comes from that header. ``payload_digest`` is the declared SHA-1 in hex. Missing fields are null.
    The result does not depend on ``split_bytes``. A corrupt archive fails the job, reporting the file and offset.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{records.SUFFIX}", recursiveFileLookup=True
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", explode(start_offsets).alias("start")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, _BATCH_BYTES),
    )
    schema = to_arrow_schema(StructType.fromDDL(COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            for rows in _batch_rows(
                _read_split(split["path"], split["start"], split["start"] + split_bytes)
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(num_partitions).mapInArrow(read_partition, COLUMNS)


class ArchiveScanner:
    """Scans byte ranges of an open archive for records."""

    def __init__(self, file: BinaryIO, name: str):
        self._file = file
        self._name = name
        self._size = file.seek(0, io.SEEK_END)

    def records_between(
        self, start: int, end: int
    ) -> Iterator[tuple[int, records.Message]]:
        """Yield ``(offset, record)`` for each record starting in ``[start, end)``, even if it extends past ``end``."""
        end = min(end, self._size)
        offset = (
            next(filter(self._starts_record, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (member := self._member_at(offset)):
            yield offset, member[0]
            offset = member[1]
        # The next task would skip corrupt data while scanning for its first record, so report it here.
        if not self._starts_record(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}.")

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            match_idx = -1
            while (match_idx := chunk.find(_GZIP_MAGIC, match_idx + 1)) >= 0:
                yield chunk_start + match_idx

    def _starts_record(self, offset: int) -> bool:
        """Check that consecutive records run from ``offset`` to EOF, or span more than one stored block.

        One valid member is not enough: a payload that is itself an archive may be stored in the file verbatim.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (member := self._member_at(offset)):
            offset = member[1]
        return offset >= lookahead_end

    def _member_at(self, offset: int) -> tuple[records.Message, int] | None:
        """Return the record at ``offset`` and the next offset, or None if the checksum or header is invalid.

        Stops early if the gzip member lacks the WARC signature, since it may be an arbitrarily large payload.
        """
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        data = bytearray()
        try:
            while not decompressor.eof and (chunk := self._file.read(_READ_BYTES)):
                data += decompressor.decompress(chunk)
                offset += len(chunk)
                if not records.SIGNATURE.startswith(data[: len(records.SIGNATURE)]):
                    return None
        except zlib.error:
            return None
        record = records.parse_record(bytes(data)) if decompressor.eof else None
        return record and (record, offset - len(decompressor.unused_data))


def _read_split(uri: str, start: int, end: int) -> Iterator[dict]:
    file_system, path = resolve_file_system(uri)
    with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
        for offset, record in ArchiveScanner(file, uri).records_between(start, end):
            yield {"archive": uri, "offset": offset, **_record_columns(record)}


def _record_columns(record: records.Message) -> dict:
    get_field = record.fields.get
    payload = record.body
    declared_bytes = None
    if get_field("content-type", "").startswith("application/http"):
        _, http_headers, payload = records.parse_message(payload)
        declared_bytes = records.parse_int64(http_headers.get("content-length"))
    is_revisit = get_field("warc-type") == "revisit"
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "page_id": records.parse_int64(get_field(records.PAGE_ID.lower())),
        "refers_to_record": get_field("warc-refers-to"),
        "refers_to": records.parse_int64(get_field(records.REFERS_TO_PAGE_ID.lower())),
        "payload_digest": records.parse_digest(get_field("warc-payload-digest")),
        "payload_bytes": declared_bytes if is_revisit else len(payload),
        "payload": None if is_revisit else payload,
    }


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"] or b"") + len(row["archive"])
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
