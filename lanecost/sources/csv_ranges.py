"""Executor-side CSV parsing for a single byte range of a file.

Each record belongs to the range in which it starts. Whether a range's first line begins a new record
or continues a quoted field depends on all preceding ranges. Each range is therefore probed for its
final quote state in both cases, and that state is propagated across ranges before any are parsed.
"""

import codecs
import csv
import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from lanecost.sources.task_files import resolve_file_system

PROBE_COLUMNS = (
    "header array<string>, header_bytes long, if_outside boolean, if_inside boolean"
)
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")

_CHUNK_BYTES = 4 << 20
# A quote opens a quoted field only at the start of a field; anywhere else it is a literal character.
_TO_CLOSING_QUOTE = rb'[^"]*+(?:""[^"]*+)*+"'
_QUOTE = rb'(?<=[^,\r\n])"|"' + _TO_CLOSING_QUOTE
_RECORD = re.compile(rb'(?:[^"\r\n]++|%b)*+' % _QUOTE)
_FROM_OUTSIDE_QUOTES = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE)
_FROM_INSIDE_QUOTES = re.compile(_TO_CLOSING_QUOTE + _FROM_OUTSIDE_QUOTES.pattern)
# Arrow's scan for special characters stops at NUL, so temporarily substitute a byte that never occurs in UTF-8.
_NUL_PLACEHOLDER = b"\xff"


def probe_range(path: str, start: int, end: int | None) -> dict:
    """Return a range's ``PROBE_COLUMNS``: the header (first range only) and final quote states (all but the last)."""
    with _open_csv(path) as file:
        header_info = _read_header(file) if start == 0 else {}
        if end is None:
            return header_info
        _seek_line(file, start)
        lines = _read_lines(file, end - file.tell()).removeprefix(
            b"" if start else codecs.BOM_UTF8
        )
    return {
        **header_info,
        "if_outside": _ends_inside_quotes(lines, False),
        "if_inside": _ends_inside_quotes(lines, True),
    }


def parse_range(part: dict, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Parse the requested columns of a probed range as strings, converting empty fields to null."""
    with _open_csv(part["path"]) as file:
        if part["start"]:
            _seek_line(file, part["start"])
        if part["starts_inside"]:
            _read_rest_of_record(file)
        position, end = part["start"] and file.tell(), part["end"] or math.inf
        while chunk := _read_lines(file, min(end - position, _CHUNK_BYTES)):
            chunk += (
                _read_rest_of_record(file) if _ends_inside_quotes(chunk, False) else b""
            )
            records = chunk[max(0, part["header_bytes"] - position) :]
            position += len(chunk)
            yield from _parse_records(records, part["header"], columns).to_batches()


@contextmanager
def _open_csv(uri: str) -> Iterator[BinaryIO]:
    file_system, path = resolve_file_system(uri)
    stream = (
        file_system.open_input_stream(path)
        if path.endswith(COMPRESSED_SUFFIXES)
        else file_system.open_input_file(path)
    )
    with io.BufferedReader(stream, 1 << 18) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"{uri} is not valid CSV: {error}") from None


def _read_header(file: BinaryIO) -> dict:
    position = 0
    for raw_line in file:
        line = raw_line.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
        position += len(raw_line) - len(line)
        if line:
            header = _RECORD.match(
                line + _read_rest_of_record(file)
                if _ends_inside_quotes(line, False)
                else line
            )[0]
            return {
                "header": next(csv.reader([header.decode()])),
                "header_bytes": position + len(header),
            }
    return {"header": [], "header_bytes": position}


def _seek_line(file: BinaryIO, offset: int) -> None:
    """Seek to the first line that starts at or after ``offset``."""
    file.seek(max(0, offset - 1))
    if offset:
        file.readline()


def _read_lines(file: BinaryIO, size: int) -> bytes:
    """Read the complete lines that start within the next ``size`` bytes."""
    return file.read(size - 1) + file.readline() if size > 0 else b""


def _ends_inside_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in lines:
        return starts_in_quotes
    return not (
        _FROM_INSIDE_QUOTES if starts_in_quotes else _FROM_OUTSIDE_QUOTES
    ).fullmatch(lines)


def _read_rest_of_record(file: BinaryIO) -> bytes:
    """Read the rest of a record from a line that starts inside a quoted field."""
    lines = []
    for line in file:
        lines.append(line)
        if not _ends_inside_quotes(line, True):
            return b"".join(lines)
    raise ValueError("a quoted field is never closed")


def _parse_records(chunk: bytes, header: list[str], columns: list[str]) -> pa.Table:
    has_nul_bytes = "\0" in chunk.decode()
    # Prepend a blank line so Arrow does not mistake a value's first character for a byte order mark.
    source = b"\n" + chunk.replace(b"\0", _NUL_PLACEHOLDER)
    table = arrow_csv.read_csv(
        pa.py_buffer(source),
        arrow_csv.ReadOptions(
            column_names=header, block_size=len(source) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=_skip_if_blank
        ),
        arrow_csv.ConvertOptions(
            include_columns=columns,
            column_types=dict.fromkeys(columns, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    values = (
        (
            pc.replace_substring(column, _NUL_PLACEHOLDER, b"\0")
            if has_nul_bytes
            else column
        )
        for column in table.columns
    )
    return pa.table([column.cast(pa.string()) for column in values], columns)


def _skip_if_blank(record: arrow_csv.InvalidRow) -> str:
    return "error" if record.text.strip() else "skip"
