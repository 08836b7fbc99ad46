"""The WARC 1.1 record format (ISO 28500)."""

import base64
from collections.abc import Mapping
from typing import NamedTuple

SUFFIX = ".warc.gz"
SIGNATURE = b"WARC/"
# Extension fields that store the source page ids.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_BLANK_LINE = b"\r\n\r\n"


class Message(NamedTuple):
    """A WARC record or an HTTP message. Field names are lowercase."""

    first_line: str
    fields: dict[str, str]
    body: bytes


def format_message(first_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a message as its first line, non-null header fields, a blank line and the body."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> Message:
    """Parse a serialized message. This is the inverse of ``format_message``."""
    header, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return Message(
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize header fields and a content block as a complete WARC record."""
    return format_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def parse_record(data: bytes) -> Message | None:
    """Parse exactly one WARC record. Return None if the signature or type is missing or the length is wrong."""
    first_line, fields, body = parse_message(data)
    content_length = parse_int64(fields.get("content-length"))
    if (
        not data.startswith(SIGNATURE)
        or "warc-type" not in fields
        or content_length != len(body) - len(_BLANK_LINE)
    ):
        return None
    return Message(first_line, fields, body[:content_length])


def format_digest(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest as a WARC labelled digest, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(labelled_digest: str | None) -> str | None:
    """Convert a labelled base32 or base16 SHA-1 digest to lowercase hex. Return None for anything else."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    try:
        digest = (
            base64.b32decode(value, casefold=True)
            if len(value) == 32
            else bytes.fromhex(value)
        )
    except ValueError:
        return None
    return digest.hex() if algorithm == "sha1" else None


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a 64-bit integer. Return None if it is missing, invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None
