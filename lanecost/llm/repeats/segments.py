"""Split texts into segments and pack them into buckets by suffix sort key."""

import struct
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from lanecost.llm.repeats.multikey import KEY_BYTES, sliding_key_view

ANCHOR_BYTES = 2 * KEY_BYTES
PACKED_SEGMENT_COLUMNS = "bucket int, places binary, contents binary"
# A segment's location: the two parts of its row key, its offset in the text, its size, its anchor's offset
# within the segment, and the distance from its start to the start of the last consecutive identical segment.
LOCATION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("text", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i4"),
        ("run", "<i4"),
    ]
)
_LOCATION_FORMAT = "<qqiiii"
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_MASK = np.uint64(2**32 - 1)
_WINDOWS_PER_CHUNK = 1 << 15
_BUFFERED_TEXT_BYTES = 4 << 20


def split_segments(text: bytes, window: int) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield ``(segment, start, anchor, run)`` for each segment, with ``start`` and ``anchor`` as text offsets.

    Periodic text such as ``aaaa...`` has an anchor in every period, so consecutive identical segments are collapsed.
    """
    pending = None
    pending_start = 0
    pending_anchor = 0
    run = 0
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        anchors = _find_anchors(
            text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1], window
        )
        boundaries = [
            0,
            *((anchors[1:] != anchors[:-1]).nonzero()[0] + 1).tolist(),
            len(anchors),
        ]
        for start, stop, anchor in zip(
            boundaries, boundaries[1:], anchors[boundaries[:-1]].tolist()
        ):
            segment = text[chunk_start + start : chunk_start + stop + window - 1]
            if segment == pending:
                run = chunk_start + start - pending_start
                continue
            if pending:
                yield pending, pending_start, pending_anchor, run
            pending = segment
            pending_start = chunk_start + start
            pending_anchor = chunk_start + anchor
            run = 0
    if pending:
        yield pending, pending_start, pending_anchor, run


def sample_keys(
    batches: Iterator[pa.RecordBatch], window: int, rate: float
) -> Iterator[pa.RecordBatch]:
    """Sample segments at the given ``rate`` and yield their sort keys."""
    for batch in batches:
        keys = [
            text[anchor : anchor + window].ljust(window, b"\0") + tiebreaker
            for _, _, text, tiebreaker in _rows(batch)
            for _, _, anchor, _ in split_segments(text, window)
            if xxhash.xxh32_intdigest(tiebreaker, anchor) < rate * 2**32
        ]
        yield pa.record_batch({"key": pa.array(keys, pa.binary())})


def pack_segments(
    batches: Iterator[pa.RecordBatch], window: int, splitters: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield ``PACKED_SEGMENT_COLUMNS`` rows, each holding a compressed block of segments for one bucket.

    A segment's sort key is the leading bytes of its suffix, salted with a row hash. This avoids skew by
    letting splitters spread the copies of a frequent passage across buckets.
    """
    buffers = defaultdict(lambda: (bytearray(), bytearray()))
    buffered_bytes = 0
    pack_location = struct.Struct(_LOCATION_FORMAT).pack
    for id_key, text_key, text, tiebreaker in (
        row for batch in batches for row in _rows(batch)
    ):
        for segment, start, anchor, run in split_segments(text, window):
            key = text[anchor : anchor + window].ljust(window, b"\0") + tiebreaker
            locations, contents = buffers[bisect_right(splitters, key)]
            locations += pack_location(
                id_key, text_key, start, len(segment), anchor - start, run
            )
            contents += segment
        buffered_bytes += len(text)
        if buffered_bytes >= _BUFFERED_TEXT_BYTES:
            yield _flush_buffers(buffers)
            buffered_bytes = 0
    yield _flush_buffers(buffers)


def unpack_segments(packed_rows: Iterator[dict]) -> tuple[np.ndarray, bytearray]:
    """Decompress a bucket's rows and return the segment locations and concatenated segment bytes."""
    locations, contents = bytearray(), bytearray()
    for row in packed_rows:
        locations += zstandard.decompress(row["places"])
        contents += zstandard.decompress(row["contents"])
    return np.frombuffer(locations, LOCATION_DTYPE), contents


def _find_anchors(chunk: bytes, window: int) -> np.ndarray:
    """Return each window's anchor offset (leftmost on ties), using a sliding minimum over doubling widths."""
    keys = sliding_key_view(chunk, "<u8").copy()
    min_hashes = (
        keys[:-KEY_BYTES] * _MULTIPLIERS[0] + keys[KEY_BYTES:] * _MULTIPLIERS[1]
    ) & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    num_positions = window - ANCHOR_BYTES + 1
    while width < num_positions:
        step = min(width, num_positions - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes & _POSITION_MASK


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, bytes]]:
    for id_key, text_key, text in zip(
        *(batch[name].to_pylist() for name in ("id_key", "text_key", "bytes"))
    ):
        yield id_key, text_key, text, (id_key ^ text_key).to_bytes(8, signed=True)


def _flush_buffers(buffers: dict[int, tuple[bytearray, bytearray]]) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    columns = {
        "bucket": pa.array(buffers, pa.int32()),
        "places": pa.array(
            (compress(locations) for locations, _ in buffers.values()), pa.binary()
        ),
        "contents": pa.array(
            (compress(contents) for _, contents in buffers.values()), pa.binary()
        ),
    }
    buffers.clear()
    return pa.record_batch(columns)
