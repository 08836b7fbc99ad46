"""Sort the suffixes in each bucket and detect repeats from the sorted order."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from lanecost.llm.repeats.multikey import KEY_BYTES, common_prefix_lengths, suffix_array
from lanecost.llm.repeats.segments import ANCHOR_BYTES, unpack_segments

# A finding is a span of a row's text. A null ``window`` marks a confirmed repeat. Otherwise the span is a
# candidate that may also occur in an adjacent bucket, and ``window`` holds its bytes.
FINDING_COLUMNS = "id_key long, text_key long, start int, end int, window binary"


def search_buckets(
    batches: Iterator[pa.RecordBatch], window: int, splitters: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Search packed segments for repeats and yield ``FINDING_COLUMNS`` rows. Input must be ordered by bucket."""
    for bucket_id, packed_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        yield from _Bucket(
            *unpack_segments(packed_rows),
            window,
            splitters[max(0, bucket_id - 1) : bucket_id + 1],
        ).findings()


class _Bucket:
    """The segments whose sort keys fall between two splitters.

    Suffix comparisons can read past the end of a segment into the following bytes. This only breaks
    ties between otherwise equal suffixes: a window is matched using only bytes in its own segment.
    """

    def __init__(
        self,
        places: np.ndarray,
        contents: bytearray,
        window: int,
        boundaries: list[bytes],
    ):
        padding = contents[:0] = bytes(window + KEY_BYTES)
        boundaries_offset = len(contents)
        contents += b"".join(key[:window] for key in boundaries) + padding
        data = np.frombuffer(contents, np.uint8)
        suffixes = (
            len(padding)
            + places["size"].cumsum(dtype=np.int64)
            - places["size"]
            + places["anchor"]
        )
        order, lcp = suffix_array(data, suffixes, window)
        suffixes, places = suffixes[order], places[order]

        max_boundary_lcp = np.zeros(len(order), np.int64)
        for i in range(len(boundaries)):
            boundary_starts = np.full(len(order), boundaries_offset + i * window)
            shares_anchor = (
                common_prefix_lengths(data, suffixes, boundary_starts, ANCHOR_BYTES)
                == ANCHOR_BYTES
            )
            boundary_lcp = common_prefix_lengths(
                data, suffixes[shares_anchor], boundary_starts[shares_anchor], window
            )
            max_boundary_lcp[shares_anchor] = np.maximum(
                max_boundary_lcp[shares_anchor], boundary_lcp
            )

        # Most suffixes differ from both neighbours within the anchor bytes and can be pruned.
        is_candidate = (
            np.maximum.reduce([lcp, np.append(lcp[1:], 0), max_boundary_lcp])
            >= ANCHOR_BYTES
        )
        self._data = data
        self._window = window
        self._periodic = places[places["run"] > 0]
        self._places = places[is_candidate]
        self._suffixes = suffixes[is_candidate]
        self._shared = lcp[is_candidate]
        self._with_boundary = max_boundary_lcp[is_candidate]

    def findings(self) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans, plus one occurrence of each window that may also occur in another bucket."""
        yield _build_findings_batch(
            self._periodic, 0, self._periodic["size"] + self._periodic["run"]
        )
        anchors = self._places["anchor"]
        min_lead = np.full(len(anchors), self._window)
        max_lead = np.full(len(anchors), -1)
        for lead, segment_idx, class_ids in self._window_classes():
            _, first_idx, inverse, counts = np.unique(
                class_ids, return_index=True, return_inverse=True, return_counts=True
            )
            repeated_idx = segment_idx[counts[inverse] > 1]
            min_lead[repeated_idx], max_lead[repeated_idx] = (
                np.minimum(min_lead[repeated_idx], lead),
                lead,
            )

            # If a window has a duplicate in another bucket, its bytes from the anchor on match the splitter between them.
            distinct_idx = segment_idx[first_idx]
            if len(
                candidate_idx := distinct_idx[
                    self._with_boundary[distinct_idx] >= self._window - lead
                ]
            ):
                windows = [
                    self._data[pos : pos + self._window].tobytes()
                    for pos in self._suffixes[candidate_idx] - lead
                ]
                start = anchors[candidate_idx] - lead
                yield _build_findings_batch(
                    self._places[candidate_idx], start, start + self._window, windows
                )

        # All windows in a segment overlap at its anchor, so its repeated windows merge into a single span.
        has_repeat = max_lead >= 0
        yield _build_findings_batch(
            self._places[has_repeat],
            (anchors - max_lead)[has_repeat],
            (anchors - min_lead + self._window)[has_repeat],
        )

    def _window_classes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each ``lead`` (bytes before the anchor), the segments with such a window, and the windows' class ids.

        Identical windows share an equivalence class. Suffixes that match from the anchor to the end of the
        window are adjacent in sorted order. Sorting the reversed data from each anchor likewise groups the
        matching lead bytes.
        """
        lead_limit = self._window - ANCHOR_BYTES
        order, left_lcp = suffix_array(
            self._data[::-1].copy(), len(self._data) - self._suffixes, lead_limit
        )
        left_rank = np.argsort(order)
        bytes_before = self._places["anchor"].copy()
        bytes_after = self._places["size"] - self._places["anchor"]
        for lead in range(lead_limit + 1):
            segment_idx = np.flatnonzero(
                (bytes_before >= lead) & (bytes_after >= self._window - lead)
            )
            right_classes = (self._shared < self._window - lead).cumsum()
            left_classes = (left_lcp < lead).cumsum()
            yield lead, segment_idx, right_classes[segment_idx] * (
                len(order) + 1
            ) + left_classes[left_rank[segment_idx]]


def _build_findings_batch(
    places: np.ndarray, start, end, windows: list[bytes] | None = None
) -> pa.RecordBatch:
    """Build a batch of findings, converting segment-relative offsets to text offsets."""
    return pa.record_batch(
        {
            "id_key": places["id"].copy(),
            "text_key": places["text"].copy(),
            "start": (places["start"] + start).astype(np.int32),
            "end": (places["start"] + end).astype(np.int32),
            "window": (
                pa.array(windows, pa.binary())
                if windows
                else pa.nulls(len(places), pa.binary())
            ),
        }
    )
