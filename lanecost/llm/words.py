"""Vectorized tokenization of text batches within a task, without creating a Python object per word."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """All words of a batch, in order. Positions are byte offsets into ``data``, the concatenated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(
            np.arange(len(self.first_words) - 1), np.diff(self.first_words)
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split non-null binary texts into words, defined as maximal runs of bytes not in ``separators``.

    ``text_starts`` and ``first_words`` have ``len(texts) + 1`` entries. ``codes`` index into
    ``vocabulary``, the batch's distinct words, so that expensive work runs once per distinct word.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_starts = offsets - offsets[0]

    in_word = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_starts] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Words(
        data,
        text_starts,
        np.searchsorted(starts, text_starts),
        starts,
        ends,
        codes,
        vocabulary,
    )


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    lookup_table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def hash_all(values: Iterable[bytes | str]) -> np.ndarray:
    """Compute a 64-bit hash of each value that is stable across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per input array."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )
