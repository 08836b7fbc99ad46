"""Word shingling, bottom-k sketches (Broder, 1997), and clustering within a bounded block of documents."""

import math
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lanecost.llm.words import hash_all, list_array, sizes_to_offsets, split_words

SKETCH_COLUMNS = "n_shingles long, fingerprint binary, sketch array<long>"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SimilaritySettings(NamedTuple):
    """Similarity threshold and sketch parameters for near-duplicate detection.

    The false negative rate is at most ``miss_probability`` for pairs exactly at the threshold, and far
    lower above it. There are no false positives, because links are verified against the full shingle sets.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-6

    def sketch_matches(self) -> int:
        """Return how many of their union's bottom-k values two documents must share, given ``miss_probability``."""
        size = self.sketch_size
        match_prob = self.threshold
        pmf = (
            math.comb(size, count)
            * match_prob**count
            * (1 - match_prob) ** (size - count)
            for count in range(size + 1)
        )
        return max(
            1, sum(tail_prob <= self.miss_probability for tail_prob in accumulate(pmf))
        )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)`` to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class Shingles:
    """All ``width``-word shingles in a batch of texts, with A-Z lowercased. A shorter text forms one shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(
            pa.array([text.lower() for text in texts.to_pylist()], pa.large_binary())
        )
        word_counts = np.diff(words.first_words)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        # Zero-pad each text so that a short text still fills one complete shingle.
        self._codes = np.zeros(
            len(words.codes) + width * (len(shingle_counts) + 1), np.int32
        )
        self._codes[np.arange(len(words.codes)) + width * words.rows] = words.codes + 1
        self._word_hashes = hash_all([b"", *words.vocabulary])
        self._bounds = sizes_to_offsets(shingle_counts)
        self._width = width
        text_starts = words.first_words[:-1] + width * np.arange(len(shingle_counts))
        self._starts = np.arange(self._bounds[-1]) + np.repeat(
            text_starts - self._bounds[:-1], shingle_counts
        )

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, using a single hash function."""
        word_hashes = self._word_hashes[self._codes]
        hashes = np.zeros(len(word_hashes) - self._width, np.uint64)
        for offset in range(self._width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _ODD_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return self._sets(hashes[self._starts].view(np.int64))

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free, dictionary-encoded ids."""
        shingles = np.lib.stride_tricks.sliding_window_view(self._codes, self._width)[
            self._starts
        ]
        binary_shingles = pa.Array.from_buffers(
            pa.binary(4 * self._width),
            len(shingles),
            [None, pa.py_buffer(shingles.ravel())],
        )
        return self._sets(binary_shingles.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        values = values.copy()
        for start, end in zip(self._bounds, self._bounds[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self._bounds] = True
        return np.split(
            values[is_first[:-1]], sizes_to_offsets(is_first)[self._bounds[1:-1]]
        )


def sketch_texts(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Return each text's shingle set size, 128-bit set fingerprint and bottom-k sketch as ``SKETCH_COLUMNS``."""
    sets = Shingles(texts, similarity.shingle_words).hashed_sets()
    columns = {
        "n_shingles": pa.array([len(values) for values in sets], pa.int64()),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(values.tobytes()) for values in sets], pa.binary()
        ),
        "sketch": list_array(
            [values[: similarity.sketch_size] for values in sets], np.int64
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def cluster_block(
    texts: pa.Array,
    num_probes: int,
    first_candidate: int,
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Return a near-duplicate cluster label for each text. Every text must contain at least one word.

    Each of the first ``num_probes`` texts is compared with later texts from index ``first_candidate`` onward,
    skipping those already in its cluster. Pairs are filtered by size, then by sketch, then by exact similarity.
    """
    shingles, (numerator, denominator) = (
        Shingles(texts, similarity.shingle_words),
        similarity.ratio(),
    )
    sketches = _SketchTable(shingles.hashed_sets(), similarity)
    sets = shingles.exact_sets()
    sizes = np.array([len(values) for values in sets])
    labels = np.arange(len(sets))
    in_probe = np.zeros(sizes.sum(), bool)
    for probe in range(num_probes):
        candidates = np.arange(max(probe + 1, first_candidate), len(sets))
        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        max_sizes = np.maximum(sizes[candidates], sizes[probe])
        candidates = candidates[
            (labels[candidates] != labels[probe])
            & (denominator * min_sizes >= numerator * max_sizes)
        ]
        candidates = (
            sketches.plausible(probe, candidates) if len(candidates) else candidates
        )
        if len(candidates):
            in_probe[sets[probe]] = True
            hits = in_probe[
                np.concatenate([sets[candidate] for candidate in candidates])
            ]
            in_probe[sets[probe]] = False
            intersection_sizes = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                denominator * intersection_sizes
                >= numerator * (sizes[candidates] + sizes[probe] - intersection_sizes)
            ]
            labels[np.isin(labels, labels[matches])] = labels[probe]
    return labels


class _SketchTable:
    """A block's sketches, dictionary-encoded as small integers and zero-padded to the sketch size."""

    def __init__(self, hashed_sets: list[np.ndarray], similarity: SimilaritySettings):
        self._size = similarity.sketch_size
        self._needed = similarity.sketch_matches()
        sketches = [values[: self._size] for values in hashed_sets]
        self._lengths = np.array([len(sketch) for sketch in sketches])
        distinct_values, codes = np.unique(
            np.concatenate(sketches), return_inverse=True
        )
        self._numbers = np.zeros((len(sketches), self._size), np.int32)
        self._numbers[np.arange(self._size) < self._lengths[:, None]] = codes + 1
        self._count = len(distinct_values) + 1

    def plausible(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share enough values with the probe in the bottom-k sketch of their union."""
        probe_rank_by_code = np.zeros(self._count, np.int32)
        probe_rank_by_code[self._numbers[probe, : self._lengths[probe]]] = np.arange(
            1, self._lengths[probe] + 1
        )
        probe_ranks = probe_rank_by_code[self._numbers[candidates]]
        cumulative_shared = (probe_ranks > 0).cumsum(axis=1, dtype=np.int32)
        union_ranks = (
            probe_ranks
            + np.arange(1, self._size + 1, dtype=np.int32)
            - cumulative_shared
        )
        match_counts = ((probe_ranks > 0) & (union_ranks <= self._size)).sum(axis=1)
        union_sizes = np.minimum(
            self._size,
            self._lengths[probe] + self._lengths[candidates] - cumulative_shared[:, -1],
        )
        return candidates[match_counts * self._size >= self._needed * union_sizes]
