"""Apply a SentencePiece model's normalisation rules while tracking each byte's source offset."""

import re
from typing import NamedTuple

import numpy as np

from lanecost.llm.tokenization.model_file import NormalizationRules

_SPACE = ord(" ")
_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Maps the start offset of each rule match to (bytes consumed, replacement).
Rewrites = dict[int, tuple[int, bytes]]


class AlignedText(NamedTuple):
    """Normalised text. ``origins[i]`` is the source offset of byte ``i``; one extra entry holds the end offset."""

    text: bytes
    origins: np.ndarray


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, followed by null-terminated replacements."""

    def __init__(self, compiled_map: bytes):
        trie_end = 4 + int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._ends_key = (units & 0x100) > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled_map[trie_end:]

    def longest_matches(self, data: np.ndarray) -> Rewrites:
        """Return the longest matching rule at each offset. Trie traversal is vectorized over offsets, one byte per step."""
        if not len(self._labels):
            return {}
        matches, depth = {}, 0
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offsets[0])
        while len(starts):
            next_bytes = data[starts + depth]
            children = nodes ^ next_bytes
            has_child = self._labels[children] == next_bytes
            starts = starts[has_child]
            children = children[has_child]
            depth = depth + 1
            nodes = children ^ self._offsets[children]
            is_terminal = self._ends_key[children]
            for start, value in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            has_more = starts + depth < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return matches


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, rules: NormalizationRules):
        self._rules = rules
        self._map = CharacterMap(rules.character_map)
        self._space = _SPACE_SYMBOL if rules.escape_spaces else b" "
        protected_pattern = b"|".join(
            map(re.escape, sorted(rules.protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % protected_pattern) if rules.protected else None
        )

    def normalize(self, source: bytes) -> AlignedText:
        """Normalise UTF-8 bytes, replacing each invalid byte with U+FFFD."""
        rules = self._rules
        rewrites = self._rewrites(source)
        start = _skip_leading_spaces(source, rewrites) if rules.squeeze_spaces else 0
        if start == len(source):
            return AlignedText(b"", np.array([start]))
        text, origins = _apply_rewrites(source, rewrites)
        if rules.squeeze_spaces:
            text, origins = _collapse_spaces(text, origins)
        if rules.escape_spaces:
            text, origins = _escape_spaces(text, origins)
        if rules.add_space and not rules.space_goes_last:
            text = self._space + text
            origins = np.concatenate(
                [np.full(len(self._space), start, np.int32), origins]
            )
        if rules.squeeze_spaces:
            text, origins = self._strip_end(text, origins)
        if rules.add_space and rules.space_goes_last:
            text = text + self._space
            origins = np.concatenate([origins, origins[-1:].repeat(len(self._space))])
        return AlignedText(text, origins)

    def _rewrites(self, source: bytes) -> Rewrites:
        rewrites = _malformed_byte_rewrites(source) | self._map.longest_matches(
            np.frombuffer(source, np.uint8)
        )
        if self._protected:
            rewrites |= {
                match.start(): (len(match[1]), match[1])
                for match in self._protected.finditer(source)
            }
        return rewrites

    def _strip_end(self, text: bytes, origins: np.ndarray) -> AlignedText:
        end = len(text)
        while text.endswith(self._space, 0, end):
            end -= len(self._space)
        return AlignedText(text[:end], origins[: end + 1])


def _skip_leading_spaces(source: bytes, rewrites: Rewrites) -> int:
    position = 0
    while True:
        size, replacement = rewrites.get(position, (1, source[position : position + 1]))
        if replacement != b" ":
            return position
        position += size


def _apply_rewrites(source: bytes, rewrites: Rewrites) -> AlignedText:
    """Apply rewrites from left to right, skipping any that overlap one already applied."""
    origins = np.arange(len(source) + 1, dtype=np.int32)
    if not source.isascii():
        is_continuation_byte = np.frombuffer(source + b"\0", np.uint8) & 0xC0 == 0x80
        is_continuation_byte[list(rewrites)] = False
        origins = np.maximum.accumulate(np.where(is_continuation_byte, 0, origins))

    parts, part_origins, position = [], [], 0
    for start, (size, replacement) in sorted(rewrites.items()):
        if start >= position:
            parts += source[position:start], replacement
            part_origins += origins[position:start], np.full(
                len(replacement), start, np.int32
            )
            position = start + size
    return AlignedText(
        b"".join([*parts, source[position:]]),
        np.concatenate([*part_origins, origins[position:]]),
    )


def _malformed_byte_rewrites(source: bytes) -> Rewrites:
    decoded = source.decode(errors="surrogateescape")
    if len(decoded.encode(errors="ignore")) == len(source):
        return {}
    # Re-encoding replaces each invalid byte with "?", so the length is unchanged and only those bytes differ.
    is_invalid = np.frombuffer(
        decoded.encode(errors="replace"), np.uint8
    ) != np.frombuffer(source, np.uint8)
    return dict.fromkeys(np.flatnonzero(is_invalid).tolist(), (1, _REPLACEMENT))


def _collapse_spaces(text: bytes, origins: np.ndarray) -> AlignedText:
    padded = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (padded[1:] != _SPACE) | (padded[:-1] != _SPACE)
    return AlignedText(
        padded[1:][keep_mask].tobytes(), origins[np.append(keep_mask, True)]
    )


def _escape_spaces(text: bytes, origins: np.ndarray) -> AlignedText:
    widths = np.where(
        np.frombuffer(text + b"\0", np.uint8) == _SPACE, len(_SPACE_SYMBOL), 1
    )
    return AlignedText(text.replace(b" ", _SPACE_SYMBOL), origins.repeat(widths))
