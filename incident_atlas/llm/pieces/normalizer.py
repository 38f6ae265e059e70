"""SentencePiece normalisation that tracks the source offset of each normalised byte."""

import re

import numpy as np

from incident_atlas.llm.pieces.model_file import ModelSettings

_SPACE_MARK = "▁".encode()
_SPACE = ord(" ")
# Maps a source byte offset to (number of bytes consumed, replacement bytes).
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, followed by their replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = compiled[4 + trie_size :]

    def longest_matches(self, data: bytes) -> Rules:
        """Return the length and replacement of the longest matching rule at each offset that has a match.

        The trie is traversed from all offsets at once, one byte per step.
        """
        source = np.frombuffer(data + b"\0", np.uint8)
        matches = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._children[0])
        length = 0
        while len(starts):
            labels = source[starts + length]
            nodes = nodes ^ labels
            active = (self._labels[nodes] == labels) & (labels != 0)
            starts = starts[active]
            is_terminal = self._ends_rule[nodes[active]]
            nodes = self._children[nodes[active]]
            length += 1
            for start, offset in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    """Applies longest-prefix replacement rules, followed by the model's whitespace settings."""

    def __init__(self, settings: ModelSettings) -> None:
        self._settings = settings
        self._map = (
            CharacterMap(settings.character_map) if settings.character_map else None
        )
        longest_first = sorted(settings.verbatim, key=len, reverse=True)
        self._verbatim = (
            re.compile(b"(?=(%b))" % b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._space = _SPACE_MARK if settings.escape_spaces else b" "

    def __call__(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each of its bytes' offsets in ``data``, followed by the end offset."""
        rules = self._longest_rules(data)
        start = (
            _skip_leading_spaces(data, rules) if self._settings.squeeze_spaces else 0
        )
        if start == len(data):
            return b"", np.zeros(1, np.int32)
        text, source_offsets = _apply_rules(data, rules)
        if self._settings.squeeze_spaces:
            text, source_offsets = _collapse_spaces(text, source_offsets)

        end = np.array([len(data)], np.int32)
        if self._settings.add_dummy_space and not self._settings.space_as_suffix:
            text = b" " + text
            source_offsets = np.concatenate(
                [np.array([start], np.int32), source_offsets]
            )
        source_offsets = source_offsets.repeat(
            1 + (np.frombuffer(text, np.uint8) == _SPACE) * (len(self._space) - 1)
        )
        text = text.replace(b" ", self._space)
        if self._settings.squeeze_spaces:
            length = len(text)
            while text.endswith(self._space, 0, length):
                length -= len(self._space)
                end = source_offsets[length : length + 1]
            text = text[:length]
            source_offsets = source_offsets[:length]
        if self._settings.add_dummy_space and self._settings.space_as_suffix:
            text = text + self._space
            end = end.repeat(len(self._space) + 1)
        return text, np.concatenate([source_offsets, end])

    def _longest_rules(self, data: bytes) -> Rules:
        rules = _build_invalid_utf8_rules(data)
        if self._map:
            rules |= self._map.longest_matches(data)
        if self._verbatim:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self._verbatim.finditer(data)
            }
        return rules


def _apply_rules(data: bytes, rules: Rules) -> tuple[bytes, np.ndarray]:
    """Apply the rules from left to right. All bytes of a character or replacement map to its source start offset."""
    is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    char_offsets = np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * is_char_start
    )
    parts, source_offsets, cursor = [], [], 0
    for start, (length, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [data[cursor:start], replacement]
            source_offsets += [
                char_offsets[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = start + length
    return b"".join([*parts, data[cursor:]]), np.concatenate(
        [*source_offsets, char_offsets[cursor:]]
    )


def _skip_leading_spaces(data: bytes, rules: Rules) -> int:
    offset = 0
    while (rule := rules.get(offset, (1, data[offset : offset + 1])))[1] == b" ":
        offset += rule[0]
    return offset


def _build_invalid_utf8_rules(data: bytes) -> Rules:
    """Build rules that map each invalid UTF-8 byte to the Unicode replacement character."""
    repaired = data.decode(errors="surrogateescape").encode(errors="replace")
    if repaired == data:
        return {}
    invalid_offsets = np.flatnonzero(
        np.frombuffer(repaired, np.uint8) != np.frombuffer(data, np.uint8)
    )
    return dict.fromkeys(invalid_offsets.tolist(), (1, "�".encode()))


def _collapse_spaces(
    text: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces from each character or replacement that follows a space or starts the text."""
    values = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text))
    unit_start = np.maximum.accumulate(
        positions * (np.diff(source_offsets, prepend=-1) != 0)
    )
    last_non_space = np.maximum.accumulate(np.where(values == _SPACE, -2, positions))
    keep_mask = last_non_space >= unit_start - 1
    return values[keep_mask].tobytes(), source_offsets[keep_mask]
