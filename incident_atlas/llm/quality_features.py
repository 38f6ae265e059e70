"""Surface-level text features for the quality classifier, comparable across alphabetic languages."""

import math
import zlib
from string import ascii_uppercase, digits, punctuation

import numpy as np

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _PROSE_PUNCTUATION,
    "!?",
    set(punctuation) - {*_PROSE_PUNCTUATION, *"!?"},
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)

FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "prose_marks",
    "exclamations",
    "symbols",
    "short_words",
    "distinct_words",
    "stutter",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
    "compressed_size",
)


def extract_text_features(data: bytes) -> list[float]:
    """Compute ``FEATURES`` over a full UTF-8 text. All but the two log features are ratios; blank text gives zeros."""
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    lengths = np.fromiter(map(len, words), np.int64)
    hashes = np.fromiter(map(zlib.crc32, words), np.int64)
    trigram_hashes = (hashes[:-2] << 30) + (hashes[1:-1] << 15) + hashes[2:]
    lines = list(filter(None, map(bytes.strip, data.split(b"\n"))))
    n_words = len(words)
    word_bytes = lengths.sum()
    line_bytes = sum(map(len, lines))
    return [
        math.log1p(n_words),
        math.log(word_bytes / n_words),
        *(
            _CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / word_bytes
        ),
        np.count_nonzero((lengths > 1) & (lengths < 4)) / n_words,
        1 - _count_adjacent_duplicates(np.sort(hashes)) / n_words,
        _count_adjacent_duplicates(hashes) / n_words,
        _count_adjacent_duplicates(np.sort(trigram_hashes)) / n_words,
        1 - sum(map(len, set(lines))) / line_bytes,
        sum(len(line) for line in lines if line[-1] not in b'.!?"') / line_bytes,
        min(1.0, len(zlib.compress(data, 1, -zlib.MAX_WBITS)) / len(data)),
    ]


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
