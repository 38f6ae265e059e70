"""Build a shard's suffix array by induced sorting, and its permuted longest common prefix (PLCP) array.

Uses SA-IS (Nong, Zhang and Chan, 2009) and the irreducible LCP algorithm (Kärkkäinen, Manzini and Puglisi, 2009),
with the inner loops vectorized in NumPy. ``take`` and arithmetic are several times faster than boolean masks here.
"""

import numpy as np

from incident_atlas.llm.batches import find_run_starts

_PENDING = -1
# Below this many ready slots, a scalar loop is faster than vectorized operations.
_SHORT_RUN_LENGTH = 48
# Runs longer than this no longer fit in the CPU cache.
_LONG_RUN_LENGTH = 2**13


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. Requires fewer than 2^31 small, non-negative symbols."""
    text = np.zeros(len(symbols) + 1, np.int32)
    np.add(symbols, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:].copy() if len(symbols) else text[:0]


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in ``suffix_array``, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining (irreducible) values are computed by direct comparison, eight bytes at a time.
    """
    n = len(data)
    words = np.ndarray(n + 1, "<u8", data + bytes(8), strides=1).copy()
    prev_bytes = np.concatenate(
        [[-1], np.frombuffer(data, np.uint8)], dtype=np.int16
    ).take(suffix_array)
    irreducible = np.flatnonzero(prev_bytes[1:] != prev_bytes[:-1])
    starts = curr_pos = suffix_array.take(irreducible + 1).astype(np.intp)
    prev_pos = suffix_array.take(irreducible).astype(np.intp)

    match_ends = np.arange(n, dtype=np.int32)
    while len(starts):
        diff_bits = words.take(curr_pos) ^ words.take(prev_pos)
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        step = np.minimum(equal_bytes, n - np.maximum(curr_pos, prev_pos))
        match_ends[starts] = curr_pos + step
        active = np.flatnonzero(step == 8)
        starts = starts.take(active)
        curr_pos = curr_pos.take(active) + 8
        prev_pos = prev_pos.take(active) + 8
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on a text terminated by a unique 0 sentinel."""
    text = text.astype(np.min_scalar_type(-2 - text.max()))
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    buckets = _Buckets(text, is_s_type)

    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    lms_order = lms_index.take(
        buckets.induce(lms_positions.take(_stable_argsort(text.take(lms_positions))))
    )
    lms_order = lms_order.compress(lms_order >= 0)
    lms_names = _name_lms_substrings(text, lms_positions, lms_order)
    if lms_names[lms_order[-1]] + 1 < len(lms_positions):
        lms_order = _sort_suffixes(lms_names)
    return buckets.induce(lms_positions.take(lms_order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). A run of equal symbols shares one type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts = find_run_starts(ties - np.arange(len(ties)))
    run_lengths = np.diff(run_starts, append=len(ties))
    is_s_type[ties] = is_s_type[ties[run_starts] + run_lengths].repeat(run_lengths)
    return is_s_type


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS (leftmost S-type) substring with its rank."""
    starts = lms_positions.take(lms_order)
    last_offsets = np.diff(lms_positions, append=lms_positions[-1]).take(lms_order)
    differs = last_offsets[1:] != last_offsets[:-1]
    # All but the final substring have at least three symbols, so compare those without checking lengths.
    for offset in range(3):
        symbols = text.take(starts + offset, mode="clip")
        differs |= symbols[1:] != symbols[:-1]
    pairs = np.flatnonzero(~differs & (last_offsets[1:] > offset))
    while len(pairs):
        offset += 1
        differs[pairs] = mismatch = text.take(starts.take(pairs) + offset) != text.take(
            starts.take(pairs + 1) + offset
        )
        pairs = pairs.compress(~mismatch & (last_offsets.take(pairs) > offset))
    lms_names = np.zeros(len(lms_positions), np.int32)
    lms_names[lms_order[1:]] = np.cumsum(differs, dtype=np.int32)
    return lms_names


class _Buckets:
    """Suffix array slots bucketed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self.text = text
        type_counts = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        bounds = np.concatenate([[0], np.cumsum(type_counts)[1::2]])
        self.starts, self.ends = bounds[:-1], bounds[1:]
        # Before the first scan, L-type slots are pending and S-type slots hold suffix 0, which induces nothing.
        self.blank = np.repeat(
            np.tile(np.array([_PENDING, 0], np.int32), len(self.ends)), type_counts
        )
        # The symbol preceding each suffix, or -1 if that position is not L-type (larger) or S-type (smaller).
        self.larger_before = np.roll((text + 1) * ~is_s_type - 1, 1)
        self.smaller_before = np.roll((text + 1) * is_s_type - 1, 1)
        self.smaller_before[0] = -1

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """From sorted LMS suffixes, induce L-type suffixes in a forward scan, then S-type in a backward scan."""
        n = len(self.text)
        symbols = self.text.take(lms_suffixes)
        suffix_array = self.blank.copy()
        cumulative_counts = np.cumsum(np.bincount(symbols, minlength=len(self.ends)))
        suffix_array[
            (self.ends - cumulative_counts).take(symbols) + np.arange(len(lms_suffixes))
        ] = lms_suffixes
        _induce_suffixes(suffix_array, self.starts.copy(), self.larger_before)

        reversed_array = (suffix_array | ~self.blank)[::-1].copy()
        reversed_array[-1] = n - 1
        _induce_suffixes(reversed_array, n - self.ends, self.smaller_before)
        return reversed_array[::-1]


def _induce_suffixes(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, writing each suffix's predecessor to the next free slot in its bucket.

    All slots before the first pending one are final, so they are processed as a single batch.
    """
    slots = memoryview(suffix_array)
    heads_view = memoryview(bucket_heads)
    prev_symbols_view = memoryview(prev_symbols)
    pos = 0
    lookahead = _SHORT_RUN_LENGTH
    indices = np.arange(_LONG_RUN_LENGTH)
    while pos < len(suffix_array):
        chunk = suffix_array[pos : pos + lookahead]
        min_index = int(chunk.argmin())
        ready = chunk[:min_index] if slots[pos + min_index] == _PENDING else chunk
        lookahead = min(4 * (len(ready) + _SHORT_RUN_LENGTH), _LONG_RUN_LENGTH)
        if len(ready) < _SHORT_RUN_LENGTH:
            for suffix in slots[pos : pos + _SHORT_RUN_LENGTH]:
                if (symbol := prev_symbols_view[suffix]) >= 0:
                    slots[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
            pos += _SHORT_RUN_LENGTH
            continue

        symbols = prev_symbols.take(ready)
        source_indices = (symbols >= 0).nonzero()[0]
        sort_keys = symbols.take(source_indices).astype(np.int64) << 32 | source_indices
        sort_keys.sort()
        symbols = sort_keys >> 32
        positions = indices[: len(sort_keys)]
        # NumPy keeps the last value for a repeated index, so assign in reverse to keep each bucket's first value.
        bucket_heads[symbols[::-1].copy()] = (bucket_heads.take(symbols) - positions)[
            ::-1
        ].copy()
        targets = bucket_heads.take(symbols) + positions
        suffix_array[targets] = ready.take(sort_keys & 0xFFFFFFFF) - 1
        bucket_heads[symbols] = targets + 1
        pos += len(ready)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )
