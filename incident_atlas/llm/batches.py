"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES``, so that what is derived from each stays small too."""
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup rows that are sorted by numeric ``keys`` into tables of about ``SLICE_BYTES`` that split no group.

    Each table comes with the bounds of its groups. The caller must have bounded the size of a group.
    """
    held = None
    for batch in slice_batches(batches):
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        starts = find_run_starts(*(table[key].to_numpy() for key in keys))
        held = table.slice(starts[-1])
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
    if held is not None:
        yield held, np.array([0, len(held)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for values in columns:
        begins[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(begins)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0, 1, ..., length - 1`` for each length in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays of one type as a column of lists."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A random-looking bijection of 64-bit numbers. The constants are those of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the edges ``left[i], right[i]`` connect it with."""
    roots = np.arange(count)
    while (apart := left != right).any():
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots = above
        left, right = roots[left], roots[right]
    return roots
