"""NumPy operations on Arrow batches, for models too large to evaluate as SQL expressions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Up to this many point-centroid pairs, or this many centroids, pruning costs more than it saves.
_BLOCK_PAIRS = 32_768
_PRUNING_THRESHOLD = 64


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix of doubles."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(vectors), width)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the points-by-centres squared distance matrix. Axes are summed in order to match SQL bit for bit."""
    distances = np.zeros((len(centres), len(points)))
    for point_coords, centre_coords in zip(np.ascontiguousarray(points.T), centres.T):
        distances += np.square(point_coords - centre_coords[:, None])
    return distances.T


def find_two_nearest(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's two nearest centres; ties go to the lowest index."""
    indices = np.zeros((len(points), 2), dtype=np.int64)
    distances = np.zeros((len(points), 2))
    for rows, candidates in _blocks(points, centres):
        block_distances = squared_distances(points[rows], centres[candidates])
        block_rows = np.arange(len(rows))
        for rank in range(2):
            nearest = block_distances.argmin(axis=1)
            indices[rows, rank], distances[rows, rank] = (
                candidates[nearest],
                block_distances[block_rows, nearest],
            )
            block_distances[block_rows, nearest] = np.inf
    return indices, distances


def _blocks(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each block of nearby points and of the candidates for their two nearest centres.

    Points are repeatedly split at the median of their widest axis, pruning the candidates for each half.
    """
    stack = [(np.arange(len(points)), np.arange(len(centres)))]
    while stack:
        rows, candidates = stack.pop()
        if (
            len(candidates) <= _PRUNING_THRESHOLD
            or len(rows) * len(candidates) <= _BLOCK_PAIRS
            or len(rows) == 1
        ):
            yield rows, candidates
            continue
        block, mid = points[rows], len(rows) // 2
        partitioned_rows = rows[
            block[:, np.ptp(block, axis=0).argmax()].argpartition(mid)
        ]
        for half in (partitioned_rows[:mid], partitioned_rows[mid:]):
            stack.append(
                (half, candidates[_prune_centroids(points[half], centres[candidates])])
            )


def _prune_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a mask of the centres to keep, based on their distances to the points' bounding box.

    A centre is pruned only if its minimum distance exceeds the maximum distances of two other centres.
    """
    box_min = points.min(axis=0)
    box_max = points.max(axis=0)
    origin = np.zeros_like(points[:1])
    min_distances = squared_distances(
        np.clip(centres, box_min, box_max) - centres, origin
    )[:, 0]
    max_distances = squared_distances(
        np.maximum(box_max - centres, centres - box_min), origin
    )[:, 0]
    return min_distances <= np.partition(max_distances, 1)[1]


def sum_by_index(indices: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` into ``n_groups`` groups according to ``indices``."""
    return np.column_stack(
        [np.bincount(indices, column, n_groups) for column in values.T]
    )


def sum_over_batches(
    frame: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-``shape`` output of ``batch_fn`` over all batches. Spark merges partial sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sums[nonzero_indices]}
        )

    merged = (
        frame.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[merged.column(0).to_numpy()] = merged.column(1).to_numpy()
    return total
