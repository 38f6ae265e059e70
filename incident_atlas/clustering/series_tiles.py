"""Per-task logic for ``series``: merge the cells in a batch of complete tiles into local components (pieces)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

TILE_KEY = ["category", "tile_period", "tile_cell_east", "tile_cell_north"]
# A slot encodes a cell's position in its tile, one digit of this base per axis, with room for replicas and their neighbours.
SLOT_BASE = 64


def link_tiles(
    table: pa.Table, max_squared_km: float, max_days: int, radius: int
) -> pa.Table:
    """Find the connected components (pieces) within each tile. A cell is identified by its lowest incident id.

    Returns four kinds of rows, each with two incident ids ``a`` and ``b``:

    * ``closed``: non-replica incident ``a`` is in piece ``b``, a complete series with ``n_series, first_on, last_on``.
    * ``open``: as above, but the series may extend beyond the piece's non-replica incidents.
    * ``claim``: cell ``a`` belongs to piece ``b`` and may belong to other pieces too.
    * ``unsettled``: cells ``a`` and ``b`` are neighbours in different pieces, and one has incidents not sent to this task.
    """
    # After sorting, the lowest row index corresponds to the lowest id.
    table = table.sort_by("incident_id").combine_chunks()
    ids = table["incident_id"].chunk(0)
    dates = table["occurred_on"].cast(pa.int32())
    cell_keys = _compute_tile_ids(table) * SLOT_BASE**3 + table["slot"].to_numpy()
    order = np.argsort(cell_keys, kind="stable")
    cell_keys, starts, sizes = np.unique(
        cell_keys[order], return_index=True, return_counts=True
    )
    east, north, day = (
        column.to_numpy()[order]
        for column in (table["east_km"], table["north_km"], dates)
    )
    first_rows = order[starts]
    border_mask, is_shared, is_dense = (
        table[name].to_numpy()[first_rows] for name in ("away", "shared", "crowded")
    )
    has_id = table["incident_id"].is_valid().to_numpy()[first_rows]

    def is_close(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (abs(day[p] - day[q]) <= max_days) & (
            (east[p] - east[q]) ** 2 + (north[p] - north[q]) ** 2 <= max_squared_km
        )

    labels, dense_pairs = np.arange(len(first_rows)), []
    for left, right in _iter_neighbour_pairs(cell_keys, radius):
        # Skip cells replicated across the same border, since they are also compared in the tile on its other side.
        is_candidate = (
            (labels[left] != labels[right])
            & (border_mask[left] & border_mask[right] == 0)
            & has_id[left]
            & has_id[right]
        )
        pairs = np.stack([left[is_candidate], right[is_candidate]])
        labels = _merge_components(
            labels, *pairs[:, _any_close(*pairs, starts, sizes, is_close)]
        )
        dense_pairs.append(pairs[:, is_dense[pairs].any(axis=0)])
    pairs = np.hstack(dense_pairs)
    left, right = pairs[:, labels[pairs[0]] != labels[pairs[1]]]

    def aggregate_by_piece(
        ufunc: np.ufunc, values: np.ndarray, initial: int
    ) -> np.ndarray:
        totals = np.full(len(labels), initial)
        ufunc.at(
            totals, labels[border_mask == 0], values[border_mask == 0].astype(np.int64)
        )
        return totals[labels]

    n_series = aggregate_by_piece(np.add, sizes, 0)
    piece_ids = ids.take(
        np.where(
            n_series > 0,
            aggregate_by_piece(np.minimum, first_rows, len(ids)),
            first_rows[labels],
        )
    )
    may_merge = np.where(
        border_mask == 0, is_shared | is_dense, np.bincount(labels)[labels] > 1
    )
    may_merge[left] = may_merge[right] = True
    is_open = np.bincount(labels, may_merge | ~has_id)[labels] > 0
    cell_columns = {
        "kind": pa.array(["closed", "open"]).take(is_open.astype(np.int8)),
        "b": piece_ids,
        "n_series": n_series,
        "first_on": _to_date_array(
            aggregate_by_piece(
                np.minimum, np.minimum.reduceat(day, starts), int(day.max())
            )
        ),
        "last_on": _to_date_array(
            aggregate_by_piece(
                np.maximum, np.maximum.reduceat(day, starts), int(day.min())
            )
        ),
    }
    cell_indices, owned_rows = _expand_ranges(
        starts, np.where(border_mask == 0, sizes, 0)
    )
    results = [
        pa.table(cell_columns)
        .take(cell_indices)
        .add_column(1, "a", ids.take(order[owned_rows])),
        _build_link_table("claim", ids.take(first_rows), piece_ids).filter(
            may_merge & has_id
        ),
        _build_link_table(
            "unsettled", ids.take(first_rows[left]), ids.take(first_rows[right])
        ),
    ]
    return pa.concat_tables(results, promote_options="default")


def _compute_tile_ids(table: pa.Table) -> np.ndarray:
    tile_ids = np.zeros(len(table), np.int64)
    for name in TILE_KEY:
        tile_ids = (
            tile_ids * len(table)
            + table[name].chunk(0).dictionary_encode().indices.to_numpy()
        )
        tile_ids = (
            pa.array(tile_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return tile_ids


def _iter_neighbour_pairs(
    cell_keys: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique index pairs of sorted ``cell_keys`` within ``radius`` cells and one period, one grid strip at a time."""
    for strip in (
        *range(radius + 1),
        *range(SLOT_BASE - radius, SLOT_BASE + radius + 1),
    ):
        centre_keys = cell_keys + strip * SLOT_BASE
        starts = np.searchsorted(
            cell_keys, centre_keys - radius if strip else centre_keys + 1
        )
        yield _expand_ranges(
            starts, np.searchsorted(cell_keys, centre_keys + radius, "right") - starts
        )


def _any_close(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    is_close: Callable[..., np.ndarray],
) -> np.ndarray:
    """Check whether each cell pair has a close pair of points, scanning the smaller cell until the first match."""
    left, right = np.where(sizes[left] <= sizes[right], (left, right), (right, left))
    is_linked = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        pair_indices, q = _expand_ranges(starts[right[pending]], sizes[right[pending]])
        is_linked[
            pending[
                pair_indices[is_close(starts[left[pending]][pair_indices] + offset, q)]
            ]
        ] = True
        offset += 1
        pending = pending[~is_linked[pending] & (sizes[left[pending]] > offset)]
    return is_linked


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given cell pairs with union-find, labelling each cell with the lowest cell index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
    )


def _to_date_array(days: np.ndarray) -> pa.Array:
    return pa.array(days.astype(np.int32), pa.date32())


def _build_link_table(kind: str, a: pa.Array, b: pa.Array) -> pa.Table:
    return pa.table({"kind": pa.repeat(kind, len(a)), "a": a, "b": b})
