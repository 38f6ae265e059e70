"""Detect hot spots of arbitrary shape as connected components of grid cells with high incident counts."""

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs
from incident_atlas.operators.components import connected_components
from incident_atlas.operators.frames import checkpoint_dataframe
from incident_atlas.operators.joins import lookup

MAP_LIMIT_KM = 1_000_000
# Components are first labelled within square tiles, so a task holds at most TILE_SIDE ** 2 cells at a time.
TILE_SIDE = 256

_CELL_KEY = ["east", "north"]
_CELL_BYTES = 48
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)
]


def find_hot_spots(
    incidents: DataFrame, cells_per_km: int = 4, density_factor: int = 3
) -> DataFrame:
    """Return one row per connected component of dense cells, where adjacent cells share an edge or corner.

    A cell is dense if its count is at least ``density_factor`` times the mean count of non-empty cells. Each hot
    spot is identified by its minimum ``(east, north)`` cell and includes its cell count, incident count, mean
    incident position and most frequent category.
    """
    by_category_df = checkpoint_dataframe(
        incidents.filter(
            f"abs(east_km) <= {MAP_LIMIT_KM} AND abs(north_km) <= {MAP_LIMIT_KM}"
        )
        .groupBy(
            *exprs(
                *(f"floor({cells_per_km} * {axis}_km) AS {axis}" for axis in _CELL_KEY)
            ),
            "category",
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(east_km) AS sum_east",
                "sum(north_km) AS sum_north",
            )
        )
    )
    cells_df = by_category_df.groupBy(_CELL_KEY).agg(F.expr("sum(n) AS n"))
    n_cells, n_rows = cells_df.agg(*exprs("count(*)", "coalesce(sum(n), 0)")).first()
    min_count = -(-density_factor * n_rows // max(n_cells, 1))
    spots_df = label_connected_cells(
        cells_df.filter(f"n >= {min_count}").select(_CELL_KEY)
    )
    # At most 1 / density_factor of the cells can have a count of density_factor times the mean.
    spot_bytes = n_cells // density_factor * _CELL_BYTES
    inside = lookup(
        by_category_df,
        spots_df,
        _CELL_KEY,
        table_bytes=spot_bytes,
        spread_by="category",
        how="inner",
    )
    return _summarize_hot_spots(inside, spots_df)


def label_connected_cells(cells_df: DataFrame) -> DataFrame:
    """Label distinct ``(east, north)`` cells with their connected component id, ``spot``.

    Each tile is labelled by one task. Only cross-tile edges go through the iterative connected components step.
    """
    tile_exprs = [f"floor({axis} / {TILE_SIDE})" for axis in _CELL_KEY]
    labels_df = checkpoint_dataframe(
        cells_df.groupBy(*exprs(*tile_exprs)).applyInArrow(
            _label_tile, "east BIGINT, north BIGINT, piece BIGINT"
        )
    )
    forward_neighbours = ", ".join(
        f"struct(east + {dx}, north + {dy})"
        for dx, dy in _NEIGHBOUR_OFFSETS
        if (dx, dy) > (0, 0)
    )
    edges_df = (
        labels_df.selectExpr(
            "*", f"inline(array({forward_neighbours})) AS (next_east, next_north)"
        )
        .filter(
            " OR ".join(
                f"floor(next_{axis} / {TILE_SIDE}) != {expr}"
                for axis, expr in zip(_CELL_KEY, tile_exprs)
            )
        )
        .selectExpr("piece AS a", "next_east AS east", "next_north AS north")
        .join(labels_df.withColumnRenamed("piece", "b"), _CELL_KEY)
    )
    joined_df = labels_df.join(
        connected_components(edges_df).withColumnRenamed("node", "piece"),
        "piece",
        "left",
    )
    return joined_df.selectExpr(*_CELL_KEY, "coalesce(component, piece) AS spot")


def _label_tile(tile: pa.Table) -> pa.Table:
    """Flood-fill one tile. Each component's id is derived from its minimum cell, so ids are unique across tiles."""
    cells = list(zip(tile["east"].to_pylist(), tile["north"].to_pylist()))
    unvisited, labels = set(cells), {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            cell = frontier.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                labels[cell] = (seed_cell[0] << 32) + seed_cell[1]
                frontier += [
                    (cell[0] + dx, cell[1] + dy) for dx, dy in _NEIGHBOUR_OFFSETS
                ]
    return tile.select(_CELL_KEY).append_column(
        "piece", pa.array([labels[cell] for cell in cells], pa.int64())
    )


def _summarize_hot_spots(inside: DataFrame, spots_df: DataFrame) -> DataFrame:
    cell_stats_df = spots_df.groupBy("spot").agg(
        *exprs("min(struct(east, north)) AS first", "count(*) AS n_cells")
    )
    incident_stats_df = (
        inside.groupBy("spot", "category")
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in ("n", "sum_east", "sum_north"))
            )
        )
        .groupBy("spot")
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(sum_east) / sum(n) AS c_east",
                "sum(sum_north) / sum(n) AS c_north",
                "min_by(category, struct(-n, category)) FILTER (WHERE category IS NOT NULL) AS top_category",
            )
        )
    )
    return cell_stats_df.join(incident_stats_df, "spot").selectExpr(
        "first.east AS cell_east",
        "first.north AS cell_north",
        "n_cells",
        "n",
        "c_east",
        "c_north",
        "top_category",
    )
