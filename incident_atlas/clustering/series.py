"""Find series of repeat offences: chains of same-category incidents that are close in space and time.

Space and time are divided into grid *cells* small enough that all same-category incidents in a cell are linked. A
series is then a connected component of cells, where one close pair of points is enough to connect two cells.

1. Cells are partitioned into *tiles*, and border cells are replicated to adjacent tiles. A task merges the cells of a
   tile into local components (*pieces*). A dense (``crowded``) cell sends only one block of its incidents, which
   bounds the size of a tile.
2. Pieces that share a cell are merged across tiles.
3. Each dense cell is compared in full, block by block, with any neighbour it is not yet connected to.

The result is exact, incident pairs are never materialized, and no task holds more than one block of any cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.clustering.series_tiles import SLOT_BASE, TILE_KEY, link_tiles
from incident_atlas.functions.sql import exprs, literal
from incident_atlas.operators.components import map_to_components, connected_components
from incident_atlas.operators.features import POSITION_COLUMNS
from incident_atlas.operators.joins import lookup, with_join_hint
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

BLOCK_POINTS = 128
# Tile size in space and time. Must be powers of two, over twice the neighbour radius and at most half of SLOT_BASE.
_TILE_CELLS = 32
_TILE_PERIODS = 8
# Most tiles are tiny, so they are processed in batches of about this many incidents.
_BUNDLE_ROWS = 50_000
_CELL_KEY = ["category", "period", "cell_east", "cell_north"]
_VALID_ROW_FILTER = " AND ".join(
    [
        "category IS NOT NULL AND occurred_on IS NOT NULL",
        *(f"abs({axis}) < double('inf')" for axis in POSITION_COLUMNS),
    ]
)
_BOUNDING_BOX_AGGS = {
    "west": "min(east_km)",
    "east": "max(east_km)",
    "south": "min(north_km)",
    "north": "max(north_km)",
    "first_on": "min(occurred_on)",
    "last_on": "max(occurred_on)",
}
_POINTS_AGG = "collect_list(struct(east_km, north_km, occurred_on)) AS points"
_DATE_RANGE_AGGS = ["min(first_on) AS first_on", "max(last_on) AS last_on"]
# Estimated broadcast size per cell or piece, including the hash table and the serialized copy.
_ROW_BYTES = 512


@dataclass(frozen=True)
class ProximityThreshold:
    """Two incidents are close if they are at most ``metres`` apart in space and ``days`` apart in time."""

    metres: float = 200
    days: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.metres < math.inf or self.days < 0:
            raise ValueError(
                "metres must be positive and finite, and days must not be negative"
            )

    @property
    def squared_km(self) -> float:
        return self.metres**2 / 1e6

    @property
    def cell_km(self) -> float:
        """Side length of a cell whose diagonal is within the threshold. A power of two, so rounding to it is exact."""
        _, exponent = math.frexp(self.squared_km / 2)
        return 2.0 ** ((exponent - 1) // 2)

    @property
    def reach(self) -> int:
        """Neighbour radius: the maximum offset, in cells, between two close points along one axis."""
        return int(1.01 * self.metres / 1000 / self.cell_km) + 1

    def allows(self, east: str, north: str, days: str) -> str:
        """Build a SQL predicate that checks whether the east, north and day differences are within the threshold."""
        return f"{days} <= {self.days} AND ({east}) * ({east}) + ({north}) * ({north}) <= {literal(self.squared_km)}"


def link_series(
    incidents: DataFrame, threshold: ProximityThreshold = ProximityThreshold()
) -> DataFrame:
    """Assign every incident to a series, returning ``incident_id, series_id, n_series, first_on, last_on``.

    A series contains all same-category incidents transitively connected by close pairs, and is identified by its lowest
    incident id. Ids must be unique. Incidents missing a category, a date or a finite position get null series columns.
    """
    gridded_df = incidents.filter(_VALID_ROW_FILTER).selectExpr(
        "incident_id",
        "category",
        "occurred_on",
        *(f"double({axis}) AS {axis}" for axis in POSITION_COLUMNS),
        f"floor(unix_date(occurred_on) / {threshold.days + 1}) AS period",
        f"{_round_to_step_sql('east_km', threshold.cell_km)} AS cell_east",
        f"{_round_to_step_sql('north_km', threshold.cell_km)} AS cell_north",
    )
    with ScratchTables(incidents.sparkSession) as scratch:
        cells = gridded_df.groupBy(_CELL_KEY).agg(
            *exprs("min(incident_id) AS cell", _blocks())
        )
        dense_cells = scratch.store(cells.filter("blocks > 1"))
        joined_df = _join_cells(gridded_df, dense_cells, "left")
        in_first_block = "blocks IS NULL OR incident_id <=> cell OR pmod(xxhash64(incident_id), blocks) = 0"
        tile_results = materialize_to_parquet(
            _link_in_tiles(
                joined_df.filter(in_first_block), incidents.count(), threshold
            )
        )
        overflow_df = joined_df.filter(f"NOT ({in_first_block})").selectExpr(
            "incident_id",
            "cell AS piece",
            "occurred_on AS first_on",
            "occurred_on AS last_on",
        )
        members = tile_results.filter("kind = 'open'").selectExpr(
            "a AS incident_id", "b AS piece", "first_on", "last_on"
        )
        members = members.union(materialize_to_parquet(overflow_df))

        pieces = members.groupBy("piece").agg(
            *exprs("count(*) AS n", *_DATE_RANGE_AGGS)
        )
        pieces = scratch.store(pieces.withColumn("component", F.col("piece")))
        for components in _merge_tile_components(
            tile_results, dense_cells, gridded_df, threshold, scratch
        ):
            pieces = scratch.store(
                map_to_components(pieces, "component", components, spread_by="piece")
            )
        series = pieces.groupBy("component").agg(
            *exprs("min(piece) AS series_id", "sum(n) AS n_series", *_DATE_RANGE_AGGS)
        )
        piece_components = pieces.select("piece", "component")
        pieces_bytes = pieces.count() * _ROW_BYTES
        series_by_piece = materialize_to_parquet(
            lookup(
                piece_components,
                series,
                ["component"],
                table_bytes=pieces_bytes,
                spread_by="piece",
            )
        )

    members = members.select("incident_id", "piece")
    labelled_df = lookup(
        members,
        series_by_piece,
        ["piece"],
        table_bytes=pieces_bytes,
        spread_by="incident_id",
    )
    closed_df = (
        tile_results.filter("kind = 'closed'")
        .drop("kind")
        .withColumnsRenamed({"a": "incident_id", "b": "series_id"})
    )
    invalid_df = incidents.filter(f"({_VALID_ROW_FILTER}) IS NOT TRUE").select(
        "incident_id"
    )
    return closed_df.union(labelled_df.select(closed_df.columns)).unionByName(
        invalid_df, allowMissingColumns=True
    )


def _link_in_tiles(
    df: DataFrame, n_rows: int, threshold: ProximityThreshold
) -> DataFrame:
    """Partition the rows into tiles and apply ``link_tiles`` to each batch of tiles.

    Along each axis, a cell is replicated to the previous tile if that tile is within the neighbour radius, so any two
    neighbours share a tile. ``away`` is a bitmask of the borders a replica crossed, and ``shared`` flags cells that
    appear in several tiles.
    """
    spatial_grid = (threshold.cell_km, _TILE_CELLS, threshold.reach)
    axes = {
        "period": (1.0, _TILE_PERIODS, 1),
        "cell_east": spatial_grid,
        "cell_north": spatial_grid,
    }
    slot, border_mask, is_shared = "0", "0", "false"
    for axis, (step, extent, radius) in axes.items():
        own_tile = f"own_{axis}"
        prev_tile = f"before_{axis}"
        tile = f"tile_{axis}"
        df = df.selectExpr(
            "*",
            f"{_round_to_step_sql(axis, extent * step)} AS {own_tile}",
            f"{_round_to_step_sql(f'{axis} - {literal(radius * step)}', extent * step)} AS {prev_tile}",
        ).selectExpr(
            "*",
            f"explode(if({own_tile} = {prev_tile}, array({own_tile}), array({own_tile}, {prev_tile}))) AS {tile}",
        )
        slot = f"({slot}) * {SLOT_BASE} + int(({axis} - {tile}) / {literal(step)}) + {SLOT_BASE // 2}"
        border_mask = f"({border_mask}) * 2 + int({tile} != {own_tile})"
        is_shared = f"{is_shared} OR {own_tile} != {prev_tile}"

    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_expr = f"pmod(xxhash64({', '.join(TILE_KEY)}), {max(4 * n_partitions, n_rows // _BUNDLE_ROWS)}) AS bundle"
    cell_exprs = [
        f"{slot} AS slot",
        f"{border_mask} AS away",
        f"{is_shared} AS shared",
        "blocks IS NOT NULL AS crowded",
    ]
    batches = df.selectExpr(
        batch_expr,
        *TILE_KEY,
        *cell_exprs,
        "incident_id",
        "occurred_on",
        *POSITION_COLUMNS,
    ).groupBy("bundle")
    id_type = df.schema["incident_id"].dataType.simpleString()
    return batches.applyInArrow(
        lambda tiles: link_tiles(
            tiles, threshold.squared_km, threshold.days, threshold.reach
        ),
        f"kind STRING, a {id_type}, b {id_type}, n_series BIGINT, first_on DATE, last_on DATE",
    )


def _merge_tile_components(
    tile_results: DataFrame,
    dense_cells: DataFrame,
    gridded_df: DataFrame,
    threshold: ProximityThreshold,
    scratch: ScratchTables,
) -> Iterator[DataFrame]:
    """Yield the connected components of pieces that share cells, then any further merges from unresolved cell pairs.

    Dense and unresolved cells are also mapped to themselves, so their components can be looked up by cell id.
    """
    unresolved_pairs = scratch.store(
        tile_results.filter("kind = 'unsettled'").selectExpr(
            "a AS a_cell", "b AS b_cell", "a", "b"
        )
    )
    cells = dense_cells.select("cell").union(
        unresolved_pairs.selectExpr("explode(array(a, b))")
    )
    memberships = (
        tile_results.filter("kind = 'claim'")
        .select("a", "b")
        .union(cells.selectExpr("cell AS a", "cell AS b"))
    )
    edges = (
        memberships.groupBy("a").agg(F.expr("min(b) AS first")).join(memberships, "a")
    )
    components = connected_components(
        edges.selectExpr("first AS a", "b").filter("a != b")
    )
    yield components

    if unresolved_pairs.isEmpty():
        return
    for side, other_side in ("ab", "ba"):
        unresolved_pairs = map_to_components(
            unresolved_pairs, side, components, spread_by=other_side
        )
    unresolved_pairs = scratch.store(unresolved_pairs.filter("a != b"))
    if not unresolved_pairs.isEmpty():
        yield connected_components(
            _filter_close_pairs_by_block(
                unresolved_pairs, gridded_df, threshold, scratch
            )
        )


def _filter_close_pairs_by_block(
    pairs: DataFrame,
    gridded_df: DataFrame,
    threshold: ProximityThreshold,
    scratch: ScratchTables,
) -> DataFrame:
    """Keep pairs where a point in ``a_cell`` is close to one in ``b_cell``, comparing distinct points block by block."""
    cell_ids = pairs.selectExpr("explode(array(a_cell, b_cell)) AS incident_id")
    cells_bytes = 2 * pairs.count() * _ROW_BYTES
    cells = gridded_df.join(
        with_join_hint(cell_ids, cells_bytes), "incident_id", "semi"
    ).selectExpr(*_CELL_KEY, "incident_id AS cell")
    cell_incidents = _join_cells(gridded_df, scratch.store(cells.distinct()), "inner")
    points = scratch.store(
        cell_incidents.groupBy("cell", *POSITION_COLUMNS, "occurred_on").agg(
            F.expr("min(incident_id) AS point")
        )
    )
    box_expr = f"struct({', '.join(f'{bound} AS {name}' for name, bound in _BOUNDING_BOX_AGGS.items())}) AS box"
    boxes = scratch.store(points.groupBy("cell").agg(*exprs(_blocks(), box_expr)))
    joined_df = lookup(
        points,
        boxes.drop("box"),
        ["cell"],
        table_bytes=cells_bytes,
        spread_by="point",
        how="inner",
    )
    blocks = joined_df.groupBy(
        "cell", F.expr("pmod(xxhash64(point), blocks) AS block")
    ).agg(F.expr(_POINTS_AGG))

    for side in "ab":
        pairs = pairs.join(
            boxes.toDF(f"{side}_cell", f"{side}_blocks", f"{side}_box"), f"{side}_cell"
        )
    boxes_close = threshold.allows(
        "greatest(a_box.west - b_box.east, b_box.west - a_box.east, 0D)",
        "greatest(a_box.south - b_box.north, b_box.south - a_box.north, 0D)",
        "datediff(b_box.first_on, a_box.last_on)",
    )
    pairs = pairs.filter(boxes_close)
    for side in "ab":
        join_keys = [f"{side}_cell", f"{side}_block"]
        pairs = pairs.withColumn(
            f"{side}_block", F.expr(f"explode(sequence(0, {side}_blocks - 1))")
        )
        pairs = pairs.join(blocks.toDF(*join_keys, f"{side}_points"), join_keys)
    return pairs.filter(_any_close_sql("a_points", "b_points", threshold))


def _join_cells(gridded_df: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    [cells_bytes] = cells.selectExpr(
        f"coalesce(sum(octet_length(category) + {_ROW_BYTES}L), 0)"
    ).first()
    return lookup(
        gridded_df,
        cells,
        _CELL_KEY,
        table_bytes=cells_bytes,
        spread_by="incident_id",
        how=how,
    )


def _blocks() -> str:
    return f"ceil(count(*) / {BLOCK_POINTS}) AS blocks"


def _any_close_sql(
    points: str, other_points: str, threshold: ProximityThreshold
) -> str:
    differences = (
        "p.east_km - q.east_km",
        "p.north_km - q.north_km",
        "abs(datediff(p.occurred_on, q.occurred_on))",
    )
    return f"exists({points}, p -> exists({other_points}, q -> {threshold.allows(*differences)}))"


def _round_to_step_sql(value: str, step: float) -> str:
    """Build SQL that rounds to the nearest multiple of ``step``, a power of two, and never returns -0.

    Very large values are left unchanged: they are already multiples, and dividing them could overflow.
    """
    rounded = f"rint(({value}) / {literal(step)}) * {literal(step)} + 0D"
    return f"if(abs({value}) < {literal(step * 2**52)}, {rounded}, {value})"
