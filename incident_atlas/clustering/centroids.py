"""A clustering model small enough to serialize with every task."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from incident_atlas.functions.sql import quoted
from incident_atlas.operators.frames import collect_bounded, create_small_dataframe

# 32 MB of doubles. Every model is validated against this limit so that it is safe to broadcast.
MAX_COORDINATES = 4_000_000
UNASSIGNED = 0


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster centroids, with positive ``ids`` in ascending order and one row of ``points`` per id."""

    ids: tuple[int, ...]
    points: np.ndarray

    def __post_init__(self) -> None:
        if not self.ids or self.points.ndim != 2 or len(self.points) != len(self.ids):
            raise ValueError(
                "a model needs at least one centroid, and one point for each id"
            )
        if list(self.ids) != sorted(set(self.ids)) or self.ids[0] <= UNASSIGNED:
            raise ValueError("centroid ids must be positive, distinct and ascending")
        if self.points.size > MAX_COORDINATES:
            raise ValueError(f"a model holds at most {MAX_COORDINATES} coordinates")
        if not np.isfinite(self.points).all():
            raise ValueError("centroid coordinates must be finite")

    def __len__(self) -> int:
        return len(self.ids)

    @classmethod
    def numbered(cls, points: Sequence[Sequence[float]] | np.ndarray) -> Self:
        """Create centroids with sequential ids starting at 1, in input order."""
        return cls(tuple(range(1, len(points) + 1)), np.array(points, dtype=float))

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row | Mapping], coord_cols: Sequence[str]
    ) -> Self:
        """Create centroids from rows, in any order, containing ``cluster_id`` and the ``coord_cols``."""
        sorted_rows = sorted(rows, key=lambda row: row["cluster_id"])
        points = np.array(
            [[row[col] for col in coord_cols] for row in sorted_rows], dtype=float
        )
        return cls(tuple(row["cluster_id"] for row in sorted_rows), points)

    @classmethod
    def from_frame(cls, df: DataFrame, coord_cols: Sequence[str]) -> Self:
        """Collect centroids from a DataFrame, enforcing the model size limit during the read."""
        centroids_df = df.select("cluster_id", *map(quoted, coord_cols))
        return cls.from_rows(
            collect_bounded(
                centroids_df, MAX_COORDINATES // len(coord_cols), "centroids"
            ),
            coord_cols,
        )

    def moved_to(self, points: np.ndarray) -> Self:
        """Return centroids with the same ids and new coordinates."""
        return type(self)(self.ids, points)

    def moved_to_means(self, sizes: np.ndarray, sums: np.ndarray) -> Self:
        """Return centroids at the cluster means given by ``sizes`` and ``sums``. Empty clusters are unchanged."""
        counts = sizes[:, None]
        return self.moved_to(
            np.divide(sums, counts, out=self.points.copy(), where=counts > 0)
        )

    def shifts_from(self, previous: "Centroids") -> np.ndarray:
        """Return each centroid's squared distance from its position in ``previous``."""
        return np.square(self.points - previous.points).sum(axis=1)

    def rows(self, cols: Sequence[str] | str) -> list[dict]:
        """Return one dict per centroid, with a key per coordinate, or a coordinate list if ``cols`` is a string."""
        return [
            {"cluster_id": id_}
            | (
                {cols: point}
                if isinstance(cols, str)
                else dict(zip(cols, point, strict=True))
            )
            for id_, point in zip(self.ids, self.points.tolist())
        ]

    def to_frame(self, spark: SparkSession, coord_cols: Sequence[str]) -> DataFrame:
        """Convert the centroids to a DataFrame."""
        schema = ", ".join(
            ["cluster_id BIGINT", *(f"{quoted(col)} DOUBLE" for col in coord_cols)]
        )
        return create_small_dataframe(spark, self.rows(coord_cols), schema)
