"""Brute-force reference implementations in plain Python and NumPy, used to validate Spark results."""

import math
import re
import struct
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

ATTRIBUTES = ("time_of_day", "category", "area")
POSITION_COLUMNS = ("east_km", "north_km")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_signed(value: int, bits: int) -> int:
    return (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)


def units(text: str) -> list[int]:
    return [
        code_unit for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be"))
    ]


def hash_code(text: str) -> int:
    hash_value = 0
    for code_unit in units(text):
        hash_value = to_signed(hash_value * 32, 32) ^ (hash_value // 2**27) ^ code_unit
    return int(math.fmod(hash_value, 2**31 - 1))


def byte_sum(text: str) -> int:
    return sum(to_signed(code_unit, 8) for code_unit in units(text))


def pieces(text: str, separator: str) -> list[str]:
    parts = text.split(separator)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def parse_integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse(line: str) -> dict | str:
    """Return the parsed incident, or the rejection reason if the line is invalid."""
    fields = pieces(line, ",")
    if len(fields) != 4:
        return "field_count"
    timestamp_parts = pieces(fields[0], " ")
    time_parts = pieces(timestamp_parts[1], ":") if len(timestamp_parts) >= 3 else []
    if len(time_parts) < 3 or (hour := parse_integer(time_parts[0])) is None:
        return "clock"
    if parse_integer(fields[3]) is None:
        return "area"
    if not fields[1]:
        return "category"
    hour_overrides = {(True, False): str(to_signed(hour + 12, 32)), (False, True): "0"}
    time_parts[0] = hour_overrides.get(
        (timestamp_parts[2] == "PM", hour == 12), time_parts[0]
    )
    return {
        "time_of_day": ":".join(time_parts[:3]),
        "category": fields[1],
        "area": parse_integer(fields[3]),
    }


def parse_all(lines: Iterable[str]) -> list[dict]:
    return [incident for incident in map(parse, lines) if isinstance(incident, dict)]


def filter_complete(incidents: Iterable[dict]) -> list[dict]:
    return [
        row for row in incidents if all(row[name] is not None for name in ATTRIBUTES)
    ]


def filter_located(incidents: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in incidents
        if all(row[c] is not None and math.isfinite(row[c]) for c in POSITION_COLUMNS)
    ]


def read_cluster_members(data_dir: str) -> list[dict]:
    labels = {
        row["incident_id"]: row["cluster_id"]
        for row in table(data_dir, "incident_labels")
    }
    labelled = (
        row | {"cluster_id": labels.get(row["incident_id"])}
        for row in table(data_dir, "incidents")
    )
    return [row for row in labelled if row["cluster_id"] is not None]


def features(incidents: Iterable[dict]) -> np.ndarray:
    encoded = [
        (hash_code(row["time_of_day"]), byte_sum(row["category"]), row["area"])
        for row in incidents
    ]
    return np.array(encoded, dtype=float).reshape(-1, 3)


def get_positions(rows: Iterable[dict]) -> np.ndarray:
    return np.array([[row[column] for column in POSITION_COLUMNS] for row in rows])


def parse_hour(time_of_day: str | None) -> int | None:
    match = re.fullmatch("([0-9]{1,2}):[0-5][0-9]:[0-5][0-9]", time_of_day or "")
    return int(match[1]) if match and int(match[1]) < 24 else None


def base(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = [
        row for row in table(data_dir, "centroid_sets") if row["set_name"] == "base"
    ]
    rows.sort(key=lambda row: row["cluster_id"])
    return [r["cluster_id"] for r in rows], np.array(
        [(r["c_time"], r["c_category"], r["c_area"]) for r in rows]
    )


def read_examples(data_dir: str) -> list[dict]:
    return sorted(
        table(data_dir, "example_incidents"), key=lambda row: row["cluster_id"]
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centroids[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def commonest(values: Iterable):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


@dataclass
class KMeansResult:
    centres: np.ndarray
    slots: np.ndarray
    passes: int
    refills: Counter

    @property
    def sizes(self) -> list[int]:
        return np.bincount(self.slots, minlength=len(self.centres)).tolist()

    def cost(self, points: np.ndarray) -> float:
        return ((points - self.centres[self.slots]) ** 2).sum()


def kmeans(
    points: np.ndarray,
    initial_centroids: np.ndarray,
    max_passes: int = 100,
    refill: bool = False,
) -> KMeansResult:
    """Run k-means. With ``refill``, reseed empty clusters from the farthest points, breaking ties by input order."""
    centroids = np.array(initial_centroids, dtype=float)
    reseed_counts = Counter()
    for iteration in range(1, max_passes + 1):
        sq_distances, previous_centroids = (
            squared_distances(points, centroids),
            centroids.copy(),
        )
        labels = sq_distances.argmin(axis=1)
        farthest_indices = [
            i
            for i in np.argsort(-sq_distances.min(axis=1), kind="stable")
            if refill and sq_distances[i].min() > 0
        ]
        reseed_candidates = list(
            dict.fromkeys(tuple(points[i]) for i in farthest_indices)
        )
        for cluster in range(len(centroids)):
            if (labels == cluster).any():
                centroids[cluster] = points[labels == cluster].mean(axis=0)
            elif reseed_candidates:
                centroids[cluster] = reseed_candidates.pop(0)
                reseed_counts[cluster] += 1
        if ((centroids - previous_centroids) ** 2).sum() <= 0.1:
            break
    return KMeansResult(centroids, labels, iteration, reseed_counts)


def apply_corrections(incidents: Iterable[dict], changes: Iterable[dict]) -> list[dict]:
    """Return the incidents after applying upserts and deletes in chronological order."""
    current = {row["incident_id"]: row | {"change_id": None} for row in incidents}
    for change in sorted(
        changes, key=lambda row: (row["changed_at"], row["change_id"])
    ):
        current[change["incident_id"]] = change
    return [row for row in current.values() if row.get("change_kind") != "delete"]
