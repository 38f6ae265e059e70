"""Small test tables covering the edge cases the jobs must handle. All data, including malformed lines, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force

_VALUE_COLUMN_TYPES = {
    "time_of_day": "string",
    "category": "string",
    "area": "int32",
    "occurred_on": "date32",
    "east_km": "double",
    "north_km": "double",
}
COLUMNS = {
    "incident_lines": {
        "row_id": "int64",
        "file_name": "string",
        "received_at": "timestamp[us]",
        "line": "string",
    },
    "incidents": {
        "incident_id": "int64",
        **_VALUE_COLUMN_TYPES,
        "received_at": "timestamp[us]",
    },
    "incident_labels": {"incident_id": "int64", "cluster_id": "int64"},
    "incident_changes": {
        "change_id": "int64",
        "incident_id": "int64",
        "change_kind": "string",
        "changed_at": "timestamp[us]",
        **_VALUE_COLUMN_TYPES,
        "received_at": "timestamp[us]",
    },
    "centroid_sets": {
        "set_name": "string",
        "cluster_id": "int64",
        "set_role": "string",
        **dict.fromkeys(("c_time", "c_category", "c_area"), "double"),
    },
    "example_incidents": {
        "cluster_id": "int64",
        **{k: v for k, v in _VALUE_COLUMN_TYPES.items() if k != "occurred_on"},
    },
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

COMMON_CATEGORIES = [
    "BIN FIRE",
    "HOUSE ENTRY",
    "FARE DODGING",
    "WALL MARKING",
    "LISTEN",
    "SILENT",
]
EDGE_CASE_CATEGORIES = [
    " ",
    " BIN FIRE ",
    "NULL",
    '"QUOTED"',
    "((X))",
    "A\\B",
    "CAFÉ",
    "🚲",
    "ＮＯＩＳＥ",
    "IT'S 100%",
    "A B",
]
EDGE_CASE_TIMES = [
    "",
    "7:15:00",
    " 07:15:00",
    "24:00:00",
    "12:60:00",
    "noon",
    "08:00:00\n",
    "04:00:03",
    "18:00:08",
    "🕗",
]
EDGE_CASE_LINES = [
    "",
    ",,,",
    " ",
    ",a,b,1",
    "Date,Type,Place,Area",
    "d 08:00:00 AM,BIN FIRE,p,",
    'd 08:00:00 AM,BIN FIRE,"a, b",3',
    "d 08:00:00 AM,BIN FIRE,,3,,,",
    "d 08:00:00 ,BIN FIRE,p,3",
    "d 12:00:00  PM,BIN FIRE,p,3",
    " 012:00:00 pm,BIN FIRE,p,+7",
    "d 08:00: PM,BIN FIRE,p,3",
    "d 08:00::5 PM,BIN FIRE,p,0000000000007",
    "d +8::x PM extra,BIN FIRE,p,-0",
    "d 2147483647:00:00 PM,BIN FIRE,p,-2147483648",
    "d 2147483648:00:00 PM,BIN FIRE,p,3",
    "d -12:00:00 PM,BIN FIRE,p,2147483648",
    "d ８:00:00 PM,BIN FIRE,p,3",
    "d 08:00:00 AM,,p,25.0",
    "d 08:00:00 AM,,p,3",
    "d 08:00:00 AM,BIN FIRE,p, 25",
    "d 08:00:00 AM,BIN FIRE,p,25 ",
    "d 08:00:00 AM," + "LONG STORY " * 1500 + ",p,3",
]
FILE_NAMES = ["backlog.csv", "Week 1.csv", "a+b%20c.csv", "x[1]{2}.csv", "k=v.csv", "z"]
START_TIME = datetime(2023, 1, 1)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table].items())), path)


def generate_edge_case_tables(seed: int = 7, size: int = 1500) -> dict[str, list[dict]]:
    """Generate skewed tables with sparse, unordered IDs; a third of the incidents and lines share the same values."""
    rng = random.Random(seed)
    ids = rng.sample(range(-size, 10 * size), size)
    incidents = [{"incident_id": id_, **_generate_incident(rng)} for id_ in ids]
    return {
        "incident_lines": _lines(rng, ids),
        "incidents": incidents,
        "incident_labels": _labels(rng, incidents),
        "incident_changes": _changes(rng, ids),
        "centroid_sets": _generate_centroid_sets(rng),
        "example_incidents": _generate_examples(rng),
        "embeddings": _generate_embeddings(rng),
    }


def _generate_time(rng: random.Random) -> str:
    hour = rng.randrange(24)
    return f"{f'{hour:02}' if hour else 0}:{rng.choice([0, 0, 30, rng.randrange(60)]):02}:00"


def _generate_incident(rng: random.Random) -> dict:
    # No incident occurs in the second quarter, so the monthly and quarterly series have a gap.
    occurred_on = date(2023, 1, 1) + timedelta(
        rng.choice([rng.randrange(90), 181 + rng.randrange(184)])
    )
    received_at = datetime.fromordinal(occurred_on.toordinal()) + timedelta(
        hours=rng.choice([1, 30, 191, 192, 900])
    )
    east = rng.uniform(-3, 30)
    north = rng.uniform(0, 48)
    values = {
        "time_of_day": (
            _generate_time(rng) if rng.random() < 0.9 else rng.choice(EDGE_CASE_TIMES)
        ),
        "category": rng.choice(
            COMMON_CATEGORIES
            if rng.random() < 0.9
            else [*EDGE_CASE_CATEGORIES, "", "A,B"]
        ),
        "area": (
            int(east // 11 * 4 + north // 12)
            if rng.random() < 0.97
            else rng.choice([-(2**31), 999])
        ),
        "occurred_on": occurred_on,
        "east_km": (
            east if rng.random() < 0.98 else rng.choice([math.nan, math.inf, 0.0])
        ),
        "north_km": north if rng.random() < 0.99 else -math.inf,
    }
    if rng.random() < 1 / 3:
        values |= {
            "time_of_day": "08:00:00",
            "category": "BIN FIRE",
            "area": 31,
            "east_km": 7.25,
            "north_km": 9.5,
        }
    return {name: None if rng.random() < 0.02 else v for name, v in values.items()} | {
        "received_at": received_at
    }


def _lines(rng: random.Random, ids: list[int]) -> list[dict]:
    def generate_valid_line() -> str:
        if rng.random() < 1 / 3:
            return "01/05/2023 08:00:00 AM,BIN FIRE,LANE,31"
        time_of_day = f"{rng.randint(1, 12):02}:{rng.choice([0, 30, 47]):02}:00 {rng.choice(['AM', 'PM'])}"
        return f"01/05/2023 {time_of_day},{rng.choice(COMMON_CATEGORIES + EDGE_CASE_CATEGORIES)},LANE,{rng.randrange(40)}"

    lines = EDGE_CASE_LINES + [
        generate_valid_line() for _ in ids[len(EDGE_CASE_LINES) :]
    ]
    return [
        {
            "row_id": id_,
            "file_name": rng.choice(FILE_NAMES),
            "received_at": START_TIME + timedelta(hours=rng.randrange(500)),
            "line": line,
        }
        for id_, line in zip(ids, lines)
    ]


def _labels(rng: random.Random, incidents: list[dict]) -> list[dict]:
    def assign_label(incident: dict) -> int | None:
        if incident["category"] is None:
            return 77
        return (
            (incident["area"] or 0) % 4
            if rng.random() < 0.9
            else rng.choice([None, -5, 2**40])
        )

    labels = [
        {"incident_id": i["incident_id"], "cluster_id": assign_label(i)}
        for i in incidents
        if rng.random() < 0.8
    ]
    return (
        labels
        + labels[:20]
        + labels[:1] * (len(labels) // 2)
        + [{"incident_id": 10**15, "cluster_id": 99}]
    )


def _changes(rng: random.Random, ids: list[int]) -> list[dict]:
    changes = []
    for change_id in range(len(ids) // 4):
        change = {
            "change_id": change_id,
            "incident_id": rng.choice(
                [ids[0], rng.choice(ids[:80]), 10**12 + rng.randrange(30)]
            ),
            "change_kind": rng.choice(["upsert", "upsert", "amend", "delete"]),
            "changed_at": START_TIME + timedelta(days=rng.randrange(6)),
            **_generate_incident(rng),
        }
        changes.append(
            change
            | (
                dict.fromkeys(_VALUE_COLUMN_TYPES)
                if change["change_kind"] == "delete"
                else {}
            )
        )
    return changes + changes[:15]


def _generate_centroid_sets(rng: random.Random) -> list[dict]:
    set_specs = {
        "base": ("start", [3, 1, 40, 7, 8, 2**33, 12]),
        "other": ("start", [1, 2, 3]),
        "one": ("sweep", [5]),
        "many": ("sweep", range(1, 10)),
        "fine": ("codebook", range(1, 300)),
    }
    rows = []
    for name, (role, ids) in set_specs.items():
        points = [
            (
                brute_force.hash_code(_generate_time(rng)),
                rng.randrange(400, 900),
                rng.randrange(40) / 2,
            )
            for _ in ids
        ]
        if len(points) > 3:
            points[1], points[2] = points[0], (1e15, 0, 0)
        rows += [
            {
                "set_name": name,
                "set_role": role,
                "cluster_id": id_,
                "c_time": t,
                "c_category": c,
                "c_area": a,
            }
            for id_, (t, c, a) in zip(ids, points)
        ]
    return rows


def _generate_examples(rng: random.Random) -> list[dict]:
    examples = [
        {
            "cluster_id": id_,
            "time_of_day": _generate_time(rng),
            "category": rng.choice([*COMMON_CATEGORIES, "IT'S 100%"]),
            "area": rng.randrange(12),
            "east_km": rng.uniform(0, 30),
            "north_km": rng.uniform(0, 48),
        }
        for id_ in (9, 2, 4, 30, 5, 6)
    ]
    return [
        *examples,
        examples[0] | {"cluster_id": 11},
        examples[1] | {"cluster_id": 12, "east_km": 5000.0},
    ]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    vectors = [
        [rng.gauss(5 * (axis == i % 7), 1) for axis in range(24)] for i in range(200)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None] * 24,
        [None] + [1.0] * 23,
        [math.nan] * 24,
        [0.0] * 23 + [-math.inf],
    ]
    return [
        {"vec_id": 3 * n, "embedding": vector}
        for n, vector in enumerate(invalid_vectors + vectors + vectors[:40])
    ]
