"""Small input tables covering dirty data and edge cases. All names, numbers and malformed lines are synthetic."""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 7, 21)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

# Series lengths by name, chosen to fall on both sides of the minimums for one window, one sample and a backtest.
SERIES_LENGTHS = {
    "hot": 1500,
    "pool 1/WEB:zône-节点 " + "x" * 300: 620,
    "TOTAL": 480,
    "": 430,
    "a": 360,
    "A": 359,
    "007": 295,
    "7": 294,
    "50% + 'more'": 293,
    "constant": 400,
    "never reports": 300,
    "copies": 500,
    "one row": 1,
}
CLEAN_SERIES = {"a", "A", "007", "7", "50% + 'more'", "constant"}

MALFORMED_LINES = (
    "",
    "2025-03-0",
    "timestamp,value",
    "2025-02-30 08:00:00,1",
    "2025-03-01 24:00:00,1",
    "2025-03-01 08:00:60,1",
    "2025-03-01 8:00:00,1",
    " 2025-03-01 08:00:00,1",
    "2025-03-01 08:00:00.5,1",
    "2025-03-09 02:30:00,1",
    "2025-03-01 08:00:00,1,extra",
    '"2025-03-01T08:00:00"," 2.5e1 "',
    '2025-03-01 08:00:00,"1,5"',
    '2025-03-01 08:00:00,"7',
    '2025-03-01 08:00:00,"say ""hi"", twice",3',
    '2025-03-01 08:00:00,"' + 'a""b,' * 5000 + '",4',
    *(
        f"2025-03-01 08:00:00,{number}"
        for number in ("", "NaN", "inf", "1e999", "0x10", "1d", "1_0", "\t1")
    ),
    *(f"2025-03-01 08:00:00,{number}" for number in (".5", "+5.")),
)


def write_edge_case_tables(output_dir: Path, keep_rows: bool = True) -> None:
    """Write all tables as Parquet. If ``keep_rows`` is false, every table except ``stored_models`` is empty."""
    rng = np.random.default_rng(7)
    fleet_rows = [
        row | {"reading_id": reading_id}
        for reading_id, row in enumerate(_generate_readings(rng, scale=1))
    ]
    labels = pa.array([row["label"] for row in fleet_rows], pa.int32())
    tables = {
        "cpu_readings": pa.Table.from_pylist(_generate_readings(rng, scale=100)).drop(
            ["ram_pct", "network_in", "label"]
        ),
        "host_readings": pa.Table.from_pylist(_generate_readings(rng, scale=1)).drop(
            ["label"]
        ),
        "fleet_readings": pa.Table.from_pylist(fleet_rows)
        .drop(["arrived_at", "label"])
        .append_column("label", labels),
        "score_log": pa.Table.from_pylist(list(_generate_scores(rng, fleet_rows))),
        "threshold_saves": pa.Table.from_pylist(list(_generate_threshold_history())),
        "metric_csv": pa.Table.from_pylist(list(_generate_csv_lines(rng, extra=""))),
        "fleet_csv": pa.Table.from_pylist(
            list(_generate_csv_lines(rng, extra=",label"))
        ),
        "events": pa.Table.from_pylist(list(_generate_events(rng))),
    }
    for name, table in tables.items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0),
            output_dir / f"{name}.parquet",
            row_group_size=2000,
        )
    pq.write_table(_generate_models(rng), output_dir / "stored_models.parquet")


def generate_random_trees(
    rng: np.random.Generator, n_features: int, scale: float, count: int = 8
) -> list[dict[str, Any]]:
    """Generate unbalanced decision trees that mostly split on the last 25 features."""

    def build_subtree(nodes: list[dict[str, Any]], depth: int) -> int:
        node_id = len(nodes)
        nodes.append(
            {
                "feature": None,
                "cut": None,
                "low": None,
                "high": None,
                "weight": rng.normal(0, 0.5),
            }
        )
        if depth < 4 and rng.random() < 0.9:
            feature = int(
                rng.integers(
                    max(n_features - 25, 0) if rng.random() < 0.8 else 0, n_features
                )
            )
            nodes[node_id].update(
                feature=feature,
                cut=rng.uniform(-0.02, 0.4) * scale,
                high=build_subtree(nodes, depth + 1),
            )
            nodes[node_id].update(low=build_subtree(nodes, depth + 1))
        return node_id

    trees = [{"nodes": []} for _ in range(count)]
    for tree in trees:
        build_subtree(tree["nodes"], 0)
    return trees


def _load(rng: np.random.Generator, length: int) -> tuple[np.ndarray, np.ndarray]:
    values = 0.3 + 0.08 * np.sin(np.arange(length) / 40) + rng.normal(0, 0.02, length)
    labels = np.zeros(length, int)
    for onset in rng.integers(0, length, length // 90):
        values[max(onset - 5, 0) : onset] += 0.1
        values[onset : onset + 2] += 0.55
        labels[onset : onset + 3] = 1
    return values.round(3), labels


def _generate_readings(rng: np.random.Generator, scale: float) -> list[dict[str, Any]]:
    rows = []
    for series_id, length in SERIES_LENGTHS.items():
        values, labels = _load(rng, length)
        interval = timedelta(seconds=100.25 if series_id == "hot" else 300)
        for idx in range(length):
            ts = START + (idx - idx % 2 if series_id == "TOTAL" else idx) * interval
            row = {
                "reading_id": 10**6 - len(rows),
                "series_id": series_id,
                "ts": ts,
                "value": {"constant": 0.1 * scale, "never reports": None}.get(
                    series_id, values[idx] * scale
                ),
                "ram_pct": (
                    None
                    if series_id == ""
                    else 0.7 if series_id == "constant" else rng.normal(0.3, 0.1)
                ),
                "network_in": (
                    math.nan if series_id in ("", "A") else rng.normal(0.2, 0.1)
                ),
                "label": 1 if series_id == "constant" else int(labels[idx]),
                "arrived_at": ts + timedelta(seconds=5),
            }
            if series_id not in CLEAN_SERIES:
                _corrupt_reading(rng, row)
            n_copies = (
                700
                if (series_id, idx) == ("copies", 350)
                else 1 + (series_id not in CLEAN_SERIES and rng.random() < 0.02)
            )
            rows += [row] * n_copies
    return [rows[idx] for idx in rng.permutation(len(rows))]


def _corrupt_reading(rng: np.random.Generator, row: dict[str, Any]) -> None:
    for metric in ("value", "ram_pct", "network_in"):
        if rng.random() < 0.02:
            row[metric] = MISSING_VALUES[rng.integers(len(MISSING_VALUES))]
    if rng.random() < 0.02:
        row["label"] = (None, 2, -1)[rng.integers(3)]
    if rng.random() < 0.15:
        delay = rng.choice([-20, 900, 3000, 3600, 3600.000001, 90_000])
        row["arrived_at"] = row["ts"] + timedelta(seconds=delay)


def _generate_scores(
    rng: np.random.Generator, fleet_rows: list[dict[str, Any]]
) -> Iterator[dict[str, Any]]:
    unmatched_row = {
        "reading_id": -1,
        "series_id": "stranger",
        "ts": START,
        "arrived_at": START,
        "value": 0.3,
    }
    for row in [*fleet_rows, unmatched_row]:
        if row["series_id"] == "7" or rng.random() < 0.05:
            continue
        base_score = (
            row["value"]
            if row["value"] is not None and math.isfinite(row["value"])
            else 0.3
        )
        score = (
            0.5
            if row["series_id"] == "A"
            else round(float(np.clip(base_score + rng.normal(0.1, 0.08), 0, 1)), 2)
        )
        score = (
            MISSING_VALUES[rng.integers(len(MISSING_VALUES))]
            if rng.random() < 0.03
            else score
        )
        key_fields = {name: row[name] for name in ("reading_id", "series_id", "ts")}
        yield from [key_fields | {"score": score, "arrived_at": row["arrived_at"]}] * (
            1 + (rng.random() < 0.05)
        )


def _generate_threshold_history() -> Iterator[dict[str, Any]]:
    latest_thresholds = {
        "hot": 0.42,
        "TOTAL": None,
        "": math.nan,
        "a": math.inf,
        "A": 0.5,
        "copies": 0.0,
        "retired": None,
    }
    for series_id, threshold in latest_thresholds.items():
        yield {
            "series_id": series_id,
            "saved_at": START + timedelta(hours=2),
            "threshold": 0.3,
        }
        yield from [
            {
                "series_id": series_id,
                "saved_at": START + timedelta(hours=20),
                "threshold": threshold,
            }
        ] * 2


def _generate_csv_lines(
    rng: np.random.Generator, extra: str
) -> Iterator[dict[str, Any]]:
    file_specs = {
        "hot.csv": ("timestamp,value", 1400),
        "_odd name: 100%+ü.csv": ("timestamp,note,value", 420),
        ".hidden%20.csv": ('network_in,"value",timestamp,value,ram_pct', 500),
        "one sample.csv": ("timestamp,value,ram_pct", 294),
        "no sample.csv": ("timestamp,value,ram_pct", 293),
        "header only.csv": ("timestamp,value", 0),
        "wrong case.csv": ("Timestamp,Value", 5),
        "notes.txt": ("timestamp,value", 5),
        "packed.csv.gz": ("timestamp,value", 5),
        "shouting.CSV": ("timestamp,value", 5),
        "headless.csv": ("timestamp,value", 5),
    }
    for file_name, (header, length) in file_specs.items():
        values, labels = _load(rng, length)
        lines = []
        for idx in range(length):
            record = {
                "timestamp": str(START + timedelta(minutes=5 * idx)),
                "value": values[idx],
                "note": "",
            }
            record["label"] = (
                (labels[idx], float(labels[idx]))[idx % 2] if idx % 50 else "2"
            )
            fields = [
                record.get(field, round(rng.random(), 2))
                for field in (header + extra).split(",")
            ]
            lines.append(",".join(map(str, fields)))
        for malformed_line in MALFORMED_LINES if length > 400 else ():
            lines.insert(
                rng.integers(len(lines)),
                malformed_line + (",1" if extra and malformed_line else ""),
            )
        first_line_no = 2 if file_name == "headless.csv" else 1
        for line_no, line in enumerate([header + extra, *lines], first_line_no):
            yield {"file_name": file_name, "line_no": line_no, "line": line}


def _generate_events(rng: np.random.Generator) -> Iterator[dict[str, Any]]:
    for idx in range(1500):
        yield {
            "event_id": idx // 2,
            "ts": None if idx % 97 == 0 else START + timedelta(minutes=idx // 4),
            "user_id": 99 if idx < 5 else (1, 1, 1, 2, -3, None, 2**40)[idx % 7],
            "event_type": ("view", "view", "view", "View", "view ", None, "error")[
                rng.integers(7)
            ],
            "value": MISSING_VALUES[idx % 4] if idx % 23 == 0 else rng.exponential(50),
        }


def _generate_models(rng: np.random.Generator) -> pa.Table:
    int_type, float_type = pa.int32(), pa.float64()
    node_type = pa.struct(
        {
            "feature": int_type,
            "cut": float_type,
            "low": int_type,
            "high": int_type,
            "weight": float_type,
        }
    )
    trees = [generate_random_trees(rng, 298, 100), generate_random_trees(rng, 310, 1)]
    return pa.table(
        {
            "model_name": ["cpu", "multi"],
            "metrics": [["value"], ["value", "ram_pct", "network_in"]],
            "trees": pa.array(
                trees, pa.list_(pa.struct({"nodes": pa.list_(node_type)}))
            ),
        }
    )
