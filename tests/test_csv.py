import csv
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from earlywarn.csv_files import (
    export_series,
    read_numbered_lines,
    read_exported_series,
    read_fleet_files,
    read_metric_files,
    validate_files,
)
from earlywarn.storage import current_path, read_table
from tests.building import (
    START,
    READING_INTERVAL,
    NO_PARTITION_COALESCING,
    collect_series_column,
    configured,
    readings,
)

# Synthetic, deliberately malformed input files.
CSV_FILES = {
    "plain 100%+.csv": (
        "timestamp,value\r\n2025-03-01 08:10:00,3\r\n\r\n2025-03-01T08:00:00, 1e0 \r\n2025-03-01 08:00:00,N/A\r\n"
        "2025-02-30 08:00:00,9\r\ntimestamp,value\r\n2025-03-01 08:15:00,4,surplus\r\n2025-03-01 08"
    ),
    "quoted.csv": '﻿note,"value",timestamp,value\n"a, ""b""","2.5","2025-03-01 08:00:00",7\n',
    "wrong case.csv": "Timestamp,Value\n2025-03-01 08:00:00,1\n",
    "readme.txt": "timestamp,value\n2025-03-01 08:00:00,1\n",
}


def write_csv_folder(tmp_path, files):
    folder = tmp_path / "input"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_read_metric_files_parses_valid_rows(spark, tmp_path):
    series = read_metric_files(spark, write_csv_folder(tmp_path, CSV_FILES))
    assert sorted(
        map(tuple, series.rows.select("series_id", "idx", "ts", "value").collect())
    ) == [
        ("plain 100%+.csv", 0, datetime(2025, 3, 1, 8), 1.0),
        ("plain 100%+.csv", 1, datetime(2025, 3, 1, 8), None),
        ("plain 100%+.csv", 2, datetime(2025, 3, 1, 8, 10), 3.0),
        ("quoted.csv", 0, datetime(2025, 3, 1, 8), 2.5),
    ]


def test_hidden_files_are_read_and_validated(spark, tmp_path):
    names = [".c.csv", ".csv", "_b 1%+#.csv", "a.csv"]
    folder = write_csv_folder(
        tmp_path, dict.fromkeys([*names, "_SUCCESS"], CSV_FILES["readme.txt"])
    )
    assert (
        sorted(row.series_id for row in read_metric_files(spark, folder).rows.collect())
        == names
    )
    validation_df = validate_files(
        read_numbered_lines(spark, folder), f"{tmp_path}/quarantine"
    )
    assert dict(
        validation_df.select("file_name", "accepted").collect()
    ) == dict.fromkeys(names, 1)


@pytest.mark.parametrize("split_bytes", [25, 700])
def test_split_read_of_hidden_file_matches_spark_reader(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("earlywarn.csv_files.HIDDEN_SPLIT_BYTES", split_bytes)
    lines = [
        "\ufefftimestamp,value\r",
        *(f"{START},{i}" for i in range(120)),
        "",
        "é" * 900,
        "",
        "last",
    ]
    folder = write_csv_folder(
        tmp_path, dict.fromkeys(["_a.csv", "a.csv"], "\n".join(lines))
    )
    actual = sorted(read_numbered_lines(spark, folder).collect())
    assert [row[1:] for row in actual[: len(lines)]] == [
        row[1:] for row in actual[len(lines) :]
    ]


def test_multi_split_read_preserves_header_and_row_order(spark, tmp_path, any_layout):
    lines = [f"{i % 2},{i},{START - i * READING_INTERVAL}" for i in range(300)]
    folder = write_csv_folder(
        tmp_path, {"a.csv": "\n".join(["label,value,timestamp", *lines])}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_series_column(
            read_fleet_files(spark, folder), "value", "a.csv"
        ) == list(range(300))


def test_validation_quarantines_rejected_lines(spark, tmp_path, any_layout):
    lines_df = read_numbered_lines(spark, write_csv_folder(tmp_path, CSV_FILES))
    quarantine_path = str(tmp_path / "quarantine")
    assert {
        name: rest
        for name, *rest in validate_files(lines_df, quarantine_path).collect()
    } == {
        "plain 100%+.csv": ["too short", 1, 2, 2, 3, 2],
        "quoted.csv": ["too short", 0, 0, 0, 1, 1],
        "wrong case.csv": ["bad header", *[None] * 5],
        "readme.txt": ["not csv", *[None] * 5],
    }
    rejected_df = read_table(spark, quarantine_path).where(
        col("file_name").startswith("plain")
    )
    assert sorted(
        map(tuple, rejected_df.select("line_no", "reason", "line").collect())
    ) == [
        (6, "bad time", "2025-02-30 08:00:00,9"),
        (7, "bad time", "timestamp,value"),
        (8, "bad width", "2025-03-01 08:15:00,4,surplus"),
        (9, "bad width", "2025-03-01 08"),
    ]


def test_export_is_ordered_and_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    values = [0.1 + 0.2, math.nan, 1e-300, *map(float, range(200))]
    export_series(readings(spark, earlier=[1.0]), path)
    with configured(spark, NO_PARTITION_COALESCING):
        export_series(
            readings(spark, **{"a/b": values, "a:b": [2.0], "A/B": [3.0]}), path
        )

    partition_dirs = list(Path(current_path(spark, path), "csv").glob("series=*"))
    part_files = max(
        (sorted(folder.glob("*.csv")) for folder in partition_dirs), key=len
    )
    tables = [list(csv.reader(part.read_text().splitlines())) for part in part_files]
    assert len(partition_dirs) == 3 and len(part_files) > 1
    assert all(
        table[0] == ["timestamp", "value", "ram_pct", "network_in"] for table in tables
    )
    exported_values = [row[1] for table in tables for row in table[1:]]
    assert (
        exported_values[1] == "" and list(map(float, exported_values[2:])) == values[2:]
    )

    reloaded_df = read_exported_series(spark, path)
    assert dict(reloaded_df.groupBy("series_id").count().collect()) == {
        "a/b": 203,
        "a:b": 1,
        "A/B": 1,
    }
