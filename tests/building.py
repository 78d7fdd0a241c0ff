"""Helpers for building small test inputs and configuring the Spark session for each layout."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from earlywarn.cli import Query
from earlywarn.config import FeatureSpec, LabelRule, Settings, TreeParams
from earlywarn.scaling import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    FIT_ROWS,
    LONG_SERIES_ROWS,
    NAMED_LONG_SERIES,
)
from earlywarn.storage import create_small_dataframe
from earlywarn.timeline import Timeline

START = datetime(2025, 3, 8, 20)
READING_INTERVAL = timedelta(minutes=5)

SMALL_SETTINGS = Settings(
    labels=LabelRule(window=96),
    features=FeatureSpec(lookback=24),
    trees=TreeParams(trees=12, depth=3),
)


def make_block_config(block_rows: int) -> dict[str, str]:
    """Return a Spark config that splits every series longer than ``block_rows`` into blocks of that size."""
    return {
        limit.setting: str(block_rows)
        for limit in (LONG_SERIES_ROWS, BLOCK_ROWS, FIT_ROWS)
    }


NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCASTS = {
    NAMED_LONG_SERIES.setting: "0",
    BROADCAST_ROWS.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LAYOUT_CONFIGS = {
    "whole": {},
    "blocks": make_block_config(7),
    "blocks without broadcasts": make_block_config(7) | NO_BROADCASTS,
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def readings(
    spark: SparkSession, **series: Sequence[Any] | Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Build readings at five-minute intervals with no arrival delay.

    Each series is either a sequence of values or a mapping from column name to values.
    """
    series_data = {
        series_id: data if isinstance(data, Mapping) else {"value": data}
        for series_id, data in series.items()
    }
    column_names = list(
        dict.fromkeys(name for data in series_data.values() for name in data)
    )
    rows = []
    for series_id, data in series_data.items():
        for i in range(len(next(iter(data.values())))):
            values = [data[name][i] if name in data else None for name in column_names]
            rows.append(
                (
                    len(rows),
                    series_id,
                    START + i * READING_INTERVAL,
                    START + i * READING_INTERVAL,
                    *values,
                )
            )
    columns_ddl = ", ".join(
        f"{name} {'int' if name in ('label', 'target') else 'double'}"
        for name in column_names
    )
    schema = f"reading_id bigint, series_id string, ts timestamp_ntz, arrived_at timestamp_ntz, {columns_ddl}"
    return create_small_dataframe(spark, reversed(rows), schema)


def collect_series_column(
    data: Timeline | DataFrame, column_name: str, series_id: str = "a"
) -> list[Any]:
    """Collect the values of a column for one series, ordered by ``idx``."""
    data = data.rows if isinstance(data, Timeline) else data
    return [
        row[column_name]
        for row in sorted(data.collect(), key=lambda row: row.idx)
        if row.series_id == series_id
    ]


def make_host_with_precursors(seed: int, length: int = 900) -> dict[str, np.ndarray]:
    """Generate host metrics with a CPU spike every 70 readings, each preceded by six readings of rising memory use."""
    rng = np.random.default_rng(seed)
    baselines = {"value": 0.3, "ram_pct": 0.5, "network_in": 0.2}
    host = {
        metric: rng.normal(baseline, 0.02, length)
        for metric, baseline in baselines.items()
    }
    host["label"] = np.zeros(length, int)
    for onset in np.arange(60, length - 20, 70) + rng.integers(0, 15):
        host["ram_pct"][onset - 6 : onset] += np.linspace(0.15, 0.4, 6)
        host["value"][onset] += 0.6
        host["label"][onset] = 1
    return host


def run_queries_concurrently(
    spark: SparkSession,
    queries: Mapping[str, Query],
    data_dir: str,
    settings: Mapping[str, str],
) -> dict[str, Future[pa.Table]]:
    """Run queries on a thread pool in a separate Spark session. Query errors are raised by ``Future.result()``."""
    session = spark.newSession()
    with configured(session, settings), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda query=query: query(session, data_dir).toArrow())
            for name, query in queries.items()
        }
