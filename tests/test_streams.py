import os
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, pmod
from earlywarn.features import PRIMARY_FEATURES
from earlywarn.models.bundles import Bundle, Model, make_leaf
from earlywarn.retraining import retrain_per_series, retrain_pooled
from earlywarn.scaling import BATCH_BYTES
from earlywarn.storage import read_table
from earlywarn.streaming.features import (
    FleetFileStream,
    read_fleet_table,
)
from tests.building import SMALL_SETTINGS, START, configured, readings

HOUR = timedelta(hours=1)
YEAR = timedelta(days=365)
SCORES = [0.6, 0.7, 0.2, 0.5, 0.5, 0.9, 0.8, 0.1, 0.9]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def add_arrival_delays(df):
    """Delay arrivals by up to 70 minutes, so most readings are out of order and some exceed the allowed lateness."""
    return df.withColumn(
        "arrived_at",
        col("ts") + make_dt_interval(mins=pmod(F.hash("reading_id"), lit(70))),
    )


def make_constant_bundle(spark, log_odds, metrics=("value",), settings=SMALL_SETTINGS):
    return Bundle.of_model(
        spark, Model("constant", metrics, [{"nodes": [make_leaf(log_odds)]}]), settings
    )


def test_csv_files_are_ingested_once_regardless_of_mtime_or_name(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    csv_files = {
        "a.csv": f"timestamp,value,label\n{START},1,1",
        "b.csv": f"label,value,timestamp\n0,2,{START}",
    }
    csv_files = {"_c.csv": csv_files["a.csv"]} | csv_files
    for (name, text), modified_at in zip(
        csv_files.items(), (START, START, START - 1000 * HOUR)
    ):
        (tmp_path / "inbox" / name).write_text(text)
        os.utime(
            tmp_path / "inbox" / name,
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        FleetFileStream(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/table", f"{tmp_path}/state"
        ).catch_up()
    loaded_df = read_fleet_table(spark, f"{tmp_path}/table").select(
        "series_id", "value", "label"
    )
    assert sorted(map(tuple, loaded_df.collect())) == [
        ("_c.csv", 1.0, 1),
        ("a.csv", 1.0, 1),
        ("b.csv", 2.0, 0),
    ]
