from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from earlywarn.cli import main
from earlywarn.config import (
    ALL_METRICS,
    CPU_READINGS_SCHEMA,
    EPSILON,
    STORED_MODELS_SCHEMA,
)
from earlywarn.gaps import (
    write_alerts_with_gaps,
    resample,
    score_with_gaps,
    with_history_ema_divergences,
)
from earlywarn.inference import usable_series, with_scored_alerts
from earlywarn.models.bundles import THRESHOLD_SCHEMA, Bundle, Forest, Model, make_leaf
from earlywarn.scaling import WINDOW_ROWS
from earlywarn.storage import checkpoint, read_input, read_table, create_small_dataframe
from earlywarn.timeline import Timeline, order_readings
from tests.building import (
    SMALL_SETTINGS,
    START,
    READING_INTERVAL,
    make_block_config,
    collect_series_column,
    configured,
    make_host_with_precursors,
    readings,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_random_trees


def make_three_metric_model():
    return Model(
        "multi", ALL_METRICS, generate_random_trees(np.random.default_rng(4), 46, 1)
    )


def compute_reference_inputs(host, idx, ema_scope):
    """Compute the expected feature vector for one row from the full series using pandas."""
    features = list(host["value"][idx - 23 : idx + 1])
    for metric in ALL_METRICS:
        window = host[metric][idx - 23 : idx + 1]
        ema_input, slow_span = (
            (host[metric][: idx + 1], 288) if ema_scope == "history" else (window, 24)
        )
        features += [window.mean(), window.std()]
        features += [window.min(), window.max(), np.quantile(window, 0.95)] * (
            metric == "value"
        )
        features += [
            window[-1] - window[-6],
            window[-12:].mean() / (window.mean() + EPSILON),
        ]
        features += [(START + idx * READING_INTERVAL).hour] * (metric == "value")
        features += [
            (
                pd.Series(ema_input).ewm(span=12).mean()
                - pd.Series(ema_input).ewm(span=slow_span).mean()
            ).iloc[-1]
        ]
        features += [np.nan_to_num(pd.Series(window).var())]
    return features


@pytest.mark.parametrize(
    ("ema_scope", "block_rows"),
    [("history", 1_000), ("history", 40), ("window", 1_000)],
)
def test_score_with_gaps_matches_reference_implementation(spark, ema_scope, block_rows):
    host = make_host_with_precursors(1, 200)
    model = make_three_metric_model()
    host["value"][[3, 60, 61, 150]] = host["ram_pct"][90:170] = host["network_in"][
        :50
    ] = np.nan
    bundle = Bundle.of_model(
        spark, model, SMALL_SETTINGS.with_features(ema_scope=ema_scope)
    )
    with configured(spark, make_block_config(block_rows)):
        scores_pdf = (
            score_with_gaps(readings(spark, a=host), bundle)
            .rows.toPandas()
            .sort_values("idx")
        )
    expected = np.array(
        [compute_reference_inputs(host, idx, ema_scope) for idx in range(23, 200)]
    )
    assert list(scores_pdf.missing_inputs) == list(np.isnan(expected).sum(axis=1))
    np.testing.assert_allclose(
        scores_pdf.score, Forest.of(model.trees).scores(np.nan_to_num(expected))
    )


def test_score_with_gaps_matches_standard_scoring_on_complete_data(spark):
    readings_df = readings(spark, a=make_host_with_precursors(2, 100))
    bundle = Bundle.of_model(spark, make_three_metric_model(), SMALL_SETTINGS)
    expected_df = with_scored_alerts(usable_series(readings_df, bundle), bundle).rows
    columns = ["idx", "score", "streak", "alert"]
    assert_same_rows(
        score_with_gaps(readings_df, bundle).rows.select(columns),
        expected_df.select(columns),
    )


def test_ema_carries_forward_when_weights_underflow_in_long_gap(spark):
    series = order_readings(readings(spark, a=[None, 1.0, 5.0] + [None] * 6_000))
    actual = collect_series_column(
        with_history_ema_divergences(series, ["value"], SMALL_SETTINGS.features),
        "value_ema_divergence",
    )
    assert actual[:2] == [None, 0] and actual[2] > 0 and set(actual[2:]) == {actual[2]}


def test_per_series_model_alerts_after_metric_stops_reporting(spark, tmp_path):
    host = {"value": [0.5] * 60, "ram_pct": [0.5] * 10 + [None] * 50}
    models_df = create_small_dataframe(
        spark,
        [("a", ["value", "ram_pct"], [{"nodes": [make_leaf(1.0)]}])],
        STORED_MODELS_SCHEMA,
    )
    bundle = Bundle(
        models_df, create_small_dataframe(spark, [], THRESHOLD_SCHEMA), SMALL_SETTINGS
    )
    assert (
        write_alerts_with_gaps(
            readings(spark, a=host, untrained=host), bundle, str(tmp_path)
        ).count()
        == 37
    )
    assert collect_series_column(read_table(spark, str(tmp_path)), "streak") == list(
        range(3, 38)
    )


def test_resampled_slots_are_clock_aligned_and_cover_long_gaps(spark, any_layout):
    # The first reading predates the Unix epoch, where division rounds in the opposite direction.
    start = datetime(1969, 12, 31, 23, 55)
    second = timedelta(seconds=1)
    timestamps = [
        start + 299.999999 * second,
        start + 300 * second,
        start + 300 * second,
        start + 30 * READING_INTERVAL,
    ]
    rows = [(i, "a", ts, float(i), START) for i, ts in enumerate(timestamps)]
    rows += [
        rows[1],
        (8, "a", start + 40 * READING_INTERVAL, float("nan"), START),
        (9, "mute", start, None, START),
    ]
    slots = (
        resample(create_small_dataframe(spark, rows, CPU_READINGS_SCHEMA))
        .rows.select("idx", "ts", "readings", "value")
        .collect()
    )
    non_empty_slots = {0: (1, 0.0), 1: (2, 1.5), 30: (1, 3.0)}
    assert sorted(slots) == [
        (idx, start + idx * READING_INTERVAL, *non_empty_slots.get(idx, (0, None)))
        for idx in range(31)
    ]


def test_resample_overwrites_output_with_valid_readings_table(spark, tmp_path):
    readings(spark, a=make_host_with_precursors(1, 300)).drop("label").write.parquet(
        f"{tmp_path}/raw"
    )
    for minutes in (5, 15):
        assert (
            main(
                [
                    "resample",
                    f"--readings={tmp_path}/raw",
                    f"--output={tmp_path}/slots",
                    f"--slot={minutes}",
                ]
            )
            == 0
        )
    slots_df = order_readings(read_input(spark, f"{tmp_path}/slots")).rows
    assert slots_df.agg(
        count("ram_pct"), F.min("readings"), F.max("idx"), count("target")
    ).first() == (100, 3, 99, 94)


def test_resample_keeps_partition_size_bounded(spark, monkeypatch):
    max_partition_sizes = []
    original_timeline_of = Timeline.of

    def record_max_partition_size(df):
        sizes_df = df.select(spark_partition_id().alias("task")).groupBy("task").count()
        max_partition_sizes.append(sizes_df.agg(F.max("count")).first()[0])
        return df

    monkeypatch.setattr(
        "earlywarn.gaps.checkpoint",
        lambda df: record_max_partition_size(checkpoint(df)),
    )
    monkeypatch.setattr(
        Timeline,
        "of",
        lambda df, *args: original_timeline_of(record_max_partition_size(df), *args),
    )
    rows = [
        (i, "a", START + 3 * i * READING_INTERVAL, 1.0, START) for i in range(1_000)
    ]
    with configured(
        spark, {WINDOW_ROWS.setting: "200", "spark.sql.shuffle.partitions": "2"}
    ):
        slots_df = resample(
            create_small_dataframe(spark, rows, CPU_READINGS_SCHEMA)
        ).rows
        assert slots_df.agg(count("*"), F.sum("readings")).first() == (2_998, 1_000)
    assert max(max_partition_sizes) <= 250


def test_large_slot_averages_each_metric_over_deduplicated_readings(spark):
    rows = [
        (i, "a", START, float(i), 1.0 * i if i < 9 else None, None)
        for i in range(3_000)
    ]
    schema = "reading_id bigint, series_id string, ts timestamp_ntz, value double, ram_pct double, network_in double"
    (slot,) = resample(
        create_small_dataframe(spark, rows + rows[:5], schema)
    ).rows.collect()
    assert (slot.readings, slot.value, slot.ram_pct, slot.network_in) == (
        3_000,
        1_499.5,
        4.0,
        None,
    )
