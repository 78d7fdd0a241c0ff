from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earlywarn.config import ALL_METRICS, FeatureSpec
from earlywarn.features import (
    PRIMARY_FEATURES,
    crossovers,
    entropy,
    feature_catalog,
    quantile,
    with_feature_vectors,
    with_moving_averages,
    with_primary_features,
)
from earlywarn.timeline import order_readings
from tests.building import collect_series_column, readings

PI_DIGITS = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0]
RAMP = list(map(float, range(600)))
FEATURE_NAMES = [name for name in PRIMARY_FEATURES if name != "hour_of_day"]


@pytest.mark.parametrize(
    ("values", "lookback", "place", "expected", "window_divergence"),
    [
        (
            PI_DIGITS,
            8,
            7,
            [3.875, 2.570870, 1, 9, 7.95, 4, 1.0, 0.427667, 7.553571],
            -0.192386,
        ),
        (
            PI_DIGITS,
            8,
            9,
            [4.375, 2.341874, 1, 9, 7.95, -2, 1.0, 0.264825, 6.1],
            0.025414,
        ),
        (
            RAMP,
            288,
            287,
            [143.5, 83.137938, 0, 287, 272.65, 71, 1.961672, 92.923338, 50],
            92.923338,
        ),
        (
            RAMP,
            288,
            593,
            [449.5, 83.137938, 306, 593, 578.65, 71, 1.307008, 128.241311, 50],
            92.923338,
        ),
    ],
)
def test_features_match_hand_computed_values(
    spark, values, lookback, place, expected, window_divergence
):
    series = order_readings(readings(spark, a=values))
    spec = FeatureSpec(lookback=lookback)
    training_row = (
        with_primary_features(series, spec).rows.where(col("idx") == place).collect()[0]
    )
    serving_features = with_primary_features(series, replace(spec, ema_scope="window"))
    assert [training_row[name] for name in FEATURE_NAMES] == pytest.approx(
        expected, abs=1e-6
    )
    assert training_row.hour_of_day == training_row.ts.hour
    assert collect_series_column(serving_features, "ema_divergence")[
        place
    ] == pytest.approx(window_divergence, abs=1e-6)


def test_moving_averages_use_full_history(spark, any_layout):
    values = list(np.random.default_rng(2).normal(50, 5, 120))
    values[1] = 1e15
    averages = with_moving_averages(order_readings(readings(spark, a=values, b=[4.0])))
    for name, span in (("ema_fast", 12), ("ema_slow", 288)):
        assert collect_series_column(averages, name) == pytest.approx(
            list(pd.Series(values).ewm(span=span).mean()), rel=1e-12
        )
    assert collect_series_column(averages, "ema_slow", "b") == [4.0]


def test_future_rows_and_other_series_do_not_leak_into_features(spark, any_layout):
    rng = np.random.default_rng(3)
    spec = FeatureSpec(lookback=8)
    host = {metric: rng.random(50) for metric in ALL_METRICS}
    truncated_host = {metric: values[:35] for metric, values in host.items()}
    other_host = {metric: rng.random(50) * 1e9 for metric in ALL_METRICS}
    expected = collect_series_column(
        with_feature_vectors(order_readings(readings(spark, a=truncated_host)), spec),
        "features",
    )
    actual = collect_series_column(
        with_feature_vectors(
            order_readings(readings(spark, a=host, b=other_host)), spec
        ),
        "features",
    )
    assert expected[:7] == [None] * 7
    np.testing.assert_allclose(actual[7:35], expected[7:], atol=1e-13)


def test_feature_vector_includes_only_reported_metrics(spark):
    ramp = np.arange(30.0)
    spec = FeatureSpec(lookback=24)
    readings_df = readings(
        spark,
        a={"value": ramp},
        b={"value": ramp, "network_in": 3 * ramp},
        c={"value": ramp, "ram_pct": 2 * ramp, "network_in": 3 * ramp},
    )
    vectors = with_feature_vectors(order_readings(readings_df), spec)
    for series_id, metrics in (
        ("a", ["value"]),
        ("b", ["value", "network_in"]),
        ("c", ALL_METRICS),
    ):
        names = [name for _, name in feature_catalog(metrics, spec.lookback)]
        features = dict(
            zip(
                names,
                collect_series_column(vectors, "features", series_id)[-1],
                strict=True,
            )
        )
        assert (
            features["value_lag_23"],
            features["value_lag_0"],
            features["value_velocity"],
        ) == (6, 29, 5)
        assert (
            features.get("ram_pct_velocity", 10) == 10
            and features.get("network_in_velocity", 15) == 15
        )


def test_crossovers_ignore_constant_segment(spark, any_layout):
    values = [0.1] * 10 + [5.0] * 5 + [-9.0] * 20 + [30.0] * 5
    crossings = crossovers(
        with_moving_averages(order_readings(readings(spark, a=values)))
    )
    assert collect_series_column(crossings, "direction") == ["down", "up"]


@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=40), st.floats(0, 1))
def test_quantile_uses_linear_interpolation(values, fraction):
    actual = quantile(np.sort([values], axis=1), fraction)
    assert actual[0] == pytest.approx(np.quantile(values, fraction), abs=1e-6)


def test_entropy_is_measured_in_bits():
    assert list(entropy(np.array([[3, 3, 3, 3], [0, 0, 1, 1], [0, 1, 2, 3]]), 4)) == [
        0,
        1,
        2,
    ]
