import math

import numpy as np
import pytest

from earlywarn.config import LabelRule
from earlywarn.labels import with_labels, with_zscores
from earlywarn.timeline import order_readings
from tests.building import collect_series_column, readings


def test_z_threshold_is_lowered_until_spike_and_dip_are_labelled(spark):
    values = [0.0] * 30
    values[11], values[25] = 10.0, -10.0
    labelled = with_labels(
        order_readings(readings(spark, a=values)), LabelRule(window=10)
    )
    z = collect_series_column(labelled, "z")
    assert z[:5] == [None, None, None, None, 0.0]
    assert [z[11], z[12], z[25]] == pytest.approx(
        [2.846050, -0.316228, -2.846050], abs=1e-6
    )
    assert set(collect_series_column(labelled, "z_cut")) == {2.5}
    assert list(np.flatnonzero(collect_series_column(labelled, "label"))) == [11, 25]


def test_rolling_baselines_match_independently_computed_windows(spark, any_layout):
    # Running sums would give wrong results with a large offset, an extreme outlier or a long gap.
    values = list(1e6 + np.random.default_rng(1).normal(0, 0.01, 90))
    values[20], values[33], values[50:61] = 1e13, math.inf, [None] * 11
    zscores = with_zscores(order_readings(readings(spark, a=values)), window=10)

    for i, (mean, std) in enumerate(
        zip(
            collect_series_column(zscores, "baseline_mean"),
            collect_series_column(zscores, "baseline_std"),
        )
    ):
        window = [
            value
            for value in values[max(i - 9, 0) : i + 1]
            if value not in (None, math.inf)
        ]
        if len(window) < 5:
            assert mean is None and std is None
        else:
            assert mean == pytest.approx(np.mean(window), rel=1e-14)
            assert std == pytest.approx(np.std(window, ddof=1), rel=1e-6)


def test_constant_series_has_no_incidents(spark):
    labelled = with_labels(order_readings(readings(spark, a=[1e9 + 0.1] * 400)))
    assert set(collect_series_column(labelled, "z")) == {None, 0.0}
    assert set(collect_series_column(labelled, "label")) == {0}


@pytest.mark.parametrize(
    ("rule", "cuts"),
    [
        (LabelRule(), [3.0, 2.5]),
        (LabelRule(z_start=2.7), [2.7, 2.2]),
        (LabelRule(z_start=2.0), [2.0]),
    ],
)
def test_z_thresholds_stop_at_first_value_at_or_below_floor(rule, cuts):
    assert rule.cuts == pytest.approx(cuts)


def test_labels_with_single_z_threshold(spark):
    labelled = with_labels(
        order_readings(readings(spark, a=[0.0] * 9 + [5.0])),
        LabelRule(window=10, z_start=2.0),
    )
    assert collect_series_column(labelled, "label") == [0] * 9 + [1]
