from collections import Counter

import pytest

from earlywarn.config import FeatureSpec, Settings, TreeParams
from earlywarn.samples import (
    select_backtest_rows,
    compute_class_balance,
    evaluation_status,
    mark_samples,
    with_incident_ahead,
    with_split,
    with_target,
)
from earlywarn.timeline import order_readings
from tests.building import collect_series_column, readings

TINY_SETTINGS = Settings(features=FeatureSpec(lookback=8), horizon=2)


def marked(length, *incident_indices):
    return {
        "value": [1.0] * length,
        "label": [int(i in incident_indices) for i in range(length)],
    }


def test_target_excludes_current_row_and_requires_full_horizon(spark, any_layout):
    timeline = order_readings(readings(spark, a=marked(12, 7, 11)))
    assert collect_series_column(with_target(timeline, 2), "target") == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
        0,
        1,
        None,
        None,
    ]
    assert collect_series_column(
        with_incident_ahead(timeline, {"outcome": 2}), "outcome"
    )[9:] == [1, 1, 0]


def test_train_test_split_and_backtest_rows_for_two_weeks_of_readings(spark):
    timeline = order_readings(readings(spark, a=list(map(float, range(4032)))))
    assert Counter(collect_series_column(with_split(timeline), "split")) == {
        None: 293,
        "train": 2991,
        "test": 748,
    }
    assert Counter(collect_series_column(with_split(timeline, gap=6), "split")) == {
        None: 299,
        "train": 2991,
        "test": 742,
    }
    backtest_values = collect_series_column(select_backtest_rows(timeline), "value")
    assert len(backtest_values) == 1095 and backtest_values[287] == 3224


def test_short_series_raises_only_in_strict_mode(spark):
    timeline = order_readings(readings(spark, a=[1.0] * 9))
    assert (
        collect_series_column(with_split(timeline, TINY_SETTINGS), "split")
        == [None] * 9
    )
    with pytest.raises(Exception, match="a is too short for a sample"):
        collect_series_column(with_split(timeline, TINY_SETTINGS, strict=True), "split")


def test_all_evaluation_statuses(spark):
    fleet_df = readings(
        spark,
        short=marked(9, 8),
        single=marked(10, 9),
        calm=marked(40),
        healed=marked(40, 12),
        down=marked(40, *range(25, 40)),
        fine=marked(40, 12, 36),
        silent={"value": [None] * 40, "label": [1] * 40},
    )
    series_ids_df = fleet_df.select("series_id").distinct()
    balance_df = compute_class_balance(
        mark_samples(order_readings(fleet_df), TINY_SETTINGS), series_ids_df
    )
    assert dict(balance_df.select("series_id", evaluation_status()).collect()) == {
        "short": "Too short",
        "silent": "Too short",
        "single": "No Incidents in Test Set",
        "calm": "No Incidents in data",
        "healed": "No Incidents in Test Set",
        "down": "No Incidents in Test Set",
        "fine": "SUCCESS",
    }


def test_settings_round_trip_through_dict():
    settings = TINY_SETTINGS.with_trees(depth=3).with_features(ema_scope="window")
    assert Settings.from_dict(settings.to_dict()) == settings


@pytest.mark.parametrize(
    "make",
    [
        lambda: Settings(horizon=0),
        lambda: Settings(train_share=1),
        lambda: FeatureSpec(1),
        lambda: TreeParams(0),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
