import math

from pyspark.sql.functions import col

from earlywarn.alerts import (
    alert_message,
    with_debounced_alerts,
    with_alerts_across_gaps,
    with_lead_times,
)
from earlywarn.config import THRESHOLD_SAVES_SCHEMA
from earlywarn.storage import create_small_dataframe
from earlywarn.thresholds import join_thresholds, join_thresholds_as_of, with_warnings
from earlywarn.timeline import order_readings
from tests.building import START, READING_INTERVAL, collect_series_column, readings


def thresholds(spark, **threshold_by_series):
    return create_small_dataframe(
        spark, threshold_by_series.items(), "series_id string, threshold double"
    )


def test_three_consecutive_warnings_trigger_alert(spark, any_layout):
    scores_df = readings(
        spark,
        a={"score": [0.6, 0.7, 0.2, 0.5, 0.5, 0.9, 0.8, 0.1, 0.9]},
        b={"score": [0.3] * 30},
    )
    alert_timeline = with_debounced_alerts(
        with_warnings(order_readings(scores_df), thresholds(spark, b=0.1))
    )
    assert collect_series_column(alert_timeline, "streak") == [
        1,
        2,
        0,
        1,
        2,
        3,
        4,
        0,
        1,
    ]
    assert collect_series_column(alert_timeline.rows.where(col("alert")), "idx") == [
        5,
        6,
    ]
    assert collect_series_column(alert_timeline, "streak", "b") == list(range(1, 31))


def test_unscored_rows_preserve_streak_but_count_toward_horizon(spark, any_layout):
    host_columns = {
        "score": [None, 0.9, None, 0.9, 0.9, *[None] * 5],
        "label": [0, 0, 0, 0, 0, 0, 1, None, 1, 1],
    }
    warning_timeline = with_warnings(
        order_readings(readings(spark, a=host_columns)), thresholds(spark)
    )
    alert_timeline = with_alerts_across_gaps(warning_timeline)
    assert collect_series_column(alert_timeline.rows.where(col("alert")), "idx") == [4]
    onsets_df = with_lead_times(alert_timeline, horizon=3).rows.where(col("is_onset"))
    lead_times = onsets_df.select("idx", "lead_ticks", "lead_minutes").collect()
    assert sorted(map(tuple, lead_times)) == [(6, 2, 10), (8, None, None)]


def test_defaults_missing_thresholds_and_preserves_infinity(spark, any_layout):
    readings_df = readings(
        spark,
        **{series_id: [1.0] for series_id in ("absent", "null", "nan", "never", "low")},
    )
    joined_df = join_thresholds(
        readings_df, thresholds(spark, null=None, nan=math.nan, never=math.inf, low=0.0)
    )
    expected = {"absent": 0.5, "null": 0.5, "nan": 0.5, "never": math.inf, "low": 0.0}
    assert dict(joined_df.select("series_id", "threshold").collect()) == expected


def test_as_of_join_uses_latest_threshold_saved_at_or_before_reading(spark, any_layout):
    history = [
        ("a", START + 2 * READING_INTERVAL, 0.9),
        ("a", START + 2 * READING_INTERVAL, 0.9),
        ("a", START + 17.5 * READING_INTERVAL, None),
    ]
    joined_df = join_thresholds_as_of(
        readings(spark, a=[1.0] * 20),
        create_small_dataframe(spark, history, THRESHOLD_SAVES_SCHEMA),
    )
    assert [row.threshold for row in joined_df.orderBy("ts").collect()] == [0.5] * 2 + [
        0.9
    ] * 16 + [0.5] * 2


def test_alert_message_includes_all_fields(spark):
    schema = "series_id string, ts timestamp_ntz, score double, threshold double, streak bigint, actual int"
    alert_df = create_small_dataframe(
        spark, [("web", START + 78 * READING_INTERVAL, 0.98765, 0.5, 4, 1)], schema
    )
    base_message = "web at 2025-03-09 02:30:00: risk 0.988 against threshold 0.500, 4 warnings in a row"
    assert alert_df.select(alert_message()).first()[0] == base_message
    assert (
        alert_df.select(alert_message(12)).first()[0]
        == f"{base_message}; incident within 12 readings: 1"
    )
