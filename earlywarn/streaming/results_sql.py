"""DuckDB SQL that computes the final results of the streaming queries from the full input tables."""

from earlywarn.results_sql import (
    SCAN_FLEET_CSV,
    TEN_FEATURES,
    THREE_METRICS,
    confusion_counts,
    extra_features,
    features,
    finite_readings,
    incident_within,
    with_labels,
    on_time_readings,
    scores,
    feature_vectors,
    with_history_emas,
    with_streaks,
    with_thresholds,
)


def _accepted_readings_cte(table: str, metrics: tuple[str, ...] = ("value",)) -> str:
    return (
        f"WITH kept AS MATERIALIZED {finite_readings(on_time_readings(table), metrics)}"
    )


STREAM_LOOKBACK = f"""{_accepted_readings_cte("cpu_readings")}
SELECT series_id, max(idx) AS last_idx, max(ts) AS last_ts, list(value ORDER BY idx) AS lookback,
       count(*) = 288 AS ready
FROM kept WHERE n - idx <= 288 GROUP BY series_id"""

STREAM_FEATURES = f"""{_accepted_readings_cte("cpu_readings")}
SELECT series_id, idx, ts, {TEN_FEATURES} FROM {features("kept", "value", "window")}"""

STREAM_EXTRA_FEATURES = f"{_accepted_readings_cte('host_readings', THREE_METRICS)} {extra_features('kept', 'window')}"

STREAM_HISTORY_EMA = f"""{_accepted_readings_cte("host_readings")}
SELECT series_id, idx, ts, ema_12 AS ema_fast, ema_288 AS ema_slow, ema_12 - ema_288 AS divergence
FROM {with_history_emas("kept")}"""

STREAM_SCORES = f"""{_accepted_readings_cte("host_readings", THREE_METRICS)}
SELECT series_id, idx, ts, score, threshold, score >= threshold AS warning
FROM {with_thresholds("kept")}
JOIN {scores(feature_vectors("kept", THREE_METRICS, "window"), "multi")} USING (series_id, idx)"""

STREAM_INFERENCE_ALERTS = f"""{_accepted_readings_cte("cpu_readings")}
SELECT series_id, idx, ts, score, threshold, streak
FROM kept JOIN {with_streaks(scores(feature_vectors("kept", ("value",), "window"), "cpu"))} USING (series_id, idx)
WHERE streak >= 3"""

STREAM_ALERT_OUTCOMES = f"""{_accepted_readings_cte("cpu_readings")}
SELECT series_id, ts::DATE AS day, max(z_cut) AS z_cut, count(*) AS ticks, {confusion_counts("streak >= 3")},
       count(*) FILTER (idx + 12 >= n) AS still_open
FROM (SELECT *, {incident_within(12)} AS target FROM {with_labels("kept")})
JOIN {with_streaks(scores(feature_vectors("kept", ("value",), "window"), "cpu"))} USING (series_id, idx)
GROUP BY series_id, day"""

STREAM_DEBOUNCE = f"""{_accepted_readings_cte("(SELECT DISTINCT * FROM score_log)", ("score",))}
SELECT reading_id, series_id, ts, streak, streak >= 3 AS alert FROM {with_streaks("kept")}"""

STREAM_DAILY_BASELINE = """
SELECT series_id, ts::DATE AS day, count(*) FILTER (fate = 'accepted') AS accepted,
       count(*) FILTER (fate = 'late') AS late, count(*) FILTER (fate = 'missing') AS missing,
       avg(value) FILTER (fate = 'accepted') AS day_mean, stddev_samp(value) FILTER (fate = 'accepted') AS day_std
FROM (
    SELECT *, CASE WHEN arrived_at > ts + INTERVAL 1 HOUR THEN 'late' WHEN isfinite(value) THEN 'accepted'
                   ELSE 'missing' END AS fate
    FROM cpu_readings)
GROUP BY ALL"""

STREAM_FLEET_FILES = f"""
SELECT file_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS incidents,
       count(*) FILTER (value IS NULL) AS missing_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({SCAN_FLEET_CSV}) GROUP BY file_name"""

STREAM_SILENT_METRICS = f"""
WITH report AS (
    SELECT DISTINCT series_id, metric, ts AS last_ts
    FROM (UNPIVOT {on_time_readings("host_readings")} ON {", ".join(THREE_METRICS)} INTO NAME metric VALUE number)
    WHERE isfinite(number))
SELECT *, lead(last_ts) OVER (PARTITION BY series_id, metric ORDER BY last_ts) AS resumed_ts,
       (epoch_us(coalesce(resumed_ts, (SELECT max(ts) FROM {on_time_readings("host_readings")}))) - epoch_us(last_ts)) / 6e7
           AS minutes
FROM report QUALIFY minutes > 15"""
