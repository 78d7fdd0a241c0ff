"""Debounce consecutive warnings into alerts, and measure incident recall and detection lead time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    format_string,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from earlywarn.config import (
    DEFAULTS,
    FLEET_READINGS_SCHEMA,
    SCORE_LOG_SCHEMA,
    THRESHOLD_SAVES_SCHEMA,
    TOTAL,
)
from earlywarn.evaluation import CONFUSION_COLUMNS, confusion_aggregates, with_rates
from earlywarn.expressions import seconds_between
from earlywarn.storage import checkpoint
from earlywarn.thresholds import (
    get_latest_thresholds,
    build_evaluation_samples,
    order_scores,
    build_scored_history,
    with_warnings,
)
from earlywarn.timeline import Timeline


def with_debounced_alerts(
    timeline: Timeline, min_streak: int = DEFAULTS.warnings_in_a_row, place: str = "idx"
) -> Timeline:
    """Add ``streak``, the number of consecutive warnings ending at each row, and ``alert``. There is no cooldown.

    The column named by ``place`` must number the scored rows without gaps. The streak is then the distance to the last
    non-warning row, found with a running maximum. Existing ``streak`` values are preserved, and later rows continue
    from them.
    """
    position = col(place)
    reset_position = when(~col("warning"), position)
    if "streak" in timeline.columns:
        reset_position = coalesce(position - col("streak"), reset_position)
    return (
        timeline.with_running(
            _calm=(F.max, reset_position),
            _first=(F.min, when(isnotnull("warning"), position)),
        )
        .with_columns(streak=position - coalesce("_calm", col("_first") - 1, position))
        .with_columns(alert=isnotnull("warning") & (col("streak") >= min_streak))
        .drop("_calm", "_first")
    )


def with_alerts_across_gaps(
    timeline: Timeline, min_streak: int = DEFAULTS.warnings_in_a_row
) -> Timeline:
    """Apply ``with_debounced_alerts`` to a timeline with unscored rows, which neither alert nor reset the streak."""
    indexed = timeline.with_running(_scored=(F.sum, isnotnull("warning").cast("long")))
    return with_debounced_alerts(indexed, min_streak, place="_scored").drop("_scored")


def alert_message(horizon: int | None = None) -> Column:
    """Format a one-line on-call message. If ``horizon`` is given, include the ``actual`` outcome within it."""
    template = "%s at %s: risk %.3f against threshold %.3f, %d warnings in a row"
    fields = ["series_id", col("ts").cast("string"), "score", "threshold", "streak"]
    if horizon is None:
        return format_string(template, *fields)
    return format_string(
        f"{template}; incident within {horizon} readings: %d", *fields, "actual"
    )


def aggregate_daily_alerts(
    timeline: Timeline, min_streak: int = DEFAULTS.warnings_in_a_row
) -> DataFrame:
    """Count ``ticks``, raw ``warnings``, ``alerts`` and newly started alert ``episodes`` per series and ``day``."""
    return timeline.aggregate(
        col("ts").cast("date").alias("day"),
        ticks=F.count("*"),
        warnings=count_if("warning"),
        alerts=count_if(col("streak") >= min_streak),
        episodes=count_if(col("streak") == min_streak),
    )


def compare_debouncing(timeline: Timeline, choices: Sequence[int]) -> DataFrame:
    """Compute the fleet-wide confusion matrix and rates in a single pass, with one row per ``in_a_row`` choice."""

    def build_confusion_struct(min_streak: int) -> Column:
        aggs = confusion_aggregates(col("streak") >= min_streak)
        return struct(
            lit(min_streak).alias("in_a_row"),
            *(count.alias(name) for name, count in aggs.items()),
        )

    confusion_counts = timeline.rows.agg(
        array(*map(build_confusion_struct, choices)).alias("outcomes")
    )
    return with_rates(confusion_counts.select(inline("outcomes")))


def with_lead_times(timeline: Timeline, horizon: int = DEFAULTS.horizon) -> Timeline:
    """Add ``is_onset``, true on an incident's first row, and the lead time from the earliest preceding alert.

    Only alerts in the previous ``horizon`` rows count. ``lead_ticks`` and ``lead_minutes`` are null if there are none.
    """
    is_incident = equal_null("label", lit(1))

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        def min_over_alerts(col_name: str) -> Column:
            return F.min(when(col("alert"), col(col_name))).over(
                window.rowsBetween(-horizon, -1)
            )

        return {
            "is_onset": is_incident & ~lag(is_incident, 1, False).over(window),
            "lead_ticks": (col("idx") - min_over_alerts("idx")).cast("int"),
            "lead_minutes": seconds_between(min_over_alerts("ts"), col("ts")) / 60,
        }

    return timeline.with_window(build_lead_columns, before=horizon)


def interval_recall(lead_times: Timeline) -> DataFrame:
    """Compute incident-level ``recall`` from the output of ``with_lead_times``.

    Recall is the fraction of ``incidents`` that were ``caught`` by an earlier alert. The result has one row per series,
    plus a total row across all series (``is_total``).
    """
    is_detected = col("is_onset") & isnotnull("lead_ticks")
    per_series = checkpoint(
        lead_times.aggregate(
            incidents=count_if("is_onset"), caught=count_if(is_detected)
        )
    )
    totals = per_series.agg(
        lit(True),
        lit(TOTAL),
        zeroifnull(F.sum("incidents")),
        zeroifnull(F.sum("caught")),
    )
    counts = per_series.select(lit(False).alias("is_total"), "*").union(totals)
    return counts.withColumn("recall", try_divide("caught", "incidents"))


# Predefined queries over a directory of tables


def debounced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debounced alerts from the score log, each with an on-call message."""
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_log = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    alerts = with_debounced_alerts(
        with_warnings(order_scores(score_log), get_latest_thresholds(threshold_log))
    ).rows.where(col("alert"))
    message = alert_message().alias("message")
    return alerts.select(
        "reading_id", "series_id", "ts", "score", "threshold", "streak", message
    )


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings, alerts and distinct alert episodes per host and day."""
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_log = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    return aggregate_daily_alerts(
        with_debounced_alerts(
            with_warnings(order_scores(score_log), get_latest_thresholds(threshold_log))
        )
    )


def debounce_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide precision and recall when an alert requires one to six consecutive warnings."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_log = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    timeline = with_warnings(
        build_evaluation_samples(readings, score_log).renumber(),
        get_latest_thresholds(threshold_log),
    )
    sweep_results = compare_debouncing(
        with_debounced_alerts(timeline), choices=range(1, 7)
    )
    return sweep_results.select("in_a_row", *CONFUSION_COLUMNS, "precision", "recall")


def incident_interval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of incidents preceded by an alert, per host and fleet-wide."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_log = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    timeline = with_warnings(
        build_scored_history(readings, score_log), get_latest_thresholds(threshold_log)
    )
    return interval_recall(with_lead_times(with_alerts_across_gaps(timeline)))


def detection_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert lead time for each incident, in readings and in minutes."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_log = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    timeline = with_warnings(
        build_scored_history(readings, score_log), get_latest_thresholds(threshold_log)
    )
    onsets = with_lead_times(with_alerts_across_gaps(timeline)).rows.where(
        col("is_onset")
    )
    start_cols = [col("idx").alias("start_idx"), col("ts").alias("start_ts")]
    return onsets.select("series_id", *start_cols, "lead_ticks", "lead_minutes")
