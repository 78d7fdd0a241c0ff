"""Batch inference with a model bundle: full-history and latest-reading scoring, explanations and backtests.

Features and scores are computed in a single step, so feature vectors are never shuffled. A backtest replays the bundle
over the recent history of each series, with the same alert debouncing as in production.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    isnan,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    try_element_at,
    when,
)

from earlywarn.alerts import alert_message, with_debounced_alerts
from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    HOST_READINGS_SCHEMA,
    PRIMARY_METRIC,
    RECENT_EXTRA_ROWS,
    SERVING,
    THRESHOLD_SAVES_SCHEMA,
    FeatureSpec,
    Settings,
    get_metric_columns,
)
from earlywarn.evaluation import CONFUSION_COLUMNS, confusion_aggregates, with_rates
from earlywarn.expressions import is_finite
from earlywarn.features import (
    AnchorRows,
    ComputeFn,
    feature_catalog,
    feature_matrix,
    history_sums,
    is_anchor,
    required_preceding_rows,
    with_derived_columns,
    with_lookback_per_series,
)
from earlywarn.labels import with_labels
from earlywarn.models.bundles import Bundle, Forest, Model, read_model
from earlywarn.samples import select_backtest_rows, with_incident_ahead, with_target
from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.storage import (
    checkpoint,
    replace_table,
    require_columns,
    new_scratch_path,
)
from earlywarn.thresholds import (
    is_above_threshold,
    get_latest_thresholds,
    with_thresholds,
    with_warnings,
)
from earlywarn.timeline import (
    Timeline,
    nullify_non_finite,
    get_latest_readings,
    order_readings,
)

logger = logging.getLogger(__name__)

# Builds a compute function from a model's trees, required metrics and feature spec.
ComputeFactory = Callable[[Forest, Sequence[str], FeatureSpec], ComputeFn]


def with_usable_flag(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``usable``: whether all metrics required by the series' model are finite, or null if there is no model.

    Raises an error if a required metric column is missing from the readings.
    """
    metrics = bundle.metrics
    require_columns(readings.columns, metrics, "the model")
    if isinstance(bundle.models, Model):
        return readings.withColumn("usable", is_finite(*metrics))

    required_metrics_df = bundle.models.select(
        col("model_name").alias("series_id"), col("metrics").alias("_needs")
    )
    is_usable = is_finite(PRIMARY_METRIC)
    for metric in metrics[1:]:
        is_usable &= is_finite(metric) | ~array_contains("_needs", metric)
    if readings.isStreaming:
        # No salting needed: a micro-batch is bounded and is about to be partitioned by series anyway.
        joined_df = readings.join(required_metrics_df, "series_id", "left")
    else:
        joined_df = join_lookup(
            readings, required_metrics_df, "series_id", compute_salt("ts")
        )
    return joined_df.withColumn("usable", when(isnotnull("_needs"), is_usable)).drop(
        "_needs"
    )


def with_scores(
    timeline: Timeline,
    models: Model | DataFrame,
    spec: FeatureSpec,
    where: Column | None = None,
) -> Timeline:
    """Add ``score``, the probability of an incident within the horizon, to a timeline of usable readings.

    ``models`` is either a shared model or a DataFrame of per-series models named by series ID. The score is null until
    the lookback window is full, for rows that do not match ``where``, and for series without a model.
    """
    return with_model_output(timeline, models, scorer, "score double", spec, where)


def with_contributions(
    timeline: Timeline, models: Model | DataFrame, spec: FeatureSpec, where: Column
) -> Timeline:
    """Add ``base``, ``parts`` and ``top_metric`` for the same rows and models as ``with_scores``.

    ``base`` is the log-odds before any split. ``parts`` maps each metric of the series' model to the total contribution
    of the splits on its features; together with ``base``, these sum to the log-odds of the score. ``top_metric`` is the
    metric with the largest contribution, with ties broken by metric order.
    """
    available_metrics = get_metric_columns(timeline.columns)

    def make_explainer(
        forest: Forest, metrics: Sequence[str], spec: FeatureSpec
    ) -> ComputeFn:
        feature_metrics = np.array(
            [metric for metric, _ in feature_catalog(metrics, spec.lookback)]
        )

        def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
            feature_contribs = forest.contributions(
                feature_matrix(anchors, metrics, spec)
            )
            metric_contribs = np.column_stack(
                [
                    feature_contribs[:, feature_metrics == metric].sum(axis=1)
                    for metric in available_metrics
                ]
            )
            return {
                "base": np.full(len(metric_contribs), forest.base),
                "parts": np.where(
                    np.isin(available_metrics, metrics), metric_contribs, np.nan
                ),
            }

        return compute

    contrib_map = map_filter(
        map_from_arrays(lit(list(available_metrics)), "parts"),
        lambda _, value: ~isnan(value),
    )
    top_position = array_position(
        map_values("parts"), array_max(map_values("parts"))
    ).cast("int")
    return (
        with_model_output(
            timeline,
            models,
            make_explainer,
            "base double, parts array<double>",
            spec,
            where,
        )
        .with_columns(parts=contrib_map)
        .with_columns(top_metric=element_at(map_keys("parts"), top_position))
    )


def with_model_output(
    timeline: Timeline,
    models: Model | DataFrame,
    compute_factory: ComputeFactory,
    schema: str,
    spec: FeatureSpec,
    where: Column | None,
) -> Timeline:
    """Add the columns in ``schema``, using the function that ``compute_factory`` builds for each series' model."""
    if isinstance(models, Model):
        require_columns(timeline.columns, models.metrics, f"model {models.name!r}")
        compute = compute_factory(Forest.of(models.trees), models.metrics, spec)
        return with_derived_columns(
            timeline, compute, schema, models.metrics, spec, where
        )
    return with_lookback_per_series(
        timeline,
        models.withColumnRenamed("model_name", "series_id"),
        lambda model_row: apply_series_model(model_row, compute_factory, spec),
        schema,
        before=required_preceding_rows(spec),
        where=is_anchor(spec, where),
        sums=history_sums(get_metric_columns(timeline.columns), spec),
    )


def apply_series_model(
    model_row: pa.Table | pa.RecordBatch,
    compute_factory: ComputeFactory,
    spec: FeatureSpec,
) -> ComputeFn:
    """Build the compute function from a model row's ``trees`` and ``metrics``."""
    return compute_factory(
        Forest.of(model_row["trees"][0].as_py()), model_row["metrics"][0].as_py(), spec
    )


def with_both_ema_scopes(
    timeline: Timeline, model: Model, spec: FeatureSpec
) -> Timeline:
    """Add the primary EMA divergence (``<scope>_feature``) and the score (``<scope>_score``) for each EMA scope."""
    forest = Forest.of(model.trees)
    metrics = model.metrics
    specs_by_scope = {
        scope: replace(spec, ema_scope=scope) for scope in ("history", "window")
    }
    feature_idx = feature_catalog(metrics, spec.lookback).index(
        (PRIMARY_METRIC, f"{PRIMARY_METRIC}_ema_divergence")
    )

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        outputs = {}
        for scope, scope_spec in specs_by_scope.items():
            features = feature_matrix(anchors, metrics, scope_spec)
            outputs |= {
                f"{scope}_feature": features[:, feature_idx],
                f"{scope}_score": forest.scores(features),
            }
        return outputs

    schema = ", ".join(
        f"{scope}_feature double, {scope}_score double" for scope in specs_by_scope
    )
    return with_derived_columns(
        timeline, compute, schema, metrics, specs_by_scope["history"], None
    )


def scorer(forest: Forest, metrics: Sequence[str], spec: FeatureSpec) -> ComputeFn:
    return lambda anchors: {
        "score": forest.scores(feature_matrix(anchors, metrics, spec))
    }


class RecentAlerts(NamedTuple):
    alerts: DataFrame
    alert_count: int
    scored_count: int


def usable_series(readings: DataFrame, bundle: Bundle) -> Timeline:
    """Return an ordered timeline of the readings that the bundle can score."""
    return order_readings(
        with_usable_flag(readings, bundle), where=col("usable")
    ).select("ts", *bundle.metrics)


def labelled_series(readings: DataFrame, bundle: Bundle) -> Timeline:
    """Return the rows of ``usable_series`` with a ``label`` computed before unusable readings are filtered out."""
    labelled = with_labels(
        order_readings(with_usable_flag(readings, bundle)), bundle.settings.labels
    )
    return (
        labelled.select("ts", *bundle.metrics, "label", "usable")
        .keep(col("usable"))
        .drop("usable")
    )


def with_scored_alerts(
    timeline: Timeline, bundle: Bundle, where: Column | None = None
) -> Timeline:
    """Score one contiguous range of rows per series and return those rows with threshold, warning, streak and alert."""
    scored = with_scores(
        timeline, bundle.models, bundle.settings.features, where
    ).where(isnotnull("score"))
    return with_debounced_alerts(
        with_warnings(scored, bundle.thresholds), bundle.settings.warnings_in_a_row
    )


def score_all(readings: DataFrame, bundle: Bundle, scores_path: str) -> DataFrame:
    """Score every reading with a full lookback window, overwrite ``scores_path`` and return the written rows."""
    scored = with_scores(
        usable_series(readings, bundle), bundle.models, bundle.settings.features
    )
    return replace_table(
        scored.rows.where(isnotnull("score")).select("series_id", "idx", "ts", "score"),
        scores_path,
    )


def recent_alerts(
    readings: DataFrame, bundle: Bundle, num_rows: int | None = None
) -> RecentAlerts:
    """Score each series' last ``num_rows`` readings and return alerts with a ``message`` and the ``actual`` outcome."""
    settings = bundle.settings
    num_rows = (
        settings.features.lookback + RECENT_EXTRA_ROWS if num_rows is None else num_rows
    )
    offset_from_end = col("length") - 1 - col("idx")
    timeline = labelled_series(readings, bundle)
    if settings.features.ema_scope == "window":
        timeline = timeline.where(
            offset_from_end < num_rows + required_preceding_rows(settings.features)
        )

    outcomes = with_incident_ahead(timeline, {"actual": settings.outcome_horizon})
    flagged_df = with_scored_alerts(
        outcomes, bundle, where=offset_from_end < num_rows
    ).rows
    scored_df = checkpoint(
        flagged_df.select(
            "series_id", "idx", "ts", "score", "threshold", "streak", "actual", "alert"
        )
    )
    alert_count, scored_count = scored_df.agg(count_if("alert"), count("*")).first()
    logger.info("%d alerts among %d scored readings", alert_count, scored_count)
    alerts_df = (
        scored_df.where(col("alert"))
        .drop("alert")
        .withColumn("message", alert_message(settings.outcome_horizon))
    )
    return RecentAlerts(alerts_df, alert_count, scored_count)


def current_risk(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the latest reading of each series with its ``score`` and its ``warning`` and ``alert`` flags."""
    spec = bundle.settings.features
    min_streak = bundle.settings.warnings_in_a_row
    if spec.ema_scope == "window":
        recent_df = get_latest_readings(
            with_usable_flag(readings, bundle).where(col("usable")),
            required_preceding_rows(spec) + min_streak,
        )
        timeline = Timeline.of_short(nullify_non_finite(recent_df)).select(
            "ts", *bundle.metrics
        )
    else:
        timeline = usable_series(readings, bundle)
    offset_from_end = col("length") - 1 - col("idx")
    latest_df = with_scored_alerts(
        timeline, bundle, where=offset_from_end < min_streak
    ).rows.where(offset_from_end == 0)
    return latest_df.select("series_id", "ts", "score", "threshold", "warning", "alert")


def explain_alerts(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Return every alert with the ``base``, ``parts`` and ``top_metric`` columns from ``with_contributions``."""
    settings = bundle.settings
    is_alert = col("alert")
    scored = with_scores(
        usable_series(readings, bundle), bundle.models, settings.features
    )
    flagged = with_debounced_alerts(
        with_warnings(scored, bundle.thresholds), settings.warnings_in_a_row
    )
    explained_df = with_contributions(
        flagged, bundle.models, settings.features, is_alert
    ).rows.where(is_alert)
    return explained_df.select(
        "series_id",
        "idx",
        "ts",
        "score",
        "threshold",
        "streak",
        "base",
        "parts",
        "top_metric",
    )


def contribution_columns() -> list[Column]:
    """Extract the CPU, memory and network contributions from ``parts``. Metrics the model does not use are null."""
    aliases = {
        "value": "value_part",
        "ram_pct": "ram_part",
        "network_in": "network_part",
    }
    return [
        try_element_at("parts", lit(metric)).alias(name)
        for metric, name in aliases.items()
    ]


def measure_serving_skew(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Measure, per series, how the feature, score and warning change when EMAs use only the lookback window."""
    scored = with_both_ema_scopes(
        usable_series(readings, bundle), bundle.shared_model, bundle.settings.features
    )
    feature_gap = F.abs(col("history_feature") - col("window_feature"))
    history_score, window_score, threshold = map(
        col, ("history_score", "window_score", "threshold")
    )
    return with_thresholds(
        scored.where(history_score.isNotNull()), bundle.thresholds
    ).aggregate(
        ticks=count("*"),
        max_feature_gap=F.max(feature_gap),
        mean_feature_gap=avg(feature_gap),
        max_score_gap=F.max(F.abs(history_score - window_score)),
        flips=count_if((history_score >= threshold) != (window_score >= threshold)),
    )


def replay_recent_history(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the backtest timeline for plotting: each sample's time, value, label, target, score, threshold and alert.

    Labels are computed over the full series. Everything else uses only the rows after the training split, as if the
    service had started at that point. Targets look ahead by the outcome horizon.
    """
    settings = bundle.settings
    samples = with_target(
        select_backtest_rows(labelled_series(readings, bundle), settings),
        settings.outcome_horizon,
    )
    flagged = with_scored_alerts(samples, bundle, where=isnotnull("target"))
    return flagged.rows.select(
        *(
            "series_id",
            "idx",
            "ts",
            PRIMARY_METRIC,
            "label",
            "target",
            "score",
            "threshold",
        ),
        is_above_threshold().alias("above"),
        "alert",
    )


def backtest(readings: DataFrame, bundle: Bundle, timeline_path: str) -> DataFrame:
    """Write the ``replay_recent_history`` timeline and return per-series metrics comparing alerts with targets."""
    return measure_alerts(
        replace_table(replay_recent_history(readings, bundle), timeline_path),
        bundle.settings,
    )


def measure_alerts(replay_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the threshold, sample count, alert confusion matrix and rates for each replayed series."""
    confusion_exprs = (
        expr.alias(name) for name, expr in confusion_aggregates(col("alert")).items()
    )
    confusion_df = replay_df.groupBy("series_id", "threshold").agg(
        count("*").alias("samples"), *confusion_exprs
    )
    return with_rates(confusion_df, settings.recall_target)


# Predefined queries over a data directory


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every host reading that has a full day of history, using the three-metric model."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "multi")
    return score_all(
        readings, Bundle.of_model(spark, model), new_scratch_path(spark, "scores")
    )


def latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current risk score and the warning and alert flags for each CPU series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "cpu")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds), SERVING)
    return current_risk(readings, bundle)


def recent_inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent alerts for each CPU series, with a message and whether an incident actually followed."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "cpu")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds), SERVING)
    return recent_alerts(readings, bundle).alerts


def backtest_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored model's alerts on the last 20% of each CPU series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "cpu")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds))
    results_df = backtest(readings, bundle, new_scratch_path(spark, "backtest"))
    rate_columns = ("precision", "recall", "f1", "fpr")
    return results_df.select(
        "series_id",
        "threshold",
        "samples",
        "alerts_fired",
        *CONFUSION_COLUMNS,
        *rate_columns,
    )


def backtest_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load, incidents and the three-metric model's scores and alerts for each host's last 20% of readings."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "multi")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds))
    return replay_recent_history(readings, bundle)


def alert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert from the three-metric model with its CPU, memory and network contributions."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "multi")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds))
    return explain_alerts(readings, bundle).select(
        "series_id", "idx", "ts", "score", *contribution_columns(), "top_metric"
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per CPU series: full-history EMAs in training, window-only EMAs in serving."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "cpu")
    bundle = Bundle(model, get_latest_thresholds(saved_thresholds))
    return measure_serving_skew(readings, bundle)
