"""Handle feeds that break row-window assumptions: score with missing metrics, and resample to a fixed interval.

By default a reading that lacks one of its model's metrics is dropped, so a host that stops reporting memory gets no
alerts at all. Here every reading is scored, and features that cannot be computed are treated as missing model inputs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from earlywarn.alerts import alert_message, with_debounced_alerts
from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    HOST_READINGS_SCHEMA,
    PRIMARY_METRIC,
    THRESHOLD_SAVES_SCHEMA,
    FeatureSpec,
    Settings,
    get_metric_columns,
)
from earlywarn.expressions import from_micros, is_finite, to_micros
from earlywarn.features import (
    AnchorRows,
    ComputeFn,
    decay_factor,
    feature_catalog,
    feature_matrix,
    with_lookback,
)
from earlywarn.inference import with_model_output
from earlywarn.labels import with_labels
from earlywarn.models.bundles import Bundle, Forest, read_model
from earlywarn.samples import with_target
from earlywarn.scaling import BLOCK_ROWS, compute_salt, estimate_window_task_count
from earlywarn.storage import (
    checkpoint,
    replace_table,
    require_columns,
    new_scratch_path,
)
from earlywarn.thresholds import get_latest_thresholds, with_warnings
from earlywarn.timeline import (
    ExponentialDecaySum,
    Timeline,
    nullify_non_finite,
    order_readings,
)

# Imputed value for missing inputs. Trees trained without missing values have no learned default branch for them.
MISSING_INPUT_FILL_VALUE = 0.0

# The sampling interval that the default windows and horizons assume.
RESAMPLE_INTERVAL = timedelta(minutes=5)


def with_history_ema_divergences(
    timeline: Timeline, metrics: Sequence[str], spec: FeatureSpec
) -> Timeline:
    """Add each metric's full-history EMA divergence, e.g. ``ram_pct_ema_divergence``; null before its first value.

    A null contributes nothing, but still decays the earlier weights. Both EMAs are then unchanged, so the divergence
    is forward-filled from the last non-null value, even after the weights themselves would have decayed to zero.
    """
    spans = (spec.fast_span, spec.slow_span)
    terms = {f"_{metric}_values": zeroifnull(metric) for metric in metrics}
    terms |= {
        f"_{metric}_weights": isnotnull(metric).cast("double") for metric in metrics
    }
    sums = {
        f"{term}_{span}": ExponentialDecaySum(term, decay_factor(span))
        for term in terms
        for span in spans
    }
    output_cols = {metric: f"{metric}_ema_divergence" for metric in metrics}

    def ema(anchors: AnchorRows, metric: str, span: int) -> np.ndarray:
        # On a non-null row the weights sum to at least 1. The results on other rows are not used.
        return anchors.at(f"_{metric}_values_{span}") / np.maximum(
            anchors.at(f"_{metric}_weights_{span}"), 1
        )

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        return {
            output_cols[metric]: np.subtract(
                *(ema(anchors, metric, span) for span in spans)
            )
            for metric in metrics
        }

    schema = ", ".join(f"{name} double" for name in output_cols.values())
    ffill_aggs = {
        name: (F.max, when(isnotnull(metric), struct("idx", name)))
        for metric, name in output_cols.items()
    }
    return (
        with_lookback(
            timeline.with_columns(**terms),
            compute,
            schema,
            before=0,
            where=lit(True),
            sums=sums,
        )
        .drop(*terms)
        .with_running(**ffill_aggs)
        .with_columns(**{name: col(name)[name] for name in ffill_aggs})
    )


def feature_matrix_with_gaps(
    anchors: AnchorRows, metrics: Sequence[str], spec: FeatureSpec
) -> np.ndarray:
    """Build the ``feature_matrix`` for series with missing values; any feature that depends on one is NaN.

    Two features skip missing values instead: the moving averages, and the rolling variance, which is 0 with fewer
    than two values. For full-history averages, apply ``with_history_ema_divergences`` to the series first.
    """
    inputs = feature_matrix(anchors, metrics, replace(spec, ema_scope="window"))
    columns = {
        name: inputs[:, index]
        for index, (_, name) in enumerate(feature_catalog(metrics, spec.lookback))
    }
    # NaNs sort last, so they must be propagated to the lower order statistics explicitly.
    for name in ("w_min", "w_p95"):
        columns[f"{PRIMARY_METRIC}_{name}"][
            np.isnan(columns[f"{PRIMARY_METRIC}_w_mean"])
        ] = np.nan

    uses_history = spec.ema_scope == "history"
    for metric in metrics:
        width = (
            spec.variance_window
            if uses_history
            else min(spec.variance_window, spec.lookback)
        )
        columns[f"{metric}_rolling_var"][:] = (
            _masked_windows(anchors, metric, width).var(axis=1, ddof=1).filled(0)
        )
        name = f"{metric}_ema_divergence"
        columns[name][:] = (
            anchors.at(name)
            if uses_history
            else _window_divergence(anchors, metric, spec)
        )
    return inputs


def score_with_gaps(readings: DataFrame, bundle: Bundle) -> Timeline:
    """Return ``missing_inputs``, score and alert for every reading with a full lookback, even if metrics are missing.

    ``idx`` counts all readings. With a bundle of per-series models, a series that has no model produces no rows.
    """
    spec = bundle.settings.features
    metrics = bundle.metrics
    require_columns(readings.columns, metrics, "the model")

    def build_scorer(
        forest: Forest, model_metrics: Sequence[str], _: FeatureSpec
    ) -> ComputeFn:
        def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
            inputs = feature_matrix_with_gaps(anchors, model_metrics, spec)
            is_missing = ~np.isfinite(inputs)
            inputs[is_missing] = MISSING_INPUT_FILL_VALUE
            return {
                "missing_inputs": is_missing.sum(axis=1),
                "score": forest.scores(inputs),
            }

        return compute

    series = order_readings(readings).select("ts", *metrics)
    if spec.ema_scope == "history":
        series = with_history_ema_divergences(series, metrics, spec)
    # The divergence columns already hold everything the features need from rows before their window.
    window_scoped_spec = replace(spec, ema_scope="window")
    scored = with_model_output(
        series,
        bundle.models,
        build_scorer,
        "missing_inputs int, score double",
        window_scoped_spec,
        None,
    )
    scored = scored.where(isnotnull("score")).select("ts", "missing_inputs", "score")
    return with_debounced_alerts(
        with_warnings(scored, bundle.thresholds), bundle.settings.warnings_in_a_row
    )


def write_alerts_with_gaps(
    readings: DataFrame, bundle: Bundle, alerts_path: str
) -> DataFrame:
    """Write the alerts from ``score_with_gaps``, each with its message, and return all scored readings."""
    scored = checkpoint(
        score_with_gaps(readings, bundle).rows.drop("length", "warning")
    )
    replace_table(
        scored.where(col("alert")).drop("alert").withColumn("message", alert_message()),
        alerts_path,
    )
    return scored


def resample(readings: DataFrame, interval: timedelta = RESAMPLE_INTERVAL) -> Timeline:
    """Resample each series to one row per epoch-aligned ``interval`` bucket, from its first reading to its last.

    A row has the bucket's start as ``ts``, its number of ``readings``, and the mean of each metric, which is null in an
    empty bucket. Readings are deduplicated, and those without a finite primary metric are dropped.
    """
    interval_micros = interval // timedelta(microseconds=1)
    metrics = get_metric_columns(readings.columns)
    if interval_micros < 1:
        raise ValueError("a slot must have a positive length")
    spark = readings.sparkSession
    aggregated = checkpoint(_aggregate_time_buckets(readings, interval_micros))
    bounds = aggregated.groupBy("series_id").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    sizes = checkpoint(
        bounds.withColumn(
            "count", floor((col("last") - col("first")) / interval_micros) + 1
        )
    )
    num_partitions = estimate_window_task_count(
        spark, sizes.agg(F.sum("count")).first()[0] or 0
    )

    # Generate the buckets in blocks, so that filling an arbitrarily long gap is spread across tasks.
    stride = interval_micros * BLOCK_ROWS.get(spark)
    block_end = least(col("block") + stride - interval_micros, "last")
    buckets = (
        sizes.withColumn("block", explode(sequence("first", "last", lit(stride))))
        .repartition(num_partitions, "series_id", "block")
        .select(
            "series_id",
            explode(sequence("block", block_end, lit(interval_micros))).alias("start"),
        )
        .repartition(num_partitions, "series_id", "start")
        .join(
            aggregated.repartition(num_partitions, "series_id", "start"),
            ["series_id", "start"],
            "left",
        )
        .select(
            "series_id", from_micros(col("start")).alias("ts"), "readings", *metrics
        )
        .fillna(0, "readings")
    )
    return Timeline.of(buckets, ["ts"], sizes)


def write_resampled_labels(
    readings: DataFrame,
    table: str,
    interval: timedelta = RESAMPLE_INTERVAL,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite a table with the resampled readings and their ``z_cut``, ``label`` and ``target``, and return it.

    Retraining reads it like any other readings table: a bucket's ``reading_id`` is its index within its series.
    """
    labelled = with_target(
        with_labels(resample(readings, interval), settings.labels), settings.horizon
    )
    return replace_table(
        labelled.rows.drop("length", "z").withColumnRenamed("idx", "reading_id"), table
    )


def _aggregate_time_buckets(readings: DataFrame, interval_micros: int) -> DataFrame:
    """Aggregate readings into non-empty time buckets. Partitions scale with the row count, and salting handles skew."""
    metrics = get_metric_columns(readings.columns)
    ts_micros = to_micros(col("ts"))
    num_partitions = estimate_window_task_count(readings.sparkSession, readings.count())
    start = ts_micros - pmod(ts_micros, lit(interval_micros))
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    counts = [count(metric).alias(f"_n_{metric}") for metric in metrics]
    means = [
        try_divide(F.sum(metric), F.sum(f"_n_{metric}")).alias(metric)
        for metric in metrics
    ]
    return (
        nullify_non_finite(readings.where(is_finite(PRIMARY_METRIC)))
        .select(
            "series_id",
            "reading_id",
            start.alias("start"),
            compute_salt("reading_id").alias("_salt"),
            *metrics,
        )
        .repartition(num_partitions, "series_id", "start", "_salt")
        .distinct()
        .groupBy("series_id", "start", "_salt")
        .agg(*sums, *counts)
        .repartition(num_partitions, "series_id", "start")
        .groupBy("series_id", "start")
        .agg(F.sum(f"_n_{PRIMARY_METRIC}").alias("readings"), *means)
    )


def _masked_windows(anchors: AnchorRows, metric: str, width: int) -> np.ma.MaskedArray:
    return np.ma.masked_invalid(anchors.windows(metric, width))


def _window_divergence(
    anchors: AnchorRows, metric: str, spec: FeatureSpec
) -> np.ndarray:
    values = _masked_windows(anchors, metric, spec.lookback)
    lags = np.arange(spec.lookback)[::-1]
    fast_ema, slow_ema = (
        np.ma.average(values, 1, decay_factor(span) ** lags)
        for span in (spec.fast_span, spec.lookback)
    )
    return (fast_ema - slow_ema).filled(np.nan)


# Predefined queries over a directory of Parquet tables


def alert_through_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-metric model's score and alert for every host reading, including those with missing metrics."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    saved_thresholds = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    model = read_model(spark, f"{data_dir}/stored_models.parquet", "multi")
    return write_alerts_with_gaps(
        readings,
        Bundle(model, get_latest_thresholds(saved_thresholds)),
        new_scratch_path(spark, "alerts"),
    )


def resample_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the CPU feed to five-minute buckets, so a row window spans exactly a day, and label it for training."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    buckets = write_resampled_labels(readings, new_scratch_path(spark, "slots"))
    idx_col = col("reading_id").alias("idx")
    start_col = col("ts").alias("slot_ts")
    return buckets.select(
        "series_id", idx_col, start_col, "readings", "value", "z_cut", "label", "target"
    )
