"""Retraining: label readings, build samples, fit on the train split, calibrate on the test split, and save a bundle.

The recall target is advisory: a model that misses it is logged but still saved. A run with no training samples saves
nothing, so the previous bundle stays in service.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from earlywarn import storage
from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    EVENTS_SCHEMA,
    FLEET_CSV_SCHEMA,
    HOST_READINGS_SCHEMA,
    METRIC_CSV_SCHEMA,
    PRIMARY_METRIC,
    STORED_MODELS_SCHEMA,
    THRESHOLD_SAVES_SCHEMA,
    Settings,
    get_metric_columns,
)
from earlywarn.csv_files import (
    read_fleet_files,
    read_metric_files,
    write_lines_as_files,
)
from earlywarn.evaluation import (
    CONFUSION_COLUMNS,
    calibrate_per_series,
    class_report,
    pooled_area,
    report_fleet,
)
from earlywarn.expressions import floor_fraction_of, is_finite
from earlywarn.features import vector_width
from earlywarn.inference import (
    measure_alerts,
    with_scored_alerts,
    with_scores,
    with_usable_flag,
)
from earlywarn.labels import incident_counts, with_labels
from earlywarn.models.bundles import Bundle, Model, load_bundle, save_bundle
from earlywarn.models.per_series import fit_per_series
from earlywarn.models.pooled import fit_pooled
from earlywarn.profiles import compute_drift_since_training
from earlywarn.samples import (
    SIZE_COLUMNS,
    SUCCESS,
    balance_aggregates,
    compute_class_balance,
    evaluation_status,
    is_sample,
    is_test,
    mark_samples,
    build_sample_vectors,
    with_split,
    with_target,
)
from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.storage import (
    checkpoint,
    replace_table,
    new_scratch_path,
    create_small_dataframe,
)
from earlywarn.thresholds import get_latest_thresholds, threshold_or_default
from earlywarn.timeline import Timeline, order_log, order_readings
from earlywarn.upkeep import upsert_threshold_table

logger = logging.getLogger(__name__)

# Maximum number of series listed in the low-recall warning. The saved results flag all of them.
MAX_SERIES_PER_WARNING = 10


def retrain_files(
    spark: SparkSession,
    input_folder: str,
    bundle_path: str,
    settings: Settings = DEFAULTS,
    replace_all: bool = False,
) -> DataFrame:
    """Run ``retrain_per_series`` on a folder of metric CSV files. Each model uses the metrics declared in its file."""
    return retrain_per_series(
        read_metric_files(spark, input_folder), bundle_path, settings, replace_all
    )


def retrain_per_series(
    series: Timeline,
    bundle_path: str,
    settings: Settings = DEFAULTS,
    replace_all: bool = False,
) -> DataFrame:
    """Fit a model and threshold for each sufficiently long series, and return one result row per series.

    Models and thresholds are upserted into the bundle, so series that were not retrained keep theirs. Raises
    ``ValueError`` if the saved bundle is pooled or uses different features, unless ``replace_all`` is set to discard it.
    """
    previous_bundle = None
    if not replace_all and storage.list_versions(series.spark, bundle_path):
        previous_bundle = load_bundle(series.spark, bundle_path)
        if (
            isinstance(previous_bundle.models, Model)
            or previous_bundle.settings.features != settings.features
        ):
            raise ValueError(
                f"{bundle_path} is pooled or has other features, so it must be retrained whole"
            )

    labelled = (
        with_labels(series, settings.labels)
        .drop("z", "reading_id", "arrived_at")
        .checkpoint()
    )
    split_timeline = mark_samples(labelled, settings).checkpoint()
    models = checkpoint(fit_per_series(split_timeline, settings))

    count_exprs = balance_aggregates()
    sizes = split_timeline.aggregate(
        **count_exprs,
        n_features=F.max(
            when(is_sample(), vector_width(split_timeline, settings.features))
        ),
    )
    results = checkpoint(
        incident_counts(labelled)
        .join(sizes, "series_id", "left")
        .fillna(0, list(count_exprs))
        .join(
            calibrate_per_series(
                score_holdout(split_timeline, models, settings), settings
            ),
            "series_id",
            "left",
        )
    )
    thresholds = results.where(isnotnull("threshold")).select("series_id", "threshold")
    if previous_bundle:
        models = models.unionByName(
            previous_bundle.models.join(models, "model_name", "left_anti")
        )
        thresholds = thresholds.unionByName(
            previous_bundle.thresholds.join(thresholds, "series_id", "left_anti")
        )
    _publish_bundle(Bundle(models, thresholds, settings), bundle_path, results)
    return results


def retrain_pooled(
    series: Timeline, bundle_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train one fleet-wide model with per-series thresholds, and return results for the series that have samples."""
    metrics = get_metric_columns(series.columns)
    finite_timeline = (
        with_labels(series, settings.labels)
        .select("ts", *metrics, "label")
        .keep(is_finite(*metrics))
    )
    with with_split(
        with_target(finite_timeline, settings.horizon), settings
    ).stored() as split_timeline:
        model = fit_pooled(split_timeline, settings)
        scores = score_holdout(split_timeline, model, settings).checkpoint()
        pooled_auc = pooled_area(scores.rows).first().roc_auc
        results = checkpoint(
            compute_class_balance(split_timeline)
            .join(calibrate_per_series(scores, settings), "series_id")
            .withColumn("pooled_auc", lit(pooled_auc).cast("double"))
        )
    _publish_bundle(Bundle(model, results, settings), bundle_path, results)
    return results


def retrain_from_log(
    log: DataFrame,
    bundle_path: str,
    *,
    series: str,
    time: str,
    value: str,
    label: str,
    tiebreak: Sequence[str] = (),
    extra_metrics: Sequence[str] = (),
    lookback: int = DEFAULTS.features.lookback,
    horizon: int = DEFAULTS.horizon,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain like ``retrain_pooled``, from a pre-labelled table with custom column names (see ``order_log``).

    Rows with a null or non-finite value or extra metric are dropped. Returns every sample with its ``features``,
    ``target``, ``split``, ``score`` and its series' ``threshold``. The last two are null if there was no training data.
    """
    settings = replace(settings, horizon=horizon).with_features(lookback=lookback)
    timeline = order_log(log, series, time, value, tiebreak, label, extra_metrics)
    finite_timeline = timeline.keep(is_finite(*get_metric_columns(timeline.columns)))
    with with_split(
        with_target(finite_timeline, horizon), settings
    ).stored() as split_timeline:
        model = fit_pooled(split_timeline, settings)
        scored = with_scores(
            split_timeline,
            model,
            settings.features,
            is_sample() & lit(bool(model.trees)),
        ).checkpoint()
        calibration = calibrate_per_series(
            scored.where(is_test() & isnotnull("score")), settings
        )
        results = checkpoint(
            compute_class_balance(split_timeline).join(calibration, "series_id")
        )
    _publish_bundle(Bundle(model, results, settings), bundle_path, results)

    samples = build_sample_vectors(
        scored.attach(results.select("series_id", "threshold")), settings, is_sample()
    )
    return samples.select(
        "series_id", "idx", "ts", "features", "target", "split", "score", "threshold"
    )


def retrain_drifted(
    readings: DataFrame,
    threshold_history: DataFrame,
    bundle_path: str,
    thresholds_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain only the series that have drifted since their threshold was last saved, and upsert their thresholds.

    Returns every series that could be checked for drift, with its ``action`` and current ``threshold``.
    """
    latest_thresholds = checkpoint(
        get_latest_thresholds(threshold_history).withColumnRenamed(
            "saved_at", "trained_at"
        )
    )
    drift = checkpoint(
        compute_drift_since_training(readings, latest_thresholds).select(
            "series_id", "drifted"
        )
    )
    flagged_readings = join_lookup(
        readings, drift.where(col("drifted")), "series_id", compute_salt("ts")
    )
    drifted_series = order_readings(
        flagged_readings.where(col("drifted")).drop("drifted")
    )
    results = retrain_per_series(drifted_series, bundle_path, settings).where(
        isnotnull("threshold")
    )
    upsert_threshold_table(results, thresholds_path, start_from=latest_thresholds)

    action = (
        when(~col("drifted"), "kept")
        .when(isnull("threshold"), "too short")
        .otherwise("retrained")
    )
    return (
        drift.join(
            latest_thresholds.withColumnRenamed("threshold", "saved"), "series_id"
        )
        .join(results, "series_id", "left")
        .withColumns(
            {
                "action": action,
                "threshold": coalesce("threshold", threshold_or_default("saved")),
            }
        )
        .drop("drifted", "saved")
    )


def retrain_and_backtest(
    readings: DataFrame,
    bundle_path: str,
    timeline_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain each series on its earlier readings only, and backtest its debounced alerts on the later ones.

    Training, calibration and their labels use the first ``train_share`` of a series. The backtest starts one horizon
    later to avoid leakage from readings used to fit the model or threshold. Its timeline is saved to ``timeline_path``.
    """
    spark = readings.sparkSession
    train_length = floor_fraction_of(col("length"), settings.train_share)
    train_timeline = (
        order_readings(readings)
        .where(col("idx") < train_length)
        .with_columns(length=train_length)
    )
    results = retrain_per_series(
        train_timeline, bundle_path, settings, replace_all=True
    )
    if results.where(isnotnull("threshold")).isEmpty():
        bundle = Bundle(
            create_small_dataframe(spark, [], STORED_MODELS_SCHEMA), results, settings
        )
    else:
        bundle = load_bundle(spark, bundle_path)

    labelled = with_labels(
        order_readings(with_usable_flag(readings, bundle)), settings.labels
    )
    is_unseen = (col("idx") >= train_length + settings.horizon).alias("unseen")
    usable_timeline = labelled.select(
        "ts", *bundle.metrics, "label", "usable", is_unseen
    ).keep(col("usable"))
    target_timeline = with_target(usable_timeline, settings.outcome_horizon)
    alerts = with_scored_alerts(
        target_timeline, bundle, where=col("unseen") & isnotnull("target")
    ).rows
    output_rows = alerts.select(
        "series_id",
        "idx",
        "ts",
        PRIMARY_METRIC,
        "label",
        "target",
        "score",
        "threshold",
        "alert",
    )
    return measure_alerts(replace_table(output_rows, timeline_path), settings)


def score_holdout(
    split_timeline: Timeline, models: Model | DataFrame, settings: Settings
) -> Timeline:
    """Score the test samples from ``mark_samples`` that have a model, returning ``ts``, ``target`` and ``score``."""
    metrics = get_metric_columns(split_timeline.columns)
    scored = with_scores(
        split_timeline.select("ts", *metrics, "target", "split"),
        models,
        settings.features,
        is_test(),
    )
    return scored.where(isnotnull("score")).select("ts", "target", "score")


def _publish_bundle(bundle: Bundle, path: str, results: DataFrame) -> None:
    """Save the bundle with its results and log low-recall series. Skip saving if there are no training samples."""
    trained = results.where(isnotnull("threshold"))
    trained_count, low_recall_count, train_size = trained.agg(
        count("*"), count_if(~col("recall_met")), F.sum("train_size")
    ).first()
    if not train_size:
        logger.warning(
            "no series has a training sample, so the bundle at %s is left as it is",
            path,
        )
        return
    save_bundle(bundle, path, {"results": results, "classes": class_report(trained)})
    logger.info("saved thresholds for %d series at %s", trained_count, path)
    if low_recall_count:
        lowest_recall_rows = (
            trained.where(~col("recall_met"))
            .orderBy("recall", "series_id")
            .take(MAX_SERIES_PER_WARNING)
        )
        summary = ", ".join(
            f"{row.series_id} ({row.recall:.2f})" for row in lowest_recall_rows
        )
        recall_target = bundle.settings.recall_target
        logger.warning(
            "%d of %d series are under a recall of %.2f, first of all %s",
            low_recall_count,
            trained_count,
            recall_target,
            summary,
        )


def evaluate_files(
    spark: SparkSession,
    input_folder: str,
    report_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``evaluate_series`` on a folder of labelled CSV files."""
    return evaluate_series(read_fleet_files(spark, input_folder), report_path, settings)


def evaluate_series(
    labelled: Timeline, report_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train, calibrate and evaluate one model per series, and write the report. The models are not saved.

    Returns each series with its ``status`` and, on success, its evaluation metrics, plus a row of averages
    (``is_average``). Series that cannot be evaluated are filtered out before training.
    """
    labelled = labelled.checkpoint()
    split_timeline = mark_samples(labelled, settings)
    balance = compute_class_balance(
        split_timeline, labelled.rows.select("series_id").distinct()
    )
    statuses = checkpoint(balance.withColumn("status", evaluation_status()))
    eligible_series = (
        split_timeline.attach(statuses.select("series_id", "status"))
        .where(col("status") == SUCCESS)
        .checkpoint()
    )
    scores = score_holdout(
        eligible_series, checkpoint(fit_per_series(eligible_series, settings)), settings
    )
    return report_fleet(statuses, calibrate_per_series(scores, settings), report_path)


# Predefined queries over the tables in a data directory


def retrain_file_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model and threshold for each metric file, and return their holdout results."""
    lines = spark.read.schema(METRIC_CSV_SCHEMA).parquet(
        f"{data_dir}/metric_csv.parquet"
    )
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines, folder)
    results = retrain_files(spark, folder, new_scratch_path(spark, "bundle"))
    file_name = col("series_id").alias("file_name")
    return results.select(
        file_name,
        "n_rows",
        "incidents",
        *SIZE_COLUMNS,
        "threshold",
        "roc_auc",
        *CONFUSION_COLUMNS,
        "recall_met",
    )


def retrain_multivariate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model and threshold for each host, using all the metrics it reports."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    results = retrain_per_series(
        order_readings(readings.drop("arrived_at")), new_scratch_path(spark, "bundle")
    )
    return results.select(
        "series_id",
        "n_features",
        *SIZE_COLUMNS,
        "threshold",
        "roc_auc",
        "precision",
        "recall",
    )


def backtest_retrained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the first 80% of each host's readings, and backtest the saved bundle's debounced alerts on the rest.

    Retraining evaluates individual warnings on the calibration samples. The backtest shows the alerts that the model
    and its threshold would have raised on later data.
    """
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    results = retrain_and_backtest(
        readings, new_scratch_path(spark, "bundle"), new_scratch_path(spark, "backtest")
    )
    return results.drop("recall_met")


def evaluate_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a separate model on each labelled file, and return the per-file results and their average."""
    lines = spark.read.schema(FLEET_CSV_SCHEMA).parquet(f"{data_dir}/fleet_csv.parquet")
    folder = new_scratch_path(spark, "files")
    write_lines_as_files(lines, folder)
    return evaluate_files(
        spark, folder, new_scratch_path(spark, "fleet-report")
    ).select(
        col("series_id").alias("file_name"),
        *("status", "precision", "recall", "f1", "fpr", "roc_auc"),
        *("threshold", "test_size", "test_incidents", "alerts_fired"),
    )


def retrain_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pooled CPU model with per-series thresholds, and return the results for each series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    results = retrain_pooled(
        order_readings(readings.drop("arrived_at")), new_scratch_path(spark, "bundle")
    )
    return results.select(
        "series_id", *SIZE_COLUMNS, "threshold", *CONFUSION_COLUMNS, "pooled_auc"
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the CPU series that have drifted, and return the action taken for each checked series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    threshold_history = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    results = retrain_drifted(
        readings,
        threshold_history,
        new_scratch_path(spark, "bundle"),
        new_scratch_path(spark, "thresholds"),
    )
    return results.select("series_id", "action", *SIZE_COLUMNS, "threshold")


def retrain_from_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict an error in a user's next three events from their last 24, and score every sample."""
    events = spark.read.schema(EVENTS_SCHEMA).parquet(f"{data_dir}/events.parquet")
    scored = retrain_from_log(
        events.withColumn("is_error", col("event_type").eqNullSafe("error")),
        new_scratch_path(spark, "bundle"),
        series="user_id",
        time="ts",
        value="value",
        label="is_error",
        tiebreak=["event_id"],
        lookback=24,
        horizon=3,
    )
    return scored.withColumn(
        "series_id", col("series_id").cast("long")
    ).withColumnRenamed("series_id", "user_id")
