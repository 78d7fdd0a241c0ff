"""Sample selection, prediction targets and chronological train/test splits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    format_string,
    greatest,
    isnotnull,
    lit,
    raise_error,
    try_divide,
    when,
)

from earlywarn.config import (
    ALL_METRICS,
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    FLEET_READINGS_SCHEMA,
    PRIMARY_METRIC,
    RECENT_EXTRA_ROWS,
    Settings,
    get_metric_columns,
)
from earlywarn.expressions import floor_fraction_of, is_finite
from earlywarn.features import with_feature_vectors
from earlywarn.storage import replace_table, new_scratch_path
from earlywarn.timeline import (
    Timeline,
    get_latest_readings,
    order_finite_readings,
    order_readings,
)

# Statuses shown in reports, indicating whether a series can be evaluated and, if not, why.
TOO_SHORT = "Too short"
NO_INCIDENTS = "No Incidents in data"
ONE_CLASS_IN_TEST = "No Incidents in Test Set"
SUCCESS = "SUCCESS"

# Sample count columns included in training results.
SIZE_COLUMNS = ("train_size", "test_size", "test_incidents")


def is_sample() -> Column:
    return col("split").isNotNull()


def is_train() -> Column:
    return col("split") == "train"


def is_test() -> Column:
    return col("split") == "test"


def drop_incomplete_rows(timeline: Timeline) -> Timeline:
    """Drop rows with a null in any of their series' metrics, and reindex the remaining rows.

    A flag column such as ``has_ram_pct`` indicates whether a series has an extra metric. If that column is absent, any
    series with a non-null value for the metric is considered to have it.
    """
    flag_to_metric = {
        f"has_{metric}": metric for metric in get_metric_columns(timeline.columns)[1:]
    }
    inferred_flags = {
        flag: bool_or(isnotnull(metric))
        for flag, metric in flag_to_metric.items()
        if flag not in timeline.columns
    }
    is_complete = isnotnull(PRIMARY_METRIC)
    for flag, metric in flag_to_metric.items():
        is_complete &= isnotnull(metric) | ~col(flag)
    return (
        timeline.with_totals(**inferred_flags).keep(is_complete).drop(*flag_to_metric)
    )


def with_incident_ahead(timeline: Timeline, horizons: Mapping[str, int]) -> Timeline:
    """Add a column per horizon N: 1 if any of the next N rows (fewer at the series' end) has ``label`` 1, else 0."""

    def build_lookahead_columns(window: WindowSpec) -> dict[str, Column]:
        incident_count = count_if(col("label") == 1)
        return {
            name: (incident_count.over(window.rowsBetween(1, horizon)) > 0).cast("int")
            for name, horizon in horizons.items()
        }

    return timeline.with_window(build_lookahead_columns, after=max(horizons.values()))


def has_horizon(horizon: int) -> Column:
    """Return a predicate matching rows followed by at least ``horizon`` rows in their series."""
    return col("idx") + horizon < col("length")


def with_target(timeline: Timeline, horizon: int = DEFAULTS.horizon) -> Timeline:
    """Add ``target``: whether an incident occurs in the next ``horizon`` rows, or null if fewer rows remain."""
    target_timeline = with_incident_ahead(timeline, {"target": horizon})
    return target_timeline.with_columns(
        target=when(has_horizon(horizon), col("target"))
    )


def assign_time_split(
    sample_idx: Column, count: Column, train_share: float, gap: int = 0
) -> Column:
    """Assign 'train' to the first ``train_share`` of ``count`` samples, null to the next ``gap``, and 'test' after."""
    cutoff = floor_fraction_of(count, train_share)
    return when(sample_idx < cutoff, "train").when(sample_idx >= cutoff + gap, "test")


def sample_count(settings: Settings) -> Column:
    """Return the number of rows in the series that have both a full lookback and a full horizon."""
    return greatest(
        col("length") - (settings.features.lookback - 1) - settings.horizon, lit(0)
    )


def with_split(
    timeline: Timeline,
    settings: Settings = DEFAULTS,
    gap: int = 0,
    strict: bool = False,
) -> Timeline:
    """Add ``split``: 'train' or 'test' for samples, as set by ``assign_time_split``, and null for all other rows.

    A series that is too short yields no samples, or raises an error if ``strict`` is set.
    """
    sample_idx = col("idx") - (settings.features.lookback - 1)
    count = sample_count(settings)
    split = when(
        (sample_idx >= 0) & (sample_idx < count),
        assign_time_split(sample_idx, count, settings.train_share, gap),
    )
    if strict:
        split = split.when(
            count == 0,
            raise_error(format_string("%s is too short for a sample", "series_id")),
        )
    return timeline.with_columns(split=split)


def mark_samples(labelled: Timeline, settings: Settings = DEFAULTS) -> Timeline:
    """Drop incomplete rows and add ``target`` and ``split`` for training, without building feature vectors yet."""
    return with_split(
        with_target(drop_incomplete_rows(labelled), settings.horizon), settings
    )


def build_sample_vectors(
    split_timeline: Timeline, settings: Settings, where: Column
) -> DataFrame:
    """Return the samples from ``mark_samples`` that match ``where``, each with its ``features`` vector."""
    return with_feature_vectors(split_timeline, settings.features, where).rows.where(
        isnotnull("features")
    )


def balance_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count samples and positive targets, overall and per split."""
    is_positive = col("target") == 1
    return {
        "samples": F.count("split"),
        "positives": count_if(is_sample() & is_positive),
        "train_size": count_if(is_train()),
        "train_incidents": count_if(is_train() & is_positive),
        "test_size": count_if(is_test()),
        "test_incidents": count_if(is_test() & is_positive),
    }


def compute_class_balance(
    split_timeline: Timeline, all_series: DataFrame | None = None
) -> DataFrame:
    """Compute ``balance_aggregates`` per series. Series that appear only in ``all_series`` get zero counts."""
    aggregates = balance_aggregates()
    balance = split_timeline.aggregate(**aggregates)
    return (
        balance
        if all_series is None
        else all_series.join(balance, "series_id", "left").fillna(0, list(aggregates))
    )


def evaluation_status(without_samples: str = TOO_SHORT) -> Column:
    """Map ``compute_class_balance`` counts to ``SUCCESS`` or the first reason a model cannot be evaluated."""
    return (
        when(col("samples") == 0, without_samples)
        .when(col("positives") == 0, NO_INCIDENTS)
        .when(col("test_incidents").isin(lit(0), col("test_size")), ONE_CLASS_IN_TEST)
        .otherwise(SUCCESS)
    )


def compute_class_weights(balance: DataFrame) -> DataFrame:
    """Weight the minority class to match the majority, per series with training samples. A single class gets 1."""
    positives = col("train_incidents")
    negatives = col("train_size") - col("train_incidents")
    return balance.where(col("train_size") > 0).select(
        "series_id",
        positives.alias("positives"),
        negatives.alias("negatives"),
        greatest(try_divide(negatives, positives), lit(1.0)).alias("positive_weight"),
        greatest(try_divide(positives, negatives), lit(1.0)).alias("negative_weight"),
    )


def select_backtest_rows(timeline: Timeline, settings: Settings = DEFAULTS) -> Timeline:
    """Select and reindex rows from one lookback before the training cutoff onward, dropping too-short series."""
    start = (
        floor_fraction_of(col("length"), settings.train_share)
        - settings.features.lookback
    )
    backtest_timeline = timeline.where((start >= 0) & (col("idx") >= start))
    return backtest_timeline.with_columns(
        idx=col("idx") - start, length=col("length") - start
    )


def store_training_samples(
    labelled: Timeline, samples_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every sample with its ``features``, ``target`` and ``split`` to a trainer-agnostic table, and return it.

    The table uses ORC, which writes long arrays faster than Parquet and in under half the space.
    """
    metrics = get_metric_columns(labelled.columns)
    split_timeline = mark_samples(labelled, settings).select(
        "ts", *metrics, "target", "split"
    )
    samples = build_sample_vectors(split_timeline, settings, is_sample())
    output_rows = samples.select(
        "series_id", "idx", "ts", "features", "target", "split"
    )
    return replace_table(output_rows, samples_path, "orc")


# Predefined queries over the tables in a data directory


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for the labelled hosts, with each sample's feature vector and incident target."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    return store_training_samples(
        order_readings(readings), new_scratch_path(spark, "samples")
    ).drop("split")


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether an incident follows each labelled reading: ``target`` for training, ``outcome`` for inference."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    targets = with_target(order_readings(readings.drop(*ALL_METRICS)))
    outcomes = with_incident_ahead(targets, {"outcome": DEFAULTS.outcome_horizon})
    return outcomes.rows.select("series_id", "idx", "reading_id", "target", "outcome")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CPU series' samples chronologically: the first 80% for training and the rest for testing."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    split_timeline = with_split(order_finite_readings(readings.drop("arrived_at")))
    return split_timeline.rows.where(is_sample()).select(
        "series_id", "idx", "ts", "split"
    )


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and evaluation status of each labelled host."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    balance = compute_class_balance(
        mark_samples(order_readings(readings)), readings.select("series_id").distinct()
    )
    status = evaluation_status().alias("status")
    return balance.select(
        "series_id", "samples", "positives", "test_size", "test_incidents", status
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that balance the two classes in each labelled host's training samples."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    return compute_class_weights(
        compute_class_balance(mark_samples(order_readings(readings)))
    )


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CPU readings of each series, which a scheduled inference run would score."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    latest = get_latest_readings(
        readings.where(is_finite("value")),
        DEFAULTS.features.lookback + RECENT_EXTRA_ROWS,
    )
    return latest.select("series_id", "age", "reading_id", "ts", "value")
