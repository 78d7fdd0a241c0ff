"""Data profiling for time series: sampling cadence, typical load and distribution drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    hour,
    isnotnull,
    isnull,
    lag,
    percentile_approx,
    when,
)

from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    PRIMARY_METRIC,
    THRESHOLD_SAVES_SCHEMA,
    TOTAL,
    Settings,
)
from earlywarn.expressions import (
    to_decimal_count,
    exact_fraction_of,
    is_finite,
    seconds_between,
)
from earlywarn.features import UPPER_QUANTILES
from earlywarn.labels import with_labels
from earlywarn.thresholds import get_latest_thresholds
from earlywarn.timeline import Timeline, order_readings


def audit_cadence(
    timeline: Timeline, spacing_seconds: int = 300, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each series against the assumptions of row windows: even spacing, no duplicates or gaps, enough rows."""

    def compare_with_previous(window: WindowSpec) -> dict[str, Column]:
        return {
            "step": seconds_between(lag("ts").over(window), col("ts")),
            "is_copy": col("reading_id") == lag("reading_id").over(window),
        }

    step = col("step")
    return timeline.with_window(compare_with_previous, before=1).aggregate(
        n_rows=count("*"),
        missing_values=count_if(isnull(PRIMARY_METRIC)),
        repeated_rows=count_if("is_copy"),
        repeated_times=count_if((step == 0) & ~col("is_copy")),
        long_steps=count_if(step > spacing_seconds),
        short_steps=count_if((step > 0) & (step < spacing_seconds)),
        longest_step=F.max(when(step > 0, step)),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
        long_enough=count(PRIMARY_METRIC)
        >= settings.features.lookback + settings.horizon,
    )


def compute_hourly_load(labelled: Timeline) -> DataFrame:
    """Aggregate ``n_rows``, ``mean_value`` and ``incidents`` by series and ``hour_of_day``."""
    return labelled.aggregate(
        hour("ts").alias("hour_of_day"),
        n_rows=count("*"),
        mean_value=avg(PRIMARY_METRIC),
        incidents=count_if(col("label") == 1),
    )


def estimate_daily_percentiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = UPPER_QUANTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate quantiles per ``day`` for each series and across all series (``is_total``), using mergeable sketches.

    The rank error of each estimate is at most ``n_rows / accuracy``.
    """
    dated_df = readings.where(is_finite(PRIMARY_METRIC)).withColumn(
        "day", col("ts").cast("date")
    )
    percentiles_df = dated_df.groupingSets(
        [["series_id", "day"], ["day"]], "series_id", "day"
    ).agg(
        (grouping("series_id") == 1).alias("is_total"),
        count("*").alias("n_rows"),
        percentile_approx(PRIMARY_METRIC, list(quantiles.values()), accuracy).alias(
            "found"
        ),
    )
    estimates = [col("found")[i].alias(name) for i, name in enumerate(quantiles)]
    return percentiles_df.fillna(TOTAL, "series_id").select(
        "is_total", "series_id", "day", "n_rows", *estimates
    )


def compute_drift_since_training(
    readings: DataFrame, training_times: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Compare each series' baseline (values up to ``trained_at``) with its later values. Skip series missing either.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, the largest gap between the two empirical CDFs.
    ``drifted`` is true if it exceeds ``threshold``, with borderline cases compared in exact arithmetic.
    """
    value = col(PRIMARY_METRIC)
    is_baseline = col("ts") <= col("trained_at")

    def count_values(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("series_id", "trained_at", PRIMARY_METRIC)
        return grouped.agg(
            count_if(is_baseline).alias("base"), count_if(~is_baseline).alias("recent")
        )

    base_rows = col("base_rows")
    recent_rows = col("recent_rows")
    cdf_gap = F.abs(col("base_below") / base_rows - col("recent_below") / recent_rows)
    # Decimal arithmetic is slow, so use it only when a gap is too close to the threshold for double precision.
    exact_gap = F.abs(
        to_decimal_count("base_below") * to_decimal_count(recent_rows)
        - to_decimal_count("recent_below") * to_decimal_count(base_rows)
    )
    exact_gap_exceeds_threshold = exact_gap > exact_fraction_of(
        base_rows, threshold
    ) * to_decimal_count(recent_rows)
    return (
        Timeline.unordered(
            readings.where(is_finite(PRIMARY_METRIC)).select("series_id", "ts", value)
        )
        .attach(training_times.select("series_id", "trained_at"))
        .where(isnotnull("trained_at"))
        .transform(count_values)
        .reorder([PRIMARY_METRIC])
        .with_totals(base_rows=F.sum("base"), recent_rows=F.sum("recent"))
        .where((base_rows > 0) & (recent_rows > 0))
        .with_running(
            base_below=(F.sum, col("base")), recent_below=(F.sum, col("recent"))
        )
        .aggregate(
            "trained_at",
            "base_rows",
            "recent_rows",
            base_mean=F.sum(col("base") * value) / base_rows,
            recent_mean=F.sum(col("recent") * value) / recent_rows,
            distance=F.max(cdf_gap),
            drifted=bool_or(
                when(
                    F.abs(cdf_gap - threshold) < 1e-9, exact_gap_exceeds_threshold
                ).otherwise(cdf_gap > threshold)
            ),
        )
    )


# Predefined queries over a directory of Parquet tables


def cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CPU series' gaps, bursts, duplicates and missing values, and whether it is long enough to train."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return audit_cadence(order_readings(readings.drop("arrived_at")))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPU series' mean load and incident count by hour of day."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return compute_hourly_load(with_labels(order_readings(readings.drop("arrived_at"))))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each CPU series' distribution drift since its threshold was last saved."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    threshold_saves = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    return compute_drift_since_training(
        readings,
        get_latest_thresholds(threshold_saves).withColumnRenamed(
            "saved_at", "trained_at"
        ),
    )


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily upper quantiles of CPU load, per series and across all series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return estimate_daily_percentiles(readings)
