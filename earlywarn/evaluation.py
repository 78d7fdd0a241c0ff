"""Evaluate scores and warnings against subsequent incidents, and select the best threshold for each series.

ROC analysis is exact. It is based on a *threshold sweep*: one row per series and distinct score, descending, with

- ``threshold``: the score;
- ``pos`` and ``neg``: the number of positive and negative cases with that score;
- ``tp`` and ``fp``: the cumulative counts at or above that score;
- ``positives`` and ``negatives``: the class totals for the series.

A sweep is a timeline ordered by score, so a series or pooled fleet with high score cardinality is split into blocks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    explode,
    format_string,
    inline,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from earlywarn.config import (
    DEFAULT_THRESHOLD,
    DEFAULTS,
    FLEET_READINGS_SCHEMA,
    SCORE_LOG_SCHEMA,
    THRESHOLD_SAVES_SCHEMA,
    TOTAL,
    Settings,
)
from earlywarn.expressions import to_decimal_count, exact_fraction_of, share
from earlywarn.samples import (
    NO_INCIDENTS,
    SUCCESS,
    compute_class_balance,
    evaluation_status,
    is_test,
    is_train,
    assign_time_split,
)
from earlywarn.storage import checkpoint, next_version, new_scratch_path
from earlywarn.thresholds import (
    is_warning,
    get_latest_thresholds,
    build_evaluation_samples,
    with_warnings,
)
from earlywarn.timeline import Timeline

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

AVERAGE = "AVERAGE"
AVERAGED_METRICS = ("precision", "recall", "fpr", "roc_auc")
REPORT_COLUMNS = (
    "series_id",
    *AVERAGED_METRICS,
    "test_incidents",
    "test_size",
    "threshold",
    "alerts_fired",
)


def confusion_aggregates(predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for ``CONFUSION_COLUMNS``, comparing a boolean prediction with ``target``."""
    is_positive = col("target") == 1
    return {
        "tp": count_if(predicted & is_positive),
        "fp": count_if(predicted & ~is_positive),
        "fn": count_if(~predicted & is_positive),
        "tn": count_if(~predicted & ~is_positive),
    }


def with_rates(
    confusion_df: DataFrame, recall_target: float = DEFAULTS.recall_target
) -> DataFrame:
    """Add ``precision``, ``recall``, ``f1``, ``fpr``, ``alerts_fired`` and ``recall_met`` from ``CONFUSION_COLUMNS``.

    Rates with a zero denominator are 0, so the recall target is never met when there are no positives.
    """
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return confusion_df.withColumns(
        {
            **_class_rates(tp, fp, fn),
            "fpr": share(fp, fp + tn),
            "alerts_fired": tp + fp,
            "recall_met": (tp + fn > 0)
            & (tp >= exact_fraction_of(tp + fn, recall_target)),
        }
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Return one ``entry`` per series for each actual or predicted class, accuracy, and macro and weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    neg_rates = _class_rates(tn, fn, fp)
    pos_rates = _class_rates(tp, fp, fn)
    has_negative = total > tp
    has_positive = total > tn
    num_classes = has_negative.cast("int") + has_positive.cast("int")

    def build_entry(
        name: str,
        rates: dict[str, Column],
        support: Column,
        include: Column | bool = True,
    ) -> Column:
        rate_cols = [
            rates.get(rate, lit(None)).cast("double").alias(rate) for rate in neg_rates
        ]
        return struct(
            lit(name).alias("entry"),
            *rate_cols,
            support.alias("support"),
            lit(include).alias("shows"),
        )

    # An absent class has rates of 0, so it contributes nothing to either average.
    macro_avg = {
        rate: share(neg_rates[rate] + pos_rates[rate], num_classes)
        for rate in neg_rates
    }
    weighted_avg = {
        rate: share(neg_rates[rate] * (tn + fp) + pos_rates[rate] * (tp + fn), total)
        for rate in neg_rates
    }
    entries = array(
        build_entry("0", neg_rates, tn + fp, has_negative),
        build_entry("1", pos_rates, tp + fn, has_positive),
        build_entry("accuracy", {"f1": share(tp + tn, total)}, total),
        build_entry("macro avg", macro_avg, total),
        build_entry("weighted avg", weighted_avg, total),
    )
    return (
        confusion_df.select("series_id", inline(entries))
        .where(col("shows"))
        .drop("shows")
    )


def _class_rates(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }


def sweep_thresholds(cases: Timeline) -> Timeline:
    """Build the threshold sweep for cases with ``score`` and ``target``. Short series are not repartitioned."""
    return _with_cumulative_counts(
        cases.transform(_count_classes_by_score).reorder([desc("threshold")])
    )


def sweep_thresholds_from_df(cases: DataFrame) -> Timeline:
    """Build the threshold sweep for any DataFrame with ``series_id``, ``score`` and ``target``."""
    return _with_cumulative_counts(
        Timeline.of(checkpoint(_count_classes_by_score(cases)), [desc("threshold")])
    )


def sweep_pooled_thresholds(cases: DataFrame) -> Timeline:
    """Build the threshold sweep for all cases, pooled into a single series named ``TOTAL``."""
    return sweep_thresholds_from_df(cases.withColumn("series_id", lit(TOTAL)))


def youden_index() -> Column:
    """Return a threshold's Youden's J statistic, ``tpr - fpr``, scaled to an integer so that ties are exact."""
    return to_decimal_count("tp") * to_decimal_count("negatives") - to_decimal_count(
        "fp"
    ) * to_decimal_count("positives")


def reaches_recall(recall_target: float = DEFAULTS.recall_target) -> Column:
    """Return a recall-only objective: 1 if a threshold meets the recall target, otherwise 0."""
    return (col("tp") >= exact_fraction_of("positives", recall_target)).cast("int")


def calibrate(
    sweep: Timeline, objective: Column | None = None, fallback: Column | None = None
) -> DataFrame:
    """Select a ``threshold`` per series, with its confusion counts, ``positives``, ``negatives`` and ``roc_auc``.

    The threshold is the score that maximizes ``objective`` (``youden_index`` by default), with ties broken by the
    highest score. If the objective is never positive, the threshold is infinite, which disables warnings. Where
    ``fallback`` is true (by default, for single-class series), the default threshold is used instead.
    """
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    fallback = (positives == 0) | (negatives == 0) if fallback is None else fallback
    # A score with only negatives never beats the next higher score, so the objective can be skipped for most rows.
    objective = when(col("pos") > 0, youden_index() if objective is None else objective)
    meets_default_threshold = col("threshold") >= DEFAULT_THRESHOLD
    summary_df = sweep.with_columns(merit=objective).aggregate(
        **auc_aggregates(),
        best=F.max(when(col("merit") > 0, struct("merit", "threshold", "tp", "fp"))),
        default_tp=F.max(when(meets_default_threshold, tp)),
        default_fp=F.max(when(meets_default_threshold, fp)),
    )
    selected_df = summary_df.select(
        "series_id",
        *auc_aggregates(),
        fallback.alias("fallback"),
        when(fallback, DEFAULT_THRESHOLD)
        .otherwise(coalesce("best.threshold", lit(math.inf)))
        .alias("threshold"),
        zeroifnull(when(fallback, col("default_tp")).otherwise(col("best.tp"))).alias(
            "tp"
        ),
        zeroifnull(when(fallback, col("default_fp")).otherwise(col("best.fp"))).alias(
            "fp"
        ),
    )
    return selected_df.withColumns({"fn": positives - tp, "tn": negatives - fp})


def auc_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for a sweep's class counts and ``roc_auc``, which is null if a class is absent.

    AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties counted as half.
    """
    positives, negatives = F.sum("pos"), F.sum("neg")
    concordant_pairs = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return {
        "positives": coalesce(positives, lit(0)),
        "negatives": coalesce(negatives, lit(0)),
        "roc_auc": try_divide(concordant_pairs, positives.cast("double") * negatives),
    }


def pooled_area(cases: DataFrame) -> DataFrame:
    """Compute ``auc_aggregates`` over all cases pooled. Always returns one row, even for empty input."""
    return sweep_pooled_thresholds(cases).rows.agg(
        *(column.alias(name) for name, column in auc_aggregates().items())
    )


def with_roc_rates(points_df: DataFrame) -> DataFrame:
    """Add ``tpr`` and ``fpr`` to sweep points. A rate is null if its class is absent."""
    return points_df.withColumns(
        {"tpr": try_divide("tp", "positives"), "fpr": try_divide("fp", "negatives")}
    )


def roc_points(sweep: Timeline) -> DataFrame:
    """Return each series' ROC curve from (0, 0) at an infinite threshold, dropping points between equal steps."""

    def get_next_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_pos": lead("pos").over(window),
            "next_neg": lead("neg").over(window),
        }

    is_first = col("idx") == 0
    is_redundant = (
        equal_null("pos", "next_pos") & equal_null("neg", "next_neg") & ~is_first
    )
    point = struct("threshold", "tp", "fp")
    origin = struct(
        lit(math.inf).alias("threshold"), lit(0).alias("tp"), lit(0).alias("fp")
    )
    points = when(is_first, array(origin, point)).otherwise(array(point))
    vertices_df = sweep.with_window(get_next_counts, after=1).rows.where(~is_redundant)
    return with_roc_rates(
        vertices_df.select("series_id", "positives", "negatives", inline(points))
    )


def precision_recall_points(sweep: Timeline) -> DataFrame:
    """Return every point of a sweep with its ``precision`` and ``recall``."""
    tp = col("tp")
    return sweep.rows.withColumns(
        {"precision": tp / (tp + col("fp")), "recall": share(tp, col("positives"))}
    )


def estimate_calibration(
    cases: DataFrame, num_quantiles: int = 1_000, accuracy: int = 10_000
) -> DataFrame:
    """Return one row with exact class counts and estimates of the pooled ``roc_auc`` and Youden ``threshold``.

    Each class's score distribution is approximated in a single pass by ``num_quantiles`` evenly spaced quantiles. With
    ``e = 1 / (2 * num_quantiles) + 1 / accuracy``, the error is at most 2e for the AUC and 4e for the threshold's J,
    regardless of the distribution. Raw scores are never shuffled.
    """
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    sketches_df = checkpoint(
        cases.groupBy("target").agg(
            count("*").alias("cases"),
            percentile_approx("score", probabilities, accuracy).alias("quantiles"),
        )
    )
    quantiles_df = sketches_df.select(
        lit(TOTAL).alias("series_id"), "target", explode("quantiles").alias("score")
    )
    estimate_df = calibrate(sweep_thresholds_from_df(quantiles_df)).select(
        "roc_auc", "threshold"
    )
    return sketches_df.unionByName(estimate_df, allowMissingColumns=True).agg(
        coalesce(F.sum(when(col("target") == 1, col("cases"))), lit(0)).alias(
            "positives"
        ),
        coalesce(F.sum(when(col("target") == 0, col("cases"))), lit(0)).alias(
            "negatives"
        ),
        F.max("roc_auc").alias("roc_auc"),
        coalesce(F.max("threshold"), lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )


def _count_classes_by_score(cases: DataFrame) -> DataFrame:
    return cases.groupBy("series_id", col("score").alias("threshold")).agg(
        count_if(col("target") == 1).alias("pos"),
        count_if(col("target") == 0).alias("neg"),
    )


def _with_cumulative_counts(score_counts: Timeline) -> Timeline:
    return score_counts.with_totals(
        positives=F.sum("pos"), negatives=F.sum("neg")
    ).with_running(tp=(F.sum, col("pos")), fp=(F.sum, col("neg")))


def calibrate_per_series(scores: Timeline, settings: Settings) -> DataFrame:
    """Return each series' Youden threshold with the resulting confusion counts and rates, before debouncing."""
    return with_rates(calibrate(sweep_thresholds(scores)), settings.recall_target).drop(
        "positives", "negatives"
    )


def evaluate_logged_scores(
    readings_df: DataFrame,
    score_log_df: DataFrame,
    report_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the logged scores in each series' test split (its most recent cases), like ``evaluate_series``."""
    cases = _split_cases(readings_df, score_log_df, settings)
    balance_df = compute_class_balance(
        cases, readings_df.select("series_id").distinct()
    )
    status_df = balance_df.withColumn(
        "status", evaluation_status(without_samples=NO_INCIDENTS)
    )
    return report_fleet(
        status_df, calibrate_per_series(cases.where(is_test()), settings), report_path
    )


def check_threshold_optimism(
    readings_df: DataFrame, score_log_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the threshold calibrated on the train split with the test-optimal one, by Youden's J on the test split.

    A gap of one horizon separates the splits so that no incident leaks into the targets of both. Only series with
    both classes in both splits are returned.
    """
    cases = _split_cases(readings_df, score_log_df, settings, gap=settings.horizon)
    train = cases.where(is_train())
    test = cases.where(is_test())
    youden_j = col("recall") - col("fpr")

    train_thresholds_df = checkpoint(
        calibrate(sweep_thresholds(train))
        .where(~col("fallback"))
        .select("series_id", "threshold")
    )
    test_rates_df = with_rates(
        test.attach(train_thresholds_df).aggregate(
            "threshold", **confusion_aggregates(is_warning())
        )
    )
    optimal_df = calibrate_per_series(test, settings).where(~col("fallback"))
    hindsight_df = optimal_df.select(
        "series_id",
        col("threshold").alias("hindsight_threshold"),
        youden_j.alias("hindsight_j"),
    )
    holdout_df = test_rates_df.where(isnotnull("threshold")).select(
        "series_id", "threshold", youden_j.alias("late_j")
    )
    return holdout_df.join(hindsight_df, "series_id")


def _split_cases(
    readings_df: DataFrame, score_log_df: DataFrame, settings: Settings, gap: int = 0
) -> Timeline:
    cases = build_evaluation_samples(
        readings_df, score_log_df, settings.horizon
    ).renumber()
    split = assign_time_split(col("idx"), col("length"), settings.train_share, gap)
    return cases.with_columns(split=split).checkpoint()


def report_fleet(
    status_df: DataFrame, metrics_df: DataFrame, report_path: str
) -> DataFrame:
    """Write the evaluated series and their average as CSV, and return those rows along with the skipped series."""
    succeeded = col("status") == SUCCESS
    metric_cols = [
        when(succeeded, col(name)).alias(name) for name in (*REPORT_COLUMNS[1:], "f1")
    ]
    joined_df = status_df.join(metrics_df, "series_id", "left")
    series_df = checkpoint(
        joined_df.select(
            lit(False).alias("is_average"), "series_id", "status", *metric_cols
        )
    )
    average_df = (
        series_df.where(succeeded)
        .groupBy(lit(True).alias("is_average"), lit(AVERAGE).alias("series_id"))
        .agg(*(avg(name).alias(name) for name in AVERAGED_METRICS))
    )
    results_df = series_df.unionByName(average_df, allowMissingColumns=True)
    if not series_df.where(succeeded).isEmpty():
        report_df = results_df.where(succeeded | col("is_average"))
        export_report(
            report_df, REPORT_COLUMNS, ["is_average", "series_id"], report_path
        )
    return results_df


def export_report(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    path: str,
    decimals: int = 3,
) -> None:
    """Write ``columns`` as CSV with fixed decimal places, sorted by ``order_by`` across part files in name order."""

    def format_column(name: str, dtype: str) -> Column:
        formatted = (
            format_string(f"%.{decimals}f", name) if dtype == "double" else col(name)
        )
        return when(isnotnull(name), formatted).alias(name)

    formatted_cols = [
        format_column(name, dtype) for name, dtype in df.select(*columns).dtypes
    ]
    with next_version(df.sparkSession, path) as version_dir:
        df.orderBy(*order_by).select(formatted_cols).write.mode("append").csv(
            version_dir, header=True
        )


# Predefined queries over a directory of tables


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's confusion counts and rates for warnings at its current threshold."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_saves_df = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    predictions = with_warnings(
        build_evaluation_samples(readings_df, score_log_df),
        get_latest_thresholds(threshold_saves_df),
    )
    rates_df = with_rates(predictions.aggregate(**confusion_aggregates(col("warning"))))
    return rates_df.select(
        "series_id",
        *CONFUSION_COLUMNS,
        "precision",
        "recall",
        "f1",
        "fpr",
        "recall_met",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics, their averages and the accuracy of each host's warnings."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_saves_df = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    predictions = with_warnings(
        build_evaluation_samples(readings_df, score_log_df),
        get_latest_thresholds(threshold_saves_df),
    )
    return class_report(predictions.aggregate(**confusion_aggregates(col("warning"))))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each host's ROC curve."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    points_df = roc_points(
        sweep_thresholds(build_evaluation_samples(readings_df, score_log_df))
    )
    return points_df.select("series_id", "threshold", "tp", "fp", "tpr", "fpr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of the logged scores for each host and for the whole fleet."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    cases = build_evaluation_samples(readings_df, score_log_df).checkpoint()
    host_auc_df = sweep_thresholds(cases).aggregate(**auc_aggregates())
    fleet_auc_df = pooled_area(cases.rows).select(lit(True), lit(TOTAL), "*")
    return host_auc_df.select(lit(False).alias("is_total"), "*").union(fleet_auc_df)


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes Youden's J for each host."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    calibrated_df = with_roc_rates(
        calibrate(sweep_thresholds(build_evaluation_samples(readings_df, score_log_df)))
    )
    return calibrated_df.select("series_id", "threshold", "tpr", "fpr", "fallback")


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's highest threshold that meets the recall target, with its warning count and rates."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    sweep = sweep_thresholds(build_evaluation_samples(readings_df, score_log_df))
    calibrated_df = calibrate(sweep, reaches_recall(), fallback=col("positives") == 0)
    rates_df = with_rates(calibrated_df.where(~col("fallback")))
    return rates_df.select(
        "series_id",
        "threshold",
        col("alerts_fired").alias("warnings"),
        "precision",
        "recall",
        "fpr",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled precision and recall at every candidate fleet-wide threshold."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    points_df = precision_recall_points(
        sweep_pooled_thresholds(
            build_evaluation_samples(readings_df, score_log_df).rows
        )
    )
    return points_df.select("threshold", "tp", "fp", "precision", "recall")


def threshold_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's threshold tuned on the holdout cases with one calibrated on earlier cases."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    return check_threshold_optimism(readings_df, score_log_df)


def approx_fleet_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide ROC AUC and threshold from quantile sketches, with bounded error."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    return estimate_calibration(
        build_evaluation_samples(readings_df, score_log_df).rows
    )


def write_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on each host's most recent logged scores, and return its unrounded rows and skipped hosts."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    return evaluate_logged_scores(
        readings_df, score_log_df, new_scratch_path(spark, "fleet-report")
    ).select(
        *("is_average", "series_id", "status", "precision", "recall", "fpr", "roc_auc"),
        *("threshold", "test_size", "test_incidents", "alerts_fired"),
    )
