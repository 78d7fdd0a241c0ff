"""Label incidents using a rolling z-score and group them into intervals.

An incident is a maximal run of consecutive rows with ``label`` 1. Any other label ends it; a gap in time does not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    EPSILON,
    EVENTS_SCHEMA,
    EXTRA_METRICS,
    FLEET_READINGS_SCHEMA,
    PRIMARY_METRIC,
    LabelRule,
)
from earlywarn.expressions import finite_or_null, floor_div
from earlywarn.storage import replace_table
from earlywarn.timeline import Timeline, order_log, order_readings


def min_baseline_periods(window: int) -> int:
    """Return the minimum value count for a baseline: half the window, and at least two for a standard deviation."""
    return max(window // 2, 2)


def with_zscores(
    timeline: Timeline,
    window: int = DEFAULTS.labels.window,
    metric: str = PRIMARY_METRIC,
) -> Timeline:
    """Add ``baseline_mean``, ``baseline_std`` and ``z`` over the last ``window`` rows, including the current row.

    Nulls count towards the window size but are excluded from the statistics. All three columns are null until half the
    window has non-null values.

    Spark recomputes a sliding frame for every row. To avoid this, the series is split into tiles of ``window`` rows:
    each window is a suffix of one tile plus a prefix of the next, and both are running aggregates. The cost is
    independent of the window size, and there is no precision loss from subtracting running sums.
    """

    def add_baseline(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        tile_window = Window.partitionBy(*partition_keys, "_tile")
        suffix_frame = tile_window.orderBy(desc("idx")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_frame = tile_window.orderBy("idx").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            df.withColumn("_tile", floor_div(col("idx"), window))
            .withColumn("_rest", _moments(metric, suffix_frame))
            .withColumn("_head", _moments(metric, prefix_frame))
            .withColumn(
                "_tail",
                lag("_rest", window).over(
                    Window.partitionBy(*partition_keys).orderBy("_tile", "idx")
                ),
            )
            .withColumns(
                _merge_baseline_moments(
                    col("_tail"), col("_head"), fewest=min_baseline_periods(window)
                )
            )
            .drop("_tile", "_rest", "_head", "_tail")
        )

    z = (col(metric) - col("baseline_mean")) / (col("baseline_std") + EPSILON)
    return timeline.map_stretches(add_baseline, before=window).with_columns(
        z=finite_or_null(z)
    )


def with_labels(
    timeline: Timeline, rule: LabelRule = DEFAULTS.labels, metric: str = PRIMARY_METRIC
) -> Timeline:
    """Add ``z``, the per-series threshold ``z_cut`` and ``label``, which is 1 if ``abs(z) > z_cut`` and 0 otherwise.

    The threshold depends on the full series, including later rows, so labelling is a batch operation.
    """
    count_exprs = {
        f"_beyond_{i}": count_if(_exceeds_z_threshold(threshold))
        for i, threshold in enumerate(rule.cuts[:-1])
    }
    z_threshold = select_by_adaptive_threshold(
        rule,
        [col(name) for name in count_exprs],
        [lit(threshold) for threshold in rule.cuts],
    )
    return (
        with_zscores(timeline, rule.window, metric)
        .drop("baseline_mean", "baseline_std")
        .with_totals(**count_exprs)
        .with_columns(z_cut=z_threshold)
        .with_columns(label=when(_exceeds_z_threshold(col("z_cut")), 1).otherwise(0))
        .drop(*count_exprs)
    )


def compare_z_thresholds(zscores: Timeline, rules: Sequence[LabelRule]) -> DataFrame:
    """Return the selected ``z_cut``, ``lowerings`` and ``incidents`` per series and rule, computed in a single pass."""
    thresholds = sorted({threshold for rule in rules for threshold in rule.cuts})
    count_columns = {threshold: f"beyond_{i}" for i, threshold in enumerate(thresholds)}

    def evaluate_rule(rule: LabelRule) -> Column:
        candidates = [
            struct(
                lit(float(rule.z_start)).alias("z_start"),
                lit(float(rule.z_floor)).alias("z_floor"),
                lit(threshold).alias("z_cut"),
                lit(num_decrements).alias("lowerings"),
                col(count_columns[threshold]).alias("incidents"),
            )
            for num_decrements, threshold in enumerate(rule.cuts)
        ]
        return select_by_adaptive_threshold(
            rule,
            [col(count_columns[threshold]) for threshold in rule.cuts[:-1]],
            candidates,
        )

    counts_df = zscores.aggregate(
        **{
            name: count_if(_exceeds_z_threshold(threshold))
            for threshold, name in count_columns.items()
        }
    )
    return counts_df.select("series_id", inline(array(*map(evaluate_rule, rules))))


def incident_counts(labelled: Timeline) -> DataFrame:
    """Aggregate the output of ``with_labels`` into ``n_rows``, ``z_cut`` and the number of ``incidents`` per series."""
    return labelled.aggregate(
        n_rows=F.count("*"), z_cut=F.max("z_cut"), incidents=F.sum("label")
    )


def compare_with_supplied_labels(
    labelled: Timeline, rule: LabelRule = DEFAULTS.labels
) -> DataFrame:
    """Compare z-score labels with the supplied ``label`` per series. Labels other than 0 or 1 are ``unreviewed``."""
    supplied = col("supplied")
    derived = col("label")
    return with_labels(
        labelled.select(PRIMARY_METRIC, col("label").alias("supplied")), rule
    ).aggregate(
        z_cut=F.max("z_cut"),
        in_both=count_if((supplied == 1) & (derived == 1)),
        derived_only=count_if((supplied == 0) & (derived == 1)),
        supplied_only=count_if((supplied == 1) & (derived == 0)),
        in_neither=count_if((supplied == 0) & (derived == 0)),
        unreviewed=F.count("*") - count_if(supplied.isin(0, 1)),
    )


def _exceeds_z_threshold(threshold: Column | float) -> Column:
    return F.abs("z") > threshold


def select_by_adaptive_threshold(
    rule: LabelRule, counts: Sequence[Column], candidates: Sequence[Column]
) -> Column:
    """Select the candidate for the highest threshold that flags enough rows.

    The lowest threshold is the fallback, so it needs no count.
    """
    eligible = [
        when(count >= rule.incidents_wanted, candidate)
        for count, candidate in zip(counts, candidates[:-1])
    ]
    return coalesce(*eligible, candidates[-1])


def _moments(metric: str, frame: WindowSpec) -> Column:
    agg_fns = {
        "n": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return struct(
        *(agg_fn(metric).over(frame).alias(name) for name, agg_fn in agg_fns.items())
    )


def _merge_baseline_moments(
    tail: Column, head: Column, fewest: int
) -> dict[str, Column]:
    """Merge the moments of two row ranges (Chan, Golub and LeVeque, 1979). Either range may be empty."""
    zero = lit(0.0)
    n_tail, mean_tail, variance_tail = (
        coalesce(tail[name], zero) for name in ("n", "mean", "variance")
    )
    n_head, mean_head, variance_head = (
        coalesce(head[name], zero) for name in ("n", "mean", "variance")
    )
    n, delta = n_tail + n_head, mean_head - mean_tail
    mean = (n_tail * mean_tail + n_head * mean_head) / n
    sum_of_squares = (
        n_tail * variance_tail
        + n_head * variance_head
        + (delta * n_tail) * (delta * n_head) / n
    )

    # A constant window must give exactly z = 0: with zero variance, rounding error in the mean would look like a spike.
    min_value = least(tail["low"], head["low"])
    is_constant = min_value == greatest(tail["high"], head["high"])
    return {
        "baseline_mean": when(n < fewest, None)
        .when(is_constant, min_value)
        .otherwise(mean),
        "baseline_std": when(n < fewest, None)
        .when(is_constant, 0.0)
        .otherwise(sqrt(sum_of_squares / (n - 1))),
    }


def find_incident_intervals(labelled: Timeline) -> DataFrame:
    """Return one row per incident with ``start_idx``, ``start_ts``, ``end_ts``, length in ``ticks`` and ``peak``."""
    # Gaps and islands: the original index minus the index among incident rows is constant within a run and identifies it.
    return (
        labelled.select("ts", PRIMARY_METRIC, "label", col("idx").alias("place"))
        .keep(col("label") == 1)
        .aggregate(
            (col("place") - col("idx")).alias("run"),
            start_idx=F.min("place"),
            start_ts=F.min("ts"),
            end_ts=F.max("ts"),
            ticks=F.count("*"),
            peak=F.max(PRIMARY_METRIC),
        )
        .drop("run")
    )


def get_first_incident_window(
    labelled: Timeline, rows_before: int = 100, rows_after: int = 99
) -> DataFrame:
    """Return the rows around each series' first incident row, with their offset from it as ``rel_idx``."""
    offset = col("idx") - col("_first")
    return (
        labelled.with_totals(_first=F.min(when(col("label") == 1, col("idx"))))
        .rows.where(offset.between(-rows_before, rows_after))
        .withColumn("rel_idx", offset.cast("int"))
        .drop("_first")
    )


def analyze_incidents(
    timeline: Timeline, context_path: str, rule: LabelRule = DEFAULTS.labels
) -> DataFrame:
    """Write the readings around each series' first incident and return all readings labelled as incidents."""
    labelled = (
        with_labels(timeline, rule)
        .select("ts", PRIMARY_METRIC, "z", "z_cut", "label")
        .checkpoint()
    )
    replace_table(get_first_incident_window(labelled).drop("length"), context_path)
    return labelled.rows.where(col("label") == 1).drop("length", "label")


# Predefined queries over a data directory


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CPU reading with its row index within its series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return order_readings(readings.drop("arrived_at")).rows.select(
        "series_id", "idx", "reading_id", "ts", "value"
    )


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CPU reading with its one-day rolling mean, standard deviation and z-score."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    zscores = with_zscores(order_readings(readings.drop("arrived_at")))
    return zscores.rows.select(
        "series_id", "idx", "ts", "baseline_mean", "baseline_std", "z"
    )


def adaptive_z_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' selected z-score threshold under the default rule, a lower floor and a stricter start."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    rules = [LabelRule(), LabelRule(z_floor=1.5), LabelRule(z_start=5.0)]
    return compare_z_thresholds(
        with_zscores(order_readings(readings.drop("arrived_at"))), rules
    )


def incident_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CPU reading with its series' z-score threshold and its incident label."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    labelled = with_labels(order_readings(readings.drop("arrived_at")))
    return labelled.rows.select("series_id", "idx", "ts", "z_cut", "label")


def event_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per event type in the general event log, using a 48-event baseline window."""
    events = spark.read.schema(EVENTS_SCHEMA).parquet(f"{data_dir}/events.parquet")
    timeline = order_log(
        events, series="event_type", time="ts", value="value", tiebreak=["event_id"]
    )
    counts_df = incident_counts(with_labels(timeline, LabelRule(window=48)))
    return counts_df.withColumnRenamed("series_id", "event_type")


def first_incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 readings around the first incident of each CPU series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    context_df = get_first_incident_window(
        with_labels(order_readings(readings.drop("arrived_at")))
    )
    return context_df.select("series_id", "idx", "rel_idx", "ts", "value", "label")


def incident_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually labelled incident with its start, end, length and peak load."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    return find_incident_intervals(order_readings(readings.drop(*EXTRA_METRICS)))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreements and disagreements between z-score labels and manual labels for each host."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    return compare_with_supplied_labels(order_readings(readings.drop(*EXTRA_METRICS)))
