"""Apply thresholds to scores. A score at or above its series' threshold is a *warning*.

Thresholds are saved nightly, so each series has a current threshold and a history for point-in-time lookups.
Scores logged by an external scorer are first joined to their readings and subsequent outcomes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    nanvl,
    struct,
)

from earlywarn.config import (
    DEFAULT_THRESHOLD,
    DEFAULTS,
    FLEET_READINGS_SCHEMA,
    SCORE_LOG_SCHEMA,
    THRESHOLD_SAVES_SCHEMA,
)
from earlywarn.expressions import is_finite
from earlywarn.samples import with_target
from earlywarn.scaling import join_lookup, compute_salt
from earlywarn.timeline import TIME_ORDER, Timeline, nullify_non_finite


def distinct_scores(score_log: DataFrame) -> DataFrame:
    """Return the deduplicated finite scores with their reading ID, series ID and timestamp."""
    return (
        score_log.where(is_finite("score"))
        .select("reading_id", "series_id", "ts", "score")
        .distinct()
    )


def order_scores(score_log: DataFrame) -> Timeline:
    """Return the ``distinct_scores`` of each series in time order."""
    return Timeline.unordered(score_log).transform(distinct_scores).reorder(TIME_ORDER)


def with_logged_scores(
    readings: DataFrame, score_log: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each reading to its finite logged ``score``. Scores are deduplicated first to avoid join key skew."""
    scores = (
        score_log.where(is_finite("score"))
        .groupBy("reading_id")
        .agg(F.max("score").alias("score"))
    )
    return readings.join(scores, "reading_id", how)


def build_scored_history(readings: DataFrame, score_log: DataFrame) -> Timeline:
    """Return all labelled readings in order, with ``ts``, ``label`` and ``score`` (null if none was logged)."""
    labelled_df = readings.select("series_id", "ts", "reading_id", "label")
    return Timeline.of(
        with_logged_scores(labelled_df, score_log),
        sizes=labelled_df.groupBy("series_id").count(),
    )


def build_evaluation_samples(
    readings: DataFrame, score_log: DataFrame, horizon: int = DEFAULTS.horizon
) -> Timeline:
    """Return ``score`` and ``target`` for scored readings followed by a full horizon. ``idx`` counts all readings."""
    return (
        with_target(build_scored_history(readings, score_log), horizon)
        .where(isnotnull("score") & isnotnull("target"))
        .select("score", "target")
    )


def threshold_or_default(threshold: Column | str) -> Column:
    """Return the threshold, or the default if it is null or NaN. Infinity is preserved because it disables warnings."""
    default = lit(DEFAULT_THRESHOLD)
    return coalesce(nanvl(threshold, default), default)


def get_latest_thresholds(threshold_history: DataFrame) -> DataFrame:
    """Return each series' latest ``saved_at`` and the corresponding ``threshold``, even if it is null."""
    return threshold_history.groupBy("series_id").agg(
        F.max("saved_at").alias("saved_at"),
        max_by("threshold", "saved_at").alias("threshold"),
    )


def with_thresholds(timeline: Timeline, thresholds: DataFrame) -> Timeline:
    """Add ``threshold`` from a lookup table with one row per series, falling back to the default."""
    return timeline.attach(thresholds.select("series_id", "threshold")).with_columns(
        threshold=threshold_or_default("threshold")
    )


def join_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` as in ``with_thresholds``, for readings that do not need ordering."""
    joined_df = join_lookup(
        df,
        thresholds.select("series_id", "threshold"),
        "series_id",
        compute_salt("reading_id"),
    )
    return joined_df.withColumn("threshold", threshold_or_default("threshold"))


def join_thresholds_as_of(df: DataFrame, threshold_history: DataFrame) -> DataFrame:
    """As-of join each row to its series' latest ``saved_at`` and ``threshold`` at or before its ``ts``.

    Rows and threshold versions are unioned into one timeline, where a running maximum selects the latest version.
    Each row therefore matches at most one version.
    """
    events = threshold_history.select(
        "series_id",
        col("saved_at").alias("ts"),
        struct("saved_at", "threshold").alias("save"),
    )
    timeline = Timeline.of(
        df.unionByName(events, allowMissingColumns=True), ["ts", isnull("save")]
    )
    return (
        timeline.with_running(in_force=(F.max, col("save")))
        .rows.where(isnull("save"))
        .select(
            *df.columns,
            "in_force.saved_at",
            threshold_or_default("in_force.threshold").alias("threshold"),
        )
    )


def is_warning() -> Column:
    return col("score") >= col("threshold")


def is_above_threshold() -> Column:
    """Check whether the score is strictly above the threshold. Used for the shaded regions in charts."""
    return col("score") > col("threshold")


def with_warnings(timeline: Timeline, thresholds: DataFrame) -> Timeline:
    """Add the series' ``threshold`` and a ``warning`` flag, which is null on rows without a score."""
    return with_thresholds(timeline, thresholds).with_columns(warning=is_warning())


# Predefined queries over the tables in a data directory


def scored_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored reading's value, label and score, with flags comparing the score to the current threshold."""
    readings = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_history = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    scored_df = with_logged_scores(nullify_non_finite(readings), score_log, how="inner")
    return join_thresholds(scored_df, get_latest_thresholds(threshold_history)).select(
        *("reading_id", "series_id", "ts", "value", "label", "score", "threshold"),
        is_warning().alias("warning"),
        is_above_threshold().alias("above"),
    )


def threshold_warnings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with the threshold in effect at its timestamp and the resulting warning flag."""
    score_log = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    threshold_history = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    return join_thresholds_as_of(
        distinct_scores(score_log), threshold_history
    ).withColumn("warning", is_warning())
