"""Incremental maintenance of the tables used by retraining and inference: history, labels and thresholds.

Every update is atomic and idempotent.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from earlywarn import storage
from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    FLEET_READINGS_SCHEMA,
    PRIMARY_METRIC,
    SCORE_LOG_SCHEMA,
    THRESHOLD_SAVES_SCHEMA,
    LabelRule,
    Settings,
)
from earlywarn.evaluation import calibrate, sweep_thresholds
from earlywarn.labels import select_by_adaptive_threshold, with_zscores
from earlywarn.scaling import BROADCAST_ROWS, join_lookup, compute_salt
from earlywarn.storage import (
    PartitionedTable,
    checkpoint,
    read_table,
    replace_table,
    scratch_folder,
    new_scratch_path,
)
from earlywarn.thresholds import get_latest_thresholds, build_evaluation_samples
from earlywarn.timeline import Timeline, nullify_non_finite

# ``action`` is the last change to a label ('inserted' or 'updated'); ``version`` is the table version of that change.
LABEL_SCHEMA = """reading_id bigint, series_id string, ts timestamp_ntz, value double, day date,
    z double, label int, rule string, action string, version int"""


def merge_deliveries(deliveries_df: DataFrame, history_path: str) -> DataFrame:
    """Upsert readings into the history table, deduplicated by series and timestamp, and return the table.

    Readings are batched by arrival date and merged oldest batch first. The latest arrival takes precedence, then the
    highest ``reading_id``, even if its value is null. A batch rewrites only the day partitions that it changes.
    Replaying a merged batch is a no-op, so an interrupted run is safe to retry.
    """
    spark = deliveries_df.sparkSession
    readings_df = nullify_non_finite(deliveries_df).withColumn(
        "day", col("ts").cast("date")
    )
    history = PartitionedTable(
        spark, history_path, readings_df.schema.toDDL(), col("day")
    )
    batches_df = readings_df.withColumn("load", col("arrived_at").cast("date"))

    # Stage the deliveries once, partitioned by batch, so that each merge scans only its own partition.
    with scratch_folder(spark, "loads") as staging_path:
        batches_df.hint("rebalance", "load").write.partitionBy("load").parquet(
            staging_path
        )
        staged_df = spark.read.schema(batches_df.schema).parquet(staging_path)
        counts_by_batch = staged_df.groupBy("load", "day").count().groupBy("load")
        day_counts_expr = collect_list(when(isnotnull("day"), struct("count", "day")))
        for batch_date, day_counts in sorted(
            counts_by_batch.agg(sort_array(day_counts_expr)).collect()
        ):
            _merge_load(staged_df.where(col("load") == batch_date), day_counts, history)
    return history.read().drop("day")


def _merge_load(
    batch_df: DataFrame,
    day_counts: Sequence[tuple[int, date]],
    history: PartitionedTable,
) -> None:
    """Merge one batch into the history table, given its ``(row count, day)`` pairs in ascending order.

    Most days in a batch have only a few late-arriving readings. For those days, existing rows with no matching key in
    the batch are copied without a shuffle.
    """
    spark, day_col = history.spark, col("day")
    running_totals = accumulate(count for count, _ in day_counts)
    broadcast_days = {
        day
        for (_, day), total in zip(day_counts, running_totals)
        if total <= BROADCAST_ROWS.get(spark)
    }
    keys_df = broadcast(
        batch_df.where(day_col.isin(list(broadcast_days)))
        .select("series_id", "ts")
        .toDF("_id", "_ts")
    )
    join_condition = col("series_id").eqNullSafe(col("_id")) & (col("ts") == col("_ts"))
    # Spark keeps only the top-ranked row per key before the shuffle, so heavy duplication causes no skew. An existing
    # row has a null ``load``, so it ranks ahead of its incoming duplicate.
    dedup_window = Window.partitionBy("series_id", "ts").orderBy(
        desc("arrived_at"), desc("reading_id"), "load"
    )
    deduped_df = (
        history.read({day for _, day in day_counts} - broadcast_days)
        .unionByName(
            history.read(broadcast_days).join(keys_df, join_condition, "left_semi")
        )
        .unionByName(batch_df, allowMissingColumns=True)
        .withColumn("rank", row_number().over(dedup_window))
        .where(col("rank") == 1)
        .drop("rank")
    )
    with scratch_folder(spark, "winners") as staging_path:
        deduped_df.write.parquet(staging_path)
        deduped_df = spark.read.schema(deduped_df.schema).parquet(staging_path)
        if (
            changed_days := deduped_df.where(isnotnull("load"))
            .agg(collect_set("day"))
            .first()[0]
        ):
            unmatched_df = history.read(broadcast_days.intersection(changed_days)).join(
                keys_df, join_condition, "left_anti"
            )
            history.replace(
                deduped_df.where(day_col.isin(changed_days))
                .drop("load")
                .unionByName(unmatched_df)
            )


def refresh_labels(
    readings_df: DataFrame, labels_path: str, rule: LabelRule = DEFAULTS.labels
) -> DataFrame:
    """Upsert readings into the label table and return it. The labels match a recomputation over the full history.

    A new reading affects the z-scores within one window after it and may change its series' z-score cutoff. Only day
    partitions near new readings are read, and only those with a changed z-score or label are rewritten. Cutoffs are
    derived from a small table of counts per series and day instead of the full history. Readings that are already
    stored are ignored.
    """
    spark = readings_df.sparkSession
    day_col = col("day")
    table = PartitionedTable(spark, labels_path, LABEL_SCHEMA, day_col)
    rule_row = table.read().select("rule").first()
    if rule_row and rule_row.rule != repr(rule):
        raise ValueError(f"the labels at {labels_path} were made by {rule_row.rule}")
    incoming_df = nullify_non_finite(readings_df).select(
        "reading_id",
        "series_id",
        "ts",
        PRIMARY_METRIC,
        col("ts").cast("date").alias("day"),
    )
    existing_df = table.read(incoming_df.agg(collect_set("day")).first()[0])
    new_df = checkpoint(
        incoming_df.distinct().join(existing_df, "reading_id", "left_anti")
    )
    if new_df.isEmpty():
        return table.read()

    # Read the days spanned by the new readings, plus enough days on either side to fill a window.
    new_ranges_df = new_df.groupBy("series_id").agg(
        F.min("day").alias("first_new"), F.max("day").alias("last_new")
    )
    daily_counts_df = checkpoint(
        _refresh_daily_counts(table, f"{labels_path}/tallies", rule).join(
            new_ranges_df, "series_id"
        )
    )
    preceding_window = Window.partitionBy("series_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = F.sum(when(day_col < col("first_new"), col("n_rows"))).over(
        preceding_window.orderBy(day_col.desc())
    )
    rows_after = F.sum(when(day_col > col("last_new"), col("n_rows"))).over(
        preceding_window.orderBy(day_col)
    )
    context_days_df = checkpoint(
        daily_counts_df.withColumn(
            "rows_between", coalesce(rows_before, rows_after, lit(0))
        )
        .where(col("rows_between") < rule.window)
        .groupBy("series_id")
        .agg(collect_list("day").alias("days"))
    )
    stored_df = table.read(
        context_days_df.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .first()[0]
    )
    ranges_df = context_days_df.select(
        "series_id", array_min("days").alias("first"), array_max("days").alias("last")
    )
    context_df = join_lookup(
        stored_df, ranges_df, "series_id", compute_salt("ts")
    ).where(day_col.between(col("first"), col("last")))

    timeline = Timeline.of(
        context_df.select(stored_df.columns).unionByName(
            new_df, allowMissingColumns=True
        )
    )
    timeline = timeline.with_running(
        last_new=(F.max, when(isnull("label"), col("idx")))
    )
    rescored_df = checkpoint(
        with_zscores(timeline.with_columns(stored_z=col("z")), rule.window)
        .rows.where(col("idx") - col("last_new") < rule.window)
        .select(*stored_df.columns, "stored_z")
    )

    cutoffs = {f"beyond_{i}": cutoff for i, cutoff in enumerate(rule.cuts)}
    count_deltas = {
        name: count_if(F.abs("z") > cutoff) - count_if(F.abs("stored_z") > cutoff)
        for name, cutoff in cutoffs.items()
    }
    old_counts = [zeroifnull(name) for name in cutoffs]
    new_counts = [zeroifnull(name) + col(f"gained_{name}") for name in cutoffs]
    cutoff_literals = [lit(cutoff) for cutoff in rule.cuts]
    cutoffs_df = checkpoint(
        rescored_df.groupBy("series_id")
        .agg(*(delta.alias(f"gained_{name}") for name, delta in count_deltas.items()))
        .join(
            daily_counts_df.groupBy("series_id").agg(
                *(F.sum(name).alias(name) for name in cutoffs)
            ),
            "series_id",
            "left",
        )
        .select(
            "series_id",
            select_by_adaptive_threshold(rule, old_counts, cutoff_literals).alias(
                "stored_cut"
            ),
            select_by_adaptive_threshold(rule, new_counts, cutoff_literals).alias(
                "z_cut"
            ),
        )
    )

    def get_incident_count(cutoff_col: str) -> Column:
        return coalesce(
            *(
                when(col(cutoff_col) == cutoff, col(name))
                for name, cutoff in cutoffs.items()
            )
        )

    relabel_days_df = daily_counts_df.join(cutoffs_df, "series_id").where(
        get_incident_count("stored_cut") != get_incident_count("z_cut")
    )
    changed_days = (
        rescored_df.select("day")
        .union(relabel_days_df.select("day"))
        .agg(collect_set("day"))
        .first()[0]
    )
    merged_df = (
        table.read(changed_days)
        .join(rescored_df, "reading_id", "left_anti")
        .unionByName(rescored_df.drop("stored_z"))
    )
    label = (
        when(isnull("z_cut"), col("label"))
        .when(F.abs("z") > col("z_cut"), 1)
        .otherwise(0)
    )
    action = when(isnull("label"), "inserted").when(col("label") != label, "updated")
    next_version = max(storage.list_versions(spark, labels_path), default=0) + 1
    version = when(action.isNull(), col("version")).otherwise(next_version)
    updated_df = join_lookup(
        merged_df, cutoffs_df, "series_id", compute_salt("ts")
    ).withColumns(
        {
            "label": label,
            "rule": lit(repr(rule)),
            "action": coalesce(action, "action"),
            "version": version,
        }
    )
    table.replace(updated_df)
    return table.read()


def _refresh_daily_counts(
    labels: PartitionedTable, path: str, rule: LabelRule
) -> DataFrame:
    """Return ``n_rows`` and the count exceeding each cutoff per series and day, recomputing only changed partitions."""
    exceedance_counts = [
        count_if(F.abs("z") > cutoff).alias(f"beyond_{i}")
        for i, cutoff in enumerate(rule.cuts)
    ]
    partition_versions = storage.get_partition_versions(labels.spark, labels.path)

    def compute_counts(days: Collection[str]) -> DataFrame:
        counts_df = (
            labels.read(days)
            .groupBy("series_id", "day")
            .agg(F.count("*").alias("n_rows"), *exceedance_counts)
        )
        return counts_df.withColumn(
            "as_of", lit(max(partition_versions.values(), default=0))
        )

    counts_table = PartitionedTable(
        labels.spark, path, compute_counts([]).schema.toDDL(), col("day")
    )
    as_of_version = counts_table.read().agg(F.max("as_of")).first()[0] or 0
    if changed_days := [
        day for day, version in partition_versions.items() if version > as_of_version
    ]:
        counts_table.replace(compute_counts(changed_days))
    return counts_table.read()


def merge_thresholds(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert thresholds, returning one row per series with its ``threshold``, ``previous`` value and ``action``."""
    target_df = existing_df.select(
        "series_id", col("threshold").alias("previous"), lit(True).alias("is_stored")
    )
    source_df = updates_df.select(
        "series_id", "threshold", lit(True).alias("is_update")
    )
    action = (
        when(isnull("is_update"), "kept")
        .when(col("is_stored"), "updated")
        .otherwise("inserted")
    )
    return target_df.join(source_df, "series_id", "full").select(
        "series_id",
        when(col("is_update"), col("threshold"))
        .otherwise(col("previous"))
        .alias("threshold"),
        "previous",
        action.alias("action"),
    )


def upsert_threshold_table(
    updates_df: DataFrame, thresholds_path: str, start_from: DataFrame
) -> DataFrame:
    """Upsert into the current thresholds table, initializing it from ``start_from`` if it does not exist."""
    spark = updates_df.sparkSession
    if storage.list_versions(spark, thresholds_path):
        existing_df = read_table(spark, thresholds_path)
    else:
        existing_df = replace_table(
            start_from.select("series_id", "threshold"), thresholds_path
        )
    return replace_table(merge_thresholds(existing_df, updates_df), thresholds_path)


def recalibrate_thresholds(
    readings_df: DataFrame,
    score_log_df: DataFrame,
    saved_thresholds_df: DataFrame,
    thresholds_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the Youden threshold of every series that has logged scores, and return the thresholds table."""
    updates_df = calibrate(
        sweep_thresholds(
            build_evaluation_samples(readings_df, score_log_df, settings.horizon)
        )
    )
    return upsert_threshold_table(
        updates_df,
        thresholds_path,
        start_from=get_latest_thresholds(saved_thresholds_df),
    )


# Predefined queries over a data directory


def merge_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily batches of CPU readings and return the history, deduplicated by series and timestamp."""
    readings_df = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    history_df = merge_deliveries(readings_df, new_scratch_path(spark, "history"))
    return history_df.select("series_id", "ts", "reading_id", "value", "arrived_at")


def refresh_labels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the readings that arrived before the last day, upsert the rest, and return each label with its action."""
    readings_df = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    path = new_scratch_path(spark, "labels")
    last_day = readings_df.agg(F.max("ts").cast("date")).first()[0]
    is_initial_load = col("arrived_at").cast("date") < lit(last_day)
    refresh_labels(readings_df.where(is_initial_load), path)
    initial_version = max(storage.list_versions(spark, path), default=0)
    refreshed_df = refresh_labels(readings_df.where(~is_initial_load), path)
    action = when(col("version") > initial_version, col("action")).otherwise("kept")
    return refreshed_df.select(
        "reading_id", "series_id", "ts", "label", action.alias("action")
    )


def upsert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate every host that has logged scores and return the current thresholds table."""
    readings_df = spark.read.schema(FLEET_READINGS_SCHEMA).parquet(
        f"{data_dir}/fleet_readings.parquet"
    )
    score_log_df = spark.read.schema(SCORE_LOG_SCHEMA).parquet(
        f"{data_dir}/score_log.parquet"
    )
    saved_thresholds_df = spark.read.schema(THRESHOLD_SAVES_SCHEMA).parquet(
        f"{data_dir}/threshold_saves.parquet"
    )
    return recalibrate_thresholds(
        readings_df,
        score_log_df,
        saved_thresholds_df,
        new_scratch_path(spark, "thresholds"),
    )
