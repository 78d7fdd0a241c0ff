import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from earlywarn.labels import with_labels
from earlywarn.samples import is_sample, mark_samples, build_sample_vectors
from earlywarn.timeline import (
    Timeline,
    get_latest_readings,
    order_finite_readings,
    order_readings,
)
from tests.building import (
    SMALL_SETTINGS,
    START,
    make_block_config,
    collect_series_column,
    configured,
    readings,
)

VALUES = [float(i * 7 % 11) for i in range(40)]


def test_timeline_operations_match_python_reference(spark, any_layout):
    timeline = (
        order_readings(readings(spark, a=VALUES, b=[5.0, None, 2.0]))
        .with_totals(total=F.sum("value"))
        .with_running(so_far=(F.sum, col("value")), highest=(F.max, col("value")))
        .with_window(
            lambda window: {"near": F.sum("value").over(window.rowsBetween(-9, 2))},
            before=9,
            after=2,
        )
        .attach(
            spark.createDataFrame(
                [("a", "team one"), ("gone", "nobody")],
                "series_id string, owner string",
            )
        )
    )
    pdf = timeline.rows.toPandas().sort_values("idx")
    long_pdf = pdf[pdf.series_id == "a"]
    short_pdf = pdf[pdf.series_id == "b"]
    assert list(long_pdf.idx) == list(range(40)) and list(long_pdf.value) == VALUES
    assert (
        set(long_pdf.length) == {40}
        and set(long_pdf.total) == {sum(VALUES)}
        and set(long_pdf.owner) == {"team one"}
    )
    assert list(long_pdf.so_far) == list(np.cumsum(VALUES))
    assert list(long_pdf.highest) == list(np.maximum.accumulate(VALUES))
    assert list(long_pdf.near) == [
        sum(VALUES[max(i - 9, 0) : i + 3]) for i in range(40)
    ]
    assert list(short_pdf.so_far) == [5, 5, 7] and short_pdf.owner.isna().all()


def test_keep_reindexes_across_gaps_wider_than_a_block(spark, any_layout):
    filtered = order_readings(readings(spark, a=list(map(float, range(40))))).keep(
        ~col("value").between(3, 30)
    )
    assert collect_series_column(filtered, "value") == [0, 1, 2, *range(31, 40)]
    assert collect_series_column(filtered, "idx") == list(range(12)) and set(
        collect_series_column(filtered, "length")
    ) == {12}


def test_skewed_series_of_duplicate_rows_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 6000, numPartitions=12).select(
        lit("hot").alias("series_id"),
        lit(START).alias("ts"),
        lit(1).alias("reading_id"),
    )
    with configured(spark, make_block_config(500)):
        timeline = Timeline.of(skewed_df)
        partition_counts_df = timeline.rows.groupBy(spark_partition_id()).count()
        segment_counts_df = timeline.reduce_stretches(
            lambda df, keys: df.groupBy(keys).count().select("count"), before=20
        )
        assert sorted(collect_series_column(timeline, "idx", "hot")) == list(
            range(6000)
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] <= 1500
        assert segment_counts_df.agg(F.max("count")).first()[0] == 520


def test_short_series_need_one_shuffle_from_readings_to_samples(spark, small_data_dir):
    labelled = with_labels(
        order_readings(spark.read.parquet(f"{small_data_dir}/host_readings.parquet"))
    )
    assert (
        _get_executed_plan(
            build_sample_vectors(mark_samples(labelled), SMALL_SETTINGS, is_sample())
        ).count("Exchange")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    plan = _get_executed_plan(
        order_finite_readings(
            spark.read.parquet(f"{small_data_dir}/host_readings.parquet")
        )
        .select("value")
        .rows
    )
    assert (
        "PushedFilters: [IsNotNull(value), GreaterThan(value,-Infinity), LessThan(value,Infinity)"
        in plan
    )
    assert "ram_pct" not in plan and "arrived_at" not in plan


@pytest.mark.parametrize("group_limit", ["1000", "2"])
def test_latest_readings_above_and_below_window_group_limit(spark, group_limit):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        latest_df = get_latest_readings(readings(spark, a=VALUES, b=[1.0]), 3)
        actual = sorted(
            (row.series_id, row.age, row.value) for row in latest_df.collect()
        )
    assert actual == [
        ("a", 0, VALUES[-1]),
        ("a", 1, VALUES[-2]),
        ("a", 2, VALUES[-3]),
        ("b", 0, 1.0),
    ]


def test_latest_readings_apply_partial_limit_before_shuffle(spark, small_data_dir):
    plan = _get_executed_plan(
        get_latest_readings(
            spark.read.parquet(f"{small_data_dir}/cpu_readings.parquet"), 338
        )
    )
    assert "338, Partial" in plan.partition("Exchange")[2]


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_per_task_stay_bounded_as_input_grows(spark):
    for num_series in (10_000, 60_000):
        sizes_df = spark.range(num_series).select(
            col("id").cast("string").alias("series_id"), lit(4_000).alias("count")
        )
        assert (
            num_series
            * 4_000
            / Timeline.unordered(readings(spark, a=VALUES), sizes_df).tasks
            <= 400_000
        )
