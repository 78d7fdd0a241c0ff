"""Tests for stored timelines. Pooled model training scans the readings many times and must not shuffle on each pass."""

import pytest
from pyspark.sql.functions import isnotnull
from earlywarn.features import with_primary_features
from earlywarn.samples import mark_samples
from earlywarn.timeline import order_readings
from tests.building import SMALL_SETTINGS, make_host_with_precursors, readings
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def hosts(spark):
    return readings(
        spark, a=make_host_with_precursors(0, 600), b=make_host_with_precursors(1, 600)
    )


def count_shuffles(timeline):
    feature_timeline = with_primary_features(timeline, SMALL_SETTINGS.features)
    return (
        feature_timeline.rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
    )


def test_stored_timeline_preserves_rows_and_drops_table_on_exit(
    spark, hosts, any_layout
):
    timeline = mark_samples(order_readings(hosts), SMALL_SETTINGS)
    tables_before = spark.catalog.listTables()
    with timeline.stored() as stored_timeline:
        assert_same_rows(stored_timeline.rows, timeline.rows)
        assert stored_timeline.rows.where(isnotnull("split")).count() > 0
    assert spark.catalog.listTables() == tables_before
