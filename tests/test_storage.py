from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, make_dt_interval, when

from earlywarn import storage
from earlywarn.config import CPU_READINGS_SCHEMA, LabelRule
from earlywarn.labels import with_labels
from earlywarn.scaling import BROADCAST_ROWS
from earlywarn.storage import (
    PartitionedTable,
    current_path,
    current_version,
    next_version,
    publishing,
    read_table,
    replace_table,
    new_scratch_path,
    get_shared_folder,
    create_small_dataframe,
)
from earlywarn.timeline import order_readings
from earlywarn.upkeep import merge_deliveries, refresh_labels, upsert_threshold_table
from tests.building import START, configured, readings
from tests.comparing import assert_same_rows

DAY = timedelta(days=1)


def test_scratch_and_checkpoint_paths_are_under_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert (
        shared_folder in new_scratch_path(spark, "anything")
        and shared_folder in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, table_path)
    replace_table(spark.range(3), table_path)
    with pytest.raises(InterruptedError), next_version(
        spark, table_path
    ) as staging_dir:
        spark.range(9).write.mode("append").parquet(staging_dir)
        raise InterruptedError
    assert read_table(spark, table_path).count() == 3
    assert replace_table(spark.range(5), table_path).count() == 5


def test_publishing_never_overwrites(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path / "taken")
    ) as staging_dir:
        Path(staging_dir, "new").touch()
    assert not list((tmp_path / "taken").iterdir())


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), "id bigint", col("id") % 2)

    open_table().replace(spark.range(1))
    table = open_table()
    table.replace(spark.range(2))
    for row_id in range(2, 12, 2):
        table.replace(spark.range(row_id, row_id + 1))
    assert storage.list_versions(spark, str(tmp_path)) == [1, 2, 5, 6, 7]
    assert sorted(read_table(spark, str(tmp_path)).collect()) == [(1,), (10,)]
    table.replace(spark.range(0), emptied=[1])
    assert table.read().collect() == [(10,)]


def test_merge_is_resumable_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    history_path = str(tmp_path / "history")
    rows = [
        (1, "a", START, 1.0, START),
        (2, "a", START + DAY, 2.0, START + DAY),
        (3, "a", START + DAY, 3.0, START + DAY),
        (0, "a", START, float("nan"), START + 2 * DAY),
    ]
    deliveries_df = create_small_dataframe(spark, rows + rows[:1], CPU_READINGS_SCHEMA)
    merge_deliveries(deliveries_df.where(col("reading_id").isin(1, 2)), history_path)
    for _ in range(2):
        merged_df = merge_deliveries(deliveries_df, history_path)
        assert dict(merged_df.select("reading_id", "value").collect()) == {
            0: None,
            3: 3.0,
        }
        assert current_version(spark, history_path) == 4
    assert storage.list_children(spark, current_path(spark, history_path), "part=") == [
        f"part={START.date()}"
    ]

    replayed_df = merge_deliveries(
        create_small_dataframe(spark, rows[:1], CPU_READINGS_SCHEMA), history_path
    )
    assert_same_rows(replayed_df, merged_df)


def test_refresh_updates_existing_labels_and_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "labels")
    rule = LabelRule(window=20, incidents_wanted=1)
    readings_df = readings(spark, a=[0.0] * 9 + [1.0] + [0.0] * 690 + [9.0])
    is_new = col("reading_id") >= 700
    initial_df = refresh_labels(readings_df.where(~is_new), table_path, rule)
    assert [
        row.reading_id for row in initial_df.where(col("label") == 1).collect()
    ] == [9]

    refreshed_df = refresh_labels(readings_df.where(is_new), table_path, rule)
    changes = (
        refreshed_df.where(col("version") == 2)
        .select("reading_id", "label", "action")
        .collect()
    )
    assert sorted(map(tuple, changes)) == [(9, 0, "updated"), (700, 1, "inserted")]
    assert [
        version
        for _, version in sorted(
            storage.get_partition_versions(spark, table_path).items()
        )
    ] == [2, 1, 1, 2]
    assert_same_rows(refresh_labels(readings_df, table_path, rule), refreshed_df)
    assert storage.list_versions(spark, table_path) == [1, 2]
    with pytest.raises(ValueError, match="window=20"):
        refresh_labels(readings_df, table_path)


def test_incremental_label_refresh_matches_full_recompute(spark, tmp_path):
    rng = np.random.default_rng(5)
    rule = LabelRule(window=30)
    series = {
        name: [*rng.standard_t(5, 150), None, *rng.standard_t(5, 150)] for name in "abc"
    }
    # Use twelve readings per day so that a window spans several days.
    readings_df = readings(spark, **series).withColumn(
        "ts", col("ts") + make_dt_interval(mins=115 * col("reading_id"))
    )
    reading_id = col("reading_id")
    batch_col = (
        when(reading_id.isin(0, 100, 420), 2)
        .when(reading_id.between(280, 340) | (reading_id > 601), 1)
        .otherwise(0)
    )
    for batch_id in range(3):
        stored_df = refresh_labels(
            readings_df.where(batch_col == batch_id), str(tmp_path), rule
        )
    columns = ["reading_id", "z", "label"]
    assert_same_rows(
        stored_df.select(columns),
        with_labels(order_readings(readings_df), rule).rows.select(columns),
    )


def test_upsert_keeps_latest_row_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, turn int", floor(col("id") / 3)
    )
    for i in range(6):
        table.upsert(spark.range(i, i + 2).withColumn("turn", lit(i)), ["id"])
    table.upsert(table.read().limit(0), ["id"])
    assert dict(read_table(spark, str(tmp_path)).collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }
    assert storage.get_partition_versions(spark, str(tmp_path)) == {
        "0": 3,
        "1": 6,
        "2": 6,
    }


def test_threshold_upsert_merges_into_existing_table(spark, tmp_path):
    def make_thresholds_df(**thresholds):
        return create_small_dataframe(
            spark, thresholds.items(), "series_id string, threshold double"
        )

    path = str(tmp_path / "thresholds")
    upsert_threshold_table(
        make_thresholds_df(a=0.2), path, start_from=make_thresholds_df(a=0.1, b=None)
    )
    stored_df = upsert_threshold_table(
        make_thresholds_df(c=0.3), path, start_from=make_thresholds_df(ignored=0.9)
    )
    assert {
        row.series_id: (row.threshold, row.action) for row in stored_df.collect()
    } == {
        "a": (0.2, "kept"),
        "b": (None, "kept"),
        "c": (0.3, "inserted"),
    }


@pytest.mark.parametrize("broadcast_rows", [0, 2, 1_000])
def test_late_readings_are_merged_without_sorting_existing_partition(
    spark, tmp_path, monkeypatch, capsys, broadcast_rows
):
    original_replace = storage.PartitionedTable.replace
    monkeypatch.setattr(
        storage.PartitionedTable,
        "replace",
        lambda table, df: (df.explain(), original_replace(table, df)),
    )
    initial_rows = [
        (reading_id, series_id, START, 1.0, START)
        for reading_id, series_id in enumerate(["a", "b", None])
    ]
    late_rows = [(3, "a", START, 2.0, START + DAY), (4, None, START, 3.0, START + DAY)]
    new_rows = [
        (reading_id, series_id, START + DAY, 4.0, START + DAY)
        for reading_id, series_id in enumerate("abc", 5)
    ]
    with configured(spark, {BROADCAST_ROWS.setting: str(broadcast_rows)}):
        merged_df = merge_deliveries(
            create_small_dataframe(
                spark, initial_rows + late_rows + new_rows, CPU_READINGS_SCHEMA
            ),
            str(tmp_path),
        )
    assert sorted(row.reading_id for row in merged_df.collect()) == [1, 3, 4, 5, 6, 7]
    assert "Window" not in capsys.readouterr().out
