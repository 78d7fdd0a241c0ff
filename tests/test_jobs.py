import csv
import logging
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from earlywarn.config import THRESHOLD_SAVES_SCHEMA
from earlywarn.inference import backtest, current_risk, recent_alerts, score_all
from earlywarn.labels import analyze_incidents
from earlywarn.models.bundles import (
    THRESHOLD_SCHEMA,
    Bundle,
    Forest,
    Model,
    load_bundle,
    save_bundle,
)
from earlywarn.retraining import (
    evaluate_files,
    retrain_drifted,
    retrain_files,
    retrain_from_log,
    retrain_per_series,
    retrain_pooled,
)
from earlywarn.samples import is_sample, mark_samples, build_sample_vectors
from earlywarn.storage import current_path, read_table, create_small_dataframe
from earlywarn.timeline import order_readings
from tests.building import (
    SMALL_SETTINGS,
    START,
    READING_INTERVAL,
    collect_series_column,
    make_host_with_precursors,
    readings,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_random_trees


def write_hosts(folder, **hosts):
    folder.mkdir()
    for name, host in hosts.items():
        timestamps = [START + i * READING_INTERVAL for i in range(len(host["value"]))]
        pd.DataFrame({"timestamp": timestamps, **host}).to_csv(
            folder / f"{name}.csv", index=False
        )
    return str(folder)


def load_saved_models(spark, path):
    return {
        row.model_name: Model.from_row(row)
        for row in load_bundle(spark, path).models.collect()
    }


def test_trains_and_serves_one_model_per_file(spark, tmp_path, caplog):
    full_host = make_host_with_precursors(1)
    noise_host = {"value": np.random.default_rng(2).uniform(size=400)}
    folder = write_hosts(
        tmp_path / "input",
        full=full_host,
        blind=noise_host,
        short={"value": [1.0] * 30},
    )
    path = f"{tmp_path}/bundle"
    with caplog.at_level(logging.WARNING):
        results = {
            row.series_id: row
            for row in retrain_files(spark, folder, path, SMALL_SETTINGS).collect()
        }

    assert results["full.csv"].roc_auc > 0.95 and results["full.csv"].recall_met
    assert (results["blind.csv"].threshold, results["blind.csv"].roc_auc) == (0.5, None)
    assert (
        results["short.csv"].train_size,
        results["short.csv"].test_size,
        results["short.csv"].tp,
    ) == (0, 1, None)
    assert "1 of 2 series are under a recall of 0.80" in caplog.text
    metric_counts = {
        name: len(model.metrics)
        for name, model in load_saved_models(spark, path).items()
    }
    assert metric_counts == {"full.csv": 3, "blind.csv": 1}
    class_report_df = spark.read.parquet(f"{current_path(spark, path)}/classes")
    assert (
        class_report_df.where(col("entry") == "1").first().recall
        == results["full.csv"].recall
    )

    live_df = readings(
        spark,
        **{"full.csv": full_host, "blind.csv": noise_host, "unknown.csv": full_host},
    ).drop("label")
    scores_df = score_all(live_df, load_bundle(spark, path), f"{tmp_path}/scores")
    assert dict(scores_df.groupBy("series_id").count().collect()) == {
        "full.csv": 877,
        "blind.csv": 377,
    }
    assert results["full.csv"].threshold in {row.score for row in scores_df.collect()}
    backtest_rows = (
        backtest(live_df, load_bundle(spark, path), f"{tmp_path}/timeline")
        .where(col("tp") > 0)
        .collect()
    )
    assert [row.series_id for row in backtest_rows] == ["full.csv"] and backtest_rows[
        0
    ].precision > 0.8


def test_retrains_only_drifted_series(spark, tmp_path):
    stable_values = make_host_with_precursors(1)["value"]
    drifted_values = make_host_with_precursors(2)["value"]
    path = f"{tmp_path}/bundle"
    thresholds_path = f"{tmp_path}/thresholds"
    retrain_per_series(
        order_readings(
            readings(spark, steady=stable_values[:450], moved=drifted_values[:450])
        ),
        path,
        SMALL_SETTINGS,
    )
    before = load_saved_models(spark, path)

    drifted_values[450:] += 0.1
    readings_df = readings(
        spark,
        steady=stable_values,
        moved=drifted_values,
        brief=[1.0, 2.0],
        unsaved=drifted_values,
    )
    threshold_saves = [
        ("steady", START + 450 * READING_INTERVAL, 0.7),
        ("moved", START + 450 * READING_INTERVAL, 0.7),
        ("brief", START, None),
    ]
    threshold_saves = create_small_dataframe(
        spark, threshold_saves, THRESHOLD_SAVES_SCHEMA
    )
    results_df = retrain_drifted(
        readings_df, threshold_saves, path, thresholds_path, SMALL_SETTINGS
    )

    actions = dict(results_df.select("series_id", "action").collect())
    assert actions == {"steady": "kept", "moved": "retrained", "brief": "too short"}
    after = load_saved_models(spark, path)
    thresholds = dict(results_df.select("series_id", "threshold").collect())
    assert (
        after.keys() == before.keys()
        and after["steady"] == before["steady"]
        and after["moved"] != before["moved"]
    )
    assert (thresholds["steady"], thresholds["brief"]) == (0.7, 0.5) and thresholds[
        "moved"
    ] != 0.7
    stored_thresholds = dict(
        read_table(spark, thresholds_path).select("series_id", "threshold").collect()
    )
    assert stored_thresholds == thresholds | {"brief": None}


def test_retrain_drifted_rejects_pooled_model(spark, tmp_path):
    pooled_model = Model(
        "pooled", ("value",), generate_random_trees(np.random.default_rng(1), 34, 1)
    )
    save_bundle(
        Bundle.of_model(spark, pooled_model, SMALL_SETTINGS), f"{tmp_path}/bundle"
    )
    threshold_saves = create_small_dataframe(
        spark, [("a", START, 0.5)], THRESHOLD_SAVES_SCHEMA
    )
    with pytest.raises(ValueError, match="must be retrained whole"):
        retrain_drifted(
            readings(spark, a=[1.0, 2.0]),
            threshold_saves,
            f"{tmp_path}/bundle",
            f"{tmp_path}/t",
            SMALL_SETTINGS,
        )


def test_partial_retrain_with_changed_features_requires_replace_all(spark, tmp_path):
    path = str(tmp_path)
    new_settings = SMALL_SETTINGS.with_features(lookback=30)
    existing_model = Model(
        "a", ("value",), generate_random_trees(np.random.default_rng(1), 34, 1)
    )
    save_bundle(
        Bundle(
            existing_model.to_table(spark),
            create_small_dataframe(spark, [], THRESHOLD_SCHEMA),
            SMALL_SETTINGS,
        ),
        path,
    )
    series = order_readings(readings(spark, b=make_host_with_precursors(1, 300)))
    with pytest.raises(ValueError, match="must be retrained whole"):
        retrain_per_series(series, path, new_settings)
    assert load_saved_models(spark, path) == {"a": existing_model}
    retrain_per_series(series, path, new_settings, replace_all=True)
    assert load_saved_models(spark, path).keys() == {"b"}


@pytest.mark.parametrize(
    "job", [retrain_pooled, partial(retrain_per_series, replace_all=True)]
)
def test_retrain_without_training_samples_keeps_current_bundle(spark, tmp_path, job):
    existing_model = Model(
        "pooled", ("value",), generate_random_trees(np.random.default_rng(1), 34, 1)
    )
    save_bundle(Bundle.of_model(spark, existing_model, SMALL_SETTINGS), str(tmp_path))
    # The longer series has one sample, which is held out.
    too_short_df = readings(
        spark,
        a={"value": [1.0] * 30, "label": [0] * 30},
        b={"value": [1.0], "label": [0]},
    )
    job(order_readings(too_short_df), str(tmp_path), SMALL_SETTINGS)
    current_bundle = load_bundle(spark, str(tmp_path))
    assert (current_bundle.version, current_bundle.models) == (1, existing_model)


def test_retrain_from_log_builds_same_samples_with_custom_column_names(spark, tmp_path):
    readings_df = readings(
        spark,
        a=make_host_with_precursors(1, 400),
        short=make_host_with_precursors(2, 10),
    )
    log_df = readings_df.toDF(
        "seq", "host.name", "value", "idx", "cpu", "memory", "ts", "down"
    )
    column_mapping = {
        "series": "host.name",
        "time": "value",
        "value": "cpu",
        "label": "down",
        "tiebreak": ["seq"],
    }
    settings = SMALL_SETTINGS.with_trees(trees=3)
    path = str(tmp_path)
    actual_df = retrain_from_log(
        log_df,
        path,
        **column_mapping,
        extra_metrics=["memory", "ts"],
        lookback=24,
        settings=settings,
    )

    columns = ["series_id", "idx", "ts", "features", "target", "split"]
    expected_df = build_sample_vectors(
        mark_samples(order_readings(readings_df), settings), settings, is_sample()
    )
    assert_same_rows(actual_df.select(columns), expected_df.select(columns))
    bundle = load_bundle(spark, path)
    actual_pdf = actual_df.toPandas()
    np.testing.assert_allclose(
        actual_pdf.score,
        Forest.of(bundle.shared_model.trees).scores(np.vstack(actual_pdf.features)),
    )
    assert (
        dict(bundle.thresholds.collect()) == {"a": actual_pdf.threshold[0]}
        and bundle.settings == settings
    )
    with pytest.raises(ValueError, match="lacks: disk"):
        retrain_from_log(log_df, path, **column_mapping, extra_metrics=["disk"])


def test_analyze_incidents_stores_readings_around_first_incident(spark, tmp_path):
    values = [float(i % 2 + 50 * (i in (150, 290))) for i in range(300)]
    incidents = analyze_incidents(
        order_readings(readings(spark, a=values, calm=[1.0] * 200)),
        str(tmp_path),
        SMALL_SETTINGS.labels,
    )
    stored_df = read_table(spark, str(tmp_path))
    assert (
        collect_series_column(incidents, "idx") == [150, 290]
        and stored_df.count() == 200
    )
    assert (
        collect_series_column(stored_df, "rel_idx") == list(range(-100, 100))
        and collect_series_column(stored_df, "value") == values[50:250]
    )


def test_fleet_report_lists_successful_series_then_average(spark, tmp_path):
    healthy_host = make_host_with_precursors(3, 200) | {"label": [0] * 200}
    report_path = f"{tmp_path}/report"
    healthy_results_df = evaluate_files(
        spark,
        write_hosts(tmp_path / "calm", calm=healthy_host),
        report_path,
        SMALL_SETTINGS,
    )
    assert [row.status for row in healthy_results_df.collect()] == [
        "No Incidents in data"
    ] and not Path(report_path).exists()

    folder = write_hosts(
        tmp_path / "input",
        b=make_host_with_precursors(1),
        a=make_host_with_precursors(2),
        calm=healthy_host,
    )
    results = {
        row.series_id: row
        for row in evaluate_files(spark, folder, report_path, SMALL_SETTINGS).collect()
    }
    assert results["AVERAGE"].roc_auc == pytest.approx(
        (results["a.csv"].roc_auc + results["b.csv"].roc_auc) / 2
    )
    assert results["AVERAGE"].roc_auc > 0.95 and results["calm.csv"].test_size is None

    part_files = sorted(Path(current_path(spark, report_path)).glob("*.csv"))
    report_rows = [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [row["series_id"] for row in report_rows] == ["a.csv", "b.csv", "AVERAGE"]
    assert (
        report_rows[0]["threshold"] == f"{results['a.csv'].threshold:.3f}"
        and report_rows[2]["threshold"] == ""
    )


def test_scoring_rejects_input_missing_required_metrics(spark):
    model = Model(
        "wide",
        ("value", "ram_pct"),
        generate_random_trees(np.random.default_rng(1), 40, 1),
    )
    with pytest.raises(ValueError, match="lacks: ram_pct"):
        current_risk(
            readings(spark, a=[1.0] * 30), Bundle.of_model(spark, model, SMALL_SETTINGS)
        )


@pytest.mark.parametrize("scope", ["history", "window"])
def test_recent_scoring_matches_full_history_scoring(spark, tmp_path, scope):
    model = Model(
        "cpu",
        ("value",),
        generate_random_trees(np.random.default_rng(2), 34, 0.1, count=40),
    )
    bundle = Bundle.of_model(
        spark, model, SMALL_SETTINGS.with_features(ema_scope=scope)
    )
    readings_df = readings(spark, a=np.random.default_rng(3).uniform(0, 0.04, 200))
    history = score_all(readings_df, bundle, str(tmp_path)).orderBy("idx").collect()
    assert current_risk(readings_df, bundle).first().score == history[-1].score

    run = recent_alerts(readings_df, bundle)
    warnings = [row.score >= 0.5 for row in history[-74:]]
    assert run.scored_count == 74
    assert (
        run.alert_count
        == run.alerts.count()
        == sum(all(warnings[i - 2 : i + 1]) for i in range(2, 74))
    )
