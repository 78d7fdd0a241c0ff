from collections import Counter

import pytest
from pyspark.sql.functions import col, mode

from earlywarn.explanations import explain_bundle
from earlywarn.inference import explain_alerts
from earlywarn.labels import with_labels
from earlywarn.models.bundles import Model, load_bundle
from earlywarn.retraining import retrain_per_series
from earlywarn.samples import is_test, mark_samples, build_sample_vectors
from earlywarn.storage import read_table
from earlywarn.timeline import order_readings
from tests.building import SMALL_SETTINGS, make_host_with_precursors, readings
from tests.test_models import trace_decision_path


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Train per-series models and return the readings, output folder and explanations.

    One host reports all metrics, one has no memory metric, and one has too few readings to train on.
    """
    host_without_memory = {
        name: make_host_with_precursors(2, 500)[name]
        for name in ("value", "network_in")
    }
    readings_df = readings(
        spark, a=make_host_with_precursors(1), b=host_without_memory, short=[1.0] * 9
    ).drop("label")
    folder = str(tmp_path_factory.mktemp("explained"))
    retrain_per_series(order_readings(readings_df), f"{folder}/bundle", SMALL_SETTINGS)
    return readings_df, folder, explain_bundle(readings_df, f"{folder}/bundle", folder)


def load_saved_models(spark, folder):
    return {
        row.model_name: Model.from_row(row)
        for row in load_bundle(spark, f"{folder}/bundle").models.collect()
    }


def get_feature_metrics(model):
    return ["value"] * 34 + [metric for metric in model.metrics[1:] for _ in range(6)]


def test_contributions_match_decision_paths_of_each_host_model(spark, fleet):
    readings_df, folder, explanations_df = fleet
    marked_series = mark_samples(
        with_labels(order_readings(readings_df), SMALL_SETTINGS.labels), SMALL_SETTINGS
    )
    samples = (
        build_sample_vectors(marked_series, SMALL_SETTINGS, is_test())
        .select("series_id", "idx", "target", "features")
        .collect()
    )
    actual = {row[:2]: row for row in explanations_df.collect()}
    models = load_saved_models(spark, folder)
    assert len(actual) == len(samples) > 200
    for series_id, idx, target, features in samples:
        model, row = models[series_id], actual[series_id, idx]
        contributions = dict.fromkeys(model.metrics, 0.0)
        feature_metrics = get_feature_metrics(model)
        for path in (trace_decision_path(tree, features) for tree in model.trees):
            for node, child in zip(path, path[1:]):
                contributions[feature_metrics[node["feature"]]] += (
                    child["weight"] - node["weight"]
                )
        assert (row.target, row.n_features, row.parts) == (
            target,
            len(features),
            pytest.approx(contributions),
        )
        assert row.base == pytest.approx(
            sum(tree["nodes"][0]["weight"] for tree in model.trees)
        )


def test_alerts_are_attributed_to_rising_memory_usage(spark, fleet):
    readings_df, folder, _ = fleet
    for alerts_df in (
        read_table(spark, f"{folder}/alerts"),
        explain_alerts(readings_df, load_bundle(spark, f"{folder}/bundle")),
    ):
        assert (
            alerts_df.where(col("series_id") == "a").agg(mode("top_metric")).first()[0]
            == "ram_pct"
        )


def test_feature_importances_equal_split_fractions_per_model(spark, fleet):
    importances = (
        read_table(spark, f"{fleet[1]}/importances").orderBy("feature_no").collect()
    )
    for name, model in load_saved_models(spark, fleet[1]).items():
        model_rows = [row for row in importances if row.model_name == name]
        split_counts = Counter(
            node["feature"]
            for tree in model.trees
            for node in tree["nodes"]
            if node["low"]
        )
        assert [row.metric for row in model_rows] == get_feature_metrics(model) and len(
            {row.feature_name for row in model_rows}
        ) == len(model_rows)
        assert [row.importance for row in model_rows] == [
            split_counts[i] / split_counts.total() for i in range(len(model_rows))
        ]


def test_missing_bundle_raises_file_not_found(fleet, tmp_path):
    with pytest.raises(FileNotFoundError):
        explain_bundle(fleet[0], f"{tmp_path}/bundle", str(tmp_path))
