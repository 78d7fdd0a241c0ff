import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from earlywarn.evaluation import (
    approx_fleet_calibration,
    calibrate,
    class_report,
    estimate_calibration,
    roc_points,
    sweep_thresholds_from_df,
    with_rates,
    youden_index,
)
from earlywarn.results_sql import SCORED_SAMPLES
from tests.building import readings
from tests.comparing import run_sql

WORKED_EXAMPLE = {
    "score": [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "target": [1, 1, 0, 1, 0, 1, 0, 0],
}


def compute_pairwise_auc(scores, targets):
    score_diffs = scores[targets == 1][:, None] - scores[targets == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def youden_j(scores, targets, threshold):
    tpr, fpr = (
        Fraction(
            int((scores[targets == c] >= threshold).sum()), int((targets == c).sum())
        )
        for c in (1, 0)
    )
    return tpr - fpr


def assert_close_estimate(estimate, scores, targets):
    assert (estimate.positives, estimate.negatives) == (
        targets.sum(),
        len(targets) - targets.sum(),
    )
    assert estimate.roc_auc == pytest.approx(
        compute_pairwise_auc(scores, targets), abs=0.0012
    )
    best_j = max(
        youden_j(scores, targets, score) for score in set(scores[targets == 1])
    )
    assert youden_j(scores, targets, estimate.threshold) >= best_j - 0.0024


def test_calibration_matches_hand_computed_values(spark):
    scored_df = readings(
        spark,
        tie=WORKED_EXAMPLE,
        blind={"score": [0.7] * 4, "target": [0, 1, 0, 1]},
        backwards={"score": [0.9, 0.1], "target": [0, 1]},
        calm={"score": [0.2, 0.5, 0.9], "target": [0, 0, 0]},
    )
    calibration_df = calibrate(sweep_thresholds_from_df(scored_df)).select(
        "series_id", "threshold", "roc_auc", "tp", "fp", "fallback"
    )
    assert {series_id: rest for series_id, *rest in calibration_df.collect()} == {
        "tie": [0.6, 0.78125, 3, 1, False],
        "blind": [math.inf, 0.5, 0, 0, False],
        "backwards": [math.inf, 0.0, 0, 0, False],
        "calm": [0.5, None, 0, 2, True],
    }


def test_calibration_matches_brute_force_threshold_search(spark, any_layout):
    rng, fleet = np.random.default_rng(4), {}
    for name, size in (("a", 300), ("b", 60), ("c", 6)):
        targets = np.arange(size) % 3 // 2
        fleet[name] = {
            "score": (rng.random(size) + 0.3 * targets).round(2),
            "target": targets,
        }
    for row in calibrate(sweep_thresholds_from_df(readings(spark, **fleet))).collect():
        scores, targets = fleet[row.series_id].values()
        assert row.roc_auc == pytest.approx(compute_pairwise_auc(scores, targets))
        assert row.threshold == max(
            [*scores, math.inf],
            key=lambda score: (youden_j(scores, targets, score), score),
        )


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    points = (
        roc_points(sweep_thresholds_from_df(readings(spark, a=WORKED_EXAMPLE)))
        .select("threshold", "tp", "fp")
        .collect()
    )
    expected = [
        (math.inf, 0, 0),
        (0.9, 1, 0),
        (0.8, 2, 1),
        (0.6, 3, 1),
        (0.4, 3, 2),
        (0.3, 4, 2),
        (0.1, 4, 4),
    ]
    assert sorted(map(tuple, points), reverse=True) == expected


def test_youden_index_is_exact_for_trillions_of_samples(spark):
    trillion = 10**12
    counts_df = spark.createDataFrame(
        [(trillion + 1, trillion, 3 * trillion, 3 * trillion)],
        ["tp", "fp", "positives", "negatives"],
    )
    assert counts_df.select(youden_index()).first()[0] == 3 * 10**12


def test_rates_and_class_report(spark):
    rows = [("busy", 368, 17, 13, 350), ("calm", 0, 0, 0, 9)]
    confusion_df = spark.createDataFrame(rows, ["series_id", "tp", "fp", "fn", "tn"])
    busy_row, calm_row = with_rates(confusion_df).orderBy("series_id").collect()
    assert [busy_row.precision, busy_row.recall, busy_row.fpr] == pytest.approx(
        [0.956, 0.966, 0.046], abs=5e-4
    ) and busy_row.recall_met
    assert (calm_row.precision, calm_row.recall, calm_row.f1, calm_row.recall_met) == (
        0,
        0,
        0,
        False,
    )
    report = (
        class_report(confusion_df)
        .where(col("series_id") == "calm")
        .select("entry", "f1")
        .collect()
    )
    assert dict(report) == {"0": 1, "accuracy": 1, "macro avg": 1, "weighted avg": 1}


def test_calibration_estimate_handles_near_zero_and_tied_scores(spark):
    rng = np.random.default_rng(5)
    targets = (rng.random(30_000) < 0.02).astype(int)
    scores = np.where(
        rng.random(30_000) < 0.33, 1e-9, 1e-9 * np.exp(rng.normal(targets, 1))
    )
    estimate = estimate_calibration(
        readings(spark, a={"score": scores, "target": targets})
    ).first()
    assert_close_estimate(estimate, scores, targets)


def test_approx_fleet_calibration(spark, odd_dir, empty_dir):
    scored_samples = run_sql(f"FROM {SCORED_SAMPLES}", odd_dir)
    (estimate,) = approx_fleet_calibration(spark, odd_dir).collect()
    assert_close_estimate(
        estimate,
        scored_samples["score"].to_numpy(),
        scored_samples["target"].to_numpy(),
    )
    assert list(map(tuple, approx_fleet_calibration(spark, empty_dir).collect())) == [
        (0, 0, None, 0.5)
    ]
