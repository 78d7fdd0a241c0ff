import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlywarn.correlation import (
    correlogram_bands,
    correlograms,
    lag_diagnostics,
    partial_autocorrelation,
    with_pacf,
)
from earlywarn.profiles import approx_daily_percentiles, compute_drift_since_training
from earlywarn.results_sql import finite_readings
from earlywarn.timeline import order_readings
from tests.building import READING_INTERVAL, readings
from tests.comparing import run_sql


def load_non_constant_series(table, folder):
    rows = run_sql(
        f"SELECT series_id, list(value ORDER BY idx) AS v FROM {finite_readings(table)} GROUP BY 1",
        folder,
    )
    series = {row["series_id"]: np.array(row["v"]) for row in rows.to_pylist()}
    return {
        series_id: values
        for series_id, values in series.items()
        if len(values) >= 100 and np.ptp(values)
    }


def compute_lagged_product_sums(values, max_lag):
    centred = values - values.mean()
    return np.array(
        [
            centred[lag:] @ centred[: len(values) - lag]
            for lag in range(min(max_lag + 1, len(values)))
        ]
    )


def solve_pacf(covariances):
    def solve_last_coefficient(order):
        toeplitz_matrix = covariances[
            np.abs(np.subtract.outer(range(order), range(order)))
        ]
        return np.linalg.solve(toeplitz_matrix, covariances[1 : order + 1])[-1]

    return np.array([1.0, *map(solve_last_coefficient, range(1, len(covariances)))])


def compute_adjusted_pacf(values):
    return solve_pacf(
        compute_lagged_product_sums(values, 50) / (len(values) - np.arange(51))
    )


def collect_by_series(df):
    return dict(list(df.toPandas().sort_values("lag").groupby("series_id")))


def test_correlograms_match_hand_computed_values(spark, any_layout):
    digits = np.array([3.0, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8])
    series = order_readings(
        readings(spark, a=digits, moved=1e9 + 1000 * digits, flat=[0.1] * 12)
    )
    actual = with_pacf(correlograms(series), lags=4).collect()
    assert sorted(row.series_id for row in actual) == ["a", "moved"]
    for row in actual:
        assert len(row.acf) == 12
        assert row.acf[:5] == pytest.approx(
            [1, -0.077044, -0.088050, 0.273585, -0.317610], abs=1e-6
        )
        assert row.pacf == pytest.approx(
            [1, -0.084048, -0.113526, 0.352348, -0.507614], abs=1e-6
        )


def test_pacf_is_null_once_equations_become_singular(spark):
    (row,) = with_pacf(
        correlograms(order_readings(readings(spark, a=[0.1, 0.7] * 60)))
    ).collect()
    assert row.pacf[:2] == pytest.approx([1, -1]) and row.pacf[2:] == [None] * 49


def test_pacf_matches_direct_yule_walker_solution(spark, odd_dir):
    expected = load_non_constant_series("cpu_readings", odd_dir)
    actual = collect_by_series(partial_autocorrelation(spark, odd_dir))
    assert actual.keys() == expected.keys()
    for series_id, values in expected.items():
        np.testing.assert_allclose(
            actual[series_id].pacf, compute_adjusted_pacf(values), atol=1e-8
        )


def test_correlogram_bands(spark, odd_dir):
    expected = load_non_constant_series("host_readings", odd_dir)
    actual = collect_by_series(correlogram_bands(spark, odd_dir))
    assert actual.keys() == expected.keys()
    for series_id, values in expected.items():
        series_pdf, sums, n = (
            actual[series_id],
            compute_lagged_product_sums(values, 400),
            len(values),
        )
        acf, nan_padding = sums / sums[0], [np.nan] * (len(sums) - 51)
        assert list(series_pdf.lag) == list(range(1, len(sums)))
        np.testing.assert_allclose(series_pdf.acf, acf[1:], atol=1e-9)
        bands = [
            1.96 * math.sqrt((1 + 2 * sum(acf[1:lag] ** 2)) / n)
            for lag in series_pdf.lag
        ]
        np.testing.assert_allclose(series_pdf.acf_band, bands)
        np.testing.assert_allclose(
            series_pdf.pacf, [*solve_pacf(sums[:51])[1:], *nan_padding], atol=1e-8
        )
        np.testing.assert_allclose(
            series_pdf.pacf_band, [1.96 / math.sqrt(n)] * 50 + nan_padding
        )


def test_lag_diagnostics(spark, odd_dir):
    expected = load_non_constant_series("cpu_readings", odd_dir)
    actual = lag_diagnostics(spark, odd_dir).collect()
    assert {row.series_id for row in actual} == expected.keys()
    for row in actual:
        values = expected[row.series_id]
        sums = compute_lagged_product_sums(values, 288)
        pacf_last_lag = np.flatnonzero(np.abs(compute_adjusted_pacf(values)) > 0.1)[-1]
        acf_min_lag = sums[:100].argmin()
        assert (row.n_rows, row.acf_min_lag, row.acf_min_minutes) == (
            len(values),
            acf_min_lag,
            5 * acf_min_lag,
        )
        assert row.acf_day == (
            pytest.approx(sums[288] / sums[0]) if len(values) > 288 else None
        )
        assert (row.pacf_last_lag, row.pacf_last_minutes) == (
            (pacf_last_lag, 5 * pacf_last_lag) if pacf_last_lag else (None, None)
        )


def test_daily_percentile_rank_error_is_within_one_percent(spark, odd_dir):
    daily_values = run_sql(
        """SELECT grouping(series_id) = 1 AS is_total, coalesce(series_id, 'TOTAL') AS name, ts::DATE AS day,
                  list(value ORDER BY value) AS ascending
           FROM cpu_readings WHERE isfinite(value) GROUP BY day, ROLLUP (series_id)""",
        odd_dir,
    )
    expected = {
        (row["is_total"], row["name"], row["day"]): row["ascending"]
        for row in daily_values.to_pylist()
    }
    actual = approx_daily_percentiles(spark, odd_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        sorted_values, n = expected[row[:3]], row.n_rows
        assert n == len(sorted_values)
        for estimate, fraction in ((row.q75, 0.75), (row.q90, 0.90), (row.q95, 0.95)):
            min_rank = max(math.floor((fraction - 0.01) * n), 1)
            max_rank = min(math.ceil((fraction + 0.01) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_distance_equal_to_threshold_is_not_drift(spark, any_layout):
    # The distance 7/12 - 1/3 is exactly 0.25, but floating-point rounding makes it slightly larger.
    baseline = [0.0] * 7 + [1.0] * 5
    recent = [0.0, 1.0, 1.0]
    readings_df = readings(
        spark,
        edge=baseline + recent,
        beyond=baseline + recent + [1.0],
        no_recent=baseline,
    )
    training_times_df = readings_df.groupBy("series_id").agg(
        (F.min("ts") + 11 * READING_INTERVAL).alias("trained_at")
    )
    actual = {
        row.series_id: row
        for row in compute_drift_since_training(
            readings_df, training_times_df
        ).collect()
    }
    assert {series_id: row.drifted for series_id, row in actual.items()} == {
        "edge": False,
        "beyond": True,
    }
    assert actual["edge"].distance == pytest.approx(0.25)
