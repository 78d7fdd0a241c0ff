"""Autocorrelation analysis for choosing the lookback and the horizon. Lags are measured in rows, not time.

Each chunk of a series is aggregated to one row per lag within its task, so pairs of readings are never shuffled.

Cross-correlations show whether other metrics lead the primary metric.
Each chunk of a series is aggregated to pairwise moments within its task. Spark then merges those moments, so pairs of
readings are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    reverse,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    EXTRA_METRICS,
    HOST_READINGS_SCHEMA,
    PRIMARY_METRIC,
)
from earlywarn.storage import ddl_to_arrow_schema, replace_table, new_scratch_path
from earlywarn.timeline import (
    IS_OWN_ROW_COL,
    Timeline,
    order_finite_readings,
    order_readings,
)

# Maximum correlogram lags, and the 97.5th percentile of the normal distribution for their 95% confidence bands.
ACF_LAGS = 400
PACF_LAGS = 50
CONFIDENCE_Z_SCORE = 1.96

# An order's equations are treated as singular when the previous order's residual variance ratio is below this value.
SINGULARITY_TOLERANCE = 1e-12

_GROUP_KEYS = ("series_id", "metric", "lag")

# In each pair, x is the primary metric and y is the lagged metric. Sums are computed on mean-centered values.
_MOMENTS_SCHEMA = """
    series_id string, metric string, lag int, pairs bigint,
    mean_x double, mean_y double, sum_xx double, sum_yy double, sum_xy double"""


def correlograms(timeline: Timeline, max_lag: int = ACF_LAGS) -> DataFrame:
    """Compute ``n_rows`` and the ``acf`` array for each series, from lag 0 to ``min(max_lag, n_rows - 1)``.

    Series must have no missing values. All lags share one mean and denominator. Entries are null for a constant series.
    """

    def compute_lagged_products(
        key: tuple[pa.Scalar, ...], chunk: pa.Table
    ) -> pa.Table:
        chunk = chunk.sort_by("idx")
        deviations = chunk["deviation"].to_numpy()
        is_own_row = chunk[IS_OWN_ROW_COL].to_numpy()
        products = np.correlate(
            np.concatenate([np.zeros(max_lag), deviations]),
            deviations * is_own_row,
            "valid",
        )[::-1]
        lags = np.arange(max_lag + 1, dtype=np.int32)
        return pa.table(
            {
                "series_id": pa.repeat(key[0], len(lags)),
                "lag": lags,
                "rows": np.full(len(lags), is_own_row.sum()),
                "product": products,
            }
        )

    def aggregate_chunks(df: DataFrame, keys: list[str]) -> DataFrame:
        schema = "series_id string, lag int, rows bigint, product double"
        return (
            df.select(*keys, "idx", IS_OWN_ROW_COL, "deviation")
            .groupBy(*keys)
            .applyInArrow(compute_lagged_products, schema)
        )

    value = col(PRIMARY_METRIC)
    sums_df = (
        timeline.select(value)
        .with_totals(mean=avg(value), low=F.min(value), high=F.max(value))
        .select(
            when(col("low") < col("high"), value - col("mean"))
            .otherwise(0.0)
            .alias("deviation")
        )
        .reduce_stretches(aggregate_chunks, before=max_lag)
        .groupBy("series_id", "lag")
        .agg(F.sum("rows").alias("n_rows"), F.sum("product").alias("product"))
        .where(col("lag") < col("n_rows"))
        .groupBy("series_id", "n_rows")
        .agg(
            sort_array(collect_list(struct("lag", "product")))["product"].alias("sums")
        )
    )
    return sums_df.select(
        "series_id",
        "n_rows",
        transform("sums", lambda s: try_divide(s, sums_df.sums[0])).alias("acf"),
    )


def with_pacf(
    correlogram_df: DataFrame, lags: int = PACF_LAGS, adjusted: bool = True
) -> DataFrame:
    """Add the ``pacf`` array for lags 0 to ``lags``, keeping non-constant series with at least ``2 * lags`` rows.

    If ``adjusted``, each lag's sum is divided by its pair count. Otherwise all sums are divided by the series length,
    which bounds the result to [-1, 1] and is the form used in plots.
    """
    n = col("n_rows")
    correlations = F.slice("acf", 2, lags)
    if adjusted:
        correlations = transform(correlations, lambda acf, i: acf * n / (n - i - 1))
    return (
        correlogram_df.where((n >= 2 * lags) & col("acf")[0].isNotNull())
        .withColumn("pacf", correlations)
        .withColumn("pacf", array_prepend(partial_autocorrelations(col("pacf")), 1.0))
    )


def explode_lags(
    correlogram_df: DataFrame, *array_cols: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the array columns into one row per ``series_id`` and ``lag``, padding shorter arrays with nulls."""
    # The outer variant avoids Spark's empty-array check, which would evaluate the arrays a second time.
    exploded_df = correlogram_df.select(
        "series_id",
        *keep,
        posexplode_outer(arrays_zip(*array_cols)).alias("lag", "entries"),
    )
    return exploded_df.select("series_id", *keep, "lag", "entries.*")


def confidence_bands(correlogram_df: DataFrame) -> DataFrame:
    """Return the ACF, PACF and their 95% confidence bands per series and positive ``lag`` of ``with_pacf`` output.

    The ACF band uses Bartlett's formula, so it widens with the autocorrelation at all shorter lags.
    """
    exploded_df = explode_lags(correlogram_df, "acf", "pacf", keep=["n_rows"]).where(
        col("lag") > 0
    )
    prior_lags_window = (
        Window.partitionBy("series_id")
        .orderBy("lag")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sum_squares = coalesce(
        F.sum(col("acf") ** 2).over(prior_lags_window), lit(0.0)
    )
    return exploded_df.select(
        "series_id",
        "lag",
        "acf",
        (CONFIDENCE_Z_SCORE * sqrt((1 + 2 * prior_sum_squares) / col("n_rows"))).alias(
            "acf_band"
        ),
        "pacf",
        when(isnotnull("pacf"), CONFIDENCE_Z_SCORE / sqrt("n_rows")).alias("pacf_band"),
    )


def find_diagnostic_lags(
    correlogram_df: DataFrame,
    num_short_lags: int = 100,
    rows_per_day: int = 288,
    pacf_threshold: float = 0.1,
    minutes_per_row: int = 5,
) -> DataFrame:
    """Find the lags that inform the choice of lookback and horizon for each series in ``with_pacf`` output.

    ``acf_min_lag`` minimizes the ACF over the first ``num_short_lags`` lags, ``acf_day`` measures daily seasonality,
    and ``pacf_last_lag`` is the largest lag with a significant PACF. Both lags are also reported in nominal minutes.
    """
    short_lag_acf = F.slice("acf", 1, num_short_lags)
    acf_min_lag = (array_position(short_lag_acf, array_min(short_lag_acf)) - 1).cast(
        "int"
    )
    pacf_last_lag = array_max(
        transform(
            "pacf",
            lambda pacf, lag: when((lag > 0) & (F.abs(pacf) > pacf_threshold), lag),
        )
    )
    return correlogram_df.select(
        "series_id",
        "n_rows",
        acf_min_lag.alias("acf_min_lag"),
        (acf_min_lag * minutes_per_row).alias("acf_min_minutes"),
        get("acf", rows_per_day).alias("acf_day"),
        pacf_last_lag.alias("pacf_last_lag"),
        (pacf_last_lag * minutes_per_row).alias("pacf_last_minutes"),
    )


def partial_autocorrelations(correlations: Column) -> Column:
    """Compute the partial autocorrelations at lags 1 to k from an array of autocorrelations at the same lags.

    Uses the Durbin-Levinson recursion, which derives each order's Yule-Walker coefficients from the previous order's.
    Entries are null from the first singular order onward.
    """

    def make_state(
        coeffs: Column, residual_variance: Column, pacf_values: Column
    ) -> Column:
        return struct(
            coeffs.alias("weights"),
            residual_variance.alias("unexplained"),
            pacf_values.alias("found"),
        )

    def fit_next_order(state: Column, correlation: Column) -> Column:
        reversed_coeffs = reverse(state["weights"])
        terms = transform(reversed_coeffs, lambda coeff, i: coeff * correlations[i])
        predicted = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        pacf = when(
            F.abs(state["unexplained"]) > SINGULARITY_TOLERANCE,
            (correlation - predicted) / state["unexplained"],
        )

        def update_state(new_coeff: Column) -> Column:
            coeffs = zip_with(
                state["weights"],
                reversed_coeffs,
                lambda coeff, rev_coeff: coeff - new_coeff * rev_coeff,
            )
            residual_variance = state["unexplained"] * (1 - new_coeff * new_coeff)
            return make_state(
                concat(coeffs, array(new_coeff)),
                residual_variance,
                concat(state["found"], array(new_coeff)),
            )

        # Wrap the value in a single-element array so it is evaluated once rather than once per coefficient.
        return transform(array(pacf), update_state)[0]

    empty_array = array().cast("array<double>")
    return aggregate(
        correlations,
        make_state(empty_array, lit(1.0), empty_array),
        fit_next_order,
        lambda state: state["found"],
    )


def analyze_lags(timeline: Timeline, correlograms_path: str) -> DataFrame:
    """Write the ACF and PACF of each series and return its diagnostic lags. Series must have no missing values."""
    return find_diagnostic_lags(
        replace_table(with_pacf(correlograms(timeline)), correlograms_path)
    )


def lead_correlations(
    timeline: Timeline, metrics: Sequence[str] = EXTRA_METRICS, max_lag: int = 50
) -> DataFrame:
    """Compute the Pearson ``correlation`` of the primary metric with each lagged ``metric``, per series and ``lag``.

    Rows with missing values keep their position. ``pairs`` counts the pairs where both values are present, and the
    correlation is null if either variable is constant across those pairs.
    """
    schema = ddl_to_arrow_schema(_MOMENTS_SCHEMA)

    def compute_lagged_moments(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("idx")
        primary_values = np.where(
            chunk[IS_OWN_ROW_COL].to_numpy(), chunk[PRIMARY_METRIC].to_numpy(), np.nan
        )
        records = []
        for metric in metrics:
            padded = np.concatenate(
                [np.full(max_lag, np.nan), chunk[metric].to_numpy()]
            )
            for lag in range(max_lag + 1):
                moments = _pair_moments(
                    primary_values, padded[max_lag - lag :][: len(primary_values)]
                )
                records.append(
                    {
                        "series_id": key[0].as_py(),
                        "metric": metric,
                        "lag": lag,
                        **moments,
                    }
                )
        return pa.Table.from_pylist(records, schema)

    def aggregate_chunks(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).applyInArrow(compute_lagged_moments, _MOMENTS_SCHEMA)

    return _merge_moments(
        timeline.select(PRIMARY_METRIC, *metrics).reduce_stretches(
            aggregate_chunks, before=max_lag
        )
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-chunk moments into correlations by combining within-chunk and between-chunk variation."""
    pair_count = col("pairs")
    group_window = Window.partitionBy(*_GROUP_KEYS)

    def subtract_pooled_mean(mean_col: str) -> Column:
        pooled_mean = try_divide(
            F.sum(pair_count * col(mean_col)).over(group_window),
            F.sum(pair_count).over(group_window),
        )
        return col(mean_col) - pooled_mean

    def pool_sums(sum_col: str, left_delta_col: str, right_delta_col: str) -> Column:
        return F.sum(
            col(sum_col) + pair_count * col(left_delta_col) * col(right_delta_col)
        )

    def has_variance(mean_col: str, sum_col: str) -> Column:
        return (F.max(sum_col) > 0) | (F.min(mean_col) < F.max(mean_col))

    denominator = sqrt(pool_sums("sum_xx", "gap_x", "gap_x")) * sqrt(
        pool_sums("sum_yy", "gap_y", "gap_y")
    )
    correlation = try_divide(pool_sums("sum_xy", "gap_x", "gap_y"), denominator)
    both_have_variance = has_variance("mean_x", "sum_xx") & has_variance(
        "mean_y", "sum_yy"
    )
    return (
        moments_df.withColumns(
            {
                "gap_x": subtract_pooled_mean("mean_x"),
                "gap_y": subtract_pooled_mean("mean_y"),
            }
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(pair_count).alias("pairs"),
            when(both_have_variance, correlation).alias("correlation"),
        )
    )


def _pair_moments(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Compute pairwise moments, ignoring positions where either array is NaN."""
    valid_mask = ~np.isnan(x + y)
    if not valid_mask.any():
        return {"pairs": 0}
    (mean_x, x), (mean_y, y) = _mean_center(x[valid_mask]), _mean_center(y[valid_mask])
    return {
        "pairs": len(x),
        "mean_x": mean_x,
        "mean_y": mean_y,
        "sum_xx": x @ x,
        "sum_yy": y @ y,
        "sum_xy": x @ y,
    }


def _mean_center(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the centered values. Shifting by the first value makes both exact for constant input."""
    offsets = values - values[0]
    mean_offset = offsets.mean()
    return values[0] + mean_offset, offsets - mean_offset


# Predefined queries over a directory of tables


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each CPU series, for lags from zero to over a day."""
    readings_df = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return explode_lags(
        correlograms(order_finite_readings(readings_df).select("value")), "acf"
    )


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each CPU series, which controls for shorter lags."""
    readings_df = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return explode_lags(
        with_pacf(
            correlograms(order_finite_readings(readings_df).select("value"), PACF_LAGS)
        ),
        "pacf",
    )


def correlogram_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of each host's CPU series, with 95% confidence bands."""
    readings_df = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    return confidence_bands(
        with_pacf(
            correlograms(order_finite_readings(readings_df).select("value")),
            adjusted=False,
        )
    )


def lag_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag diagnostics for each CPU series to assess the one-day lookback and the horizon length."""
    readings_df = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    return analyze_lags(
        order_finite_readings(readings_df).select("value"),
        new_scratch_path(spark, "correlograms"),
    )


def leading_indicator_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each host's CPU with its memory and traffic, lagged by up to 50 readings."""
    readings_df = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    return lead_correlations(order_readings(readings_df.drop("arrived_at")))
