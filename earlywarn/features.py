"""Feature engineering shared by training, batch scoring and streaming, to prevent training/serving skew.

A feature vector holds the primary metric's raw lookback, oldest first; then its ten ``PRIMARY_FEATURES``; then the six
``EXTRA_FEATURES`` of each extra metric. All operators expect series without missing values in the metrics they use.

Spark has no efficient built-ins for sliding percentiles and moving averages. It sorts the series, splits them into
bounded segments and shuffles one narrow row per reading; the wide windows are materialized only inside the task, a few
hundred at a time. A window's result depends only on its own values, so block and batch boundaries cannot affect it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    var_samp,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlywarn.config import (
    ALL_METRICS,
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    EPSILON,
    EXTRA_METRICS,
    HOST_READINGS_SCHEMA,
    PRIMARY_METRIC,
    SERVING,
    FeatureSpec,
    get_metric_columns,
)
from earlywarn.timeline import (
    IS_OWN_ROW_COL,
    ExponentialDecaySum,
    Timeline,
    order_finite_readings,
)

# The engineered features, in the order that stored models index them.
PRIMARY_FEATURES = (
    "w_mean",
    "w_std",
    "w_min",
    "w_max",
    "w_p95",
    "velocity",
    "ratio",
    "hour_of_day",
    "ema_divergence",
    "rolling_var",
)
EXTRA_FEATURES = (
    "w_mean",
    "w_std",
    "velocity",
    "ratio",
    "ema_divergence",
    "rolling_var",
)

UPPER_QUANTILES = {"q75": 0.75, "q90": 0.90, "q95": 0.95}

# Windows per NumPy call: enough to amortize the call overhead, few enough to fit in the CPU cache.
CHUNK_ROWS = 384

# Rows per Arrow batch returned to Spark.
BATCH_ROWS = 16 * CHUNK_ROWS


class SeriesSegment:
    """Consecutive rows of one series, as NumPy columns."""

    def __init__(self, rows: pa.Table, sums: Mapping[str, ExponentialDecaySum]) -> None:
        enable_allocator_reuse()
        self.rows = rows.sort_by("idx")
        self._columns: dict[str, np.ndarray] = {}
        for name, (metric, decay) in sums.items():
            decayed_sum = _resume_decayed_sum(
                self.rows[name].to_numpy(), self[metric], decay
            )
            self.rows = self.rows.drop_columns(name).append_column(
                name, pa.array(decayed_sum)
            )

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._columns:
            self._columns[name] = self.rows[name].to_numpy()
        return self._columns[name]


@dataclass(frozen=True)
class AnchorRows:
    """Selected rows of a segment (anchors), each with access to its trailing window."""

    stretch: SeriesSegment
    places: np.ndarray

    def at(self, name: str) -> np.ndarray:
        """Return a column's value at each anchor."""
        return self.stretch[name][self.places]

    def windows(self, name: str, width: int) -> np.ndarray:
        """Return one matrix row per anchor: the ``width`` values ending at it, NaN-padded before the series starts."""
        values = self.stretch[name]
        starts = self.places - (width - 1)
        if starts[0] < 0:
            values = np.concatenate([np.full(-starts[0], np.nan), values])
            starts = starts - starts[0]
        return sliding_window_view(values, width)[starts]


ComputeFn = Callable[[AnchorRows], Mapping[str, np.ndarray]]


def with_lookback(
    timeline: Timeline,
    compute: ComputeFn,
    schema: str,
    *,
    before: int,
    where: Column,
    sums: Mapping[str, ExponentialDecaySum] | None = None,
) -> Timeline:
    """Add the columns of ``schema``, computed for rows matching ``where`` and null elsewhere.

    ``compute`` may read ``before`` preceding rows. It returns one vector per column, or a matrix for arrays and bytes.
    It can read ``sums`` as columns. Sums that are already timeline columns are returned with their values filled in.
    """
    sums = sums or {}

    def apply_to_segments(rows: DataFrame, keys: list[str]) -> DataFrame:
        output_schema = _extended_schema(
            rows, schema, without=sums.keys() - timeline.columns
        )
        arrow_schema = to_arrow_schema(output_schema)

        def process_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compute_segment_batches(
                SeriesSegment(pa.Table.from_batches(batches), sums),
                compute,
                arrow_schema,
            )

        return rows.groupBy(*keys).applyInArrow(process_segment, output_schema)

    return _prepare_lookback(timeline, where, sums).map_stretches(
        apply_to_segments, before
    )


def with_lookback_per_series(
    timeline: Timeline,
    per_series_df: DataFrame,
    compute_factory: Callable[[pa.Table], ComputeFn],
    schema: str,
    *,
    before: int,
    where: Column,
    sums: Mapping[str, ExponentialDecaySum],
) -> Timeline:
    """Like ``with_lookback``, but build each series' compute function from its row in ``per_series_df``.

    That row is shuffled once per segment, not once per reading, so it may be large. Series without one get nulls.
    """

    def apply_to_segments(
        rows: DataFrame, replicated_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        output_schema = _extended_schema(
            rows, schema, without=sums.keys() - timeline.columns
        )
        arrow_schema = to_arrow_schema(output_schema)

        def process_segment(segment: pa.Table, series_row: pa.Table) -> pa.Table:
            if not segment.num_rows:
                return arrow_schema.empty_table()
            compute = compute_factory(series_row) if series_row.num_rows else None
            return pa.Table.from_batches(
                _compute_segment_batches(
                    SeriesSegment(segment, sums), compute, arrow_schema
                )
            )

        # Both sides may share lineage, so rename the keys to avoid ambiguous column references.
        key_aliases = {key: f"copy_{key}" for key in keys}
        grouped_replicas = replicated_df.withColumnsRenamed(key_aliases).groupBy(
            *key_aliases.values()
        )
        return (
            rows.groupBy(*keys)
            .cogroup(grouped_replicas)
            .applyInArrow(process_segment, output_schema)
        )

    return _prepare_lookback(timeline, where, sums).cogroup_stretches(
        per_series_df, apply_to_segments, before
    )


def has_lookback(width: int) -> Column:
    """Return a predicate for rows that end a full window."""
    return col("idx") >= width - 1


def _prepare_lookback(
    timeline: Timeline, where: Column, sums: Mapping[str, ExponentialDecaySum]
) -> Timeline:
    return timeline.seed_fading_sums(sums).with_columns(
        _wanted=coalesce(where, lit(False))
    )


def _extended_schema(rows: DataFrame, added_ddl: str, without: set[str]) -> StructType:
    retained_fields = [
        field for field in rows.schema if field.name not in {"_wanted", *without}
    ]
    return StructType([*retained_fields, *StructType.fromDDL(added_ddl)]).toNullable()


def _compute_segment_batches(
    segment: SeriesSegment, compute: ComputeFn | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    anchor_mask = segment["_wanted"] & segment[IS_OWN_ROW_COL] & (compute is not None)
    yield from _append_computed_columns(segment.rows.filter(~anchor_mask), {}, schema)
    for indices in _chunk_indices(np.flatnonzero(anchor_mask), BATCH_ROWS):
        chunks = [
            compute(AnchorRows(segment, chunk))
            for chunk in _chunk_indices(indices, CHUNK_ROWS)
        ]
        computed = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        yield from _append_computed_columns(
            segment.rows.take(indices), computed, schema
        )


def _chunk_indices(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))


def _append_computed_columns(
    rows: pa.Table, computed: Mapping[str, np.ndarray], schema: pa.Schema
) -> list[pa.RecordBatch]:
    arrays = dict(zip(rows.column_names, rows.columns)) | {
        name: _to_arrow(values) for name, values in computed.items()
    }
    columns = [
        (
            arrays[field.name]
            if field.name in arrays
            else pa.nulls(rows.num_rows, field.type)
        )
        for field in schema
    ]
    return pa.Table.from_arrays(columns, schema=schema).to_batches()


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    if values.dtype == np.uint8:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
        return pa.Array.from_buffers(pa.binary(), len(values), buffers)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _resume_decayed_sum(
    seeds: np.ndarray, values: np.ndarray, decay: float
) -> np.ndarray:
    """Compute an exponentially decayed sum from its last seed onward, or from the first row if it has no seed."""
    seed_indices = np.flatnonzero(~np.isnan(seeds))
    start = seed_indices[-1] if seed_indices.size else 0
    terms = pd.Series(np.where(np.isnan(seeds), values, seeds)[start:])
    return np.concatenate([seeds[:start], terms.ewm(alpha=1 - decay).sum()])


def compute_decayed_sum(before: float, values: np.ndarray, decay: float) -> np.ndarray:
    """Return the exponentially decayed sum at each value, starting from ``before``, the sum on the preceding row."""
    return (
        pd.Series(np.concatenate([[before], values]))
        .ewm(alpha=1 - decay)
        .sum()
        .to_numpy()[1:]
    )


def primary_computation(spec: FeatureSpec) -> tuple[ComputeFn, str]:
    """Return the compute function and schema for the ``PRIMARY_FEATURES``."""
    schema = ", ".join(
        f"{name} {'int' if name == 'hour_of_day' else 'double'}"
        for name in PRIMARY_FEATURES
    )
    return (
        lambda anchors: compute_metric_features(anchors, PRIMARY_METRIC, spec),
        schema,
    )


def extra_computation(
    metrics: Sequence[str], spec: FeatureSpec
) -> tuple[ComputeFn, str]:
    """Return the compute function and schema for the ``EXTRA_FEATURES`` of each metric."""

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        features = {
            metric: compute_metric_features(anchors, metric, spec) for metric in metrics
        }
        return {
            f"{metric}_{name}": features[metric][name]
            for metric in metrics
            for name in EXTRA_FEATURES
        }

    return compute, ", ".join(
        f"{metric}_{name} double" for metric in metrics for name in EXTRA_FEATURES
    )


def with_primary_features(
    timeline: Timeline,
    spec: FeatureSpec = DEFAULTS.features,
    where: Column | None = None,
) -> Timeline:
    """Add the ``PRIMARY_FEATURES`` as columns; null until the lookback is full."""
    return with_derived_columns(
        timeline, *primary_computation(spec), [PRIMARY_METRIC], spec, where
    )


def with_extra_features(
    timeline: Timeline,
    metrics: Sequence[str] = EXTRA_METRICS,
    spec: FeatureSpec = DEFAULTS.features,
    where: Column | None = None,
) -> Timeline:
    """Add the ``EXTRA_FEATURES`` of each metric, as columns like ``ram_pct_velocity``."""
    return with_derived_columns(
        timeline, *extra_computation(metrics, spec), metrics, spec, where
    )


def unpivot_metric_features(
    rows: DataFrame, metrics: Sequence[str] = EXTRA_METRICS
) -> DataFrame:
    """Unpivot the columns of ``with_extra_features`` into one row per ``series_id``, ``idx`` and ``metric``."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            *(col(f"{metric}_{name}").alias(name) for name in EXTRA_FEATURES),
        )
        for metric in metrics
    ]
    return rows.select("series_id", "idx", inline(array(*metric_structs)))


def with_feature_vectors(
    timeline: Timeline,
    spec: FeatureSpec = DEFAULTS.features,
    where: Column | None = None,
) -> Timeline:
    """Add the full vector as ``features``. A metric that is null throughout a series is omitted from its vectors."""
    metrics = get_metric_columns(timeline.columns)

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        available_metrics = [
            metric for metric in metrics if not np.isnan(anchors.at(metric)[0])
        ]
        return {"features": feature_matrix(anchors, available_metrics, spec)}

    return with_derived_columns(
        timeline, compute, "features array<double>", metrics, spec, where
    )


def with_raw_lookback(
    timeline: Timeline, width: int = DEFAULTS.features.lookback
) -> Timeline:
    """Add ``lookback``: the last ``width`` values, oldest first; null until the window is full."""

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        return {"lookback": anchors.windows(PRIMARY_METRIC, width)}

    return with_lookback(
        timeline,
        compute,
        "lookback array<double>",
        before=width - 1,
        where=has_lookback(width),
    )


def with_derived_columns(
    timeline: Timeline,
    compute: ComputeFn,
    schema: str,
    metrics: Sequence[str],
    spec: FeatureSpec,
    where: Column | None,
) -> Timeline:
    """Add columns that ``compute`` derives from the features of ``metrics``, on rows with a full lookback."""
    return with_lookback(
        timeline,
        compute,
        schema,
        before=required_preceding_rows(spec),
        where=is_anchor(spec, where),
        sums=history_sums(metrics, spec),
    )


def summarize_anchors(
    timeline: Timeline,
    summarize: Callable[[AnchorRows], pa.Table],
    schema: str,
    metrics: Sequence[str],
    spec: FeatureSpec,
    where: Column,
) -> DataFrame:
    """Return the output of ``summarize`` for each segment's anchors, selected as in ``with_derived_columns``."""
    sums = history_sums(metrics, spec)
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_segment(rows: pa.Table) -> pa.Table:
        if not (rows["_wanted"].to_numpy() & rows[IS_OWN_ROW_COL].to_numpy()).any():
            return empty_table
        segment = SeriesSegment(rows, sums)
        return summarize(
            AnchorRows(
                segment, np.flatnonzero(segment["_wanted"] & segment[IS_OWN_ROW_COL])
            )
        )

    def apply_to_segments(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).applyInArrow(process_segment, schema)

    return _prepare_lookback(timeline, is_anchor(spec, where), sums).reduce_stretches(
        apply_to_segments, required_preceding_rows(spec)
    )


def required_preceding_rows(spec: FeatureSpec) -> int:
    """Return the number of preceding rows that a row's features need, in addition to the ``history_sums``."""
    return max(spec.lookback, spec.variance_window) - 1


def is_anchor(spec: FeatureSpec, where: Column | None = None) -> Column:
    return (
        has_lookback(spec.lookback)
        if where is None
        else has_lookback(spec.lookback) & where
    )


def history_sums(
    metrics: Sequence[str], spec: FeatureSpec
) -> dict[str, ExponentialDecaySum]:
    """Return the decayed sums that the features need to account for rows before their window."""
    return ema_decayed_sums(metrics, spec) if spec.ema_scope == "history" else {}


def feature_catalog(metrics: Sequence[str], lookback: int) -> list[tuple[str, str]]:
    """Return the metric and feature name for each position in a feature vector."""
    lags = [
        (PRIMARY_METRIC, f"{PRIMARY_METRIC}_lag_{lag}")
        for lag in reversed(range(lookback))
    ]
    return lags + [
        (metric, f"{metric}_{name}")
        for metric in metrics
        for name in _feature_names_for(metric)
    ]


def vector_width(timeline: Timeline, spec: FeatureSpec) -> Column:
    """Return the length of the vector that ``with_feature_vectors`` produces for each row."""
    presence_flags = [
        isnotnull(metric).cast("int")
        for metric in get_metric_columns(timeline.columns)[1:]
    ]
    return lit(spec.lookback + len(PRIMARY_FEATURES)) + len(EXTRA_FEATURES) * sum(
        presence_flags
    )


def feature_matrix(
    anchors: AnchorRows, metrics: Sequence[str], spec: FeatureSpec
) -> np.ndarray:
    """Return one feature vector per anchor, in ``feature_catalog`` order."""
    return np.hstack(
        [
            anchors.windows(PRIMARY_METRIC, spec.lookback),
            engineered_matrix(anchors, metrics, spec).T,
        ]
    )


def engineered_matrix(
    anchors: AnchorRows, metrics: Sequence[str], spec: FeatureSpec
) -> np.ndarray:
    """Return the features that follow the raw lookback in a vector: one row per feature, for any number of anchors."""
    chunks = []
    for indices in _chunk_indices(anchors.places, CHUNK_ROWS):
        features = {
            metric: compute_metric_features(
                AnchorRows(anchors.stretch, indices), metric, spec
            )
            for metric in metrics
        }
        chunks.append(
            np.array(
                [
                    features[metric][name]
                    for metric in metrics
                    for name in _feature_names_for(metric)
                ]
            )
        )
    return np.hstack(chunks)


def compute_metric_features(
    anchors: AnchorRows, metric: str, spec: FeatureSpec
) -> dict[str, np.ndarray]:
    """Compute the engineered features of one metric, keyed by name."""
    windows = anchors.windows(metric, spec.lookback)
    means = windows.mean(axis=1)
    features = {
        "w_mean": means,
        "velocity": anchors.at(metric) - windows[:, -1 - spec.velocity_lag],
        "ratio": windows[:, -spec.short_window :].mean(axis=1) / (means + EPSILON),
        "ema_divergence": _ema_divergence(anchors, metric, windows, spec),
        "rolling_var": _recent_variance(anchors, metric, windows, spec),
    }
    # The remaining features do not depend on the order of the values, so the windows are modified in place.
    if metric == PRIMARY_METRIC:
        windows.sort(axis=1)
        for name, probability in (("w_min", 0), ("w_p95", 0.95), ("w_max", 1)):
            features[name] = quantile(windows, probability)
        features["hour_of_day"] = (
            anchors.at("ts").astype("datetime64[h]").astype(np.int64) % 24
        )
    windows -= means[:, None]
    return features | {"w_std": root_mean_square(windows)}


def _feature_names_for(metric: str) -> tuple[str, ...]:
    return PRIMARY_FEATURES if metric == PRIMARY_METRIC else EXTRA_FEATURES


def _ema_divergence(
    anchors: AnchorRows, metric: str, windows: np.ndarray, spec: FeatureSpec
) -> np.ndarray:
    if spec.ema_scope == "history":
        return moving_average(anchors, metric, spec.fast_span) - moving_average(
            anchors, metric, spec.slow_span
        )
    fast_weights, slow_weights = (
        ema_weights(span, spec.lookback) for span in (spec.fast_span, spec.lookback)
    )
    return np.einsum("ij,j->i", windows, fast_weights - slow_weights)


def _recent_variance(
    anchors: AnchorRows, metric: str, windows: np.ndarray, spec: FeatureSpec
) -> np.ndarray:
    if spec.ema_scope == "history" and spec.variance_window > spec.lookback:
        return np.nanvar(anchors.windows(metric, spec.variance_window), axis=1, ddof=1)
    return windows[:, -spec.variance_window :].var(axis=1, ddof=1)


def ema_decayed_sums(
    metrics: Sequence[str], spec: FeatureSpec
) -> dict[str, ExponentialDecaySum]:
    """Define the numerators of each metric's fast and slow EMA, the only state they need from earlier rows."""
    return {
        _sum_name(metric, span): ExponentialDecaySum(metric, decay_factor(span))
        for metric in metrics
        for span in (spec.fast_span, spec.slow_span)
    }


def moving_average(anchors: AnchorRows, metric: str, span: int) -> np.ndarray:
    """Return the full-history exponential moving average (EMA): a decayed sum divided by the sum of its weights."""
    decay = decay_factor(span)
    return anchors.at(_sum_name(metric, span)) / (
        (1 - decay ** (anchors.at("idx") + 1)) / (1 - decay)
    )


def moving_average_computation(metric: str, spec: FeatureSpec) -> tuple[ComputeFn, str]:
    """Return the compute function and schema for ``with_moving_averages``. Needs the metric's ``ema_decayed_sums``."""

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        fast_ema, slow_ema = (
            moving_average(anchors, metric, span)
            for span in (spec.fast_span, spec.slow_span)
        )
        return {
            "ema_fast": fast_ema,
            "ema_slow": slow_ema,
            "divergence": fast_ema - slow_ema,
        }

    return compute, "ema_fast double, ema_slow double, divergence double"


def with_moving_averages(
    timeline: Timeline,
    spec: FeatureSpec = DEFAULTS.features,
    metric: str = PRIMARY_METRIC,
) -> Timeline:
    """Add ``ema_fast`` and ``ema_slow`` over each series' full history, and their ``divergence``."""
    compute, schema = moving_average_computation(metric, spec)
    return with_lookback(
        timeline,
        compute,
        schema,
        before=0,
        where=lit(True),
        sums=ema_decayed_sums([metric], spec),
    )


def crossovers(averages: Timeline, dead_band: float = 1e-6) -> DataFrame:
    """Return the ``with_moving_averages`` rows where the fast EMA crosses the slow EMA, with the new ``direction``.

    Rows with a divergence within ``dead_band`` are ignored, so rounding noise in a flat series causes no crossovers.
    """
    is_up = col("divergence") > dead_band
    is_down = col("divergence") < -dead_band
    return (
        averages.with_columns(
            place=col("idx"), direction=when(is_up, "up").when(is_down, "down")
        )
        .keep(is_up | is_down)
        .with_window(
            lambda window: {"previous": F.lag("direction").over(window)}, before=1
        )
        .rows.where(col("direction") != col("previous"))
        .withColumn("idx", col("place"))
        .drop("place", "previous", "length")
    )


def with_window_quantiles(
    timeline: Timeline,
    quantiles: Mapping[str, float] = UPPER_QUANTILES,
    width: int = DEFAULTS.features.lookback,
) -> Timeline:
    """Add exact quantiles of the last ``width`` values under the given names; null until the window is full."""

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        sorted_windows = np.sort(anchors.windows(PRIMARY_METRIC, width), axis=1)
        return {
            name: quantile(sorted_windows, probability)
            for name, probability in quantiles.items()
        }

    schema = ", ".join(f"{name} double" for name in quantiles)
    return with_lookback(
        timeline, compute, schema, before=width - 1, where=has_lookback(width)
    )


def with_rolling_variance(
    timeline: Timeline, width: int = DEFAULTS.features.variance_window
) -> Timeline:
    """Add ``rolling_var``, the sample variance of up to ``width`` trailing values; 0 on the first row."""

    def compute_variance(window: WindowSpec) -> dict[str, Column]:
        return {
            "rolling_var": zeroifnull(
                var_samp(PRIMARY_METRIC).over(window.rowsBetween(1 - width, 0))
            )
        }

    return timeline.with_window(compute_variance, before=width - 1)


def with_rolling_entropy(
    timeline: Timeline,
    width: int = DEFAULTS.features.lookback,
    bin_width: float = 5.0,
    bin_count: int = 20,
) -> Timeline:
    """Add the ``entropy`` in bits of the last ``width`` values. Bins start at 0, and the outer ones are open-ended."""

    def compute(anchors: AnchorRows) -> dict[str, np.ndarray]:
        return {"entropy": entropy(anchors.windows("_bin", width), bin_count)}

    bin_position = least(
        greatest(col(PRIMARY_METRIC) / bin_width, lit(0.0)), lit(bin_count - 1.0)
    )
    binned = timeline.with_columns(_bin=floor(bin_position))
    return with_lookback(
        binned, compute, "entropy double", before=width - 1, where=has_lookback(width)
    ).drop("_bin")


def _sum_name(metric: str, span: int) -> str:
    return f"{metric}_sum_{span}"


def quantile(sorted_windows: np.ndarray, probability: float) -> np.ndarray:
    """Return each sorted window's exact quantile, linearly interpolated at index ``probability * (width - 1)``."""
    last_index = sorted_windows.shape[1] - 1
    index, remainder = divmod(probability * last_index, 1)
    lower = sorted_windows[:, int(index)]
    upper = sorted_windows[:, min(int(index) + 1, last_index)]
    return lower + remainder * (upper - lower)


def root_mean_square(windows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", windows, windows) / windows.shape[1])


def decay_factor(span: int) -> float:
    """Return the per-row decay factor of the weights in an EMA with the given span."""
    return 1 - 2 / (span + 1)


def ema_weights(span: int, width: int) -> np.ndarray:
    """Return the weights of an EMA truncated to ``width`` values, normalized to sum to 1."""
    weights = decay_factor(span) ** np.arange(width)[::-1]
    return weights / weights.sum()


def entropy(bins: np.ndarray, bin_count: int) -> np.ndarray:
    """Return the Shannon entropy, in bits, of each window of bin indices."""
    num_windows, width = bins.shape
    offset_bins = bins + bin_count * np.arange(num_windows)[:, None]
    counts = np.bincount(
        offset_bins.ravel(), minlength=num_windows * bin_count
    ).reshape(num_windows, bin_count)
    return (counts * np.log2(width / np.maximum(counts, 1))).sum(axis=1) / width


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return ``values.take(indices)`` for indices known to be in range. Skipping the bounds check halves the time."""
    return values.take(indices, axis, mode="wrap")


def enable_allocator_reuse() -> None:
    """Make the allocator keep freed arrays for reuse, instead of requesting new pages from the kernel each time.

    glibc scales how much memory it retains with the largest block freed so far, so freeing one large block is enough.
    """
    np.empty(30 * 2**20, np.uint8)


# Predefined queries over a directory of Parquet tables


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host reading with the raw CPU values of its trailing one-day window."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    windows = with_raw_lookback(order_finite_readings(readings).select("ts", "value"))
    return windows.rows.where(is_anchor(DEFAULTS.features)).select(
        "series_id", "idx", "ts", "lookback"
    )


def primary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten CPU features used in training, with moving averages over the full history."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    features = with_primary_features(
        order_finite_readings(readings).select("ts", "value")
    )
    return features.rows.where(is_anchor(DEFAULTS.features)).select(
        "series_id", "idx", "ts", *PRIMARY_FEATURES
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten CPU features that stored models receive at serving time, computed from the last day only."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    features = with_primary_features(
        order_finite_readings(readings).select("ts", "value"), SERVING.features
    )
    return features.rows.where(is_anchor(SERVING.features)).select(
        "series_id", "idx", "ts", *PRIMARY_FEATURES
    )


def extra_metric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six training features for memory and inbound traffic, one row per reading and metric."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    features = with_extra_features(
        order_finite_readings(readings, ALL_METRICS).select("ts", *ALL_METRICS)
    )
    return unpivot_metric_features(features.rows.where(is_anchor(DEFAULTS.features)))


def window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact upper quantiles of each CPU reading's trailing one-day window."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    quantiles = with_window_quantiles(order_finite_readings(readings).select("value"))
    return quantiles.rows.where(is_anchor(DEFAULTS.features)).select(
        "series_id", "idx", *UPPER_QUANTILES
    )


def ema_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPU reading's hourly and daily EMA, and the difference between them."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    averages = with_moving_averages(order_finite_readings(readings).select("value"))
    return averages.rows.select(
        "series_id", "idx", "ema_fast", "ema_slow", "divergence"
    )


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU trend reversals: the readings where a series' hourly EMA crosses its daily EMA."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    crossings = crossovers(
        with_moving_averages(order_finite_readings(readings).select("ts", "value"))
    )
    return crossings.select("series_id", "idx", "ts", "direction", "divergence")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility at each CPU reading, as short-term variance and entropy over the trailing day."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    variances = with_rolling_variance(order_finite_readings(readings).select("value"))
    return with_rolling_entropy(variances).rows.select(
        "series_id", "idx", "rolling_var", "entropy"
    )
