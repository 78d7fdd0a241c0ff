"""Settings shared by labelling, feature engineering, training and alerting.

All windows are row-based, not time-based. The defaults assume one reading every five minutes, or 288 rows per day.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

# The primary metric (CPU) and its optional leading indicators, in model input order.
PRIMARY_METRIC = "value"
EXTRA_METRICS = ("ram_pct", "network_in")
ALL_METRICS = (PRIMARY_METRIC, *EXTRA_METRICS)

# Additional leading indicators are numbered starting at ``metric_000`` and come last in the model input.
NUMBERED_METRIC_PATTERN = re.compile("metric_[0-9]{3}")

# Added to denominators that may be zero.
EPSILON = 1e-8

# Decimal places of feature precision used to choose split points, so training never splits on floating-point noise.
FEATURE_DECIMALS = 10

# Fallback alert threshold for a series that has no threshold, or whose samples all belong to one class.
DEFAULT_THRESHOLD = 0.5

# The series id of result rows that aggregate all series.
TOTAL = "TOTAL"

# A scheduled inference run scores one lookback window of readings plus this many extra rows.
RECENT_EXTRA_ROWS = 50

# Input table schemas.
_READING_FIELDS = "reading_id bigint, series_id string, ts timestamp_ntz"
_TREES_TYPE = "array<struct<nodes: array<struct<feature: int, cut: double, low: int, high: int, weight: double>>>>"
CPU_READINGS_SCHEMA = f"{_READING_FIELDS}, value double, arrived_at timestamp_ntz"
HOST_READINGS_SCHEMA = f"{_READING_FIELDS}, value double, ram_pct double, network_in double, arrived_at timestamp_ntz"
FLEET_READINGS_SCHEMA = (
    f"{_READING_FIELDS}, value double, ram_pct double, network_in double, label int"
)
SCORE_LOG_SCHEMA = f"{_READING_FIELDS}, score double, arrived_at timestamp_ntz"
THRESHOLD_SAVES_SCHEMA = "series_id string, saved_at timestamp_ntz, threshold double"
STORED_MODELS_SCHEMA = f"model_name string, metrics array<string>, trees {_TREES_TYPE}"
METRIC_CSV_SCHEMA = "file_name string, line_no bigint, line string"
FLEET_CSV_SCHEMA = METRIC_CSV_SCHEMA
EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

# Optional settings that reduce overhead. The library works in any Spark session without them.
SPARK_TUNING = {
    # Without the cleaner, a long-running stream would accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and training repeatedly execute the same few query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_metric_columns(columns: Collection[str]) -> tuple[str, ...]:
    """Return the metric columns present in ``columns``, in model input order."""
    numbered_metrics = sorted(filter(NUMBERED_METRIC_PATTERN.fullmatch, columns))
    return (*(metric for metric in ALL_METRICS if metric in columns), *numbered_metrics)


@dataclass(frozen=True)
class LabelRule:
    """Incident labelling rule: a rolling z-score threshold that is lowered until enough incidents are labelled."""

    window: int = 288
    z_start: float = 3.0
    z_floor: float = 2.5
    z_step: float = 0.5
    incidents_wanted: int = 5

    def __post_init__(self) -> None:
        if self.window < 2 or self.z_step <= 0:
            raise ValueError(
                "the label window needs at least 2 rows, and z_step must be positive"
            )

    @property
    def cuts(self) -> list[float]:
        """Candidate z-score thresholds in descending order, ending with the first one at or below ``z_floor``."""
        thresholds = [float(self.z_start)]
        while thresholds[-1] > self.z_floor:
            thresholds.append(thresholds[-1] - self.z_step)
        return thresholds


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters for the features computed over each reading's trailing window.

    ``ema_scope`` controls whether moving averages cover the series' full ``history`` or only the lookback ``window``.
    In the latter case, the slow average uses the lookback as its span.
    """

    lookback: int = 288
    short_window: int = 12
    variance_window: int = 24
    fast_span: int = 12
    slow_span: int = 288
    ema_scope: Literal["history", "window"] = "history"

    def __post_init__(self) -> None:
        if min(self.lookback, self.variance_window, self.fast_span, self.slow_span) < 2:
            raise ValueError(
                "the lookback, the variance window and both spans need at least 2 rows"
            )
        if self.ema_scope not in ("history", "window"):
            raise ValueError(
                f"ema_scope must be 'history' or 'window', not {self.ema_scope!r}"
            )

    @property
    def velocity_lag(self) -> int:
        """Lag for the velocity feature: the change from the first to the last row of the lookback's final quarter."""
        return max(self.lookback // 4 - 1, 0)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of the gradient-boosted classifier. Trees are fitted on all training samples.

    Per-series models discretize each feature into ``bins`` bins, which are finer towards both tails. Bin edges are
    computed from at most ``border_samples`` evenly spaced samples. A pooled model uses ``pooled_bins`` equal-frequency
    bins, as in MLlib.
    """

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.05
    positive_weight: float = 5.0
    seed: int = 42
    min_leaf_samples: int = 20
    bins: int = 16
    border_samples: int = 4_096
    pooled_bins: int = 32

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or not 1 <= self.depth <= 12
            or not 2 <= self.bins <= min(64, self.border_samples)
        ):
            raise ValueError(
                "a model needs at least one tree, a depth from 1 to 12, and from 2 to 64 bins"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration that must match between retraining and serving. It is saved in each bundle.

    Models are trained to predict an incident within ``horizon`` rows. Inference and backtests evaluate alerts against
    the more lenient ``outcome_horizon``.
    """

    labels: LabelRule = field(default_factory=LabelRule)
    features: FeatureSpec = field(default_factory=FeatureSpec)
    trees: TreeParams = field(default_factory=TreeParams)
    horizon: int = 6
    outcome_horizon: int = 12
    train_share: float = 0.8
    recall_target: float = 0.8
    warnings_in_a_row: int = 3

    def __post_init__(self) -> None:
        if min(self.horizon, self.outcome_horizon, self.warnings_in_a_row) < 1:
            raise ValueError("horizons and warnings_in_a_row must be at least 1")
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie between 0 and 1")

    def with_features(self, **overrides: Any) -> Settings:
        """Return a copy with the given ``features`` fields overridden."""
        return replace(self, features=replace(self.features, **overrides))

    def with_trees(self, **overrides: Any) -> Settings:
        """Return a copy with the given ``trees`` fields overridden."""
        return replace(self, trees=replace(self.trees, **overrides))

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Settings:
        """Deserialize settings from the output of ``to_dict``. Omitted fields use their defaults."""
        sections = {"labels": LabelRule, "features": FeatureSpec, "trees": TreeParams}
        return cls(
            **{
                name: sections[name](**value) if name in sections else value
                for name, value in data.items()
            }
        )


DEFAULTS = Settings()

# Stored models are served with moving averages limited to the lookback window.
SERVING = DEFAULTS.with_features(ema_scope="window")
