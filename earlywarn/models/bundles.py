"""Model bundles: models with their thresholds and settings, the only artifact shared by retraining and serving.

A bundle is a versioned directory. Each version contains ``models`` and ``thresholds`` as Parquet, ``bundle.json``, and
any reports from the run that produced it.

A tree is serialised as a list of nodes. Starting at node 0, a sample moves to node ``low`` if its value at index
``feature`` is at most ``cut``, and to node ``high`` otherwise, until it reaches a leaf, whose ``feature`` is null.
Summing the leaf ``weight`` over all trees gives the log-odds of an incident.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode

from earlywarn import storage
from earlywarn.config import (
    DEFAULTS,
    PRIMARY_METRIC,
    STORED_MODELS_SCHEMA,
    Settings,
    TreeParams,
    get_metric_columns,
)
from earlywarn.features import take_unchecked
from earlywarn.storage import (
    current_version,
    next_version,
    create_small_dataframe,
    version_path,
)

THRESHOLD_SCHEMA = "series_id string, threshold double"

# Spark decodes thousands of rows per batch from a file regardless of row size, and each model has thousands of nodes.
MODELS_PER_FILE = 64

Node = dict[str, Any]
Tree = dict[str, list[Node]]


def make_leaf(weight: float) -> Node:
    return {
        "feature": None,
        "cut": None,
        "low": None,
        "high": None,
        "weight": float(weight),
    }


def logistic(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def prior_log_odds(num_samples: int, num_positives: int, params: TreeParams) -> float:
    """Return the weighted log-odds of the positive class, smoothed to stay finite on single-class training data."""
    return math.log(
        (num_positives * params.positive_weight + 0.5)
        / (num_samples - num_positives + 0.5)
    )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble flattened in breadth-first order, so a node's high child directly follows its ``low`` child.

    A leaf is its own low child and has an infinite split threshold, so all trees can be traversed to the same depth.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    weight: np.ndarray
    trees: int
    depth: int

    @classmethod
    def of(cls, trees: list[Tree]) -> Forest:
        queue = deque((tree["nodes"], 0, 0) for tree in trees)
        flat_nodes, depth = [], 0
        while queue:
            nodes, node_id, depth = queue.popleft()
            node = nodes[node_id]
            if node["feature"] is None:
                flat_nodes.append((0, np.inf, len(flat_nodes), node["weight"]))
            elif depth < len(nodes):
                flat_nodes.append(
                    (
                        node["feature"],
                        node["cut"],
                        len(flat_nodes) + len(queue) + 1,
                        node["weight"],
                    )
                )
                queue.extend((nodes, node[side], depth + 1) for side in ("low", "high"))
            else:
                raise ValueError("the nodes of a stored tree form a cycle")
        feature, cut, low, weight = (
            np.array(flat_nodes, dtype=float).reshape(-1, 4).T.copy()
        )
        return cls(
            feature.astype(np.intp), cut, low.astype(np.intp), weight, len(trees), depth
        )

    @property
    def inputs_needed(self) -> int:
        return int(self.feature.max(initial=0)) + 1

    @property
    def base(self) -> float:
        """The baseline log-odds before any split: the sum of the root weights."""
        return float(self.weight[: self.trees].sum())

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the incident probability for each row of ``inputs``."""
        (leaves,) = deque(self._walk(inputs), maxlen=1)
        return logistic(take_unchecked(self.weight, leaves).sum(axis=1))

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return feature contributions shaped like ``inputs``: node weight changes summed by split feature."""
        attributions = np.zeros(inputs.size)
        for nodes, children in pairwise(self._walk(inputs)):
            weight_delta = take_unchecked(self.weight, children) - take_unchecked(
                self.weight, nodes
            )
            attributions += np.bincount(
                self._tested(inputs, nodes).ravel(), weight_delta.ravel(), inputs.size
            )
        return attributions.reshape(inputs.shape)

    def _walk(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the root indices, then a (sample, tree) matrix of the node indices reached at each level."""
        if inputs.shape[1] < self.inputs_needed:
            raise ValueError(
                f"the model needs {self.inputs_needed} inputs, but the features are {inputs.shape[1]}"
            )
        nodes = np.arange(self.trees)
        yield nodes
        for _ in range(max(self.depth, 1)):
            nodes = take_unchecked(self.low, nodes) + (
                take_unchecked(inputs, self._tested(inputs, nodes))
                > take_unchecked(self.cut, nodes)
            )
            yield nodes

    def _tested(self, inputs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the flat indices into ``inputs`` of the feature values that ``nodes`` split on."""
        return (
            take_unchecked(self.feature, nodes)
            + np.arange(0, inputs.size, inputs.shape[1])[:, None]
        )


@dataclass(frozen=True)
class Model:
    """A boosted tree ensemble and its required metrics. Its size depends on the hyperparameters, not on the data."""

    name: str
    metrics: tuple[str, ...]
    trees: list[Tree]

    @classmethod
    def from_row(cls, row: Row) -> Model:
        return cls(
            row.model_name, tuple(row.metrics), row.asDict(recursive=True)["trees"]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, [(self.name, self.metrics, self.trees)], STORED_MODELS_SCHEMA
        )


@dataclass(frozen=True)
class Bundle:
    """The models, thresholds and settings required for serving.

    ``models`` is either one model shared by all series, or a DataFrame of models named after their series.
    ``thresholds`` has at most one row per series; missing series use the default. ``version`` is 0 until the bundle has
    been saved.
    """

    models: Model | DataFrame
    thresholds: DataFrame
    settings: Settings = DEFAULTS
    version: int = 0

    @classmethod
    def of_model(
        cls, spark: SparkSession, model: Model, settings: Settings = DEFAULTS
    ) -> Bundle:
        """Create a bundle from a shared model, with no per-series thresholds."""
        return cls(model, create_small_dataframe(spark, [], THRESHOLD_SCHEMA), settings)

    @property
    def shared_model(self) -> Model:
        """The model shared by all series, for analyses that require one."""
        if not isinstance(self.models, Model):
            raise TypeError(
                "this needs a bundle with one model for all series, not one model per series"
            )
        return self.models

    @cached_property
    def metrics(self) -> tuple[str, ...]:
        """The metrics required by any of the models."""
        if isinstance(self.models, Model):
            return self.models.metrics
        names = {
            row.metric
            for row in self.models.select(explode("metrics").alias("metric"))
            .distinct()
            .collect()
        }
        return get_metric_columns(names | {PRIMARY_METRIC})


def read_model(spark: SparkSession, path: str, name: str) -> Model:
    """Read a model by name from a Parquet table. Raises ``FileNotFoundError`` if the table or model is missing."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is no table of models at {path}")
    row = (
        spark.read.schema(STORED_MODELS_SCHEMA)
        .parquet(path)
        .where(col("model_name") == name)
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"there is no model named {name!r} in {path}")
    return Model.from_row(row)


def save_bundle(
    bundle: Bundle, path: str, reports: Mapping[str, DataFrame] | None = None
) -> None:
    """Save a new bundle version at ``path``. Readers see the previous version until the write completes."""
    spark = bundle.thresholds.sparkSession
    shared_model = bundle.models if isinstance(bundle.models, Model) else None
    is_trained = (
        bool(shared_model.trees) if shared_model else not bundle.models.isEmpty()
    )
    if not is_trained:
        raise ValueError(
            "a bundle needs a trained model: an untrained one would warn of every reading"
        )
    tables = {
        "models": (
            shared_model.to_table(spark)
            if shared_model
            else bundle.models.hint("rebalance")
        ),
        "thresholds": bundle.thresholds.select("series_id", "threshold"),
        **(reports or {}),
    }
    with next_version(spark, path) as version_dir:
        for name, df in tables.items():
            write_options = (
                {"maxRecordsPerFile": MODELS_PER_FILE} if name == "models" else {}
            )
            df.write.options(**write_options).parquet(f"{version_dir}/{name}")
        metadata = {
            "shared_model": shared_model and shared_model.name,
            "settings": bundle.settings.to_dict(),
        }
        storage.write_json(spark, f"{version_dir}/bundle.json", metadata)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load the current bundle version from ``path``. Raises ``FileNotFoundError`` if none has been saved."""
    version = current_version(spark, path)
    version_dir = version_path(path, version)
    metadata = storage.read_json(spark, f"{version_dir}/bundle.json")
    if metadata["shared_model"] is None:
        models = spark.read.schema(STORED_MODELS_SCHEMA).parquet(
            f"{version_dir}/models"
        )
    else:
        models = read_model(spark, f"{version_dir}/models", metadata["shared_model"])
    thresholds = spark.read.schema(THRESHOLD_SCHEMA).parquet(
        f"{version_dir}/thresholds"
    )
    return Bundle(models, thresholds, Settings.from_dict(metadata["settings"]), version)
