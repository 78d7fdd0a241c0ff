"""Train one gradient-boosted tree model per series, in parallel.

MLlib fits one model at a time and runs hundreds of jobs for each, which does not scale to thousands of series. This
module uses histogram-based boosting instead, with Newton steps on the logistic loss (Friedman 2001; Chen and
Guestrin 2016).

Long series are binned and passed to ``levelwise``, where Spark grows all their trees in shared passes. That takes 500
queries regardless of data size, so a series of typical length uses a fast path: its narrow readings are shuffled to a
single task, which computes the features and fits the model. Sums are exact in any order, so both paths produce the
same trees. Within a task, each sample's gradient and Hessian are packed into one complex number so that a single pass
accumulates both.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    nullifzero,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
)

from earlywarn.config import (
    FEATURE_DECIMALS,
    STORED_MODELS_SCHEMA,
    Settings,
    TreeParams,
    get_metric_columns,
)
from earlywarn.expressions import floor_fraction_of
from earlywarn.features import (
    CHUNK_ROWS,
    AnchorRows,
    ComputeFn,
    SeriesSegment,
    feature_matrix,
    take_unchecked,
    history_sums,
    required_preceding_rows,
    enable_allocator_reuse,
    with_lookback_per_series,
)
from earlywarn.models.bundles import Tree, make_leaf, logistic, prior_log_odds
from earlywarn.models.lagged import MAX_EXACT_TOTAL, LaggedBins
from earlywarn.models.levelwise import (
    MIN_SPLIT_GAIN,
    LOSS_UNIT,
    L2_REGULARIZATION,
    ROOT,
    bin_shifts,
    grow_trees,
)
from earlywarn.samples import sample_count, build_sample_vectors
from earlywarn.scaling import BLOCK_ROWS, FIT_ROWS, estimate_task_count
from earlywarn.storage import ddl_to_arrow_schema, checkpoint
from earlywarn.timeline import Timeline

# Values per histogram update: large enough to amortise call overhead, small enough to fit in the CPU cache.
CHUNK_VALUES = 16_384

# A joint histogram of two features halves the work per sample but squares the cell count. Used above this many samples.
PAIRED_SAMPLES = 256

# ``LaggedBins`` has a fixed cost per node, so it only pays off above both this sample fraction and this value count.
LAGGED_FRACTION = 0.25
LAGGED_VALUES = 150_000

# A shared pass computes hundreds of sums per row, so it gets this many times the tasks of a window operation. Blocks
# are hash-partitioned, so they must outnumber tasks by the same factor to avoid skew.
PASS_SPREAD = 4


def fit_per_series(marked: Timeline, settings: Settings) -> DataFrame:
    """Fit a model for each series in ``marked`` that has training samples.

    Returns the columns ``model_name``, ``metrics`` and ``trees``. Each model uses the metrics its series reports and
    all of its training samples. A series with only one class gets a constant score.
    """
    train_size = floor_fraction_of(sample_count(settings), settings.train_share)
    sample_idx = col("idx") - (settings.features.lookback - 1)
    is_sampled = (
        try_mod(sample_idx, ceil(train_size / settings.trees.border_samples)) == 0
    )
    training = marked.where((train_size > 0) & (sample_idx < train_size)).select(
        "ts",
        *get_metric_columns(marked.columns),
        "target",
        (sample_idx >= 0).alias("trains"),
        ((sample_idx >= 0) & is_sampled).alias("sets_borders"),
    )

    is_long = col("length") > FIT_ROWS.get(marked.spark)
    # Fitting costs far more per row than window functions do, so use many more partitions.
    models = _fit_in_tasks(
        training.rows.where(~is_long).repartition(8 * marked.tasks, "series_id"),
        settings,
    )
    if not training.rows.where(is_long).count():
        return models
    return models.unionByName(_fit_distributed(training.where(is_long), settings))


def _fit_in_tasks(training_df: DataFrame, settings: Settings) -> DataFrame:
    spec = settings.features
    params = settings.trees
    schema = ddl_to_arrow_schema(STORED_MODELS_SCHEMA)
    metric_cols = get_metric_columns(training_df.columns)

    def fit_series(series: pa.Table) -> pa.Table:
        metrics = [metric for metric in metric_cols if not series[metric].null_count]
        segment = SeriesSegment(series, history_sums(metrics, spec))

        def iter_feature_chunks(flag_col: str) -> Iterator[np.ndarray]:
            indices = np.flatnonzero(segment[flag_col])
            for start in range(0, len(indices), CHUNK_ROWS):
                yield feature_matrix(
                    AnchorRows(segment, indices[start : start + CHUNK_ROWS]),
                    metrics,
                    spec,
                )

        targets = segment["target"][segment["trains"]]
        prior, trees = _init_boosting(len(targets), int(targets.sum()), params)
        cuts = compute_quantile_cuts(
            np.vstack(list(iter_feature_chunks("sets_borders"))), params.bins
        )
        codes = np.vstack(
            [encode(chunk, cuts) for chunk in iter_feature_chunks("trains")]
        ).T.copy()
        block = SampleBlock(codes, targets, prior, params, spec.lookback)
        parent_hists = {}
        while trees[-1].wanted:
            parent_hists = grow(trees, parent_hists, block.measure(trees), params)
        return pa.table(
            [series["series_id"][:1], [metrics], [finalize_trees(trees, cuts, prior)]],
            schema=schema,
        )

    null_sums = {
        name: lit(None).cast("double") for name in history_sums(metric_cols, spec)
    }
    return (
        training_df.withColumns(null_sums)
        .groupBy("series_id")
        .applyInArrow(fit_series, STORED_MODELS_SCHEMA)
    )


def _fit_distributed(training: Timeline, settings: Settings) -> DataFrame:
    """Grow the trees of all series in shared passes. The job count is independent of the number of series."""
    spec = settings.features
    params = settings.trees
    metric_cols = get_metric_columns(training.columns)

    def compute_cuts(sampled: pa.Table) -> pa.Table:
        metrics = [metric for metric in metric_cols if not sampled[metric].null_count]
        cuts = compute_quantile_cuts(
            pc.list_flatten(sampled["features"]).to_numpy().reshape(len(sampled), -1),
            params.bins,
        )
        return pa.table(
            {
                "series_id": sampled["series_id"][:1],
                "metrics": [metrics],
                "cuts": [cuts.tolist()],
            }
        )

    def make_binner(metadata_table: pa.Table) -> ComputeFn:
        (metadata,) = metadata_table.to_pylist()
        cuts = np.array(metadata["cuts"])
        return lambda anchors: {
            "series": np.full(len(anchors.places), metadata["series"]),
            "block": anchors.at("idx") % metadata["blocks"],
            "margin": np.full(len(anchors.places), metadata["prior"]),
            "words": pack_bins(
                feature_matrix(anchors, metadata["metrics"], spec),
                cuts,
                bin_shifts(params),
            ),
        }

    size = col("size")
    positives = col("positives")
    metadata_cols = {
        "series": monotonically_increasing_id(),
        "blocks": ceil(PASS_SPREAD**2 * size / BLOCK_ROWS.get(training.spark)),
        "prior": log(
            (positives * params.positive_weight + 0.5) / (size - positives + 0.5)
        ),
    }
    metadata_df = checkpoint(
        build_sample_vectors(training, settings, col("sets_borders"))
        .select("series_id", *metric_cols, "features")
        .groupBy("series_id")
        .applyInArrow(
            compute_cuts,
            "series_id string, metrics array<string>, cuts array<array<double>>",
        )
        .join(
            training.where(col("trains")).aggregate(
                size=count("*"), positives=F.sum("target")
            ),
            "series_id",
        )
        .withColumns(metadata_cols)
    )

    # A single-class series has nothing to split, so its model is just the prior.
    trainable_df = metadata_df.where((positives > 0) & (positives < size))
    schema = "series bigint, block bigint, margin double, words array<bigint>"
    sums = history_sums(metric_cols, spec)
    binned = with_lookback_per_series(
        training,
        trainable_df,
        make_binner,
        schema,
        before=required_preceding_rows(spec),
        where=col("trains"),
        sums=sums,
    )
    samples = binned.rows.where(isnotnull("words")).select(
        "series", "block", "target", "margin", "words"
    )
    num_buckets = estimate_task_count(
        training.spark, PASS_SPREAD * (trainable_df.agg(F.sum("size")).first()[0] or 0)
    )
    return _to_model_table(
        grow_trees(samples, trainable_df, params, num_buckets), metadata_df
    )


def _to_model_table(nodes: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Assemble the nodes from ``grow_trees`` into a model table, adding the prior to the first tree's weights."""

    def make_node_struct(
        weight: Column, feature: Column, cut: Column, low: Column
    ) -> Column:
        fields = {
            "feature": feature,
            "cut": cut,
            "low": low,
            "high": low + 1,
            "weight": weight,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def serialize_tree(tree: Column, tree_idx: Column) -> Column:
        def serialize_node(node: Column) -> Column:
            left_idx = (
                nullifzero(
                    array_position(tree["nodes"]["node"], 2 * node["node"])
                ).cast("int")
                - 1
            )
            cut = get(get("cuts", node["feature"]), node["bin"])
            weight = node["weight"] + when(tree_idx == 0, col("prior")).otherwise(0.0)
            return make_node_struct(weight, node["feature"], cut, left_idx)

        return struct(transform(tree["nodes"], serialize_node).alias("nodes"))

    trees_df = (
        nodes.groupBy("series", "tree")
        .agg(
            sort_array(collect_list(struct("node", "weight", "feature", "bin"))).alias(
                "nodes"
            )
        )
        .groupBy("series")
        .agg(sort_array(collect_list(struct("tree", "nodes"))).alias("trees"))
    )
    null_int = lit(None).cast("int")
    prior_only = array(
        struct(
            array(
                make_node_struct(
                    col("prior"), null_int, null_int.cast("double"), null_int
                )
            ).alias("nodes")
        )
    )
    trees = coalesce(transform("trees", serialize_tree), prior_only).alias("trees")
    return metadata_df.join(trees_df, "series", "left").select(
        col("series_id").alias("model_name"), "metrics", trees
    )


class PartialTree(NamedTuple):
    """A partially grown tree in which node k has children 2k and 2k + 1.

    ``splits`` maps each split node to its feature and the last bin that goes to the left child. ``wanted`` lists the
    nodes whose histograms are needed next.
    """

    splits: dict[int, tuple[int, int]]
    weights: np.ndarray
    wanted: list[int]

    def route(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return the leaf node ID for each sample."""
        node_id_type = np.min_scalar_type(2 * max(self.splits, default=0) + 1).type

        def find_leaves(node: int) -> np.ndarray:
            if node not in self.splits:
                return node_id_type(node)
            feature, split_bin = self.splits[node]
            left = find_leaves(2 * node)
            right = find_leaves(2 * node + 1)
            # Branchless select: right where the condition holds, otherwise left. Many times faster than np.where.
            return left ^ (left ^ right) * (bins[feature] > split_bin).view(np.uint8)

        return np.broadcast_to(find_leaves(ROOT), len(bins[0]))


class LevelHistograms(NamedTuple):
    """Sample counts for the unsplit nodes, and cumulative histograms for the nodes computed directly.

    Each histogram has shape (2, features, bins), with gradients in the first plane and Hessians in the second.
    """

    counts: dict[int, int]
    histograms: dict[int, np.ndarray]


class SampleBlock:
    """The binned training samples and boosting state of one series.

    ``codes`` has one column per sample, and ``prior`` is the initial log-odds. The first ``lookback`` features are the
    raw values leading up to each sample.
    """

    def __init__(
        self,
        codes: np.ndarray,
        targets: np.ndarray,
        prior: float,
        params: TreeParams,
        lookback: int = 0,
    ) -> None:
        enable_allocator_reuse()
        self.codes = codes
        self.targets = targets
        self.params = params
        self.bins = np.empty((len(targets), 2 * len(codes)), np.uint8)
        self.bins[:, 0::2] = codes.T // params.bins
        self.bins[:, 1::2] = codes.T % params.bins
        self._weights = np.where(targets == 1, params.positive_weight, 1.0) / LOSS_UNIT
        self._log_odds = np.full(len(targets), prior)
        self._applied = 0
        self._loss = None
        self._members = {ROOT: np.arange(len(targets))}

        # Features are processed in pairs, so an odd lookback leaves its last value with the engineered features.
        num_lags = lookback - lookback % 2
        self._lagged = None
        if (
            len(targets) * num_lags > LAGGED_VALUES
            and len(targets) * self._weights.max() < MAX_EXACT_TOTAL
        ):
            self._lagged = LaggedBins(self.bins[:, :num_lags], params.bins)

        # Multiplying a row of complex cells (viewed as doubles) by these matrices gives its total or cumulative sums.
        self._total = np.tile(np.eye(2), (params.bins, 1))
        self._so_far = self._total.T[:, :, None] * np.tri(params.bins).T.repeat(
            2, axis=0
        )

    def measure(self, trees: Sequence[PartialTree]) -> LevelHistograms:
        """Compute histograms for the last tree's newest level, using the residuals of all earlier trees.

        Only the smaller node of each sibling pair gets a histogram.
        """
        for tree in trees[self._applied : -1]:
            for node, members in self._descend(tree).items():
                self._log_odds[members] += tree.weights[node]
            self._applied, self._loss, self._members = (
                self._applied + 1,
                None,
                {ROOT: np.arange(len(self.targets))},
            )
        if self._loss is None:
            prob = logistic(self._log_odds)
            gradient = self._weights * (prob - self.targets)
            hessian = self._weights * prob * (1 - prob)
            self._loss = LOSS_UNIT * (np.rint(gradient) + 1j * np.rint(hessian))

        counts = {
            node: len(members) for node, members in self._descend(trees[-1]).items()
        }
        smaller_nodes = [
            node if node == ROOT else min(node, node ^ 1, key=counts.get)
            for node in trees[-1].wanted
        ]
        return LevelHistograms(
            counts,
            {
                node: self._histogram(self._members[node]) @ self._so_far
                for node in smaller_nodes
            },
        )

    def _descend(self, tree: PartialTree) -> dict[int, np.ndarray]:
        """Partition the samples by the tree's newest splits and return the sample indices of each leaf."""
        for node, (feature, split_bin) in sorted(tree.splits.items()):
            if (members := self._members.pop(node, None)) is not None:
                codes = take_unchecked(self.codes[feature // 2], members)
                first_bins = codes // self.params.bins
                is_right = (
                    codes - first_bins * self.params.bins if feature % 2 else first_bins
                ) > split_bin
                self._members |= {
                    2 * node: members.compress(~is_right),
                    2 * node + 1: members.compress(is_right),
                }
        return self._members

    def _histogram(self, members: np.ndarray) -> np.ndarray:
        """Return one row per feature, with interleaved gradient and Hessian sums over ``members`` for each bin."""
        terms = take_unchecked(self._loss, members)
        lagged = self._lagged
        if lagged and len(members) > max(
            LAGGED_FRACTION * lagged.size, LAGGED_VALUES / lagged.lookback
        ):
            lag_hists = LOSS_UNIT * lagged.histograms(members, terms / LOSS_UNIT).view(
                float
            )
            return np.vstack(
                [lag_hists, self._counted(members, terms, lagged.lookback)]
            )
        return self._counted(members, terms, 0)

    def _counted(
        self, members: np.ndarray, terms: np.ndarray, start_feature: int
    ) -> np.ndarray:
        """Compute the ``_histogram`` rows by scatter-add, starting at ``start_feature``, which must be even."""
        width = self.params.bins
        codes = self.codes[start_feature // 2 :]
        if len(members) <= PAIRED_SAMPLES:
            return compute_row_histograms(
                take_unchecked(self.bins, members, axis=0)[:, start_feature:],
                terms,
                width,
            ).view(float)

        codes = (
            codes
            if len(members) == len(self.targets)
            else take_unchecked(codes, members, axis=1)
        )
        joint_hists = np.zeros((len(codes), width * width), complex)
        for pair_hist, pair_codes in zip(joint_hists, codes):
            np.add.at(pair_hist, pair_codes.astype(np.intp), terms)
        joint_hists = joint_hists.view(float).reshape(len(codes), width, 2 * width)
        first_marginals = (joint_hists.reshape(-1, 2 * width) @ self._total).reshape(
            len(codes), -1
        )
        return np.hstack([first_marginals, np.ones(width) @ joint_hists]).reshape(
            -1, 2 * width
        )


def compute_row_histograms(
    bins: np.ndarray, terms: np.ndarray, width: int
) -> np.ndarray:
    """Sum ``terms`` by feature and bin for a small set of samples. ``bins`` has one row per sample."""
    num_features = bins.shape[1]
    sums = np.zeros(num_features * width, complex)
    offsets = width * np.arange(num_features)
    step = CHUNK_VALUES // num_features + 1
    for start in range(0, len(bins), step):
        np.add.at(
            sums,
            (bins[start : start + step] + offsets).ravel(),
            terms[start : start + step].repeat(num_features),
        )
    return sums.reshape(num_features, width)


def compute_quantile_cuts(vectors: np.ndarray, bins: int) -> np.ndarray:
    """Compute the bin edges of each feature column, placing each edge midway between two values.

    Incidents are rare and show up as extreme values, so the bins are finer in both tails.
    """
    quantiles = np.sin(np.pi / 2 * np.arange(1, bins) / bins) ** 2
    cuts = []
    for sorted_values in map(np.sort, vectors.round(FEATURE_DECIMALS).T):
        lower = sorted_values[(quantiles * len(sorted_values)).astype(int)]
        upper = np.append(sorted_values, np.inf)[
            sorted_values.searchsorted(lower, "right")
        ]
        cuts.append(lower / 2 + upper / 2)
    return np.array(cuts)


def to_bins(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Map each feature value to its bin index, which is the number of that feature's cuts below the value."""
    bins = np.zeros(vectors.shape, np.uint8)
    for edge in cuts.T.copy():
        bins += (vectors > edge).view(np.uint8)
    return bins


def pack_bins(vectors: np.ndarray, cuts: np.ndarray, shifts: range) -> np.ndarray:
    """Bit-pack bin indices into 64-bit words, with ``len(shifts)`` features per word and one row per sample."""
    bins = np.pad(
        to_bins(vectors, cuts), [(0, 0), (0, -len(cuts) % len(shifts))]
    ).astype(np.int64)
    return np.bitwise_or.reduce(
        bins.reshape(len(bins), -1, len(shifts)) << np.array(shifts), axis=2
    )


def encode(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Encode each feature pair's bins as one code, with one row per sample. This halves memory and histogram work."""
    width = cuts.shape[1] + 1
    bins = np.pad(to_bins(vectors, cuts), [(0, 0), (0, len(cuts) % 2)]).astype(
        code_dtype(width)
    )
    return bins[:, 0::2] * width + bins[:, 1::2]


def code_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(bins**2 - 1)


def grow(
    trees: list[PartialTree],
    parent_hists: dict[int, np.ndarray],
    level_stats: LevelHistograms,
    params: TreeParams,
) -> dict[int, np.ndarray]:
    """Add a level to the last tree from ``SampleBlock.measure`` output, starting the next tree once it is complete.

    Uses histogram subtraction: one sibling is computed directly, and the other is the parent minus that sibling.
    Returns the level's cumulative histograms, to be passed as ``parent_hists`` in the next call.
    """
    tree, (counts, hists) = trees[-1], level_stats
    hists = hists | {
        node ^ 1: parent_hists[node // 2] - hist
        for node, hist in hists.items()
        if node != ROOT
    }
    tree.wanted.clear()

    for node, hist in hists.items():
        totals = {node: complex(*hist[:, 0, -1])}
        if split := _find_best_split(hist, totals[node], counts[node], params):
            tree.splits[node], left_total = split, complex(*hist[:, *split])
            totals |= {2 * node: left_total, 2 * node + 1: totals[node] - left_total}
            if node.bit_length() < params.depth:
                tree.wanted.append(2 * node)
        for node_id, total in totals.items():
            tree.weights[node_id] = (
                -params.learning_rate * total.real / (total.imag + L2_REGULARIZATION)
            )

    if not tree.wanted and len(trees) < params.trees:
        trees.append(PartialTree({}, np.zeros_like(tree.weights), [ROOT]))
    return hists


def finalize_trees(
    partial_trees: Sequence[PartialTree], cuts: np.ndarray, prior: float
) -> list[Tree]:
    """Convert partial trees to the storage format, adding the prior to the first tree's weights."""
    trees = []
    for tree in partial_trees:
        node_ids = sorted(
            {ROOT} | {2 * node + side for node in tree.splits for side in (0, 1)}
        )
        nodes = [
            make_leaf(tree.weights[node] + (0.0 if trees else prior))
            for node in node_ids
        ]
        for node, (feature, split_bin) in tree.splits.items():
            left_idx = node_ids.index(2 * node)
            cut = float(cuts[feature, split_bin])
            nodes[node_ids.index(node)].update(
                feature=feature, cut=cut, low=left_idx, high=left_idx + 1
            )
        trees.append({"nodes": nodes})
    return trees


def _init_boosting(
    size: int, positives: int, params: TreeParams
) -> tuple[float, list[PartialTree]]:
    """Return the prior and the initial tree. Single-class data has nothing to split, so that tree is already final."""
    pending_nodes = [ROOT] if 0 < positives < size else []
    return prior_log_odds(size, positives, params), [
        PartialTree({}, np.zeros(2 ** (params.depth + 1)), pending_nodes)
    ]


def _find_best_split(
    low: np.ndarray, total: complex, members: int, params: TreeParams
) -> tuple[int, int] | None:
    """Return the (feature, bin) split with the highest gain, or None if no valid split exceeds the minimum gain.

    Each child's Hessian sum must be at least ``min_leaf_samples`` times the node's mean Hessian.
    """
    if members < 2 * params.min_leaf_samples:
        return None
    left_gradient, left_hessian = low
    # In-place operations keep these arrays in the CPU cache.
    right_gain = total.real - left_gradient
    right_hessian = total.imag - left_hessian
    gain = np.minimum(left_hessian, right_hessian)
    is_allowed = gain >= total.imag * params.min_leaf_samples / members
    right_gain *= right_gain
    right_gain /= np.add(right_hessian, L2_REGULARIZATION, out=right_hessian)
    np.square(left_gradient, out=gain)
    gain /= np.add(left_hessian, L2_REGULARIZATION, out=right_hessian)
    gain += right_gain
    gain *= is_allowed
    gain[:, -1] = 0
    best_split = divmod(int(gain.argmax()), params.bins)
    return (
        best_split
        if gain[best_split]
        > total.real**2 / (total.imag + L2_REGULARIZATION) + MIN_SPLIT_GAIN
        else None
    )
