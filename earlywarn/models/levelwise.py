"""Level-wise training of gradient-boosted trees for many series at once, using only DataFrame operations.

Samples are stored in a table bucketed by series and block. It holds their binned features and running *margin* (the
log-odds from the completed trees), so no pass re-evaluates an earlier tree. Each pass grows one level of the current
tree for every series:

1. Join each block with its series' tree, which shuffles only the trees, and assign each sample to a node.
2. Aggregate gradients and Hessians (``curvature``) by series, node, feature and bin, before the shuffle. Only the
   smaller sibling is aggregated: the larger one's histogram is derived by subtraction from the parent's.
3. Compute cumulative sums over the bins with a window, and select each node's highest-gain split with ``max_by``.

The sums are integers, so the trees do not depend on block assignment or row order. Every pass is materialised in
shared storage, so losing an executor requires rerunning only that executor's tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    rint,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
)

from earlywarn.config import TreeParams
from earlywarn.storage import checkpoint, scratch_folder, scratch_table

# The children of node k are 2k and 2k + 1.
ROOT = 1

# Added to each node's Hessian sum to keep the Newton step finite for nearly pure nodes.
L2_REGULARIZATION = 1.0

# A split's gain must exceed this, so rounding error alone never causes a split.
MIN_SPLIT_GAIN = 1e-9

# Fixed-point resolution: gradients and Hessians are stored as integer multiples of this.
LOSS_UNIT = 2.0**-26

BLOCK_KEYS = ("series", "block")
SUM_COLUMNS = ("gradient", "curvature", "members")


def bin_shifts(params: TreeParams) -> range:
    """Return the bit offsets of the feature bins packed in a 64-bit word. Packing makes Parquet I/O much faster."""
    bits_per_bin = (params.bins - 1).bit_length()
    return range(0, 65 - bits_per_bin, bits_per_bin)


def grow_trees(
    samples: DataFrame, series: DataFrame, params: TreeParams, num_buckets: int
) -> DataFrame:
    """Train the trees and return one row per ``series``, ``tree`` and ``node``.

    Each row has the node's ``weight``, plus ``feature`` and ``bin`` if it splits. A sample goes to the left (low) child
    if its bin is at most the node's.

    ``samples`` has a ``series`` index, a zero-based ``block``, a ``target``, an initial ``margin``, and bit-packed bins
    in ``words``. ``series`` gives the number of ``blocks`` per series.
    """
    spark = samples.sparkSession
    # Materialise the root id. A literal would be constant-folded out of the keys, adding three shuffles to the first pass.
    initial_cols = _loss_derivatives(params) | {"node": lit(ROOT)}
    margin = col("margin") + col("tree")[col("node")]["weight"]
    # Each boosting round reads the previous margins while writing new ones, so alternate between two tables.
    with (
        scratch_table(spark, "samples", BLOCK_KEYS, num_buckets) as write_even,
        scratch_table(spark, "samples", BLOCK_KEYS, num_buckets) as write_odd,
        scratch_folder(spark, "series") as series_dir,
        scratch_folder(spark, "trees") as trees_dir,
    ):
        # Every pass joins this table. Unlike a checkpoint, Parquet gives Spark accurate size statistics.
        series.select("series", "blocks").write.parquet(series_dir)
        grower = _TreeGrower(spark.read.parquet(series_dir), params, num_buckets)
        samples = samples.repartition(num_buckets, *BLOCK_KEYS)
        for tree_index in range(params.trees):
            samples = (write_even, write_odd)[tree_index % 2](
                samples.withColumns(initial_cols)
            )
            with scratch_folder(spark, "levels") as levels_dir:
                nodes = grower.grow(samples, levels_dir)
                nodes.write.parquet(f"{trees_dir}/tree={tree_index}")
            nodes = spark.read.schema(nodes.schema).parquet(
                f"{trees_dir}/tree={tree_index}"
            )
            samples = (
                grower.routed(samples, nodes, params.depth)
                .withColumn("margin", margin)
                .drop("tree")
            )
        return checkpoint(
            spark.read.schema(nodes.schema.add("tree", "integer")).parquet(trees_dir)
        )


class _TreeGrower:
    """Grows one tree per series. Column expressions are built once and reused across hundreds of passes."""

    def __init__(self, series: DataFrame, params: TreeParams, num_buckets: int) -> None:
        self._series = series
        self._depth = params.depth
        self._buckets = num_buckets
        shifts = bin_shifts(params)

        def unpack_bin(word: Column, lane: Column) -> Column:
            return (
                call_function("shiftright", word, lane * shifts.step)
                .bitwiseAND(2**shifts.step - 1)
                .cast("int")
            )

        def descend(node: Column, _: Column) -> Column:
            split = try_element_at("tree", node)
            sample_bin = unpack_bin(
                get("words", (split["feature"] / len(shifts)).cast("int")),
                split["feature"] % len(shifts),
            )
            return coalesce(2 * node + (sample_bin > split["bin"]).cast("int"), node)

        # Traverse with a fold, because adding a column per step makes a pass several times slower.
        self._reached = [
            aggregate(lit([0] * steps), lit(ROOT), descend)
            for steps in range(params.depth + 1)
        ]
        self._lanes = explode(lit(list(range(len(shifts)))))
        feature = col("place") * len(shifts) + col("lane")
        feature_bin = unpack_bin(col("word"), col("lane"))
        self._cell = [feature.alias("feature"), feature_bin.alias("bin")]
        self._added = [F.sum(name).alias(name) for name in SUM_COLUMNS]
        self._counted = [*self._added[:-1], count("*").alias("members")]
        self._cumulative = _cumulative_sums()
        self._judged = _evaluate_splits(params)
        self._nodes = _expand_node()
        self._chosen = [
            F.max("weight").alias("weight"),
            max_by("split", "merit").alias("split"),
        ]
        self._with_siblings = _with_siblings()
        self._blocks = explode(sequence(lit(0), col("blocks") - 1))
        entry = struct("node", struct("weight", "feature", "bin", "is_smaller"))
        self._tree = map_from_entries(collect_list(entry)).alias("tree")

    def grow(self, samples: DataFrame, levels_dir: str) -> DataFrame:
        """Grow the next tree for each series and return its nodes, backed by tables written to ``levels_dir``."""
        spark = samples.sparkSession
        level_paths = []
        level_df = None
        active_samples = samples
        for depth in range(self._depth):
            has_next_level = depth + 1 < self._depth
            level_df = self._split(active_samples, level_df, keep_cells=has_next_level)
            level_paths.append(f"{levels_dir}/{depth}")
            level_df.write.parquet(level_paths[-1])
            reader = spark.read.schema(level_df.schema)
            level_df = reader.parquet(level_paths[-1])
            all_levels_df = reader.parquet(*level_paths)
            nodes = all_levels_df.select("series", inline("nodes"))
            if has_next_level:
                in_smaller_child = (col("node") >= 2 << depth) & col("tree")[
                    col("node")
                ]["is_smaller"]
                active_samples = self.routed(samples, nodes, depth + 1).where(
                    in_smaller_child
                )
        return _merge_node_rows(nodes, ["series"])

    def routed(self, samples: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
        """Add each sample's ``tree``, as a map of ``nodes``, and the ``node`` it reaches after ``steps`` levels."""
        replicated_nodes = nodes.join(self._series, "series").withColumn(
            "block", self._blocks
        )
        trees = (
            _merge_node_rows(
                replicated_nodes.repartition(self._buckets, *BLOCK_KEYS), BLOCK_KEYS
            )
            .groupBy(*BLOCK_KEYS)
            .agg(self._tree)
        )
        return samples.join(trees.hint("shuffle_hash"), list(BLOCK_KEYS)).withColumn(
            "node", self._reached[steps]
        )

    def _split(
        self, samples: DataFrame, parents: DataFrame | None, keep_cells: bool
    ) -> DataFrame:
        """Find the best split for each node in a level.

        Returns one row per node, with the ``nodes`` it adds to the tree and, if ``keep_cells``, its histogram ``cells``.
        """
        histogram_keys = ("series", "node", "feature", "bin")
        partition_keys = ("series", "parent")
        histograms = (
            samples.select("*", posexplode("words").alias("place", "word"))
            .withColumn("lane", self._lanes)
            .groupBy("series", "node", *self._cell)
            .agg(*self._counted)
        )
        if parents is not None:
            sibling_rows = histograms.select("series", self._with_siblings)
            histograms = sibling_rows.union(
                parents.where(isnotnull("larger")).select(
                    "series", "larger", inline("cells")
                )
            )
        histogram_aggs = (
            {
                "cells": collect_list(struct("feature", "bin", *SUM_COLUMNS)).alias(
                    "cells"
                )
            }
            if keep_cells
            else {}
        )
        return (
            histograms.withColumn("parent", shiftright("node", 1))
            .repartition(self._buckets, *partition_keys)
            .groupBy("parent", *histogram_keys)
            .agg(*self._added)
            .withColumns(self._cumulative)
            .withColumns(self._judged)
            .groupBy(*partition_keys, "node")
            .agg(*self._chosen, *histogram_aggs.values())
            .select(
                "series", *histogram_aggs, "split.larger", self._nodes.alias("nodes")
            )
        )


def _merge_node_rows(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the rows emitted for each node by its parent's level and its own level into one."""
    aggs = [
        F.max(name).alias(name) for name in ("weight", "feature", "bin", "is_smaller")
    ]
    return nodes.groupBy(*keys, "node").agg(*aggs)


def _loss_derivatives(params: TreeParams) -> dict[str, Column]:
    """Return the fixed-point gradient and Hessian of each sample's weighted logistic loss at its margin."""
    probability = 1 / (1 + exp(-col("margin")))
    weight = when(col("target") == 1, params.positive_weight).otherwise(1.0) / LOSS_UNIT
    derivatives = {
        "gradient": weight * (probability - col("target")),
        "curvature": weight * probability * (1 - probability),
    }
    return {
        name: rint(derivative).cast("long") for name, derivative in derivatives.items()
    }


def _with_siblings() -> Column:
    """Expand a histogram cell into two rows for histogram subtraction: itself, and a negated copy for its sibling."""

    def make_cell(node: Column, sign: int) -> Column:
        return struct(
            node.alias("node"),
            "feature",
            "bin",
            *((sign * col(name)).alias(name) for name in SUM_COLUMNS),
        )

    return inline(
        array(make_cell(col("node"), 1), make_cell(col("node").bitwiseXOR(1), -1))
    )


def _cumulative_sums() -> dict[str, Column]:
    """Return inclusive running sums of ``SUM_COLUMNS`` over a feature's bins (``low``) and node totals (``whole``)."""
    bin_window = Window.partitionBy("series", "parent", "node", "feature").orderBy(
        "bin"
    )
    full_frame = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frames = {
        "low": bin_window.rowsBetween(Window.unboundedPreceding, 0),
        "whole": full_frame,
    }
    return {
        side: struct(*(F.sum(name).over(frame).alias(name) for name in SUM_COLUMNS))
        for side, frame in frames.items()
    }


def _evaluate_splits(params: TreeParams) -> dict[str, Column]:
    """Build the columns that evaluate the candidate split after each histogram bin.

    ``weight`` is the node's Newton step, ``split`` describes the candidate, and ``merit`` ranks it by gain (null if the
    split is invalid or gains too little). Each child's Hessian sum must be at least ``min_leaf_samples`` times the
    node's mean Hessian. Ties are broken by lowest feature index, then lowest bin.
    """
    units = dict(zip(SUM_COLUMNS, (LOSS_UNIT, LOSS_UNIT, 1)))
    left, total = (
        {name: col(side)[name] * unit for name, unit in units.items()}
        for side in ("low", "whole")
    )
    right = {name: total[name] - left[name] for name in SUM_COLUMNS}

    def score_node(stats: dict[str, Column]) -> Column:
        return (
            stats["gradient"]
            * stats["gradient"]
            / (stats["curvature"] + L2_REGULARIZATION)
        )

    def newton_step(stats: dict[str, Column]) -> Column:
        return (
            -params.learning_rate
            * stats["gradient"]
            / (stats["curvature"] + L2_REGULARIZATION)
        )

    split_score = score_node(left) + score_node(right)
    min_hessian = total["curvature"] * params.min_leaf_samples / total["members"]
    is_valid = (total["members"] >= 2 * params.min_leaf_samples) & (
        split_score > score_node(total) + MIN_SPLIT_GAIN
    )
    is_valid &= least(left["curvature"], right["curvature"]) >= min_hessian
    larger_child = 2 * col("node") + (right["members"] > left["members"]).cast("int")
    split = struct(
        "feature",
        "bin",
        array(newton_step(left), newton_step(right)).alias("steps"),
        larger_child.alias("larger"),
    )
    rank_key = when(is_valid, struct(split_score, -col("feature"), -col("bin")))
    return {"weight": newton_step(total), "split": split, "merit": rank_key}


def _expand_node() -> Column:
    """Expand a node's ``weight`` and best ``split`` into an array of the node and, if it splits, its two children."""
    node, split = col("node"), col("split")

    def make_node(node_id: Column, weight: Column, is_current: bool) -> Column:
        split_cols = [
            when(lit(is_current), split[name]).alias(name)
            for name in ("feature", "bin")
        ]
        is_smaller = lit(not is_current) & (node_id != split["larger"])
        return struct(
            node_id.alias("node"),
            weight.alias("weight"),
            *split_cols,
            is_smaller.alias("is_smaller"),
        )

    current = make_node(node, col("weight"), True)
    children = [
        make_node(2 * node + side, split["steps"][side], False) for side in (0, 1)
    ]
    return when(split.isNull(), array(current)).otherwise(array(current, *children))
