import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, posexplode, raise_error

from earlywarn.config import STORED_MODELS_SCHEMA, TreeParams
from earlywarn.models import lagged, levelwise, per_series
from earlywarn.models.bundles import (
    THRESHOLD_SCHEMA,
    Bundle,
    Forest,
    Model,
    make_leaf,
    load_bundle,
    read_model,
    save_bundle,
)
from earlywarn.models.per_series import fit_per_series
from earlywarn.retraining import score_holdout
from earlywarn.samples import is_train, mark_samples, build_sample_vectors
from earlywarn.scaling import FIT_ROWS
from earlywarn.storage import scratch_table, create_small_dataframe
from earlywarn.thresholds import join_thresholds
from earlywarn.timeline import order_readings
from tests.building import (
    NO_BROADCASTS,
    SMALL_SETTINGS,
    make_block_config,
    configured,
    make_host_with_precursors,
    readings,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import generate_random_trees


def trace_decision_path(tree, features):
    path = [tree["nodes"][0]]
    while (node := path[-1])["feature"] is not None:
        path.append(
            tree["nodes"][
                (
                    node["low"]
                    if features[node["feature"]] <= node["cut"]
                    else node["high"]
                )
            ]
        )
    return path


def fit_locally(features, targets, params, prior=-1.0):
    cuts = per_series.compute_quantile_cuts(features, params.bins)
    block = per_series.SampleBlock(
        per_series.encode(features, cuts).T.copy(), targets, prior, params
    )
    partial_trees = [
        per_series.PartialTree({}, np.zeros(2 ** (params.depth + 1)), [per_series.ROOT])
    ]
    parents = {}
    while partial_trees[-1].wanted:
        parents = per_series.grow(
            partial_trees, parents, block.measure(partial_trees), params
        )
    return per_series.finalize_trees(partial_trees, cuts, prior), cuts


@pytest.fixture(scope="module")
def fleet(spark):
    return readings(
        spark, a=make_host_with_precursors(1, 1500), b=make_host_with_precursors(2, 600)
    )


def test_forest_scores_and_contributions_match_tree_traversal():
    rng = np.random.default_rng(6)
    trees = [*generate_random_trees(rng, 12, 1), {"nodes": [make_leaf(0.3)]}]
    features = rng.uniform(0, 0.4, (50, 12))
    root = trees[0]["nodes"][0]
    features[0, root["feature"]] = root["cut"]
    forest = Forest.of(trees)
    for row, score, contributions in zip(
        features, forest.scores(features), forest.contributions(features)
    ):
        paths, expected = [trace_decision_path(tree, row) for tree in trees], np.zeros(
            12
        )
        for path in paths:
            for node, child in zip(path, path[1:]):
                expected[node["feature"]] += child["weight"] - node["weight"]
        assert score == pytest.approx(
            1 / (1 + math.exp(-sum(path[-1]["weight"] for path in paths)))
        )
        np.testing.assert_allclose(contributions, expected, atol=1e-12)


def test_forest_rejects_cycles_and_too_few_inputs():
    split = {"feature": 5, "cut": 0.0, "low": 1, "high": 1, "weight": 0.0}
    with pytest.raises(ValueError, match="needs 6 inputs"):
        Forest.of([{"nodes": [split, make_leaf(1)]}]).scores(np.zeros((1, 5)))
    with pytest.raises(ValueError, match="cycle"):
        Forest.of([{"nodes": [split | {"high": 0}, make_leaf(1)]}])


@pytest.mark.parametrize("size", [300, 3000])
def test_every_split_maximizes_gain(size):
    rng = np.random.default_rng(size)
    params = TreeParams(trees=1, depth=3, positive_weight=1)
    features = rng.normal(size=(size, 5))
    targets = (
        features[:, 4] * features[:, 2] + features[:, 0] + rng.normal(size=size) > 1
    ).astype(int)
    (tree,), cuts = fit_locally(features, targets, params, prior=0.0)

    def compute_node_score(mask):
        return (0.5 - targets[mask]).sum() ** 2 / (
            0.25 * mask.sum() + per_series.L2_REGULARIZATION
        )

    def compute_gain(mask, feature, cut):
        low = mask & (features[:, feature] <= cut)
        high = mask & (features[:, feature] > cut)
        return (
            compute_node_score(low) + compute_node_score(high)
            if min(low.sum(), high.sum()) >= params.min_leaf_samples
            else 0
        )

    node_queue = [(tree["nodes"][0], np.ones(size, bool))]
    for node, mask in node_queue:
        if node["feature"] is not None:
            best_gain = max(
                compute_gain(mask, feature, cut)
                for feature in range(5)
                for cut in cuts[feature]
            )
            assert compute_gain(mask, node["feature"], node["cut"]) == pytest.approx(
                best_gain
            )
            low = features[:, node["feature"]] <= node["cut"]
            node_queue += [
                (tree["nodes"][node["low"]], mask & low),
                (tree["nodes"][node["high"]], mask & ~low),
            ]
    assert 7 < len(node_queue) <= 15


def test_leaf_weights_are_newton_steps_on_residuals_of_previous_trees():
    rng = np.random.default_rng(8)
    params = TreeParams(trees=9, depth=3)
    features = rng.normal(size=(400, 4))
    targets = (features[:, 0] + rng.normal(size=400) > 1).astype(int)
    trees, _ = fit_locally(features, targets, params)
    assert len(trees) == 9

    scores = Forest.of(trees[:-1]).scores(features)
    sample_weights = np.where(targets == 1, 5, 1)
    leaf_weights = np.array(
        [trace_decision_path(trees[-1], row)[-1]["weight"] for row in features]
    )
    for leaf_weight in set(leaf_weights):
        gradient = (sample_weights * (scores - targets))[leaf_weights == leaf_weight]
        hessian = (sample_weights * scores * (1 - scores))[leaf_weights == leaf_weight]
        assert leaf_weight == pytest.approx(
            -0.05 * gradient.sum() / (hessian.sum() + per_series.L2_REGULARIZATION)
        )


def test_distributed_fit_matches_single_task_fit(spark):
    no_incidents = make_host_with_precursors(3, 400) | {"label": [0] * 400}
    cpu_only = {
        name: make_host_with_precursors(2, 500)[name] for name in ("value", "label")
    }
    hosts_df = readings(
        spark, a=make_host_with_precursors(1), b=cpu_only, calm=no_incidents
    )
    settings = SMALL_SETTINGS.with_trees(trees=3, depth=4)
    node_tables = []
    for spark_conf in ({}, make_block_config(300)):
        with configured(spark, spark_conf):
            models_df = fit_per_series(
                mark_samples(order_readings(hosts_df), settings).checkpoint(), settings
            )
            trees_df = models_df.select(
                "model_name",
                F.size("metrics"),
                posexplode("trees.nodes").alias("tree", "nodes"),
            )
            node_tables.append(
                trees_df.select("*", posexplode("nodes"))
                .select(*trees_df.columns[:3], "pos", "col.*")
                .toArrow()
            )
    assert_same_rows(*node_tables, tolerance=1e-12)
    assert node_tables[0].num_rows > 50 and not spark.catalog.listTables(
        pattern="earlywarn_*"
    )


def test_routing_shuffles_trees_but_not_samples(spark, capsys):
    series_df = create_small_dataframe(spark, [(0, 2)], "series bigint, blocks bigint")
    schema = "series bigint, node int, weight double, feature int, bin int, is_smaller boolean"
    nodes_df = create_small_dataframe(
        spark, [(0, 1, 0.0, 1, 4, False), (0, 3, 0.0, 0, 0, False)], schema
    )
    rows = [(0, 0, [0x40]), (0, 1, [0x50]), (0, 1, [0x51])]
    with configured(spark, NO_BROADCASTS), scratch_table(
        spark, "samples", levelwise.BLOCK_KEYS, 4
    ) as store:
        samples_df = store(
            create_small_dataframe(
                spark, rows, "series bigint, block bigint, words array<bigint>"
            )
        )
        routed_df = levelwise._TreeGrower(series_df, SMALL_SETTINGS.trees, 4).routed(
            samples_df, nodes_df, steps=3
        )
        assert sorted(row.node for row in routed_df.collect()) == [2, 6, 7]
        routed_df.explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert "ShuffledHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_first_level_shuffles_twice_and_last_level_omits_histograms(
    spark, fleet, monkeypatch, capsys
):
    levels = []
    original_split = levelwise._TreeGrower._split

    def spy_split(*args, **kwargs):
        levels.append(original_split(*args, **kwargs))
        if len(levels) == 1:
            levels[0].explain()
        return levels[-1]

    monkeypatch.setattr(levelwise._TreeGrower, "_split", spy_split)
    settings = SMALL_SETTINGS.with_trees(trees=1, depth=2)
    with configured(spark, {FIT_ROWS.setting: "0"}):
        fit_per_series(
            mark_samples(order_readings(fleet), settings).checkpoint(), settings
        )
    assert capsys.readouterr().out.count("Exchange") == 2
    assert ["cells" in level.columns for level in levels] == [True, False]


def test_job_count_is_independent_of_number_of_long_series(spark):
    settings = SMALL_SETTINGS.with_trees(trees=1, depth=2)
    sc = spark.sparkContext
    job_counts = []
    for num_series in (2, 20):
        hosts_df = readings(
            spark,
            **{
                f"host {seed}": make_host_with_precursors(seed, 300)
                for seed in range(num_series)
            },
        )
        with configured(
            spark, make_block_config(100) | {"spark.sql.adaptive.enabled": "false"}
        ):
            timeline = mark_samples(order_readings(hosts_df), settings).checkpoint()
            sc.setLocalProperty("spark.jobGroup.id", f"fitting {num_series}")
            assert len(fit_per_series(timeline, settings).collect()) == num_series
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"fitting {num_series}"))
        )
    assert job_counts[0] == job_counts[1] > 0


def test_series_are_shuffled_before_feature_extraction(fleet, capsys):
    fit_per_series(
        mark_samples(order_readings(fleet), SMALL_SETTINGS).checkpoint(), SMALL_SETTINGS
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("InArrow") == 1 and "features" not in plan
    )


def test_single_class_series_gets_constant_score(spark):
    host = make_host_with_precursors(3, 200)
    hosts_df = readings(
        spark, calm=host | {"label": [0] * 200}, down=host | {"label": [1] * 200}
    )
    timeline = mark_samples(order_readings(hosts_df), SMALL_SETTINGS)
    scores_df = (
        score_holdout(
            timeline, fit_per_series(timeline, SMALL_SETTINGS), SMALL_SETTINGS
        )
        .rows.select("series_id", "score")
        .distinct()
    )
    (_, negative_score), (_, positive_score) = sorted(scores_df.collect())
    assert 0 < negative_score < 0.01 and 0.99 < positive_score < 1


def test_bundle_is_replaced_atomically(spark, tmp_path):
    path = str(tmp_path / "bundle")
    rng = np.random.default_rng(10)
    old_model, new_model = (
        Model("cpu", ("value",), generate_random_trees(rng, 34, 1)) for _ in range(2)
    )
    save_bundle(Bundle.of_model(spark, old_model, SMALL_SETTINGS), path)
    with pytest.raises(Exception, match="stopped while saving"):
        failing_df = spark.range(1).where(raise_error("stopped while saving").isNull())
        save_bundle(Bundle.of_model(spark, new_model), path, {"report": failing_df})

    with pytest.raises(ValueError, match="needs a trained model"):
        save_bundle(Bundle.of_model(spark, Model("cpu", ("value",), [])), path)

    loaded = load_bundle(spark, path)
    assert (loaded.models, loaded.settings, loaded.version) == (
        old_model,
        SMALL_SETTINGS,
        1,
    )
    assert (
        join_thresholds(readings(spark, a=[1.0]), loaded.thresholds).first().threshold
        == 0.5
    )
    save_bundle(Bundle.of_model(spark, new_model), path)
    assert load_bundle(spark, path).models == new_model


def test_missing_model_raises_file_not_found(spark, tmp_path, odd_dir):
    with pytest.raises(FileNotFoundError):
        load_bundle(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_model(spark, str(tmp_path / "models"), "cpu")
    with pytest.raises(FileNotFoundError, match="'disk'"):
        read_model(spark, f"{odd_dir}/stored_models.parquet", "disk")


def test_bundle_limits_models_per_file(spark, tmp_path):
    rows = [(f"host {i}", ["value"], [{"nodes": [make_leaf(i)]}]) for i in range(200)]
    models_df = create_small_dataframe(spark, rows, STORED_MODELS_SCHEMA)
    save_bundle(
        Bundle(models_df, create_small_dataframe(spark, [], THRESHOLD_SCHEMA)),
        str(tmp_path),
    )
    file_counts_df = (
        load_bundle(spark, str(tmp_path)).models.groupBy(input_file_name()).count()
    )
    assert file_counts_df.agg(F.sum("count"), F.max("count")).first() == (200, 64)


def test_histogram_is_built_only_for_smaller_sibling(monkeypatch):
    sample_counts = []
    original_histogram = per_series.SampleBlock._histogram

    def spy_histogram(block, sample_indices):
        sample_counts.append(len(sample_indices))
        return original_histogram(block, sample_indices)

    monkeypatch.setattr(per_series.SampleBlock, "_histogram", spy_histogram)
    targets = (np.arange(1_000) < 100).astype(int)
    fit_locally(targets[:, None].astype(float), targets, TreeParams(trees=1, depth=2))
    assert sample_counts == [1_000, 100]


@pytest.mark.parametrize("bins", [2, 16, 64])
def test_single_and_paired_feature_histograms_produce_same_trees(monkeypatch, bins):
    rng = np.random.default_rng(12)
    params = TreeParams(trees=4, bins=bins)
    fitted_trees = []
    features = rng.normal(size=(900, 7))
    targets = (features[:, 6] * features[:, 1] + rng.normal(size=900) > 1).astype(int)
    for pairing_threshold in (0, len(targets)):
        monkeypatch.setattr(per_series, "PAIRED_SAMPLES", pairing_threshold)
        fitted_trees.append(fit_locally(features, targets, params)[0])
    assert fitted_trees[0] == fitted_trees[1] and len(fitted_trees[0][-1]["nodes"]) > 7


@pytest.mark.parametrize(("lookback", "bins"), [(288, 16), (25, 64), (2, 2)])
def test_lookback_features_use_lagged_histograms_and_produce_same_trees(
    spark, monkeypatch, lookback, bins
):
    settings = SMALL_SETTINGS.with_features(lookback=lookback).with_trees(
        trees=6, bins=bins
    )
    timeline = mark_samples(
        order_readings(readings(spark, a=make_host_with_precursors(4, 2_500))), settings
    )
    samples = sorted(
        build_sample_vectors(timeline, settings, is_train())
        .select("idx", "features", "target")
        .collect()
    )
    features = np.array([row.features for row in samples])
    targets = np.array([row.target for row in samples])
    expected, cuts = fit_locally(features, targets, settings.trees)

    calls = []
    original_counted = per_series.SampleBlock._counted

    def spy_counted(block, sample_indices, terms, first_feature):
        calls.append((len(sample_indices), first_feature))
        return original_counted(block, sample_indices, terms, first_feature)

    monkeypatch.setattr(per_series.SampleBlock, "_counted", spy_counted)
    monkeypatch.setattr(per_series, "LAGGED_VALUES", 0)
    block = per_series.SampleBlock(
        per_series.encode(features, cuts).T.copy(),
        targets,
        -1.0,
        settings.trees,
        lookback,
    )
    partial_trees = [
        per_series.PartialTree(
            {}, np.zeros(2 ** (settings.trees.depth + 1)), [per_series.ROOT]
        )
    ]
    parents = {}
    while partial_trees[-1].wanted:
        parents = per_series.grow(
            partial_trees, parents, block.measure(partial_trees), settings.trees
        )
    assert per_series.finalize_trees(partial_trees, cuts, -1.0) == expected
    assert {
        first_feature
        for num_samples, first_feature in calls
        if num_samples == len(targets)
    } == {lookback - lookback % 2}


@pytest.mark.parametrize("exceptions", [0.0, 0.1, 1.0])
@pytest.mark.parametrize("size", [1, 737, 30_000])
def test_lagged_histograms_are_exact_up_to_max_total(size, exceptions):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 16, size + 287, np.uint8) * (rng.random(size + 287) < 0.1)
    bins = np.lib.stride_tricks.sliding_window_view(values, 288)
    bins = np.where(
        rng.random(bins.shape) < exceptions,
        rng.integers(0, 16, bins.shape, np.uint8),
        bins,
    )
    sample_indices = np.flatnonzero(rng.random(size) < 0.99)
    max_term = lagged.MAX_EXACT_TOTAL // size
    terms = (
        max_term
        - rng.integers(0, 999, len(sample_indices))
        + 1j * rng.integers(-max_term, max_term, len(sample_indices))
    )
    actual = lagged.LaggedBins(bins, 16).histograms(sample_indices, terms)
    np.testing.assert_array_equal(
        actual, per_series.compute_row_histograms(bins[sample_indices], terms, 16)
    )
