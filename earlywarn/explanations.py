"""Explain per-series models with split-based feature importances and per-metric contributions to holdout alerts.

Everything is loaded from a saved bundle, so generating explanations never trains a model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_zip,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    size,
    zeroifnull,
)
from pyspark.sql.types import StructType

from earlywarn.alerts import with_debounced_alerts
from earlywarn.config import HOST_READINGS_SCHEMA, PRIMARY_METRIC
from earlywarn.features import feature_catalog
from earlywarn.inference import (
    labelled_series,
    contribution_columns,
    with_contributions,
    with_scores,
)
from earlywarn.models.bundles import Bundle, Model, load_bundle
from earlywarn.retraining import retrain_per_series
from earlywarn.samples import is_test, with_split, with_target
from earlywarn.storage import (
    checkpoint,
    replace_table,
    new_scratch_path,
    create_small_dataframe,
    list_versions,
)
from earlywarn.thresholds import with_warnings
from earlywarn.timeline import order_readings

EXPLAINED_SCHEMA = """series_id string, idx bigint, ts timestamp_ntz, target int, n_features int, score double,
    threshold double, alert boolean, base double, parts map<string, double>, top_metric string"""


def explain_holdout(readings_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Explain the test samples of every series that has a model, returning rows in ``EXPLAINED_SCHEMA``.

    Consecutive warnings are counted from the first test sample. ``base``, ``parts`` and ``top_metric`` come from
    ``with_contributions``, and the sum of the base and the contributions gives the score.
    """
    settings = bundle.settings
    samples = with_split(
        with_target(labelled_series(readings_df, bundle), settings.horizon), settings
    )
    scored = with_scores(samples, bundle.models, settings.features, is_test())
    explained = (
        with_contributions(scored, bundle.models, settings.features, is_test())
        .where(isnotnull("score"))
        .with_columns(n_features=_input_count(map_keys("parts"), bundle))
    )
    debounced = with_debounced_alerts(
        with_warnings(explained, bundle.thresholds), settings.warnings_in_a_row
    )
    return debounced.rows.select(StructType.fromDDL(EXPLAINED_SCHEMA).names)


def model_importances(bundle: Bundle) -> DataFrame:
    """Return one row per model and feature with its ``metric``, name and importance (fraction of the model's splits)."""
    spark = bundle.thresholds.sparkSession
    lookback = bundle.settings.features.lookback
    models_df = (
        bundle.models.to_table(spark)
        if isinstance(bundle.models, Model)
        else bundle.models
    )
    feature_metrics, feature_names = map(
        list, zip(*feature_catalog(bundle.metrics, lookback))
    )
    catalog = arrays_zip(
        lit(feature_metrics).alias("metric"), lit(feature_names).alias("feature_name")
    )
    model_features = F.filter(
        catalog, lambda entry: array_contains("metrics", entry["metric"])
    )
    split_features_df = models_df.select(
        "model_name", array_compact(flatten("trees.nodes")["feature"]).alias("tested")
    )
    importances_df = (
        split_features_df.select(
            "model_name",
            size("tested").alias("splits"),
            explode("tested").alias("feature_no"),
        )
        .groupBy("model_name", "feature_no")
        .agg((count("*") / F.max("splits")).alias("importance"))
    )
    return (
        models_df.select(
            "model_name", posexplode(model_features).alias("feature_no", "input")
        )
        .join(importances_df, ["model_name", "feature_no"], "left")
        .select(
            "model_name",
            "feature_no",
            "input.*",
            zeroifnull("importance").alias("importance"),
        )
    )


def explain_bundle(
    readings_df: DataFrame, bundle_path: str, output_path: str
) -> DataFrame:
    """Run ``explain_holdout`` on a saved bundle and write the ``alerts`` and ``importances`` tables."""
    bundle = load_bundle(readings_df.sparkSession, bundle_path)
    explained_df = checkpoint(explain_holdout(readings_df, bundle))
    replace_table(
        explained_df.where(col("alert")).drop("alert"), f"{output_path}/alerts"
    )
    replace_table(model_importances(bundle), f"{output_path}/importances")
    return explained_df


def _input_count(metrics: Column, bundle: Bundle) -> Column:
    """Return the feature vector length for a model that uses the given subset of the bundle's metrics."""
    feature_metrics = [
        metric
        for metric, _ in feature_catalog(
            bundle.metrics, bundle.settings.features.lookback
        )
    ]
    extra_counts = [
        feature_metrics.count(metric) * array_contains(metrics, metric).cast("int")
        for metric in bundle.metrics[1:]
    ]
    return sum(extra_counts, lit(feature_metrics.count(PRIMARY_METRIC)))


# Predefined queries over a directory of tables


def explain_own_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain one model per host and return the CPU, memory and traffic contributions to each holdout score."""
    readings_df = (
        spark.read.schema(HOST_READINGS_SCHEMA)
        .parquet(f"{data_dir}/host_readings.parquet")
        .drop("arrived_at")
    )
    scratch_dir = new_scratch_path(spark, "explained")
    retrain_per_series(order_readings(readings_df), f"{scratch_dir}/bundle")
    if list_versions(spark, f"{scratch_dir}/bundle"):
        explained_df = explain_bundle(readings_df, f"{scratch_dir}/bundle", scratch_dir)
    else:
        # No host had enough history to train a model.
        explained_df = create_small_dataframe(spark, [], EXPLAINED_SCHEMA)
    return explained_df.select(
        *explained_df.drop("parts", "top_metric").columns,
        *contribution_columns(),
        "top_metric",
    )
