"""Command-line interface: run ``python -m earlywarn COMMAND ...``, or launch it with ``spark-submit``.

Every command prints the first rows of its result, and writes the full result if ``--result`` specifies a table.
"""

import argparse
import importlib
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earlywarn import (
    correlation,
    csv_files,
    evaluation,
    experiments,
    explanations,
    gaps,
    inference,
    labels,
    retraining,
    upkeep,
)
from earlywarn.config import (
    ALL_METRICS,
    PRIMARY_METRIC,
    SPARK_TUNING,
    Settings,
    get_metric_columns,
)
from earlywarn.models.bundles import Bundle, load_bundle, read_model
from earlywarn.storage import read_input, replace_table
from earlywarn.streaming.alerts import (
    DebounceStream,
    OutcomeStream,
    inference_on_folder,
)
from earlywarn.streaming.features import BaselineStream, FleetFileStream
from earlywarn.streaming.jobs import ALLOWED_LATENESS, Stream, feed_schema, open_feed
from earlywarn.streaming.silences import MAX_REPORT_GAP, SilenceStream
from earlywarn.thresholds import get_latest_thresholds
from earlywarn.timeline import order_finite_readings, order_readings

Query = Callable[[SparkSession, str], DataFrame]

# Modules that contain predefined queries.
QUERY_MODULES = """csv_files labels samples features thresholds evaluation alerts inference gaps correlation profiles upkeep
    retraining explanations experiments streaming.features streaming.alerts streaming.silences""".split()


def all_queries() -> dict[str, Query]:
    """Return the functions in ``QUERY_MODULES`` with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module_name in QUERY_MODULES
        for name, member in vars(
            importlib.import_module(f"earlywarn.{module_name}")
        ).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def minutes(number: str) -> timedelta:
    return timedelta(minutes=float(number))


OPTIONS: dict[str, dict[str, Any]] = {
    "--input": {"required": True, "help": "folder of CSV files, one per series"},
    "--readings": {
        "required": True,
        "help": "Parquet table of readings, or a merged history",
    },
    "--score-log": {"required": True, "help": "Parquet table of logged scores"},
    "--saves": {"required": True, "help": "Parquet log of saved thresholds"},
    "--thresholds": {
        "required": True,
        "help": "table of current thresholds to upsert into",
    },
    "--bundle": {"required": True, "help": "folder to save the bundle in"},
    "--output": {"required": True, "help": "table or report to write"},
    "--pooled": {"action": "store_true", "help": "train one model for all series"},
    "--replace-all": {
        "action": "store_true",
        "help": "drop the saved models of series that are not retrained now",
    },
    "--series": {"required": True, "help": "the column that names the series"},
    "--time": {"required": True, "help": "the column of times"},
    "--value": {"required": True, "help": "the column of the watched metric"},
    "--label": {
        "required": True,
        "help": "the column that is 1 or true during an incident",
    },
    "--tiebreak": {
        "nargs": "*",
        "default": [],
        "help": "columns that order rows of the same time",
    },
    "--extra-metrics": {
        "nargs": "*",
        "default": [],
        "help": "columns of leading indicators",
    },
    "--days": {
        "type": int,
        "default": 3,
        "help": "how many of the latest days to test on",
    },
    "--settings": {
        "type": json.loads,
        "default": {},
        "help": 'settings as JSON, such as {"trees": {"depth": 4}}',
    },
    "--lookback": {"type": int, "help": "rows that a sample looks back"},
    "--horizon": {"type": int, "help": "rows that a target looks ahead"},
    "--model": {
        "required": True,
        "help": "a saved bundle, or with --model-name a Parquet table of models",
    },
    "--model-name": {"help": "the model to take from a table of models"},
    "--model-thresholds": {
        "help": "with --model-name: a log of saved thresholds, or the table of current ones"
    },
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files land, in order of arrival",
    },
    "--alerts": {"required": True, "help": "table to append alerts to"},
    "--scores": {"help": "table to append all scores to"},
    "--lateness": {
        "type": minutes,
        "default": ALLOWED_LATENESS,
        "help": "minutes that a reading may be late",
    },
    "--slot": {
        "type": minutes,
        "default": gaps.RESAMPLE_INTERVAL,
        "help": "minutes that one row stands for",
    },
    "--longest-pause": {
        "type": minutes,
        "default": MAX_REPORT_GAP,
        "help": "minutes that a metric may go unreported",
    },
    "--metrics": {"nargs": "+", "default": ALL_METRICS, "help": "the metrics to watch"},
    "--state": {"required": True, "help": "folder for the stream's saved state"},
    "--every": {
        "help": "keep running with this trigger interval, such as '5 minutes'; otherwise catch up and stop"
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended: release the readings that are held back",
    },
    "--data-dir": {"required": True, "help": "folder of the input tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
TUNING_OPTIONS = ("--settings", "--lookback", "--horizon")
MODEL_OPTIONS = ("--model", "--model-name", "--model-thresholds", *TUNING_OPTIONS)
COLUMN_OPTIONS = (
    "--series",
    "--time",
    "--value",
    "--label",
    "--tiebreak",
    "--extra-metrics",
)
STREAMING_OPTIONS = ("--state", "--every", "--finish")


def validate_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check metric files, and quarantine their rejected lines."""
    return csv_files.validate_files(
        csv_files.read_numbered_lines(spark, args.input),
        args.output,
        _load_settings(args),
    )


def profile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the incident label rate for each labelled file and across all files."""
    return csv_files.profile_labels(spark, args.input)


def retrain_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save one model and threshold for each metric file."""
    return retraining.retrain_files(
        spark, args.input, args.bundle, _load_settings(args), args.replace_all
    )


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save one model per series, or a single pooled model."""
    timeline = order_readings(read_input(spark, args.readings))
    if args.pooled:
        return retraining.retrain_pooled(timeline, args.bundle, _load_settings(args))
    return retraining.retrain_per_series(
        timeline, args.bundle, _load_settings(args), args.replace_all
    )


def retrain_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save one model from a labelled table with custom column names."""
    settings = _load_settings(args)
    column_args = {
        key: vars(args)[key]
        for key in ("series", "time", "value", "label", "tiebreak", "extra_metrics")
    }
    window_args = {"lookback": settings.features.lookback, "horizon": settings.horizon}
    return retraining.retrain_from_log(
        read_input(spark, args.readings),
        args.bundle,
        **column_args,
        **window_args,
        settings=settings,
    )


def retrain_drifted(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the series whose values have drifted since their threshold was last saved."""
    readings = read_input(spark, args.readings)
    threshold_log = read_input(spark, args.saves)
    return retraining.retrain_drifted(
        readings, threshold_log, args.bundle, args.thresholds, _load_settings(args)
    )


def evaluate_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate one model for each labelled file, and write the fleet report."""
    return retraining.evaluate_files(
        spark, args.input, args.output, _load_settings(args)
    )


def evaluate_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate logged scores against labelled readings, and write the fleet report."""
    readings = read_input(spark, args.readings)
    scores = read_input(spark, args.score_log)
    return evaluation.evaluate_logged_scores(
        readings, scores, args.output, _load_settings(args)
    )


def walk_forward(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest daily retraining on labelled readings, saving each day's bundle."""
    readings = read_input(spark, args.readings)
    timeline = order_finite_readings(readings, get_metric_columns(readings.columns))
    return experiments.walk_forward(
        timeline, args.bundle, args.days, _load_settings(args)
    )


def backtest_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest a model on recent history, write the timeline and evaluate the alerts."""
    return inference.backtest(
        read_input(spark, args.readings), _load_bundle(spark, args), args.output
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every reading and write the results."""
    return inference.score_all(
        read_input(spark, args.readings), _load_bundle(spark, args), args.output
    )


def recent_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the latest readings of each series and list the alerts."""
    return inference.recent_alerts(
        read_input(spark, args.readings), _load_bundle(spark, args, "window")
    ).alerts


def current_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the risk score for the latest reading of each series."""
    return inference.current_risk(
        read_input(spark, args.readings), _load_bundle(spark, args, "window")
    )


def alert_through_gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score all readings, including those with missing metrics, and write the alerts."""
    return gaps.write_alerts_with_gaps(
        read_input(spark, args.readings), _load_bundle(spark, args), args.output
    )


def explain_bundle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write metric attributions for a bundle's held-out alerts and feature importances for each of its models."""
    return explanations.explain_bundle(
        read_input(spark, args.readings), args.model, args.output
    )


def resample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resample readings to a fixed interval, label them and write them for retraining."""
    return gaps.write_resampled_labels(
        read_input(spark, args.readings), args.output, args.slot, _load_settings(args)
    )


def merge_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge incoming readings into the history table."""
    return upkeep.merge_deliveries(read_input(spark, args.readings), args.output)


def refresh_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add readings to the label table and refresh its labels."""
    return upkeep.refresh_labels(
        read_input(spark, args.readings), args.output, _load_settings(args).labels
    )


def recalibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert thresholds calibrated on logged scores."""
    readings, scores, threshold_log = (
        read_input(spark, path) for path in (args.readings, args.score_log, args.saves)
    )
    return upkeep.recalibrate_thresholds(
        readings, scores, threshold_log, args.thresholds, _load_settings(args)
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export readings as CSV, with one directory per series."""
    csv_files.export_series(read_input(spark, args.readings), args.output)


def study_lags(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the correlograms of each series and show the lags they identify."""
    return correlation.analyze_lags(
        order_finite_readings(read_input(spark, args.readings)), args.output
    )


def study_incidents(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the incidents in metric files and write the readings around each file's first incident."""
    return labels.analyze_incidents(
        csv_files.read_metric_files(spark, args.input),
        args.output,
        _load_settings(args).labels,
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Score a live feed and append alerts, reloading the bundle whenever a new version is saved."""
    bundle = _load_bundle(spark, args, "window") if args.model_name else args.model
    options = {"scores_path": args.scores, "lateness": args.lateness}
    _run_stream(
        inference_on_folder(
            spark, args.feed, bundle, args.alerts, args.state, **options
        ),
        args,
    )


def watch_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of daily true positives, false positives and false negatives for each live series."""
    bundle = _load_bundle(spark, args, "window")
    feed = open_feed(spark, args.feed, feed_schema(bundle.metrics))
    _run_stream(
        OutcomeStream(feed, bundle, args.output, args.state, args.lateness), args
    )


def debounce(spark: SparkSession, args: Namespace) -> None:
    """Generate debounced alerts from a live feed of scores."""
    feed = open_feed(spark, args.feed, feed_schema(["score"]))
    thresholds = _load_thresholds(spark, args.saves)
    min_streak = _load_settings(args).warnings_in_a_row
    _run_stream(
        DebounceStream(
            feed,
            thresholds,
            args.alerts,
            args.state,
            args.scores,
            min_streak,
            args.lateness,
        ),
        args,
    )


def track_baselines(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the daily mean and spread of each live series."""
    feed = open_feed(spark, args.feed, feed_schema([PRIMARY_METRIC]))
    _run_stream(BaselineStream(feed, args.output, args.state, args.lateness), args)


def watch_silences(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of hosts and metrics that stopped reporting, and when they resumed."""
    feed = open_feed(spark, args.feed, feed_schema(args.metrics))
    _run_stream(
        SilenceStream(
            feed,
            args.output,
            args.state,
            args.metrics,
            args.longest_pause,
            args.lateness,
        ),
        args,
    )


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Append labelled CSV files to a table as they land."""
    _run_stream(FleetFileStream(spark, args.input, args.output, args.state), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    return all_queries()[args.name](spark, args.data_dir)


# Each function is exposed as a subcommand named after it, accepting the listed ``OPTIONS``.
COMMANDS = {
    validate_files: ("--input", "--output", *TUNING_OPTIONS),
    profile_files: ("--input",),
    retrain_files: ("--input", "--bundle", "--replace-all", *TUNING_OPTIONS),
    retrain: ("--readings", "--bundle", "--pooled", "--replace-all", *TUNING_OPTIONS),
    retrain_log: ("--readings", "--bundle", *COLUMN_OPTIONS, *TUNING_OPTIONS),
    retrain_drifted: (
        "--readings",
        "--saves",
        "--bundle",
        "--thresholds",
        *TUNING_OPTIONS,
    ),
    evaluate_files: ("--input", "--output", *TUNING_OPTIONS),
    evaluate_scores: ("--readings", "--score-log", "--output", *TUNING_OPTIONS),
    walk_forward: ("--readings", "--bundle", "--days", *TUNING_OPTIONS),
    backtest_model: ("--readings", "--output", *MODEL_OPTIONS),
    score: ("--readings", "--output", *MODEL_OPTIONS),
    recent_alerts: ("--readings", *MODEL_OPTIONS),
    current_risk: ("--readings", *MODEL_OPTIONS),
    alert_through_gaps: ("--readings", "--output", *MODEL_OPTIONS),
    explain_bundle: ("--readings", "--model", "--output"),
    resample: ("--readings", "--output", "--slot", *TUNING_OPTIONS),
    merge_deliveries: ("--readings", "--output"),
    refresh_labels: ("--readings", "--output", *TUNING_OPTIONS),
    recalibrate: (
        "--readings",
        "--score-log",
        "--saves",
        "--thresholds",
        *TUNING_OPTIONS,
    ),
    export_csv: ("--readings", "--output"),
    study_lags: ("--readings", "--output"),
    study_incidents: ("--input", "--output", *TUNING_OPTIONS),
    serve: (
        "--feed",
        "--alerts",
        "--scores",
        "--lateness",
        *MODEL_OPTIONS,
        *STREAMING_OPTIONS,
    ),
    watch_outcomes: (
        "--feed",
        "--output",
        "--lateness",
        *MODEL_OPTIONS,
        *STREAMING_OPTIONS,
    ),
    debounce: (
        "--feed",
        "--saves",
        "--alerts",
        "--scores",
        "--lateness",
        *TUNING_OPTIONS,
        *STREAMING_OPTIONS,
    ),
    track_baselines: ("--feed", "--output", "--lateness", *STREAMING_OPTIONS),
    watch_silences: (
        "--feed",
        "--output",
        "--metrics",
        "--longest-pause",
        "--lateness",
        *STREAMING_OPTIONS,
    ),
    ingest_files: ("--input", "--output", *STREAMING_OPTIONS),
    query: ("name", "--data-dir"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earlywarn",
        description="Early warning of incidents in metric time series.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--result", help="table to store the command's whole result in"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 0 on success, or 1 if a model or bundle is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("earlywarn").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("earlywarn").config(map=SPARK_TUNING)
    try:
        result = args.run(
            SparkSession.getActiveSession() or builder.getOrCreate(), args
        )
    except FileNotFoundError as exc:
        print(f"earlywarn: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        (replace_table(result, args.result) if args.result else result).show(
            50, truncate=120
        )
    return 0


def _load_settings(args: Namespace) -> Settings:
    settings = Settings.from_dict(args.settings)
    if args.lookback is not None:
        settings = settings.with_features(lookback=args.lookback)
    return settings if args.horizon is None else replace(settings, horizon=args.horizon)


def _load_bundle(
    spark: SparkSession, args: Namespace, ema_scope: str = "history"
) -> Bundle:
    """Load a saved bundle with its own settings, or build one from a model table using the command-line settings.

    In the latter case, ``ema_scope`` is the default moving-average scope, since live commands only see the lookback
    window. The command-line settings can override it.
    """
    if args.model_name is None:
        return load_bundle(spark, args.model)
    settings = _load_settings(args).with_features(
        ema_scope=args.settings.get("features", {}).get("ema_scope", ema_scope)
    )
    bundle = Bundle.of_model(
        spark, read_model(spark, args.model, args.model_name), settings
    )
    return (
        replace(bundle, thresholds=_load_thresholds(spark, args.model_thresholds))
        if args.model_thresholds
        else bundle
    )


def _load_thresholds(spark: SparkSession, path: str) -> DataFrame:
    thresholds = read_input(spark, path)
    return (
        get_latest_thresholds(thresholds)
        if "saved_at" in thresholds.columns
        else thresholds
    )


def _run_stream(stream: Stream, args: Namespace) -> None:
    if args.every:
        stream.run(args.every)
    if args.finish:
        stream.finish()
    elif not args.every:
        stream.catch_up()
