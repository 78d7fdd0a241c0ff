"""Streaming jobs that maintain the lookback window, feature, daily baseline and labelled fleet tables."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from earlywarn import storage
from earlywarn.config import (
    CPU_READINGS_SCHEMA,
    DEFAULTS,
    EXTRA_METRICS,
    FLEET_CSV_SCHEMA,
    HOST_READINGS_SCHEMA,
    PRIMARY_METRIC,
    SERVING,
    FeatureSpec,
)
from earlywarn.csv_files import (
    FLEET_FIELDS,
    LISTING_SCHEMA,
    parse_valid_rows,
    csv_lines,
    list_hidden_files,
    read_listed_files,
    write_lines_as_files,
)
from earlywarn.expressions import from_micros, is_finite
from earlywarn.features import (
    PRIMARY_FEATURES,
    ComputeFn,
    extra_computation,
    ema_decayed_sums,
    history_sums,
    is_anchor,
    moving_average_computation,
    unpivot_metric_features,
    primary_computation,
    required_preceding_rows,
)
from earlywarn.storage import (
    PartitionedTable,
    checkpoint,
    new_scratch_path,
    create_small_dataframe,
)
from earlywarn.streaming.blocks import ACCEPTED, rows_of, running_sums, with_computed
from earlywarn.streaming.jobs import (
    ALLOWED_LATENESS,
    ANY_FILE_AGE,
    Stream,
    deliver,
    is_late,
    open_feed,
    replay,
)
from earlywarn.streaming.ordered import OrderedStream

LOOKBACK_SCHEMA = "series_id string, last_idx bigint, last_ts timestamp_ntz, lookback array<double>, ready boolean"
# ``stamp`` identifies the last micro-batch merged into the row.
BASELINE_SCHEMA = """series_id string, day date, accepted bigint, late bigint, missing bigint,
    day_mean double, day_std double, stamp string"""
FLEET_SCHEMA = "series_id string, ts timestamp_ntz, value double, ram_pct double, network_in double, label int"

# Number of ``series_id`` hash buckets used to partition the lookback table.
LOOKBACK_BUCKETS = 16


def lookback_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, LOOKBACK_SCHEMA, pmod(F.hash("series_id"), lit(LOOKBACK_BUCKETS))
    )


def baseline_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, BASELINE_SCHEMA, col("day"))


class LookbackStream(OrderedStream):
    """Upserts one row per series with its latest ``width`` values and a flag for whether the window is full."""

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        width: int = DEFAULTS.features.lookback,
    ) -> None:
        super().__init__(feed, state_path, [PRIMARY_METRIC])
        self.table = lookback_table(self.spark, table)
        self.width = width

    def queries(self) -> Iterator[DataStreamWriter]:
        window_size = least(F.size(PRIMARY_METRIC), lit(self.width))
        blocks = self.blocks(context_rows=self.width - 1).where(col("fate") == ACCEPTED)
        windows = blocks.select(
            "series_id",
            element_at("idx", -1).alias("last_idx"),
            from_micros(element_at("ts", -1)).alias("last_ts"),
            F.slice(PRIMARY_METRIC, -window_size, window_size).alias("lookback"),
            (window_size == self.width).alias("ready"),
        )
        yield self.merge("lookbacks", windows, self._upsert)

    def _upsert(self, windows: DataFrame, batch_stamp: str) -> None:
        latest_df = windows.groupBy("series_id").agg(
            max_by(struct(*windows.columns), "last_idx").alias("window")
        )
        self.table.upsert(latest_df.select("window.*"), ["series_id"])


class PrimaryFeatureStream(OrderedStream):
    """Appends the primary features of every reading that has a full lookback window."""

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        spec: FeatureSpec = DEFAULTS.features,
    ) -> None:
        super().__init__(feed, state_path, [PRIMARY_METRIC])
        self.table, self.spec = table, spec

    def queries(self) -> Iterator[DataStreamWriter]:
        features_df = _compute_from_features(
            self, self.numbers, self.spec, *primary_computation(self.spec)
        )
        yield self.append(
            "features",
            features_df.select("series_id", "idx", "ts", *PRIMARY_FEATURES),
            self.table,
        )


class ExtraFeatureStream(OrderedStream):
    """Appends the features of each leading indicator, one row per metric, for readings that have all metrics."""

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        spec: FeatureSpec = DEFAULTS.features,
        metrics: Sequence[str] = EXTRA_METRICS,
    ) -> None:
        super().__init__(feed, state_path, [PRIMARY_METRIC, *metrics])
        self.table = table
        self.spec = spec
        self.metrics = metrics

    def queries(self) -> Iterator[DataStreamWriter]:
        features_df = _compute_from_features(
            self, self.metrics, self.spec, *extra_computation(self.metrics, self.spec)
        )
        yield self.append(
            "features", unpivot_metric_features(features_df, self.metrics), self.table
        )


class MovingAverageStream(OrderedStream):
    """Appends each reading's exponential moving averages over the full series history. State is one row per series."""

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        spec: FeatureSpec = DEFAULTS.features,
    ) -> None:
        super().__init__(feed, state_path, [PRIMARY_METRIC])
        self.table, self.spec = table, spec

    def queries(self) -> Iterator[DataStreamWriter]:
        compute_fn, schema = moving_average_computation(PRIMARY_METRIC, self.spec)
        blocks = self.blocks(
            context_rows=0,
            running=running_sums(ema_decayed_sums(self.numbers, self.spec)),
        )
        ema_blocks = with_computed(
            blocks,
            lambda _: compute_fn,
            schema,
            lambda rows: np.ones(len(rows["idx"]), bool),
        )
        accepted_df = rows_of(ema_blocks.where(col("fate") == ACCEPTED))
        output_df = accepted_df.select(
            "series_id", "idx", "ts", "ema_fast", "ema_slow", "divergence"
        )
        yield self.append("averages", output_df, self.table)


def _compute_from_features(
    stream: OrderedStream,
    metrics: Sequence[str],
    spec: FeatureSpec,
    compute_fn: ComputeFn,
    schema: str,
) -> DataFrame:
    """Return readings with a full lookback window, adding the columns computed from the features of ``metrics``."""
    blocks = stream.blocks(
        required_preceding_rows(spec), running_sums(history_sums(metrics, spec))
    )
    feature_blocks = with_computed(
        blocks,
        lambda _: compute_fn,
        schema,
        lambda rows: rows["idx"] >= spec.lookback - 1,
    )
    return rows_of(feature_blocks).where(is_anchor(spec))


class BaselineStream(Stream):
    """Maintains each series' daily mean and standard deviation, with counts of the readings live inference drops.

    Late readings are counted no matter how late they arrive, so a watermark could never finalize a day. The stream is
    therefore stateless: each micro-batch is aggregated independently and merged into its daily partitions. Partial
    aggregation reduces hot series before the shuffle.
    """

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(feed.sparkSession, state_path)
        self.feed, self.table, self.lateness = (
            feed,
            baseline_table(self.spark, table),
            lateness,
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.merge("baselines", self.feed, self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_stamp: str) -> None:
        late = is_late(self.lateness)
        finite = is_finite(PRIMARY_METRIC)
        accepted_value = when(~late & finite, col(PRIMARY_METRIC))
        batch_stats = checkpoint(
            batch_df.groupBy("series_id", col("ts").cast("date").alias("day")).agg(
                count(accepted_value).alias("accepted"),
                count_if(late).alias("late"),
                count_if(~late & ~finite).alias("missing"),
                avg(accepted_value).alias("day_mean"),
                stddev_samp(accepted_value).alias("day_std"),
            )
        )
        affected_days = self.table.partitions_of(batch_stats)
        existing_stats = self.table.read(affected_days)
        if (
            not affected_days
            or not existing_stats.where(col("stamp") == batch_stamp).isEmpty()
        ):
            return

        # Combine the existing and batch variances: total sum of squares = within-group + between-group.
        n = col("accepted")
        mean = col("day_mean")
        day_window = Window.partitionBy("series_id", "day")
        ss_within = (n - 1) * zeroifnull("day_std") ** 2
        ss_between = n * (mean - col("pooled")) ** 2
        self.table.replace(
            existing_stats.drop("stamp")
            .unionByName(batch_stats)
            .withColumn(
                "pooled",
                try_divide(F.sum(n * mean).over(day_window), F.sum(n).over(day_window)),
            )
            .groupBy("series_id", "day")
            .agg(
                *(F.sum(name).alias(name) for name in ("accepted", "late", "missing")),
                F.max("pooled").alias("day_mean"),
                sqrt(try_divide(F.sum(ss_within + ss_between), F.sum(n) - 1)).alias(
                    "day_std"
                ),
                lit(batch_stamp).alias("stamp"),
            )
        )


class FleetFileStream(Stream):
    """Parses each new file in a directory and appends its rows to a table exactly once. Files must arrive atomically.

    Spark ignores files whose names start with an underscore or a dot, so these are listed in a separate feed.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, table: str, state_path: str
    ) -> None:
        super().__init__(spark, state_path)
        self.folder = input_dir
        self.table = table
        self._listing_path = f"{state_path}/hidden-files"
        storage.make_folder(spark, self._listing_path)
        listing = spark.read.schema(LISTING_SCHEMA).parquet(
            self._listing_path, recursiveFileLookup=True
        )
        self._listed = {row.source for row in listing.collect()}

    def reload(self) -> bool:
        new_files = {
            uri: size
            for uri, size in list_hidden_files(self.spark, self.folder).items()
            if uri not in self._listed
        }
        if new_files:
            deliver(
                create_small_dataframe(self.spark, new_files.items(), LISTING_SCHEMA),
                self._listing_path,
            )
            self._listed.update(new_files)
        return False

    def queries(self) -> Iterator[DataStreamWriter]:
        raw_lines = self.spark.readStream.option("maxFileAge", ANY_FILE_AGE).text(
            self.folder, lineSep="\n"
        )
        hidden_files = open_feed(self.spark, self._listing_path, LISTING_SCHEMA)
        yield self.merge(
            "files",
            csv_lines(raw_lines).union(read_listed_files(hidden_files)),
            self._load,
        )

    def _load(self, lines: DataFrame, batch_stamp: str) -> None:
        """Publish each micro-batch to its own directory, since lines are joined to their headers within the batch."""
        batch_dir = f"{self.table}/batch={batch_stamp}"
        if not storage.exists(self.spark, batch_dir):
            parsed_df = parse_valid_rows(lines, FLEET_FIELDS).select(
                StructType.fromDDL(FLEET_SCHEMA).names
            )
            with storage.publishing(self.spark, batch_dir) as staging_dir:
                parsed_df.write.mode("append").parquet(staging_dir)


def read_fleet_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows loaded by a ``FleetFileStream``, or return an empty DataFrame if no file has been loaded yet."""
    if not storage.list_children(spark, table, "batch="):
        return create_small_dataframe(spark, [], FLEET_SCHEMA)
    return spark.read.parquet(table).drop("batch")


# Predefined queries over the tables in a data directory


def stream_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CPU readings and return the latest day of values for each series."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: LookbackStream(feed, table_path, state_path),
    )
    return lookback_table(spark, table_path).read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CPU readings and return each reading's ten features over a one-day lookback."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: PrimaryFeatureStream(
            feed, table_path, state_path, SERVING.features
        ),
    )
    return spark.read.parquet(table_path)


def stream_extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the host readings and return six features each for memory and traffic over a one-day lookback."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: ExtraFeatureStream(feed, table_path, state_path, SERVING.features),
    )
    return spark.read.parquet(table_path)


def stream_history_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the host readings and return their full-history moving averages, matching those used in training."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: MovingAverageStream(feed, table_path, state_path),
    )
    return spark.read.parquet(table_path)


def stream_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CPU readings and return each series' daily mean, standard deviation, and late and missing counts."""
    readings = spark.read.schema(CPU_READINGS_SCHEMA).parquet(
        f"{data_dir}/cpu_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: BaselineStream(feed, table_path, state_path),
    )
    return baseline_table(spark, table_path).read().drop("stamp")


def stream_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled files incrementally in two batches and return summary statistics per file."""
    lines = spark.read.schema(FLEET_CSV_SCHEMA).parquet(f"{data_dir}/fleet_csv.parquet")
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    in_first_batch = F.hash("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        write_lines_as_files(lines.where(batch_filter), f"{root}/inbox")
        FleetFileStream(spark, f"{root}/inbox", table_path, state_path).catch_up()
    return (
        read_fleet_table(spark, table_path)
        .groupBy(col("series_id").alias("file_name"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("label") == 1).alias("incidents"),
            count_if(isnull("value")).alias("missing_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
