"""Detect hosts and metrics that stop reporting to a live feed, leaving inference without input.

Each metric is tracked as a set of *gaps*: the interval before its first report, the interval after its last, and any
long intervals between reports. A new report splits the gap that contains it. Splitting is order-independent and
idempotent, so no readings are buffered and a silence is detected as soon as the feed's event time advances far enough.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from earlywarn import storage
from earlywarn.config import ALL_METRICS, HOST_READINGS_SCHEMA
from earlywarn.expressions import from_micros, is_finite, seconds_between, to_micros
from earlywarn.storage import (
    PartitionedTable,
    checkpoint,
    require_columns,
    new_scratch_path,
)
from earlywarn.streaming.jobs import ALLOWED_LATENESS, Stream, is_late, replay

# An alert requires three readings at five-minute intervals.
MAX_REPORT_GAP = timedelta(minutes=15)

GAP_SCHEMA = (
    "series_id string, metric string, last_ts timestamp_ntz, resumed_ts timestamp_ntz"
)
SILENCE_SCHEMA = f"{GAP_SCHEMA}, minutes double"

# Synthetic heartbeat metric emitted for every reading. Its latest report gives the feed's maximum event time.
PRESENCE_METRIC = ""

# Partition for gaps that are still open. It sorts after every date partition.
OPEN_PARTITION = "open"

GAP_KEY_COLUMNS = ["series_id", "metric"]


def get_silence_table(
    spark: SparkSession, path: str, schema: str = SILENCE_SCHEMA
) -> PartitionedTable:
    """Return a gap table partitioned by end date, so a batch rewrites only open gaps and the dates it affects."""
    end_date = col("resumed_ts").cast("date").cast("string")
    return PartitionedTable(
        spark, path, schema, coalesce(end_date, lit(OPEN_PARTITION))
    )


def select_boundary_reports(
    readings: DataFrame, metrics: Sequence[str], longest_pause: timedelta
) -> DataFrame:
    """Return the ``ts`` of each metric's first and last finite value per tumbling window of ``longest_pause``.

    A silence cannot fit within one window, so even a dense series reduces to a few rows per hour before the shuffle.
    """
    reported_metrics = array(
        lit(PRESENCE_METRIC), *(when(is_finite(metric), metric) for metric in metrics)
    )
    ts_micros = to_micros(col("ts"))
    return (
        readings.select(
            "series_id", "ts", explode(array_compact(reported_metrics)).alias("metric")
        )
        .groupBy(
            *GAP_KEY_COLUMNS,
            ts_micros
            - pmod(ts_micros, lit(longest_pause // timedelta(microseconds=1))),
        )
        .agg(array(F.min("ts"), F.max("ts")).alias("times"))
        .select(*GAP_KEY_COLUMNS, explode("times").alias("ts"))
    )


def split_gaps(
    gaps: DataFrame, reports: DataFrame, longest_pause: timedelta
) -> DataFrame:
    """Split ``gaps`` at the new reports. ``gaps`` must include every gap that ends after any of those reports.

    A null ``last_ts`` or ``resumed_ts`` means the gap is unbounded on that side. A new metric starts as a single gap
    covering all time.
    """
    # Events are gap starts (+1), gap ends (-1) or reports (0). A gap follows an event if the running sum is positive.
    new_keys = (
        reports.select(GAP_KEY_COLUMNS)
        .distinct()
        .join(gaps, GAP_KEY_COLUMNS, "left_anti")
    )
    events = (
        reports.select(*GAP_KEY_COLUMNS, "ts", lit(0).alias("opens"))
        .union(
            gaps.unionByName(new_keys, allowMissingColumns=True).select(
                *GAP_KEY_COLUMNS, "last_ts", lit(1)
            )
        )
        .union(
            gaps.where(isnotnull("resumed_ts")).select(
                *GAP_KEY_COLUMNS, "resumed_ts", lit(-1)
            )
        )
        .groupBy(*GAP_KEY_COLUMNS, col("ts").alias("last_ts"))
        .agg(F.sum("opens").alias("opens"))
    )
    window = Window.partitionBy(GAP_KEY_COLUMNS).orderBy("last_ts")
    exceeds_max_gap = (
        seconds_between(col("last_ts"), col("resumed_ts"))
        > longest_pause.total_seconds()
    )
    return (
        events.withColumns(
            {
                "opens": F.sum("opens").over(window),
                "resumed_ts": lead("last_ts").over(window),
            }
        )
        .where((col("opens") > 0) & coalesce(exceeds_max_gap, lit(True)))
        .drop("opens")
    )


class SilenceStream(Stream):
    """Maintains a table of silences (reporting gaps longer than ``longest_pause``) per series and metric.

    A silence runs from the report at ``last_ts`` to the next one at ``resumed_ts``. For an ongoing silence,
    ``resumed_ts`` is null and ``minutes`` is measured up to the feed's maximum event time. Late readings are ignored,
    and a metric that a series has never reported is not considered silent.
    """

    def __init__(
        self,
        feed: DataFrame,
        table: str,
        state_path: str,
        metrics: Sequence[str] = ALL_METRICS,
        longest_pause: timedelta = MAX_REPORT_GAP,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(feed.sparkSession, state_path)
        require_columns(
            feed.columns,
            ("series_id", "ts", *metrics, "arrived_at"),
            type(self).__name__,
        )
        self.feed = feed
        self.metrics = metrics
        self.longest_pause = longest_pause
        self.lateness = lateness
        self.table = get_silence_table(self.spark, table)
        self._gaps = get_silence_table(self.spark, f"{state_path}/gaps", GAP_SCHEMA)

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.merge(
            "silences", self.feed.where(~is_late(self.lateness)), self.add_batch
        )

    def add_batch(self, batch_df: DataFrame, batch_stamp: str) -> None:
        reports = checkpoint(
            select_boundary_reports(batch_df, self.metrics, self.longest_pause)
        )
        min_date = reports.agg(F.min("ts").cast("date").cast("string")).first()[0]
        if min_date is None:
            return

        def affected_partitions() -> list[str]:
            return [
                name
                for name in storage.get_partition_versions(self.spark, self._gaps.path)
                if name >= min_date
            ]

        self._gaps.replace(
            split_gaps(
                self._gaps.read(affected_partitions()), reports, self.longest_pause
            ),
            emptied=affected_partitions(),
        )

        max_ts_micros = (
            self._gaps.read([OPEN_PARTITION])
            .agg(to_micros(F.max("last_ts")))
            .first()[0]
        )
        gap_seconds = seconds_between(
            col("last_ts"), coalesce("resumed_ts", from_micros(lit(max_ts_micros)))
        )
        is_silence = (col("metric") != PRESENCE_METRIC) & (
            gap_seconds > self.longest_pause.total_seconds()
        )
        silences = (
            self._gaps.read(affected_partitions())
            .where(is_silence)
            .withColumn("minutes", gap_seconds / 60)
        )
        self.table.replace(silences, emptied=affected_partitions())


# Predefined queries over the tables in a data directory


def stream_silent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the host readings and return the reporting gaps longer than 15 minutes for each host and metric."""
    readings = spark.read.schema(HOST_READINGS_SCHEMA).parquet(
        f"{data_dir}/host_readings.parquet"
    )
    root = new_scratch_path(spark, "stream")
    table_path = f"{root}/table"
    state_path = f"{root}/state"
    replay(
        readings,
        f"{root}/feed",
        lambda feed: SilenceStream(feed, table_path, state_path),
    )
    return get_silence_table(spark, table_path).read()
