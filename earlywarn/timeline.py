"""Ordered series with row-based window operations that stay distributed regardless of series length.

There are two partitioning layouts: ``WholeSeriesLayout`` keeps each series in one partition, and ``BlockedLayout``
splits it into blocks of consecutive rows. Both implement the same operations with the same results. ``Timeline``
documents these operations and selects a layout for each series based on its length. The functions at the end of the
module build timelines from DataFrames of readings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from earlywarn.config import PRIMARY_METRIC, get_metric_columns
from earlywarn.expressions import finite_or_null, floor_div, is_finite
from earlywarn.scaling import (
    BLOCK_ROWS,
    LONG_SERIES_ROWS,
    NAMED_LONG_SERIES,
    join_salted,
    estimate_window_task_count,
)
from earlywarn.storage import checkpoint, require_columns, scratch_table

TIME_ORDER = ("ts", "reading_id")

SERIES_COL = "series_id"
BLOCK_COL = "_block"
IS_OWN_ROW_COL = "_own"

# Takes a DataFrame and the key columns that group it into stretches: chunks of a series that each fit in one task.
TransformStep = Callable[[DataFrame, list[str]], DataFrame]

# F.sum, F.min or F.max, paired with its input column. These three can also merge their own partial aggregates.
RunningAggregate = tuple[Callable[[Column], Column], Column]


class ExponentialDecaySum(NamedTuple):
    """Cumulative sum of ``metric`` over a series, with the value at lag k weighted by ``decay ** k``."""

    metric: str
    decay: float


def _so_far(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy(SERIES_COL)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class WholeSeriesLayout:
    """Layout for series known to be short. Uses standard windows partitioned by series, which share one shuffle."""

    tasks: int

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by series. Spark skips the shuffle if the data is already partitioned this way."""
        return df.repartition(self.tasks, SERIES_COL)

    def settle(self, df: DataFrame) -> DataFrame:
        return df

    def store(self, df: DataFrame, exit_stack: ExitStack) -> DataFrame:
        """Write to a scratch table with one bucket per task, so that ``spread`` needs no shuffle."""
        write = exit_stack.enter_context(
            scratch_table(
                df.sparkSession, "series", [SERIES_COL], self.tasks, dictionary=True
            )
        )
        return write(self.spread(df))

    def number(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        ordered_window = Window.partitionBy(SERIES_COL).orderBy(*order_by)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self.spread(df).withColumns(
            {
                "idx": row_number().over(ordered_window).cast("long") - 1,
                "length": F.count("*").over(unbounded_window),
            }
        )

    def renumber(self, df: DataFrame) -> DataFrame:
        return self.number(df, ["idx"])

    def stretches(
        self, df: DataFrame, before: int, after: int
    ) -> tuple[DataFrame, list[str]]:
        return self.spread(df).withColumn(IS_OWN_ROW_COL, lit(True)), [SERIES_COL]

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return df.join(lookup_df, SERIES_COL, "left")

    def per_stretch(self, stretches_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_df

    def totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        series_window = Window.partitionBy(SERIES_COL)
        return self.spread(df).withColumns(
            {name: expr.over(series_window) for name, expr in aggregates.items()}
        )

    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        running_cols = {
            name: agg_func(expr).over(_so_far(SERIES_COL))
            for name, (agg_func, expr) in aggregates.items()
        }
        return self.spread(df).withColumns(running_cols)

    def seed_fading_sums(
        self, df: DataFrame, sums: Mapping[str, ExponentialDecaySum]
    ) -> DataFrame:
        return df


@dataclass(frozen=True)
class BlockedLayout:
    """Layout for series of any length. Each series is processed in blocks, plus any requested overlap.

    Values needed across blocks are first aggregated to one row per block. ``series_ids`` lists the series when there
    are known to be few, which bounds the size of the broadcast tables.
    """

    block_rows: int
    tasks: int
    series_ids: tuple[str, ...] | None

    @classmethod
    def sized(
        cls, spark: SparkSession, row_count: int, series_ids: tuple[str, ...] | None
    ) -> BlockedLayout:
        """Create a layout for ``row_count`` rows. Block size scales with its square root to limit the block count."""
        return cls(
            max(BLOCK_ROWS.get(spark), math.isqrt(row_count) // 8),
            estimate_window_task_count(spark, row_count),
            series_ids,
        )

    def settle(self, df: DataFrame) -> DataFrame:
        return checkpoint(df)

    def store(self, df: DataFrame, exit_stack: ExitStack) -> DataFrame:
        return checkpoint(df)

    def number(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        # Break ties by input partition ID, so that even heavily duplicated rows spread over several range partitions.
        # Range boundaries are sampled and nondeterministic, so checkpoint to fix them before counting the rows.
        partitioned_df = checkpoint(
            df.withColumn(BLOCK_COL, spark_partition_id())
            .repartitionByRange(self.tasks, SERIES_COL, *order_by, BLOCK_COL)
            .sortWithinPartitions(SERIES_COL, *order_by)
            .withColumns(
                {BLOCK_COL: spark_partition_id(), "idx": monotonically_increasing_id()}
            )
        )
        offsets_df = self._block_starts(partitioned_df)
        if self.series_ids is not None:
            offsets_df = broadcast(
                offsets_df
            )  # At most one row per series in series_ids, plus one per task.
        return self._count_on(partitioned_df, offsets_df, col("idx") - col("_lowest"))

    def renumber(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(BLOCK_COL, self._block())
        idx_in_block = (
            row_number().over(Window.partitionBy(SERIES_COL, BLOCK_COL).orderBy("idx"))
            - 1
        )
        return self._count_on(self._by_block(df), self._block_starts(df), idx_in_block)

    def stretches(
        self, df: DataFrame, before: int, after: int
    ) -> tuple[DataFrame, list[str]]:
        replicated_df = df.withColumn(
            BLOCK_COL, explode(sequence(self._block(-after), self._block(before)))
        )
        return self._by_block(replicated_df).withColumn(
            IS_OWN_ROW_COL, col(BLOCK_COL) == self._block()
        ), [SERIES_COL, BLOCK_COL]

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if self.series_ids is None:
            return join_salted(
                checkpoint(df), lookup_df, SERIES_COL, spark_partition_id()
            )
        return df.join(
            broadcast(lookup_df.where(col(SERIES_COL).isin(*self.series_ids))),
            SERIES_COL,
            "left",
        )

    def per_stretch(self, stretches_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        replicated_df = self.attach(
            stretches_df.select(SERIES_COL, BLOCK_COL).distinct(),
            lookup_df.withColumn("_found", lit(True)),
        )
        return replicated_df.where(col("_found")).drop("_found")

    def totals(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        totals_df = df.groupBy(SERIES_COL).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        if self.series_ids is None:
            return join_salted(df, totals_df, SERIES_COL, self._block())
        return df.join(broadcast(totals_df), SERIES_COL, "left")

    def running(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_func(col(name)).over(window)
                for name, (agg_func, _) in aggregates.items()
            }

        df = df.withColumns(
            {BLOCK_COL: self._block()}
            | {name: expr for name, (_, expr) in aggregates.items()}
        )
        block_totals_df = df.groupBy(SERIES_COL, BLOCK_COL).agg(
            *(
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        # Prepend a seed row to each block with the aggregate of all preceding blocks. Its null idx sorts first.
        seeds_df = block_totals_df.withColumns(
            aggregate_over(_preceding_blocks_window())
        )
        return (
            self._by_block(df.unionByName(seeds_df, allowMissingColumns=True))
            .withColumns(aggregate_over(_so_far(SERIES_COL, BLOCK_COL)))
            .where(col("idx").isNotNull())
            .drop(BLOCK_COL)
        )

    def seed_fading_sums(
        self, df: DataFrame, sums: Mapping[str, ExponentialDecaySum]
    ) -> DataFrame:
        def sum_with_decay(input_df: DataFrame, target_idx: Column) -> DataFrame:
            distance = col("_place") - col("idx")
            sum_exprs = [
                F.sum(col(name) * lit(decay) ** distance).alias(name)
                for name, (_, decay) in sums.items()
            ]
            return (
                input_df.withColumn("_place", target_idx)
                .groupBy(SERIES_COL, col("_place").alias("idx"))
                .agg(*sum_exprs)
            )

        # Compute each block's decayed sum at the first row of the next block, then propagate it to the first rows of
        # later blocks until its weight underflows to zero.
        terms_df = df.withColumns(
            {name: coalesce(name, metric) for name, (metric, _) in sums.items()}
        )
        block_sums_df = sum_with_decay(
            terms_df, self._block(self.block_rows - 1) * self.block_rows
        )
        max_lag = math.ceil(
            math.log(math.ulp(0.0), max(decay for _, decay in sums.values()))
        )
        seeds_df = sum_with_decay(
            block_sums_df,
            explode(sequence("idx", col("idx") + max_lag, lit(self.block_rows))),
        )
        seed_names = {name: f"_seed_{name}" for name in sums}
        return (
            df.join(
                seeds_df.withColumnsRenamed(seed_names), [SERIES_COL, "idx"], "left"
            )
            .withColumns(
                {
                    name: coalesce(seed_name, name)
                    for name, seed_name in seed_names.items()
                }
            )
            .drop(*seed_names.values())
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, SERIES_COL, BLOCK_COL)

    def _block(self, offset: int = 0) -> Column:
        """Return the block number of the row at ``idx + offset``."""
        return floor_div(greatest(col("idx") + offset, lit(0)), self.block_rows)

    @staticmethod
    def _block_starts(df: DataFrame) -> DataFrame:
        block_sizes_df = df.groupBy(SERIES_COL, BLOCK_COL).agg(
            F.count("*").alias("size"), F.min("idx").alias("_lowest")
        )
        return block_sizes_df.select(
            SERIES_COL,
            BLOCK_COL,
            "_lowest",
            coalesce(F.sum("size").over(_preceding_blocks_window()), lit(0)).alias(
                "_start"
            ),
            F.sum("size").over(Window.partitionBy(SERIES_COL)).alias("length"),
        )

    @staticmethod
    def _count_on(
        df: DataFrame, offsets_df: DataFrame, idx_in_block: Column
    ) -> DataFrame:
        return (
            df.drop("length")
            .join(offsets_df, [SERIES_COL, BLOCK_COL])
            .withColumn("idx", col("_start") + idx_in_block)
            .drop(BLOCK_COL, "_lowest", "_start")
        )


Layout = WholeSeriesLayout | BlockedLayout


@dataclass(frozen=True)
class Timeline:
    """Rows keyed by ``series_id``, each with a zero-based row index ``idx`` and the ``length`` of its series.

    A window partitioned by series processes each series in a single task, which fails under skew, such as one series
    holding a third of the data. A timeline therefore separates long series from short ones, splits them into blocks,
    and applies every operation to both parts. The results are identical to those of a standard window. ``rows``
    returns the combined DataFrame.

    Some operations scan the blocks twice. ``settled`` indicates that rescanning is cheap, so no checkpoint is needed.
    """

    parts: tuple[tuple[Layout, DataFrame], ...]
    settled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str] = TIME_ORDER,
        sizes: DataFrame | None = None,
    ) -> Timeline:
        """Sort each series by ``order_by`` and assign row indexes. ``series_id`` must not be null.

        This first counts the rows in each series. If that is expensive, pass an upper bound as ``sizes``, with the
        columns ``series_id`` and ``count``.
        """
        return cls.unordered(df, sizes).reorder(order_by)

    @classmethod
    def unordered(cls, df: DataFrame, sizes: DataFrame | None = None) -> Timeline:
        """Separate the long series without indexing rows, to allow joins or pre-aggregation before ``reorder``."""
        spark = df.sparkSession
        max_long_series = NAMED_LONG_SERIES.get(spark)

        # Collect one count per long series, plus a combined count for all short series, whose null name sorts first.
        sizes = df.groupBy(SERIES_COL).count() if sizes is None else sizes
        long_series_id = when(
            col("count") > LONG_SERIES_ROWS.get(spark), col(SERIES_COL)
        )
        counts_df = sizes.groupBy(long_series_id.alias("name")).sum("count")
        long_sizes = dict(
            counts_df.orderBy("name").limit(max_long_series + 2).collect()
        )
        whole_layout = WholeSeriesLayout(
            estimate_window_task_count(spark, long_sizes.pop(None, 0))
        )

        if not long_sizes:
            return cls(((whole_layout, whole_layout.spread(df)),))
        if len(long_sizes) > max_long_series:
            return cls(
                (
                    (
                        BlockedLayout.sized(
                            spark, sizes.agg(F.sum("count")).first()[0], None
                        ),
                        df,
                    ),
                )
            )
        is_long = col(SERIES_COL).isin(*long_sizes)
        blocked_layout = BlockedLayout.sized(
            spark, sum(long_sizes.values()), tuple(long_sizes)
        )
        return cls(
            (
                (whole_layout, whole_layout.spread(df.where(~is_long))),
                (blocked_layout, df.where(is_long)),
            )
        )

    @classmethod
    def of_short(
        cls, df: DataFrame, order_by: Sequence[Column | str] = TIME_ORDER
    ) -> Timeline:
        """Like ``of``, but skip the row count. Use when every series is guaranteed to be short."""
        layout = WholeSeriesLayout(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(((layout, df),)).reorder(order_by)

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (df for _, df in self.parts))

    @property
    def columns(self) -> list[str]:
        return self.parts[0][1].columns

    @property
    def spark(self) -> SparkSession:
        return self.parts[0][1].sparkSession

    @property
    def tasks(self) -> int:
        """Total number of tasks across all layouts. Scales with the row count."""
        return sum(layout.tasks for layout, _ in self.parts)

    # Row-level operations

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a DataFrame transformation that treats each series independently and needs no window."""
        return self._each(lambda _, df: func(df), self.settled)

    def select(self, *columns: Column | str) -> Timeline:
        """Select the given columns in addition to ``series_id``, ``idx`` and ``length``."""
        return self.transform(
            lambda df: df.select(SERIES_COL, "idx", "length", *columns)
        )

    def drop(self, *names: str) -> Timeline:
        return self.transform(lambda df: df.drop(*names))

    def with_columns(self, **columns: Column) -> Timeline:
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows without updating ``idx`` or ``length``. Use ``keep`` if row windows should span the gaps."""
        return self.transform(lambda df: df.where(condition))

    def checkpoint(self) -> Timeline:
        """Materialize the timeline so that it can be reused without recomputation."""
        return self._each(lambda _, df: checkpoint(df), settled=True)

    @contextmanager
    def stored(self) -> Iterator[Timeline]:
        """Like ``checkpoint``, but for repeated passes that all complete inside the ``with`` block.

        Spark loses the partitioning of a checkpoint, so every pass over one shuffles all rows to disk again. Stored
        short series retain their partitioning.
        """
        with ExitStack() as exit_stack:
            yield self._each(
                lambda layout, df: layout.store(df, exit_stack), settled=True
            )

    # Row indexing

    def reorder(self, order_by: Sequence[Column | str]) -> Timeline:
        """Sort each series by ``order_by`` and reassign row indexes."""
        return self._each(lambda layout, df: layout.number(df, order_by), settled=True)

    def renumber(self) -> Timeline:
        """Reindex rows so that ``idx`` is contiguous again after ``where``."""
        return self._settle()._each(lambda layout, df: layout.renumber(df))

    def keep(self, condition: Column) -> Timeline:
        """Filter rows and reindex the result from 0."""
        return self.where(condition).renumber()

    # Per-series joins and window operations

    def attach(self, lookup_df: DataFrame) -> Timeline:
        """Left-join a lookup table that has at most one small row per series."""
        return self._each(lambda layout, df: layout.attach(df, lookup_df), self.settled)

    def with_totals(self, **aggregates: Column) -> Timeline:
        """Add aggregates over the whole series to each of its rows."""
        if not aggregates:
            return self
        return self._settle()._each(
            lambda layout, df: layout.totals(df, aggregates), settled=True
        )

    def with_running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add cumulative sums, minima or maxima per series, each specified as a pair such as ``(F.sum, column)``."""
        return self._settle()._each(lambda layout, df: layout.running(df, aggregates))

    def with_window(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Timeline:
        """Add window expressions that use at most ``before`` preceding and ``after`` following rows."""

        def add_window_columns(df: DataFrame, keys: list[str]) -> DataFrame:
            return df.withColumns(
                dict(build_columns(Window.partitionBy(*keys).orderBy("idx")))
            )

        return self.map_stretches(add_window_columns, before, after)

    def map_stretches(
        self, func: TransformStep, before: int = 0, after: int = 0
    ) -> Timeline:
        """Add columns by applying ``func`` to stretches padded with ``before`` preceding and ``after`` following rows.

        ``IS_OWN_ROW_COL`` is false for the padding rows, which are dropped afterwards.
        """
        transformed = self._each(
            lambda layout, df: func(*layout.stretches(df, before, after))
        )
        return transformed._without_padding()

    def cogroup_stretches(
        self,
        lookup_df: DataFrame,
        func: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
        before: int,
    ) -> Timeline:
        """Like ``map_stretches``, but ``func`` also receives ``lookup_df`` with the stretches' grouping keys."""

        def cogroup_part(layout: Layout, df: DataFrame) -> DataFrame:
            stretches_df, keys = layout.stretches(df, before, 0)
            return func(stretches_df, layout.per_stretch(stretches_df, lookup_df), keys)

        return self._each(cogroup_part)._without_padding()

    def seed_fading_sums(self, sums: Mapping[str, ExponentialDecaySum]) -> Timeline:
        """Add a seed column per decayed sum: its value where a stretch resumes from earlier rows, and null elsewhere.

        If the column already exists, it may hold a seed on the first row of a series to resume from earlier history.
        """
        if not sums:
            return self
        missing_cols = {
            name: lit(None).cast("double") for name in sums if name not in self.columns
        }
        return (
            self._settle()
            .with_columns(**missing_cols)
            ._each(lambda layout, df: layout.seed_fading_sums(df, sums))
        )

    # Aggregations that return a DataFrame

    def aggregate(self, *keys: Column | str, **aggregates: Column) -> DataFrame:
        """Aggregate by series and ``keys``. Short series are already partitioned for this and need no shuffle."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.transform(
            lambda df: df.groupBy(SERIES_COL, *keys).agg(*agg_exprs)
        ).rows

    def reduce_stretches(self, func: TransformStep, before: int) -> DataFrame:
        """Aggregate stretches with ``func``, after padding them as in ``map_stretches``."""
        return self._each(
            lambda layout, df: func(*layout.stretches(df, before, 0))
        ).rows

    def _without_padding(self) -> Timeline:
        return self.where(col(IS_OWN_ROW_COL)).drop(IS_OWN_ROW_COL, BLOCK_COL)

    def _settle(self) -> Timeline:
        return (
            self
            if self.settled
            else self._each(lambda layout, df: layout.settle(df), settled=True)
        )

    def _each(
        self, func: Callable[[Layout, DataFrame], DataFrame], settled: bool = False
    ) -> Timeline:
        return Timeline(
            tuple((layout, func(layout, df)) for layout, df in self.parts), settled
        )


def nullify_non_finite(readings_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite metrics with null, the only missing-value representation that operators support."""
    return readings_df.withColumns(
        {name: finite_or_null(name) for name in get_metric_columns(readings_df.columns)}
    )


def order_readings(readings_df: DataFrame, where: Column | None = None) -> Timeline:
    """Build a timeline of readings ordered by ``ts`` and ``reading_id``, optionally filtered by ``where``.

    Readings are not deduplicated, resampled or imputed.
    """
    # Counting before the filter gives an upper bound and only needs to scan one column.
    sizes_df = readings_df.groupBy("series_id").count()
    return Timeline.of(
        nullify_non_finite(readings_df if where is None else readings_df.where(where)),
        sizes=sizes_df,
    )


def order_finite_readings(
    readings_df: DataFrame, metrics: Sequence[str] = (PRIMARY_METRIC,)
) -> Timeline:
    """Apply ``order_readings`` to the readings in which all of ``metrics`` are finite."""
    return order_readings(readings_df, where=is_finite(*metrics))


def order_log(
    log_df: DataFrame,
    series: str,
    time: str,
    value: str,
    tiebreak: Sequence[str] = (),
    label: str | None = None,
    extra_metrics: Sequence[str] = (),
) -> Timeline:
    """Build a timeline from any table using the given column mapping. Raises an error if a column is missing.

    Rows are ordered by time, tiebreakers, value, label and extra metrics. Rows with a null series or time are dropped.
    """
    require_columns(
        log_df.columns,
        [series, time, value, *tiebreak, *extra_metrics, *filter(None, [label])],
        "the log",
    )
    source_cols = {name: col(f"`{name.replace('`', '``')}`") for name in log_df.columns}
    tiebreak_cols = {f"_tie_{i}": source_cols[name] for i, name in enumerate(tiebreak)}
    columns = {"ts": source_cols[time].cast("timestamp_ntz"), **tiebreak_cols}
    columns[PRIMARY_METRIC] = finite_or_null(source_cols[value].cast("double"))
    if label:
        columns["label"] = source_cols[label].cast("int")
    for i, name in enumerate(extra_metrics):
        columns[f"metric_{i:03d}"] = finite_or_null(source_cols[name].cast("double"))
    df = log_df.where(
        source_cols[series].isNotNull() & source_cols[time].isNotNull()
    ).select(
        source_cols[series].cast("string").alias("series_id"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return Timeline.of(df, list(columns)).drop(*tiebreak_cols)


def get_latest_readings(readings_df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` readings per series, with their ``age`` in rows (0 for the most recent)."""
    newest_first = [desc(name) for name in TIME_ORDER]
    if count < int(
        readings_df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold"
        )
    ):
        # Below this threshold Spark applies the per-series limit before the shuffle, so a hot series causes no skew.
        rank = row_number().over(Window.partitionBy("series_id").orderBy(*newest_first))
        return (
            readings_df.withColumn("age", rank)
            .where(col("age") <= count)
            .withColumn("age", col("age") - 1)
        )
    latest_df = Timeline.of(readings_df, newest_first).rows.where(col("idx") < count)
    return latest_df.withColumn("age", col("idx").cast("int")).drop("idx", "length")
