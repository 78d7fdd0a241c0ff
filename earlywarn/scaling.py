"""Size limits that determine a job's execution strategy, and broadcast or salted lookup joins.

The limits can be set in the Spark session config. Only ``VECTOR_SAMPLES`` can affect results.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from earlywarn.storage import checkpoint


class ConfigurableLimit(NamedTuple):
    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A series longer than LONG_SERIES_ROWS is split into blocks of at least BLOCK_ROWS instead of running in one task.
LONG_SERIES_ROWS = ConfigurableLimit("spark.earlywarn.longSeriesRows", 131_072)
BLOCK_ROWS = ConfigurableLimit("spark.earlywarn.blockRows", 16_384)

# Maximum number of long series to isolate by ID. Above this, all series are split into blocks.
NAMED_LONG_SERIES = ConfigurableLimit("spark.earlywarn.namedLongSeries", 1_000)

# Maximum row count for broadcasting a narrow lookup table. Larger tables use a salted join.
BROADCAST_ROWS = ConfigurableLimit("spark.earlywarn.broadcastRows", 200_000)

# Maximum series length for fitting a model in a single task, at about 600 bytes per row. Longer series are fitted in
# shared passes over their blocks, whose fixed overhead only pays off above roughly this size.
FIT_ROWS = ConfigurableLimit("spark.earlywarn.fitRows", 524_288)

# Maximum sample count for fitting a pooled model with MLlib, which materializes every feature vector. Larger inputs
# use the same algorithm on compact samples. The two implementations derive their bin edges from different samples.
VECTOR_SAMPLES = ConfigurableLimit("spark.earlywarn.vectorSamples", 131_072)

# Maximum input file bytes per micro-batch, which also caps the data that one series can send to its task. A large fleet
# without skew can use a much higher limit.
BATCH_BYTES = ConfigurableLimit("spark.earlywarn.batchBytes", 128 * 2**20)

# Maximum timeline rows per task. Chained windows sort the rows several times and hold all sort buffers at once.
WINDOW_ROWS = ConfigurableLimit("spark.earlywarn.windowRows", 400_000)

# Maximum number of narrow rows sorted per task, and minimum number of tasks.
ROWS_PER_TASK = 2_000_000
MIN_TASKS = 4

# Number of salt values used to spread one key's rows across tasks in a salted join.
NUM_SALTS = 1_024


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count: about one per block, capped at two per core unless the row count requires more.

    Window functions cost far more per byte than Spark assumes when it coalesces small partitions by size.
    """
    target_parallelism = min(
        row_count // BLOCK_ROWS.get(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return max(target_parallelism, row_count // ROWS_PER_TASK + 1, MIN_TASKS)


def estimate_window_task_count(spark: SparkSession, row_count: int) -> int:
    """Apply ``estimate_task_count`` to a timeline, capping rows per task at ``WINDOW_ROWS`` to bound memory use."""
    return max(
        estimate_task_count(spark, row_count), row_count // WINDOW_ROWS.get(spark) + 1
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a narrow lookup table is small enough to broadcast."""
    return lookup.count() <= BROADCAST_ROWS.get(lookup.sparkSession)


def compute_salt(*columns: str) -> Column:
    """Hash the columns to one of ``NUM_SALTS`` salt values. The columns should vary within a join key."""
    return pmod(F.hash(*columns), lit(NUM_SALTS))


def join_salted(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt: Column
) -> DataFrame:
    """Left-join on ``(join_key, salt)``, replicating each lookup row only for the salts its key has in ``rows``."""
    salted_rows = rows.withColumn("_salt", salt)
    salted_lookup = (
        salted_rows.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted_rows.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, salt: Column
) -> DataFrame:
    """Left-join a lookup with unique keys, using a broadcast join if its row count allows, else a salted join."""
    lookup = checkpoint(lookup)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), join_key, "left")
    return join_salted(rows, lookup, join_key, salt)
