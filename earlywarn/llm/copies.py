"""Index duplicate rows so that a partition key can distribute them across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

# Per-row overhead within a task, in bytes, excluding the text.
ROW_BYTES = 64


def with_duplicate_index(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of duplicate rows. Nulls compare as equal.

    A random salt could change on task retry, and a window function would sort an entire group in one task. Instead,
    duplicates are counted before the shuffle, then up to ``num_partitions`` tasks each regenerate a subset of them.
    """
    max_index = col("count") - 1
    return (
        df.groupBy(df.columns)
        .count()
        .withColumn(
            "share",
            explode(sequence(lit(0), least(max_index, lit(num_partitions - 1)))),
        )
        .repartition(num_partitions, *df.columns, "share")
        .select(
            *df.columns,
            explode(sequence("share", max_index, lit(num_partitions))).alias("copy")
        )
    )
