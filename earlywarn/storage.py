"""Shared storage: scratch folders, reliable checkpoints, and versioned tables with atomic writes.

All paths go through the Hadoop FileSystem API, so they may be on any store that Spark can write to.

A table is a folder of numbered versions. Writers publish each version atomically and readers load the latest, so a job
that fails midway leaves the previous version in service. Like Structured Streaming checkpoints, this relies on atomic
directory renames.
"""

import json
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_VERSION_PREFIX = "version-"
_PARTITION_COLUMN = "part"

# A job deletes a partition version it wrote only after superseding it this many times, giving readers time to finish.
RETAINED_VERSIONS = 3


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="earlywarn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/earlywarn/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_table(
    spark: SparkSession,
    purpose: str,
    keys: Sequence[str],
    buckets: int,
    dictionary: bool = False,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that overwrites a scratch table with the given rows and reads them back.

    The table is bucketed, so a join on its ``keys`` does not shuffle it. It is dropped on exit.
    Set ``dictionary`` to enable Parquet dictionary encoding, which helps when values repeat.
    """
    table_name = f"earlywarn_{purpose}_{uuid.uuid4().hex}"
    with scratch_folder(spark, purpose) as path:

        def overwrite_table(rows: DataFrame) -> DataFrame:
            writer = rows.write.option(
                "parquet.enable.dictionary", dictionary
            ).bucketBy(buckets, *keys)
            writer.saveAsTable(table_name, "parquet", "overwrite", path=path)
            return spark.table(table_name)

        try:
            yield overwrite_table
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in a folder that start with ``prefix``, or an empty list if the folder does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _list_file_statuses(spark, folder, f"{prefix}*")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file in a folder that matches a glob pattern, keyed by URI."""
    statuses = _list_file_statuses(spark, folder, pattern)
    return {
        status.getPath().toUri().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder under ``parent``, hidden from readers. Unpublished content is deleted on exit."""
    staging_path = f"{parent}/_staging/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_path
    finally:
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a staging folder to ``path``. Raises ``FileExistsError`` rather than overwriting."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(f"could not publish {path}: another writer was first")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to write into, and ``publish`` it as ``path`` if the block succeeds."""
    with staging_folder(
        spark, path.rstrip("/").rpartition("/")[0] or "."
    ) as staging_path:
        yield staging_path
        publish(spark, staging_path, path)


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """List the published versions of a table, oldest first."""
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in list_children(spark, table, _VERSION_PREFIX)
    )


def version_path(table: str, version: int) -> str:
    return f"{table}/{_VERSION_PREFIX}{version:06d}"


def current_version(spark: SparkSession, table: str) -> int:
    versions = list_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"nothing has been saved at {table}")
    return versions[-1]


def current_path(spark: SparkSession, table: str) -> str:
    return version_path(table, current_version(spark, table))


@contextmanager
def next_version(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield an empty folder that becomes the table's current version if the block succeeds."""
    with publishing(
        spark, version_path(table, max(list_versions(spark, table), default=0) + 1)
    ) as folder:
        yield folder


def replace_table(
    rows: DataFrame, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the rows as the table's next version, and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    with next_version(spark, table) as folder:
        rows.write.save(folder, file_format, mode="append")
    return spark.read.load(current_path(spark, table), file_format, rows.schema)


def read_table(
    spark: SparkSession, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current snapshot of a table written by ``replace_table`` or a ``PartitionedTable``."""
    partition_paths = [
        _partition_path(table, *entry)
        for entry in get_partition_versions(spark, table).items()
    ]
    return spark.read.load(partition_paths or current_path(spark, table), file_format)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's input, which may be plain Parquet or a versioned table maintained by another job."""
    return (
        read_table(spark, path)
        if list_versions(spark, path)
        else spark.read.parquet(path)
    )


def get_partition_versions(spark: SparkSession, table: str) -> dict[str, int]:
    """Map each partition of a table to the latest version that contains it."""
    return {
        name.partition("=")[2]: version
        for version in list_versions(spark, table)
        for name in list_children(
            spark, version_path(table, version), f"{_PARTITION_COLUMN}="
        )
    }


class PartitionedTable:
    """A versioned table of plain Parquet files, partitioned by an expression such as a date or a key bucket.

    Each version contains only the rewritten partitions, each in full. An instance cleans up obsolete versions that it
    published itself, and never touches those from other writers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition = partition_expr.cast("string")
        self._published: dict[str, set[str]] = {}

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of the given rows."""
        return rows.agg(collect_set(self._partition)).first()[0]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partition_versions = get_partition_versions(self.spark, self.path)
        selected_partitions = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & map(str, partitions)
        )
        partition_paths = [
            _partition_path(self.path, partition, partition_versions[partition])
            for partition in sorted(selected_partitions)
        ]
        return self.spark.read.schema(self._schema).parquet(*partition_paths)

    def replace(self, rows: DataFrame, emptied: Iterable[Any] = ()) -> None:
        """Atomically overwrite the partitions present in ``rows`` and truncate any others listed in ``emptied``."""
        output_rows = rows.select(
            *StructType.fromDDL(self._schema).names,
            self._partition.alias(_PARTITION_COLUMN),
        )
        path = version_path(
            self.path, max(list_versions(self.spark, self.path), default=0) + 1
        )
        with publishing(self.spark, path) as folder:
            output_rows.write.mode("append").partitionBy(_PARTITION_COLUMN).parquet(
                folder
            )
            for partition in emptied:
                create_small_dataframe(self.spark, [], self._schema).write.mode(
                    "ignore"
                ).parquet(f"{folder}/{_PARTITION_COLUMN}={partition}")
        self._published[path] = set(
            list_children(self.spark, path, f"{_PARTITION_COLUMN}=")
        )
        self._remove_replaced()

    def upsert(self, rows: DataFrame, key_columns: Collection[str]) -> None:
        """Upsert the rows, matching on ``key_columns``. Empty input does not publish a new version."""
        rows = checkpoint(rows.select(StructType.fromDDL(self._schema).names))
        if partitions := self.partitions_of(rows):
            self.replace(
                rows.unionByName(
                    self.read(partitions).join(rows, list(key_columns), "left_anti")
                )
            )

    def _remove_replaced(self) -> None:
        overwrite_counts: Counter[str] = Counter()
        for path, partitions in reversed(list(self._published.items())):
            if (
                partitions
                and min(overwrite_counts[partition] for partition in partitions)
                >= RETAINED_VERSIONS
            ):
                fs, hadoop_path = _resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
                del self._published[path]
            overwrite_counts.update(partitions)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows via Arrow, so it has a known size and needs no Python worker."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def require_columns(
    input_columns: Iterable[str], required_columns: Iterable[str], required_by: str
) -> None:
    """Fail fast with a ``ValueError`` that lists any required columns missing from the input."""
    missing = sorted(set(required_columns) - set(input_columns))
    if missing:
        raise ValueError(
            f"{required_by} needs columns that the input lacks: {', '.join(missing)}"
        )


def _partition_path(table: str, partition: str, version: int) -> str:
    return f"{version_path(table, version)}/{_PARTITION_COLUMN}={partition}"


def _list_file_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Iterable[Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
