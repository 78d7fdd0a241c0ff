import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from earlywarn.config import SPARK_TUNING
from tests.building import LAYOUT_CONFIGS, configured
from tests.odd_tables import write_edge_case_tables

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The test data spans a DST transition in this zone, which exposes any timestamp interpreted as local time.
    "spark.sql.session.timeZone": "America/New_York",
    # The tests run thousands of tiny jobs, so compilation and per-job overhead dominate the runtime.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_TUNING | SPARK_CONFIG | warehouse_config)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_root: str) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def small_data_dir(tables_root: str) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(output_dir, keep_rows=False)
    return str(output_dir)


@pytest.fixture(params=LAYOUT_CONFIGS)
def any_layout(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run the test once for each partitioning layout in ``LAYOUT_CONFIGS``."""
    with configured(spark, LAYOUT_CONFIGS[request.param]):
        yield
