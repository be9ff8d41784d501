import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from cupel.schemas.tables import INPUT_TABLES
from cupel.session import scoped_conf
from cupel.settings import Settings
from tests import hostile


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession with a large UTC offset to expose any dependency on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so query planning and code compilation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small tables by lowering the hot key threshold and disabling broadcasts."""
    conf = {
        HOT_KEY_ROWS_CONF: "20",
        BROADCAST_BYTES_CONF: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with scoped_conf(spark, conf):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with small-table query plans and once with large-table query plans."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)


@pytest.fixture
def settings(folder: str) -> Settings:
    """Return settings for a data lake that has not been created yet."""
    return Settings.under(folder, retries=0)


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(tables_dir: str) -> str:
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_dir: str) -> str:
    return os.path.join(tables_dir, "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("hostile")
    hostile.write_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    path = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        hostile.write_table(path, name, [])
    return str(path)
