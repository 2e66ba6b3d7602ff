import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayvalue import Warehouse, build_session
from tests.messy import generate_messy_tables
from tests.rows import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # Tests run thousands of tiny jobs, which don't benefit from the C2 JIT or a large young generation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn384m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Warehouse:
    """A sample warehouse with a few hundred hotels."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Warehouse(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def messy(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """A small warehouse with many edge-case rows."""
    return write_warehouse(
        spark, tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """A warehouse with lookup tables but no rates, responses, properties or catalog exports."""
    return write_warehouse(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
