"""Shared fixtures for the Spark session and test directories."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.quarantine import Quarantine

# On tiny inputs, runtime is dominated by the JVM's optimising compiler and the processes Hadoop spawns per file.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(
            [*JAVA_OPTIONS, f"-Dderby.system.home={base_dir}"]
        ),
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one that has DST and is far from the data's zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "tables"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("skyledger-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def quarantine(tmp_path) -> Quarantine:
    return Quarantine(str(tmp_path / "quarantine"))


@pytest.fixture
def lake_path(tmp_path) -> str:
    return str(tmp_path / "lake")
