import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import feeds
from tickgauge.session import build_session
from tickgauge.streaming.runner import Run


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": 8,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a half-hour offset and daylight saving exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Prevent executors from importing the library from the working directory, which would fail on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": 1,
        # Use small Arrow batches so that groups span batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": 257,
        # Exercise the skew-handling path even on the smallest test inputs.
        "spark.tickgauge.minSliceRows": 1,
    }
    session = build_session("tickgauge tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_feed() -> str:
    """Return the path to a realistic, medium-sized feed."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small feed of edge cases and return its path."""
    return feeds.write_feed(
        tmp_path_factory.mktemp("awkward"), feeds.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a feed with all seven tables empty and return its path."""
    return feeds.write_feed(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_feed", "awkward_feed"])
def feed(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(tmp_path: Path) -> Run:
    return Run(str(tmp_path / "checkpoint"), drain=True)
