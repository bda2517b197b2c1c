import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablesync.fleet import Options
from tablesync.session import build_session, temporary_settings
from tests.odd_fleet import write_edge_case_fleet

pytest.register_assert_rewrite("tests.compare")

# Force small tables through the large-data code paths: salted joins and many slices per key.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return the directory of the sample tables, which cover about 200 datasets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    """Generate a small fleet of edge cases (nulls, ties and near matches) and return its directory."""
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd_fleet"), seed=1)


@pytest.fixture(params=["sample_fleet", "odd_fleet"])
def any_fleet(request) -> str:
    """Parametrize a test over both fleets, using the large-data settings for the edge-case fleet."""
    if request.param == "odd_fleet":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def options(tmp_path_factory) -> Options:
    """Return options with an output directory, so a test can run jobs in sequence and read their output."""
    return Options(
        output_dir=str(tmp_path_factory.mktemp("output")),
        run_id="scheduled__2024-11-11T12:00:00+00:00",
    )
