import os
from contextlib import ExitStack

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from starsift import session
from tests import awkward_tables

# Each example runs a Spark job, so property tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session.settings(spark, overrides))


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths on small inputs: many partitions, salting and no broadcasts."""
    monkeypatch.setattr("starsift.operators.skew.ROWS_PER_SALT", 3)
    monkeypatch.setattr("starsift.operators.overlaps.SETS_PER_PART", 3)
    monkeypatch.setattr("starsift.operators.lookups.MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr("starsift.operators.ranking.MAX_MERGED_ROWS", 3)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
