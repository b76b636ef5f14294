import os

import pytest

from matinee.runtime import SHARED_FOLDER_KEY, session_builder, session_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Fail on accidental Cartesian products.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = session_builder("tests", local_cores=3).config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the root folder of the sample warehouses, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_warehouse(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_warehouse(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    """Lower all size thresholds so that a few hundred rows exercise the large-data code paths."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.matinee.hotKeyRows": 20,
        "spark.matinee.pairsPerBlock": 50,
        "spark.matinee.broadcastItems": 5,
        "spark.matinee.heldItems": 256,
        "spark.matinee.shardRows": 256,
        "spark.matinee.laneRows": 100,
        "spark.matinee.seenRows": 15,
        "spark.matinee.bucketRows": 100,
    }
    with session_settings(spark, thresholds):
        yield
