import os

import pytest

from tests.samples import EDGE_CASE_TABLES, write_tables
from visitprint.jobs import load_training_data
from visitprint.learning.boosting import BoostingSettings
from visitprint.learning.training import train_model
from visitprint.operators.limits import GROUP_LIMIT_SETTING
from visitprint.session import build_session
from visitprint.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore the original values on teardown."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths on small inputs: salted joins, rank-based medians and many partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            GROUP_LIMIT_SETTING: "3",
        }
    )


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tables(spark, medium_folder):
    return Tables(spark, medium_folder)


@pytest.fixture(scope="session")
def data(tables):
    return load_training_data(tables)


@pytest.fixture(scope="session")
def run(data):
    return train_model(data, BoostingSettings())
