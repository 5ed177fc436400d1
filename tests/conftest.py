import os
import tempfile

import pytest

from tallyhouse.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(
        "tallyhouse-tests",
        **{
            "spark__tallyhouse__warehouse__dir": scratch + "/warehouse",
            "spark__checkpoint__dir": scratch + "/checkpoints",
            "spark__sql__shuffle__partitions": "8",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def fresh_warehouse(spark):
    """A new, empty warehouse root for one test."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse"
    previous = spark.conf.get("spark.tallyhouse.warehouse.dir")
    spark.conf.set("spark.tallyhouse.warehouse.dir", root)
    yield root
    spark.conf.set("spark.tallyhouse.warehouse.dir", previous)
