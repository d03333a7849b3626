import os
import shutil

import pytest
from pyspark.sql import SparkSession

from tallyhouse.jobs.load import load
from tallyhouse.session import build_session, overridden
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.store import TableStore
from tests.hostile_bank import AdversarialBankGenerator
from tests.support import LARGE_DATA_CONF, read_extracts, write_extracts


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def bank_dir(tmp_path_factory) -> str:
    """Combine the smallest sample with adversarial rows, which are ordered to take precedence on duplicate IDs."""
    sample = read_extracts(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    combined_extracts = {
        name: rows + sample[name] if name == "core_customers" else sample[name] + rows
        for name, rows in AdversarialBankGenerator(seed=1).extracts().items()
    }
    return write_extracts(tmp_path_factory.mktemp("bank"), **combined_extracts)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse(spark, bank_dir, tmp_path_factory) -> TableStore:
    """Return a warehouse fully loaded from ``bank_dir``, shared by read-only tests."""
    store = TableStore(spark, tmp_path_factory.mktemp("warehouse"))
    load(Extracts(spark, bank_dir), store)
    return store


@pytest.fixture
def own_warehouse(spark, warehouse, tmp_path) -> TableStore:
    """Return an isolated copy of the loaded warehouse that a test may modify."""
    return TableStore(spark, shutil.copytree(warehouse.folder, tmp_path / "warehouse"))
