"""Shared fixtures: a small Spark session and input data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardledger.operators.keyed import MAX_BROADCAST_ROWS_SETTING
from cardledger.operators.ordered import MIN_SLICE_ROWS_SETTING
from cardledger.session import CHECKPOINT_DIR_KEY, build_session, apply_tuning_defaults
from cardledger.sources.datasets import INPUT_SCHEMAS
from cardledger.sources.store import Store
from cardledger.sources.table import TransactionTable
from cardledger.sources.topic import FolderTopic
from tests.support import make_arrow_table, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to check that it never shifts transaction timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            # Tests run many short queries, so favor fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    apply_tuning_defaults(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the root directory of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder of the sample data", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_folder(spark, tmp_path_factory):
    """Return a factory that writes each named input table's rows to a new data directory."""

    def make_data_dir(**tables) -> str:
        data_dir = tmp_path_factory.mktemp("data")
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[name], rows),
                data_dir / f"{name}.parquet",
            )
        return str(data_dir)

    return make_data_dir


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: split keys into slices and shuffle batches."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 4, MAX_BROADCAST_ROWS_SETTING: -1}):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test once with the default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark, tmp_path) -> TransactionTable:
    return TransactionTable.create(spark, str(tmp_path / "table"))


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))
