"""Fixtures shared by all tests."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybook.operators import joins
from tallybook.session import STARTUP_SETTINGS
from tallybook.sources import csv_records
from tallybook.storage.scratch import materialize
from tests import worked_example
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_extract

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all parametrized cases of a ``side_by_side`` test concurrently when its first case is called.

    A single query on tiny tables leaves most cores idle.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.function is test_func
            ):
                case.stash[_OUTCOME_KEY] = pool.submit(
                    test_func, **kwargs | case.callspec.params
                )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in neither UTC nor the business time zone, to expose any reliance on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def faulty_extract(tmp_path_factory) -> str:
    """Write an extract with injected data quality issues: duplicate IDs, null keys and null timestamps."""
    tables = generate_edge_case_tables()
    columns_to_null = {
        "subscriptions": ("subscription_id", "user_id"),
        "billing_orders": ("subscription_id", "order_ts"),
    }
    invalid_tables = {}
    for table, columns in columns_to_null.items():
        rows = tables[table]
        invalid_tables[table] = [
            *rows,
            *rows[::3],
            *(row | {column: None} for column in columns for row in rows[::5]),
        ]
    return write_extract(tmp_path_factory.mktemp("faulty"), **tables | invalid_tables)


@pytest.fixture(scope="session")
def worked_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("worked"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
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
def cut_csv_files(session_settings, monkeypatch):
    """Return a function that sets the CSV input split size in bytes. Intermediate tables keep the default size."""

    def set_split_size(split_bytes: int) -> None:
        def materialize_with_split_size(df, path):
            max_partition_bytes = (
                split_bytes if str(path).endswith("/lines") else 128 << 20
            )
            session_settings(
                {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
            )
            return materialize(df, path)

        monkeypatch.setattr(csv_records, "materialize", materialize_with_split_size)

    return set_split_size


@pytest.fixture
def large_table_plans(session_settings, monkeypatch):
    """Force large-table join strategies: only ``plans`` is small enough to broadcast, and hot keys are salted."""
    session_settings({joins.BROADCAST_LIMIT_SETTING: "2000"})
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
