"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbflow import configure, new_session
from kerbflow.operators.skew import MIN_ROWS_PER_SPLIT_KEY
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables

# Short jobs run faster without the JVM's optimising compiler. Disabling it also shrinks the default
# code cache, so the size is set explicitly.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Tests that use any of these fixtures touch shared state, so they run serially.
EXCLUSIVE_FIXTURES = {"monkeypatch", "caplog", "capsys", "request"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = new_session(
        "kerbflow tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {FAST_JIT_OPTIONS}",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting(spark) -> SparkSession:
    """A session with a hot-key threshold of a few dozen rows, so small tables trigger key splitting and salting."""
    session = configure(spark.newSession())
    session.conf.set(MIN_ROWS_PER_SPLIT_KEY, "4")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory) -> dict[str, Future]:
    """Run a module's selected Spark tests on four threads, since each uses only one core on small inputs.

    Fixtures defined in the module must be plain functions; they are called again for each test.
    """

    def resolve_arguments(function: Callable, resolved: dict) -> dict:
        for name in (param_names := inspect.signature(function).parameters):
            if name not in resolved and hasattr(request.module, name):
                module_fixture = inspect.unwrap(getattr(request.module, name))
                resolved[name] = module_fixture(
                    **resolve_arguments(module_fixture, resolved)
                )
        return {
            name: resolved[name] if name in resolved else request.getfixturevalue(name)
            for name in param_names
        }

    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            is_exclusive = EXCLUSIVE_FIXTURES & set(
                inspect.signature(item.function).parameters
            )
            if (
                item.module is request.module
                and "spark" in item.fixturenames
                and not is_exclusive
            ):
                params = item.callspec.params if hasattr(item, "callspec") else {}
                resolved = {"tmp_path": tmp_path_factory.mktemp("test"), **params}
                futures[item.nodeid] = pool.submit(
                    item.function, **resolve_arguments(item.function, resolved)
                )
    return futures


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the result of a test already run by :func:`side_by_side` instead of running it again."""
    if future := pyfuncitem.funcargs.get("side_by_side", {}).get(pyfuncitem.nodeid):
        future.result()
        return True
    return None
