"""Shared fixtures: Spark sessions and the sample and edge-case datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallystick import settings
from tallystick.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead does not pay off for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )


@pytest.fixture(scope="session")
def stressed(spark: SparkSession) -> SparkSession:
    """Return a session that triggers skew handling on small inputs and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.name, "4")
    session.conf.set(settings.LONG_CHAIN_ROWS.name, "10")
    session.conf.set(settings.CHAIN_BLOCK_ROWS.name, "5")
    session.conf.set(settings.CHAIN_SEGMENT_BLOCKS.name, "5")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory. ``TEST_SCALE`` selects the subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def setups(
    spark, stressed, sample_dir, awkward_dir
) -> dict[str, tuple[SparkSession, str]]:
    """Return job arguments by setup: sample data with the default session, edge cases with the ``stressed`` one."""
    return {"sample": (spark, sample_dir), "awkward": (stressed, awkward_dir)}


@pytest.fixture(params=["sample", "awkward"])
def each_setup(request: pytest.FixtureRequest, setups) -> tuple[SparkSession, str]:
    return setups[request.param]


@pytest.fixture(scope="module")
def _pending_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def overlapped(
    request: pytest.FixtureRequest, _pending_cases
) -> Callable[[Callable], None]:
    """Return a runner that submits all selected cases of a parametrised test and waits for the current one.

    Small jobs spend most of their time waiting, so running a few concurrently is several times faster.
    """
    pool, futures = _pending_cases

    def run_check(check: Callable) -> None:
        if request.node.nodeid not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    case.nodeid: pool.submit(check, **case.callspec.params)
                    for case in cases
                }
            )
        futures.pop(request.node.nodeid).result()

    return run_check
