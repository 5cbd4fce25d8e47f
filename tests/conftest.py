import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from crestline.session import build_session
from tests import samples
from tests.support import paths_for_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The data is tiny, so JIT compilation time matters more than peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("crestline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def barren_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("barren"), samples.generate_unusable_rows()
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large():
    with paths_for_large_data():
        yield


@pytest.fixture(scope="session")
def for_each_name(spark):
    """Run ``func(session, name)`` concurrently for the selected tests that use a fixture.

    On tiny tables, single-threaded query planning dominates the runtime. The runner returns a
    mapping of names to futures.
    """
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run_concurrently(request, func):
        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        names = sorted({test.callspec.params["name"] for test in tests})
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {name: pool.submit(func, spark.newSession(), name) for name in names}

    return run_concurrently
