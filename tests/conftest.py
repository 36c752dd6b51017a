"""Shared pytest fixtures: a small Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from company_sync import Scratch, build_session
from tests.support import CLUSTER_LIKE_CONF
from tests.tangle import generate_random_companies


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Limit JIT compilation: on tiny datasets, compiling and optimising code takes far longer than running it.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.compress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the time zone, so test with one that has a UTC offset and daylight saving.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangle():
    return generate_random_companies(seed=1)


@pytest.fixture(scope="session")
def tangle_folder(tangle, tmp_path_factory):
    return tangle.write(tmp_path_factory.mktemp("tangle"))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)
