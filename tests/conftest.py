"""One local Spark session, and the warehouses and settings that tests use."""

import os
import uuid
from pathlib import Path

import pytest

from tallyhouse.operators.skew import BROADCAST_MAX_BYTES_CONF, HOT_KEY_MIN_ROWS_CONF
from tallyhouse.session import build_session
from tallyhouse.warehouse import Warehouse

# Run the session and the JVM in a zone with daylight saving to expose unintended timestamp shifts.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    os.environ["SPARK_SUBMIT_OPTS"] = (
        f"-Duser.timezone={TIME_ZONE} -XX:ReservedCodeCacheSize=1g"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(spark_dir / "default"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small data: split hot keys and disable broadcasts."""
    configure(HOT_KEY_MIN_ROWS_CONF, 2)
    configure(BROADCAST_MAX_BYTES_CONF, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
