import os
from pathlib import Path

import pytest

from shotlake import build_session
from tests import awkward_lake
from tests.support import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def lakes(tmp_path_factory) -> dict[str, str]:
    """Return the generated, edge-case and empty data directories, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    generated_dirs = {
        name: str(Path(os.environ["TEST_DATA_DIR"], name))
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **generated_dirs,
        "awkward": write_lake(
            tmp_path_factory.mktemp("awkward"), **awkward_lake.tables()
        ),
        "empty": write_lake(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, lakes) -> str:
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return lakes[request.param]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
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
def many_partitions(settings, monkeypatch):
    """Disable broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("shotlake.session.MAX_BROADCAST_BYTES", 0)
