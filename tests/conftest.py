"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from gridtide.operators.groups import MAX_GROUP_ROWS_CONF
from gridtide.session import build_session
from gridtide.sinks.dated import PARTITION_ROWS_SETTING
from gridtide.sources.landed import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_landed_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a session in a time zone that no job uses, with a half-hour UTC offset and its own DST transitions."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # On inputs this small the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that splits even small groups, with auto-broadcast and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_parts_spark(spark):
    """Return a session that limits date-partitioned tables to 300 rows per partition."""
    session = spark.newSession()
    session.conf.set(PARTITION_ROWS_SETTING, "300")
    return session


@pytest.fixture(params=["whole groups", "split groups"])
def either_spark(request):
    """Parametrize a test over the `spark` and `splitting_spark` sessions."""
    return request.getfixturevalue(
        "spark" if request.param == "whole groups" else "splitting_spark"
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of the landed tables that is large enough for model training."""
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.01"
    )
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small landed tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty landed tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_landed_file(data_dir, table, [])
    return str(data_dir)
