"""Fixtures for the corpus tests."""

import os

import pytest

from gridtide.operators.groups import MAX_GROUP_ROWS_CONF


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with three shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="package")
def frugal_spark(spark):
    """Return a session that simulates large input, with a four-row broadcast limit and no AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(MAX_GROUP_ROWS_CONF, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizer files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of tokenizer files"
    )
