"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlake.session import build_session

LANDED = ("market_records", "ticker_records", "global_payloads", "feed_pages", "stable_tickers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    session = build_session("local[4]", "ledgerlake-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerlake-case-")
