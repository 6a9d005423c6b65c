"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

from bookpulse.session import build_session, use_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def frames_df(spark, payloads, symbol="BTCUSDT", received_at=None):
    """Frames built from payload texts (made-up books for the tests)."""
    from datetime import datetime

    from bookpulse import schemas

    at = received_at or datetime(2026, 3, 2, 10, 0, 0)
    rows = [(i + 1, symbol, at, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.DEPTH_FRAMES)
