"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from decimal import Decimal

import pytest

from nametrail.session import build_session

# collected timestamps are rendered in the process's local time; pin it to UTC
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="nametrail-test-")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def normalize(value):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return normalize(tuple(value))
    return value


def rows_of(records) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
