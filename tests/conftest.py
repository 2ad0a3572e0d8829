"""Shared fixtures: one local Spark session and the bundled table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import pytest

from trendmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "trendmill-tests", 8,
                            {"spark.driver.memory": "6g",
                             "spark.sql.autoBroadcastJoinThreshold": "10MB"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendmill-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def normalize_value(v):
    """A comparable form of a cell from Spark or DuckDB results."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None and v.utcoffset().total_seconds() == 0:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(normalize_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
