"""Shared fixtures: a local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from fanlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("local[8]", app_name="fanlens-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fanlens-ckpt-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
