"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from pitchlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="pitchlab-test-")
    session = build_session("local[4]", app="pitchlab-tests", partitions=8, checkpoint_dir=checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
