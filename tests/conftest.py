"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from missionscope.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores="*", shuffle_partitions=8, app_name="missionscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
