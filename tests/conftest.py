import os
import tempfile

import pytest

from reelhouse.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="reelhouse-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-tests-"))
    yield session
    session.stop()
