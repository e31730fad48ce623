import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from logmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(path)
        session.conf.set("spark.checkpoint.dir", path)
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def lines_df(spark, messages, file_path="/var/log/test.log", start_id=1, shipped=None):
    """A raw line table built from the given messages, in file order."""
    import datetime as dt
    shipped = shipped or dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(start_id + i, file_path, i + 1, shipped, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(
        rows, "line_id BIGINT, file_path STRING, line_no BIGINT, shipped_at TIMESTAMP, message STRING")
