import os
import tempfile

import duckdb
import pytest

from vitrine.runtime import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, driver_memory="8g",
                            extra={"spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_for(root: str):
    from tests.frames import duck_views
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, root)
    return con
