import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from vitrine.session import get_session

    s = get_session("local[4]", app_name="vitrine-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def table_dir(tmp_path, spark):
    """Write small input tables (rows built by the test) and return their folder."""
    from vitrine.sources.tables import SCHEMAS

    def make(**tables):
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return make
